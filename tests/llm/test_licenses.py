"""Licence notices against a comparison of every window of a text with every wording."""

from versiontrail.llm.license_templates import GNU, TEMPLATES
from versiontrail.llm.licenses import LEAST_DICE, scan_licenses, words_of

#: Made-up texts and the licences they state.
TEXTS = [
    ("This small tool was written in 2019. Released under the MIT License. Send patches by mail.", ["MIT"]),
    ("/*\n * Copyright (c) 2020 A. Author\n *\n * Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated "
     'documentation files (the "Software"), to deal\n * in the Software without restriction, including without limitation the rights\n * to use, copy, modify, merge, publish, '
     "distribute, sublicense, and/or sell\n * copies of the Software, and to permit persons to whom the Software is\n * furnished to do so, subject to the following conditions:\n */", ["MIT"]),
    ("Text. Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
    ("Licensed under CC BY-SA 4.0. Text", ["CC-BY-SA-4.0"]),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("# x is free software; " + GNU.format(name="General Public License", version="2"), ["GPL-2.0-or-later"]),
    ("This program is free software: " + GNU.format(name="Affero General Public License", version="3").replace(" ", "\n// ", 9), ["AGPL-3.0-or-later"]),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", ["CC-BY-NC-4.0"]),
    ("This work is licensed under a Creative Commons Attribution 3.0 Unported License.\nLicensed under the Apache License, Version 2.0", ["CC-BY-3.0", "Apache-2.0"]),
    ("Now licensed under the whole Apache License, Version 2.0. More of it follows here. This work is licensed under GNU General Public License, version 3, as is.", ["Apache-2.0", "GPL-3.0"]),
    ("The licence of the poet was released under the bridge. Released under the terms of the trade, licensed under seal.", []),
    ("Released under the MIT License. " * 3, ["MIT"] * 3),
]


def by_comparing_all(text):
    """Names of the notices, of overlapping windows the one with most pairs in common."""
    words, hits = words_of(text or ""), []
    for name, wording in TEMPLATES:
        known = words_of(wording)
        pairs = set(zip(known, known[1:]))
        for start in range(len(words) - 1):
            own = set()
            for end in range(start + 2, len(words) + 1):
                own.add((words[end - 2], words[end - 1]))
                common = len(own & pairs)
                if 2 * common / (len(own) + len(pairs)) >= LEAST_DICE:
                    hits.append((-common, -2 * common / (len(own) + len(pairs)), end - start, start, name))
    kept = []
    for hit in sorted(hits):
        if not any(o[3] < hit[3] + hit[2] and hit[3] < o[3] + o[2] for o in kept):
            kept.append(hit)
    return [h[4] for h in sorted(kept, key=lambda h: h[3])]


def test_notices_equal_a_comparison_of_all_windows(spark, odd_docs):
    rows = [(i, text) for i, (text, _) in enumerate(TEXTS)]
    rows += [(100 + i, f"So. {text} And on.") for i, (_, text) in enumerate(TEMPLATES)]
    found = {}
    for r in sorted(scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect(), key=lambda r: r["word"]):
        found.setdefault(r["doc_id"], []).append(r["license"])
        assert LEAST_DICE <= r["dice"] <= 1 and r["notice"]
    assert [found.get(i, []) for i in range(len(TEXTS))] == [names for _, names in TEXTS]
    assert {i: found.get(i, []) for i, _ in rows} == {i: by_comparing_all(text) for i, text in rows}
    assert all(name in found[100 + i] for i, (name, _) in enumerate(TEMPLATES))


def test_odd_and_repeated_rows(spark, odd_docs):
    assert scan_licenses(odd_docs).count() == 0 == scan_licenses(odd_docs.limit(0)).count()
    twice = spark.createDataFrame([(1, "Released under the MIT License.", "x")] * 2, "doc_id long, text string, license string")
    assert [r["license"] for r in scan_licenses(twice).collect()] == ["MIT", "MIT"]


def test_words_differ_anywhere_in_a_notice(spark):
    """Made-up changes to the opening of a notice, and many words put into it or left out of it."""
    terms = "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense"
    mit = next(text for _, text in TEMPLATES if text.startswith("Permission is hereby granted"))
    texts = [
        mit.replace("Permission is hereby granted, free of charge,", "We grant leave at no cost"),
        mit.replace("associated documentation files", "each of the many data sets, fonts, sounds, icons and all other associated documentation files"),
        mit.replace(terms, "to deal in the Software"),
        "Anybody may redistribute it under the terms of the " + mit[:60],
    ]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    expected = {i: by_comparing_all(text) for i, text in enumerate(texts)}
    assert {i: [r["license"] for r in found if r["doc_id"] == i] for i in expected} == expected
    assert expected[0] == expected[1] == ["MIT"] and expected[3] == []
