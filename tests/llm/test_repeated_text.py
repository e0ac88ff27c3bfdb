"""Removal of repeated strings against a count of every string."""

import random
from collections import Counter

import pytest

from versiontrail.llm import repeated_text as rt


def brute(rows):
    texts = {i: (t or "").encode() for i, t in rows}
    seen = Counter(t[s : s + rt.LENGTH] for t in texts.values() for s in range(len(t) - rt.LENGTH + 1))
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for s in range(len(t) - rt.LENGTH + 1):
            if seen[t[s : s + rt.LENGTH]] > 1:
                gone[s : s + rt.LENGTH] = b"\1" * rt.LENGTH
        spans = bytes(gone).replace(b"\0", b" ").split()
        out[i] = (len(t), sum(gone), len(spans), bytes(c for c, g in zip(t, gone) if not g))
    return out


@pytest.mark.parametrize(("hot", "stretch"), [(20_000, 2**26), (1, 1000)])
def test_same_bytes_as_counting_every_string(spark, odd_docs, monkeypatch, hot, stretch):
    monkeypatch.setattr(rt, "STRETCH", stretch)
    monkeypatch.setattr(rt, "HOT_BLOCKS", hot)
    monkeypatch.setattr(rt, "TASK_BLOCKS", 50)
    rng = random.Random(11)
    words = lambda n: " ".join(rng.choice(["été", "on", "the", "straße", "x"]) + str(rng.randrange(999)) for _ in range(n))
    base, passage = words(500), words(70)
    texts = [base, base, base[: len(base) // 2], base[37:], words(300) + passage + words(100), passage, passage[1:], passage + passage, words(80)]
    for _ in range(25):
        at = rng.randrange(len(base))
        texts.append(base[:at] + words(1) + base[at + 9 :])
    texts += ["a" * 399, "b" * 400, "b" * 400, "c" * 1500, "ab" * 450]
    exact = words(400).encode()[:401].decode(errors="ignore")
    texts += [exact[:400] + "1", exact[:400] + "2"]
    rows = [(i + 100, t) for i, t in enumerate(texts)] + [(r["doc_id"], r["text"]) for r in odd_docs.dropDuplicates().collect() if r["doc_id"] is not None]
    found = rt.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r["doc_id"]: (r["n_bytes"], sum(s["end"] - s["start"] for s in r["removed"]), len(r["removed"]), bytes(r["kept"])) for r in found}
    expected = brute(rows)
    assert {i: v[:3] for i, v in got.items()} == {i: v[:3] for i, v in expected.items()}
    assert got == expected


def test_no_rows_and_no_ids(spark, odd_docs):
    assert rt.remove_repeated(odd_docs.limit(0)).count() == 0
    assert rt.remove_repeated(odd_docs.where("doc_id IS NULL")).first()["removed"] == []
