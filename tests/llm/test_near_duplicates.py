"""Groups of near duplicates against a comparison of all pairs."""

import random
import re

import numpy as np

from versiontrail.llm import near_duplicates as nd


def brute(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def edited(words, rng, edits):
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return out


def test_groups_equal_all_pairs(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 40)
    rng = random.Random(5)
    texts = []
    for size, copies in ((200, 120), (60, 30), (12, 10), (400, 6)):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        texts += [" ".join(edited(base, rng, rng.randrange(max(2, size // 20)))) for _ in range(copies)]
        chain = base
        for _ in range(8):  # each is near the last one, the ends are not near each other
            chain = edited(chain, rng, max(1, size // 60))
            texts.append(" ".join(chain))
    quoted = " ".join(f"q{i}" for i in range(60))
    texts += [f"{quoted} " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(40)) for _ in range(80)]
    texts += ["A b", "a  B", "a b c", "Éa b c", "éa b c"]
    rows = [(i + 100, t) for i, t in enumerate(texts)] + [(r["doc_id"], r["text"]) for r in odd_docs.collect() if r["doc_id"] is not None]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    expected = brute(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_documents_of_shared_passages(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 100)
    rng = random.Random(8)
    passages = [[f"p{i}w{rng.randrange(10**6)}" for _ in range(150)] for i in range(120)]
    texts = []
    for _ in range(150):
        chosen = [w for p in rng.sample(passages, 8) for w in p]
        texts += [" ".join(edited(chosen, rng, 15)) for _ in range(2)]
    rows = list(enumerate(texts))
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute(rows)


def test_estimates_equal_those_of_the_union():
    rng = random.Random(9)
    sets = [np.array(sorted(rng.sample(range(90), k)), np.uint64) for k in (5, 31, 32, 60, 80)]
    for a in sets:
        table = np.zeros((len(sets), nd.SKETCH), np.uint64)
        for row, b in zip(table, sets):
            row[: len(b)] = b[: nd.SKETCH]
        found = nd.estimates(a[: nd.SKETCH], table, np.array([min(len(b), nd.SKETCH) for b in sets]))
        for b, estimate in zip(sets, found):
            low_a, low_b = set(a[: nd.SKETCH].tolist()), set(b[: nd.SKETCH].tolist())
            union = sorted(low_a | low_b)[: nd.SKETCH]
            assert estimate == len(low_a & low_b & set(union)) / len(union)


def test_no_rows_and_no_ids(spark, odd_docs):
    assert nd.near_duplicates(odd_docs.limit(0)).count() == 0
    rows = nd.near_duplicates(odd_docs.where("doc_id IS NULL")).collect()
    assert [(r["doc_id"], r["component_id"], r["kept"]) for r in rows] == [(None, None, True)]
