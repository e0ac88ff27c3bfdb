"""The block join against a plain search."""

import numpy as np

from versiontrail.llm import nearest


def brute(rows, queries, k):
    out = {}
    good = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    for q, a in good:
        if q in queries:
            near = sorted((-round(float(a @ b / np.sqrt((a @ a) * (b @ b))), 12), i) for i, b in good if i != q and len(b) == len(a))
            out[q] = [(i, -s) for s, i in near[:k]]
    return {q: v for q, v in out.items() if v}


def test_every_neighbour_is_found(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 7)
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 50)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=16).round(1).tolist()) for i in range(300)]
    rows += [(i, [1.0] * 16) for i in range(300, 340)]  # ties
    rows += [(400, None), (405, [0.0] * 16), (410, [float("nan")] * 16), (415, [None, 1.0]), (420, []), (425, [1.0, 2.0]), (430, [2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    stored = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    found = {}
    for r in nearest.nearest(table.where("vec_id % 5 = 0"), table).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 12)))
    expected = brute(stored, {i for i, _ in rows if i % 5 == 0}, 5)
    assert found == expected
    assert nearest.nearest(table.limit(0), table).count() == 0
