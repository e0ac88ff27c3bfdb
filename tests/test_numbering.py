"""Dense numbering split into key ranges equals a global ranking."""

import random

from versiontrail.operators.keys import dense_number
from versiontrail.session import materialize


def test_numeric_keys_split_into_many_ranges(spark):
    rng = random.Random(3)
    ids = rng.sample(range(10**12), 3000)
    df = materialize(spark.createDataFrame([(i,) for i in ids], "id bigint"))
    out = dense_number(df, ["id"], "seq", offset=100, partitions=31)
    got = sorted((r["id"], r["seq"]) for r in out.collect())
    assert got == [(i, 101 + n) for n, i in enumerate(sorted(ids))]


def test_composite_string_keys_in_code_point_order(spark):
    # Made-up keys with accents, case and shared prefixes.
    words = ["a", "B", "é", "e", "ab", "abc", "Zed", "zed", "", "名", "ü", "u"]
    rows = [(g, w, n) for g in (0, 1) for n, w in enumerate(words)]
    df = materialize(spark.createDataFrame(rows, "g int, w string, n int"))
    out = dense_number(df, ["g", "w"], "seq", partitions=8)
    got = [(r["g"], r["w"]) for r in sorted(out.collect(), key=lambda r: r["seq"])]
    assert got == sorted(((g, w) for g, w, _ in rows), key=lambda t: (t[0], t[1].encode("utf-8")))
    assert sorted(r["seq"] for r in out.collect()) == list(range(1, len(rows) + 1))


def test_result_does_not_depend_on_partitioning(spark):
    ids = list(range(500, 0, -1))
    a = materialize(spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(1))
    b = materialize(spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(13))
    ra = {r["id"]: r["seq"] for r in dense_number(a, ["id"], "seq", partitions=12).collect()}
    rb = {r["id"]: r["seq"] for r in dense_number(b, ["id"], "seq", partitions=12).collect()}
    assert ra == rb == {i: i for i in ids}


def test_empty_input(spark):
    df = spark.createDataFrame([], "id bigint")
    assert dense_number(df, ["id"], "seq").count() == 0
