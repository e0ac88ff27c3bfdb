"""Loads and reports move and write no more rows than they must."""

import datetime as dt

from pyspark.sql import functions as F

from versiontrail.operators.changes import open_side
from versiontrail.plans.series import advance, start_chain
from versiontrail.plans.staff import PAYLOAD, STAFF
from versiontrail.sources.batches import read_batches
from versiontrail.streaming.snapshot_stream import SnapshotStreamLoader

FIRST, SECOND = "2025-01-01 06:00:00", "2025-02-01 06:00:00"


def _history(spark, n=100):
    rows = spark.range(1, n + 1).withColumns({"first_name": F.lit("A"), "last_name": F.lit("B"), "company": F.lit("C"), "role": F.lit("D")})
    return rows.withColumns({
        "sk_id": F.col("id"), "effective_date": F.lit("2024-01-01 06:00:00"), "expiration_date": F.lit(STAFF.open_end), "flag": F.lit(True)
    })


def _changed(rows, key, role):
    return rows.withColumn("role", F.when(F.col("id") == key, role).otherwise(F.col("role"))).select(*PAYLOAD)


def test_a_streamed_load_writes_changed_versions_only_and_survives_a_restart(spark, tmp_path):
    history, root = _history(spark), str(tmp_path / "stream")
    times = {k: (t, dt.datetime.fromisoformat(t)) for k, t in enumerate((FIRST, SECOND), 1)}
    make = lambda: SnapshotStreamLoader(spark, root, STAFF, history, times)
    for k, role in ((1, "E"), (2, "F")):
        landed = _changed(history, 7, role).withColumns({"id": F.col("id").cast("string"), "snap_id": F.lit(k)})
        time = F.lit(times[k][0]).cast("timestamp_ntz")
        make().process_batch(landed.withColumns({"snap_time": time, "landed_at": time}), k - 1)
    loader = make()
    loader.finish()
    assert make().active().count() == 100
    found = {(r["sk_id"], r["role"], r["effective_date"], r["expiration_date"]) for r in make().history().where("id = 7").collect()}
    assert found == {(7, "D", "2024-01-01 06:00:00", FIRST), (101, "E", FIRST, SECOND), (102, "F", SECOND, STAFF.open_end)}
    written = read_batches(spark, f"{root}/history", loader.history_schema).groupBy("batch").count().collect()
    assert {r["batch"]: r["count"] for r in written} == {0: 100, 1: 2, 2: 2}


def test_a_chained_load_reads_unchanged_versions_from_the_change_set(spark, monkeypatch):
    from versiontrail.plans import series

    written, write = [], series.materialize
    monkeypatch.setattr(series, "materialize", lambda df, *a, **k: written.append(write(df, *a, **k)) or written[-1])
    history = _history(spark)
    chain = start_chain(history, STAFF)
    advance(chain, _changed(history, 7, "E"), FIRST)
    assert [w.count() for w in written] == [2]
    assert chain.active.count() == 100 and chain.history().count() == 101


def _exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_copies_are_removed_where_the_rows_of_a_key_meet(spark):
    history = _history(spark)
    side = open_side(history.unionByName(history), STAFF)
    assert _exchanges(side) == 1 and {r[0] for r in side.select("__vt_n_hist").collect()} == {1}
