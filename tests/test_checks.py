"""Checks that stop a load before it writes anything."""

import pytest
from pyspark.sql import functions as F

from versiontrail.functions.columns import parse_key
from versiontrail.plans import staff
from versiontrail.spec import DimensionError, DimensionSpec, check_spec, drift, spec_problems


def test_spec_problems():
    cols = ["id", "first_name", "company", "role", "job_history"]
    assert spec_problems(cols, cols + ["sk_id", "effective_date", "expiration_date", "flag"], DimensionSpec()) == []
    got = spec_problems(cols + ["flag"], None, DimensionSpec(keys=("emp",), tracked=("company", "emp", "x")))
    assert ("emp", "key_missing") in got and ("x", "tracked_missing") in got
    assert ("emp", "key_tracked") in got and ("flag", "metadata_clash") in got
    with pytest.raises(DimensionError, match="emp"):
        check_spec(cols, None, DimensionSpec(keys=("emp",)))


def test_drift_names_both_sides():
    assert drift(["id", "a", "b"], ["id", "b", "c"]) == [("a", "snapshot_only"), ("c", "history_only")]


def test_dimension_spec_check_on_tables(spark, tiny):
    assert staff.dimension_spec_check(spark, tiny).count() == 0
    assert staff.dimension_spec_check(spark, tiny, keys=("id", "first_name")).count() == 0
    renamed = staff.dimension_spec_check(spark, tiny, metadata=("last_name", "starts", "ends", "open"))
    assert [tuple(r) for r in renamed.collect()] == [("last_name", "metadata_clash")]
    bad = {tuple(r) for r in staff.dimension_spec_check(spark, tiny, keys=("emp_no",), tracked=("company", "salary")).collect()}
    assert bad == {("emp_no", "key_missing"), ("salary", "tracked_missing")}


def test_history_exists_is_exact(spark, tiny):
    assert staff.history_exists(spark, tiny).first()["exists"] is True
    assert staff.history_exists(spark, tiny, name="Staff_Dim ").first()["exists"] is False


def test_approximate_answers_are_close(spark, tiny):
    import duckdb

    est = {r["snap_id"]: r["est_keys"] for r in staff.approx_distinct_keys_per_snapshot(spark, tiny).collect()}
    exact = dict(duckdb.sql(
        f"SELECT snap_id, count(DISTINCT CAST(trim(id, ' ' || chr(9)) AS BIGINT)) FROM '{tiny}/staff_snapshots.parquet' "
        "WHERE regexp_full_match(trim(id, ' ' || chr(9)), '[0-9]{1,18}') GROUP BY 1"
    ).fetchall())
    assert set(est) == set(exact)
    for k in exact:
        assert abs(est[k] - exact[k]) <= 0.05 * exact[k]
    q = staff.approx_version_duration_quantiles(spark, tiny).first()
    durations = sorted(r["seconds"] / 86400 for r in staff.version_durations(spark, tiny).collect())
    for value, frac in ((q["p50_days"], 0.5), (q["p90_days"], 0.9)):
        import math

        exact_q = durations[max(0, math.ceil(frac * len(durations)) - 1)]
        assert abs(value - exact_q) <= 0.05 * exact_q


def test_validation_reports(spark, odd):
    assert {"null_flag", "repeated_row"} <= {r["problem"] for r in staff.validate_history(spark, odd).collect()}
    for job in (staff.validate_history, staff.validate_snapshot):
        with pytest.raises(DimensionError, match="strict load refused"):
            job(spark, odd, strict=True)


def test_keys_with_a_line_break_are_malformed(spark):
    rows = spark.createDataFrame([("123\n",), ("123\r",), (" 0123\t",)], "id string").select(parse_key(F.col("id")).alias("k")).collect()
    assert [r["k"] for r in rows] == [None, None, 123]
