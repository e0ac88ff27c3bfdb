"""Plan shape: no single-task numbering, no Python in the hot path, pushdown."""

import pytest

from versiontrail.operators.changes import label_changes
from versiontrail.operators.many_loads import apply_snapshots
from versiontrail.plans import series, staff


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_change_set_plan(spark, tiny):
    snaps = staff.table(spark, tiny, "staff_snapshots")
    hist = staff.table(spark, tiny, "staff_history")
    ch = label_changes(hist, staff.typed_snapshot(snaps, 1), staff.STAFF)
    text = plan_text(ch)
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text or "BroadcastHashJoin" in text
    assert "SinglePartition" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters: [IsNotNull(snap_id), EqualTo(snap_id,1)]" in ch._jdf.queryExecution().executedPlan().toString() or "EqualTo(snap_id,1)" in text


def test_history_plan_has_no_single_partition(spark, data_root):
    out = staff.apply_snapshot_job(spark, f"{data_root}/sf0.01")
    text = plan_text(out)
    assert "SinglePartition" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_numbering_is_spread_over_tasks(spark):
    from versiontrail.operators.keys import dense_number
    from versiontrail.session import materialize

    df = materialize(spark.range(50_000).withColumnRenamed("id", "k"))
    out = dense_number(df, ["k"], "seq", partitions=300)
    assert "SinglePartition" not in plan_text(out)
    assert out.agg({"seq": "max"}).first()[0] == 50_000


def test_point_in_time_filter_reaches_the_scan(spark, tiny):
    df = staff.point_in_time_dimension(spark, tiny)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(effective_date" in text


@pytest.mark.parametrize("job", [staff.company_flows])
def test_snapshots_are_brought_together_once(spark, tiny, monkeypatch, job):
    passes = []
    monkeypatch.setattr(series, "advance", lambda *_: pytest.fail("a snapshot was applied on its own"))
    monkeypatch.setattr(series, "apply_snapshots", lambda *args: passes.append(1) or apply_snapshots(*args))
    job(spark, tiny)
    assert len(passes) == 1
