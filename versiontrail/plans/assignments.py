"""Jobs of the assignment dimension: staff-to-project allocations.

The key is composite, ``(emp_id, project_code)``, and the tracked columns are
nested: ``alloc_pct`` (decimal), ``skills`` (an ordered list) and ``site`` (a
struct).  They compare null-safely as whole values, so an empty list differs
from a null one and list order matters; types pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versiontrail.operators.changes import q
from versiontrail.operators.history import initial_load
from versiontrail.plans.series import run_chain, start_chain_from_snapshot
from versiontrail.plans.staff import load_times, table
from versiontrail.spec import DimensionSpec

ASSIGNMENT = DimensionSpec(
    keys=("emp_id", "project_code"), tracked=("alloc_pct", "skills", "site")
)
PAYLOAD = ["emp_id", "project_code", "alloc_pct", "skills", "site", "note"]


def snapshot(assignments: DataFrame, k: int) -> DataFrame:
    return assignments.where(q("snap_id") == F.lit(k)).select(*PAYLOAD)


def assignment_initial_load(spark: SparkSession, tables: str) -> DataFrame:
    """First load of assignment snapshot 1; conflicting keys are left out."""
    assignments = table(spark, tables, "assignment_snapshots")
    times = load_times(spark, tables)
    return initial_load(snapshot(assignments, 1), ASSIGNMENT, times[1], PAYLOAD)


def assignment_history_series(spark: SparkSession, tables: str) -> DataFrame:
    """Assignment history over snapshots 1..8."""
    assignments = table(spark, tables, "assignment_snapshots")
    times = load_times(spark, tables)
    ks = sorted(times)
    chain = start_chain_from_snapshot(snapshot(assignments, ks[0]), ASSIGNMENT, times[ks[0]])
    run_chain(chain, [(k, snapshot(assignments, k), times[k]) for k in ks[1:]])
    return chain.history()
