"""Staff loads when assignments name employees that no snapshot has delivered yet.

Such an employee gets a placeholder: an open version without values, so that the assignment has a
surrogate key to refer to.  The first snapshot that holds the employee fills it in.
Placeholders wait beside the history, so loads neither close nor update them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versiontrail.operators.changes import N_ROWS, q, snapshot_side
from versiontrail.operators.keys import dense_number, history_bounds
from versiontrail.plans.series import Chain, advance, start_chain
from versiontrail.plans.staff import STAFF, load_times, table, typed_snapshot
from versiontrail.session import materialize


def add_placeholders(chain: Chain, waiting: DataFrame | None, ids: DataFrame, as_of: str) -> DataFrame:
    """``waiting`` and a placeholder for each of ``ids`` that has neither one nor an open version.

    New placeholders take the surrogate keys after the largest one, in key order.
    """
    spec, keys = chain.spec, list(chain.spec.keys)
    unknown = ids.dropna(subset=keys).distinct().join(chain.active.select(*keys), keys, "left_anti")
    if waiting is not None:
        unknown = unknown.join(waiting.select(*keys), keys, "left_anti")
    new = dense_number(unknown, keys, spec.sk, offset=chain.max_sk).withColumn(spec.valid_from, F.lit(as_of))
    new = new.withColumns({spec.valid_to: F.lit(spec.open_end), spec.flag: F.lit(True)})
    chain.max_sk = max(chain.max_sk, history_bounds(new, spec)[0])
    return new if waiting is None else waiting.unionByName(new)


def fill_placeholders(chain: Chain, waiting: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Give placeholders the values of their clean snapshot row and move them into the history; returns those still waiting."""
    keys, payload = list(chain.spec.keys), chain.spec.payload_of_history(chain.active)
    landed = snapshot_side(snapshot.join(waiting.select(*keys), keys, "left_semi"), chain.spec, payload).where(q(N_ROWS) == 1)
    both = materialize(waiting.join(landed.select(*payload, F.lit(True).alias("__filled")), keys, "left"), name="placeholders")
    chain.active = chain.active.unionByName(both.where("__filled").select(*chain.columns))
    return both.where("__filled IS NULL").select(*waiting.columns)


def early_facts_load(spark: SparkSession, tables: str) -> DataFrame:
    """The staff history of all loads when each month's assignments arrive before its staff snapshot; ``inferred`` marks unfilled placeholders."""
    snaps, facts, times = table(spark, tables, "staff_snapshots"), table(spark, tables, "assignment_snapshots"), load_times(spark, tables)
    chain, waiting = start_chain(table(spark, tables, "staff_history"), STAFF), None
    for k in sorted(times):
        named = facts.where(q("snap_id") == F.lit(k)).select(q("emp_id").alias("id"))
        waiting = add_placeholders(chain, waiting, named, times[k])
        waiting = fill_placeholders(chain, waiting, typed_snapshot(snaps, k))
        advance(chain, typed_snapshot(snaps, k), times[k])
    known = chain.history().withColumn("inferred", F.lit(False))
    return known if waiting is None else known.unionByName(waiting.withColumn("inferred", F.lit(True)), allowMissingColumns=True)
