"""Several snapshots applied to a history in one pass.

The open versions and the rows of all snapshots are brought together by key once.  What a load does to
a key depends only on that key's rows: each row is compared with the one before it, and a load
without a row for the key closes its version.  So unchanged versions are not written again for every
load.  The result is that of `apply_snapshot` for one snapshot after the other: new versions are numbered
by load, then inserts before updates, then key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from versiontrail.functions.columns import rows_equal
from versiontrail.operators.changes import _orderable, q
from versiontrail.operators.keys import dense_number
from versiontrail.session import materialize
from versiontrail.spec import COMPARE_EXACT, DELETE, INSERT, NOCHANGE, SKIPPED, UPDATE, DimensionError, DimensionSpec, check_drift, check_spec

# Helper columns: the load a row comes from (0 is the history), the load that ends its version, and what was done.
LOAD, END, ACTION, LEFT_ALONE = "__vt_load", "__vt_end", "__vt_action", "__vt_left_alone"
# The tracked values that an update replaced.
BEFORE = "__vt_before"


@dataclass
class Loads:
    """Versions that the loads closed, versions that are active after them, and the number of keys per action of each load.

    ``versions`` are both, with helper columns: which load, counted from 1, opened the version (`LOAD`, 0 if it was stored)
    and closed it (`END`), by which `ACTION` it was opened, and the tracked values `BEFORE` an update.
    """

    closed: DataFrame
    active: DataFrame
    counts: list[dict]
    versions: DataFrame


def fits_one_pass(active: DataFrame, spec: DimensionSpec) -> bool:
    """Whether rows can be ordered and are compared exactly; loads that refuse conflicts go one by one."""
    return spec.compare == COMPARE_EXACT and spec.on_conflict == "skip" and all(_orderable(f.dataType) for f in active.schema.fields)


def apply_snapshots(active: DataFrame, snapshots: list[tuple[DataFrame, str]], spec: DimensionSpec, max_sk: int) -> Loads:
    """Apply ``(snapshot, load time)`` in order to the open and null-flag versions of a history."""
    payload = spec.payload_of_history(active)
    columns, last = spec.history_columns(payload), len(snapshots)
    for snapshot, _ in snapshots:
        check_spec(snapshot.columns, active.columns, spec)
        check_drift(snapshot.columns, payload)
    keys, others = [q(k) for k in spec.keys], [c for c in columns if c not in spec.keys]
    parts = [active.select(*columns, F.lit(0).alias(LOAD))]
    parts += [s.select(*[q(c) for c in payload], F.lit(i).alias(LOAD)) for i, (s, _) in enumerate(snapshots, 1)]
    landed = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    # One row per key and load; its smallest and largest row differ if the load holds two different ones.
    row = F.struct(*[q(c) for c in others])
    met = landed.repartition(*keys).groupBy(*keys, LOAD).agg(F.min(row).alias("__row"), F.max(row).alias("__other"))
    per_key = Window.partitionBy(*keys)
    stored, clear = q(LOAD) == 0, q("__row").eqNullSafe(q("__other"))
    met = met.withColumn("__clear", clear & (~stored | F.coalesce(q("__row")[spec.flag], F.lit(False)))).drop("__other")
    met = met.withColumns({
        LEFT_ALONE: F.max(stored & ~q("__clear")).over(per_key),
        "__unclear": F.collect_list(F.when(~stored & ~q("__clear"), q(LOAD))).over(per_key),
    })
    null_key = reduce(lambda a, b: a | b, [k.isNull() for k in keys])
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    skipped = Observation("skipped")
    left_out = [count(q(LEFT_ALONE) & stored, "left_alone"), count(null_key & ~stored, "null_keys")]
    met = met.observe(skipped, *left_out, *[count((q(LOAD) == i) & ~q("__clear") & ~q(LEFT_ALONE), f"n{i}") for i in range(1, last + 1)])

    # A load with different rows for a key says nothing about it, so the one after it decides.
    deciding = F.filter(F.sequence(q(LOAD) + 1, F.lit(last + 1)), lambda i: ~F.array_contains("__unclear", i))[0]
    in_order = per_key.orderBy(LOAD)
    following = F.lead(q("__row")).over(in_order)
    types = {f.name: f.dataType for f in active.schema.fields}
    rows = met.where(q("__clear") | q(LEFT_ALONE)).withColumn("__next", F.when(F.size("__unclear") == 0, q(LOAD) + 1).otherwise(deciding))
    rows = rows.withColumns({"__stays": F.coalesce(F.lead(LOAD).over(in_order) == q("__next"), F.lit(False)), "__following": following})
    rows = rows.withColumn("__same", q("__stays") & rows_equal([(q("__row")[c], q("__following")[c], types[c]) for c in spec.tracked])).drop("__following")
    rows = rows.withColumn(END, F.when(~q("__same") & (q("__next") <= last), q("__next")))
    before = lambda c: F.coalesce(F.lag(c).over(in_order), F.lit(False))
    rows = rows.withColumns({
        ACTION: F.when(before("__same"), F.lit(NOCHANGE)).when(before("__stays"), F.lit(UPDATE)).otherwise(F.lit(INSERT)),
        BEFORE: F.when(before("__stays"), F.lag(F.struct(*[q("__row")[c].alias(c) for c in spec.tracked])).over(in_order)),
        "__closed_by": F.first(END, ignorenulls=True).over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
    })
    done, regular = Observation("done"), ~q(LEFT_ALONE)
    actions = [count(regular & (q(LOAD) == i) & (q(ACTION) == F.lit(a)), f"{a}{i}") for i in range(1, last + 1) for a in (NOCHANGE, INSERT, UPDATE)]
    deleted = [count(regular & ~q("__stays") & (q(END) == i), f"{DELETE}{i}") for i in range(1, last + 1)]
    opened = rows.observe(done, *actions, *deleted).where(F.when(q(LEFT_ALONE), stored).otherwise(stored | (q(ACTION) != F.lit(NOCHANGE))))
    opened = materialize(opened.select(*keys, *[q("__row")[c].alias(c) for c in others], LOAD, ACTION, BEFORE, q("__closed_by").alias(END), LEFT_ALONE), name="versions")
    if skipped.get["null_keys"]:
        raise DimensionError("the snapshot holds rows with a null key")
    counts = [{a: int(done.get[f"{a}{i}"]) for a in (NOCHANGE, INSERT, UPDATE, DELETE)} for i in range(1, last + 1)]
    for i, found in enumerate(counts, 1):
        found[SKIPPED] = int(skipped.get["left_alone"] + skipped.get[f"n{i}"])

    # INSERT comes before UPDATE in the alphabet too.
    new = dense_number(opened.where(~stored & ~q(LEFT_ALONE)), [LOAD, ACTION, *spec.keys], spec.sk, offset=max_sk)
    times = F.array(*[F.lit(t) for _, t in snapshots])
    versions = opened.where(stored & ~q(LEFT_ALONE)).unionByName(new).withColumns({
        spec.valid_from: F.when(stored, q(spec.valid_from)).otherwise(F.get(times, q(LOAD) - 1)),
        spec.valid_to: F.when(q(END).isNotNull(), F.get(times, q(END) - 1)).when(stored, q(spec.valid_to)).otherwise(F.lit(spec.open_end)),
        spec.flag: q(END).isNull(),
    })
    if skipped.get["left_alone"]:
        as_stored = active.select(*columns, F.lit(0).alias(LOAD)).join(opened.where(LEFT_ALONE).select(*keys), list(spec.keys), "left_semi")
        versions = versions.unionByName(as_stored, allowMissingColumns=True)
    return Loads(versions.where(q(END).isNotNull()).select(*columns), versions.where(q(END).isNull()).select(*columns), counts, versions)
