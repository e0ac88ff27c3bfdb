"""Change detection: match the open history with a snapshot and label each key.

Plan shape.  Open and null-flag history rows are dealt out by key, then
de-duplicated and reduced to one row per key where they meet; the aggregate
counts the key's rows and carries the row itself, which is exact when the key
has a single row.  Snapshot rows are reduced the same way.  Most keys have one
row only, so combining rows before they are dealt out would gain nothing.  The
full outer join between the two is therefore one-to-one and cannot be
skewed, and both sides arrive hash-partitioned on the key, so it adds no
exchange of its own.  Closed history rows never enter the comparison.

A key is left alone (``SKIPPED``) when its history holds a null-flag row or
two open rows, or the snapshot holds two different rows for it: there is no
safe way to decide what it should become.  A left-alone key with several
history rows keeps all of them; `left_alone_rows` fetches them with a join on
those few keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versiontrail.functions.columns import fingerprint, rows_equal
from versiontrail.spec import (
    COMPARE_MD5,
    CURRENT_SUFFIX,
    DELETE,
    HISTORY_SUFFIX,
    INSERT,
    NOCHANGE,
    SKIPPED,
    UPDATE,
    DimensionSpec,
)

# Helper columns of a change set.
N_OPEN = "__vt_n_open"
N_NULL_FLAG = "__vt_n_null_flag"
N_ROWS = "__vt_n_rows"
N_HIST = "__vt_n_hist"
ROW = "__vt_row"
SINGLE = "__vt_single"


def q(name: str) -> Column:
    return F.col(f"`{name}`")


def open_rows(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Open and null-flag history rows; closed rows are final and never compared."""
    return history.where(q(spec.flag).isNull() | q(spec.flag))


def open_side(history: DataFrame, spec: DimensionSpec, dedupe: bool = True) -> DataFrame:
    """One row per key of the open and null-flag history rows (copies once):
    the number of rows, open rows and null-flag rows, and the row itself
    (meaningful when there is a single row)."""
    keys = [q(k) for k in spec.keys]
    # Dealt out by key once; copies, which share their key, meet there too.
    rows = open_rows(history, spec).repartition(*keys)
    if dedupe:
        rows = rows.distinct()
    others = [c for c in rows.columns if c not in spec.keys]
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(N_HIST),
        F.count(F.when(q(spec.flag), 1)).alias(N_OPEN),
        F.count(F.when(q(spec.flag).isNull(), 1)).alias(N_NULL_FLAG),
        F.first(F.struct(*[q(c) for c in others])).alias(ROW),
    )


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def snapshot_side(snapshot: DataFrame, spec: DimensionSpec, payload: list[str]) -> DataFrame:
    """One row per snapshot key, with ``N_ROWS`` 1 when all its rows agree and
    2 when it has two different rows.

    The key conflicts exactly when its smallest and largest row differ.  Rows are
    dealt out by key first: combined before that, every key would send both rows.
    Payloads Spark cannot order (maps) take a distinct-then-count plan.
    """
    types = {f.name: f.dataType for f in snapshot.schema.fields}
    others = [c for c in payload if c not in spec.keys]
    keys = [q(k) for k in spec.keys]
    if not others:
        return snapshot.groupBy(*keys).agg(F.lit(1).alias(N_ROWS))
    if all(_orderable(types[c]) for c in others):
        row = F.struct(*[q(c) for c in others])
        agg = snapshot.repartition(*keys).groupBy(*keys).agg(F.min(row).alias("__vt_lo"), F.max(row).alias("__vt_hi"))
        return agg.select(
            *keys,
            F.when(q("__vt_lo").eqNullSafe(q("__vt_hi")), 1).otherwise(2).alias(N_ROWS),
            *[q("__vt_lo")[c].alias(c) for c in others],
        )
    distinct_rows = snapshot.select(*[q(c) for c in payload]).distinct()
    return distinct_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(N_ROWS),
        *[F.first(q(c)).alias(c) for c in others],
    )


def tracked_equal(spec: DimensionSpec, types: dict) -> Column:
    """Whether the history and snapshot sides agree on the tracked columns."""
    if spec.compare == COMPARE_MD5:
        h = fingerprint([c + HISTORY_SUFFIX for c in spec.tracked])
        s = fingerprint([c + CURRENT_SUFFIX for c in spec.tracked])
        return h == s
    return rows_equal(
        [(q(c + HISTORY_SUFFIX), q(c + CURRENT_SUFFIX), types[c]) for c in spec.tracked]
    )


def label_changes(
    history: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    payload: list[str] | None = None,
    dedupe_history: bool = True,
) -> DataFrame:
    """The change set, one row per key on either side: every history column
    suffixed ``_history``, every snapshot column suffixed ``_current``, helper
    counts, and the action.

    The history side holds the key's open row when it has exactly one
    non-closed row (``SINGLE``); for a left-alone key with several rows only
    its key and counts are filled, and `left_alone_rows` returns its rows.
    """
    if payload is None:
        payload = spec.payload_of_history(history)
    hist_cols = spec.history_columns(payload)
    types = {f.name: f.dataType for f in snapshot.schema.fields}
    per_key = open_side(history.select(*[q(c) for c in hist_cols]), spec, dedupe_history)
    # Exactly one non-closed row, and it is open: the only history rows compared.
    single = (q(N_HIST) == 1) & (q(N_NULL_FLAG) == 0)
    h = per_key.select(
        *[
            (q(c) if c in spec.keys else F.when(single, q(ROW)[c])).alias(c + HISTORY_SUFFIX)
            for c in hist_cols
        ],
        q(N_HIST),
        q(N_OPEN),
        q(N_NULL_FLAG),
        single.alias(SINGLE),
    )
    s = snapshot_side(snapshot, spec, payload)
    s = s.select(*[q(c).alias(c + CURRENT_SUFFIX) for c in payload], q(N_ROWS))
    cond = None
    for k in spec.keys:
        term = q(k + HISTORY_SUFFIX) == q(k + CURRENT_SUFFIX)
        cond = term if cond is None else cond & term
    joined = h.join(s, cond, "full_outer")
    has_history = q(spec.keys[0] + HISTORY_SUFFIX).isNotNull()
    has_snapshot = q(N_ROWS).isNotNull()
    left_alone = (has_history & ~q(SINGLE)) | (F.coalesce(q(N_ROWS), F.lit(0)) > 1)
    action = (
        F.when(left_alone, F.lit(SKIPPED))
        .when(has_history & has_snapshot & tracked_equal(spec, types), F.lit(NOCHANGE))
        .when(~has_snapshot, F.lit(DELETE))
        .when(~has_history, F.lit(INSERT))
        .otherwise(F.lit(UPDATE))
    )
    return joined.withColumn(spec.action, action)


def left_alone_rows(
    history: DataFrame, changes: DataFrame, spec: DimensionSpec, dedupe: bool = True
) -> DataFrame:
    """History rows of left-alone keys that have several (or null-flag) rows.

    The keys come from the change set; they are few, so adaptive execution
    can broadcast them and the history is filtered without a shuffle.
    """
    keys = changes.where((q(spec.action) == F.lit(SKIPPED)) & ~F.coalesce(q(SINGLE), F.lit(True)))
    keys = keys.select(*[q(k + HISTORY_SUFFIX).alias(k) for k in spec.keys])
    rows = open_rows(history, spec).join(keys, list(spec.keys), "left_semi")
    return rows.distinct() if dedupe else rows


def change_columns(spec: DimensionSpec, payload: list[str]) -> list[str]:
    """Public column order of a change set."""
    return (
        [c + HISTORY_SUFFIX for c in spec.history_columns(payload)]
        + [c + CURRENT_SUFFIX for c in payload]
        + [spec.action]
    )


def public_changes(changes: DataFrame, spec: DimensionSpec, payload: list[str]) -> DataFrame:
    """The labelled comparison without left-alone keys or helper columns."""
    return changes.where(q(spec.action) != F.lit(SKIPPED)).select(
        *[q(c) for c in change_columns(spec, payload)]
    )


def detect_changes(
    history: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    payload: list[str] | None = None,
) -> DataFrame:
    """One labelled row per key on either side, left-alone keys excluded."""
    if payload is None:
        payload = spec.payload_of_history(history)
    return public_changes(label_changes(history, snapshot, spec, payload), spec, payload)


def hash_changes(changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Key, both fingerprints and the action of a change set built in md5 mode."""
    key_cols = [
        F.coalesce(q(k + HISTORY_SUFFIX), q(k + CURRENT_SUFFIX)).alias(k) for k in spec.keys
    ]
    has_history = q(spec.keys[0] + HISTORY_SUFFIX).isNotNull()
    has_snapshot = q(N_ROWS).isNotNull()
    return changes.where(q(spec.action) != F.lit(SKIPPED)).select(
        *key_cols,
        F.when(has_history, fingerprint([c + HISTORY_SUFFIX for c in spec.tracked])).alias(
            "hash_history"
        ),
        F.when(has_snapshot, fingerprint([c + CURRENT_SUFFIX for c in spec.tracked])).alias(
            "hash_current"
        ),
        q(spec.action),
    )


def left_alone_keys(changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct keys of the ``SKIPPED`` rows of a change set."""
    key_cols = [
        F.coalesce(q(k + HISTORY_SUFFIX), q(k + CURRENT_SUFFIX)).alias(k) for k in spec.keys
    ]
    return changes.where(q(spec.action) == F.lit(SKIPPED)).select(*key_cols).distinct()


def change_metrics(spec: DimensionSpec) -> list[Column]:
    """Aggregates gathered while a change set (one row per key) is written.

    Per action, the number of keys; the history rows of left-alone keys; the
    snapshot keys with two different rows; and snapshot rows with a null key.
    """
    a = q(spec.action)
    has_history = q(spec.keys[0] + HISTORY_SUFFIX).isNotNull()
    null_key = None
    for k in spec.keys:
        term = q(k + CURRENT_SUFFIX).isNull()
        null_key = term if null_key is None else null_key | term
    out = [F.count(F.when(a == F.lit(x), 1)).alias(x) for x in (NOCHANGE, INSERT, UPDATE, DELETE, SKIPPED)]
    out.append(
        F.coalesce(F.sum(F.when((a == F.lit(SKIPPED)) & has_history, q(N_HIST))), F.lit(0)).alias(
            "skipped_rows"
        )
    )
    out.append(F.count(F.when(q(N_ROWS) > 1, 1)).alias("conflict_rows"))
    out.append(F.count(F.when(q(N_ROWS).isNotNull() & null_key, 1)).alias("null_keys"))
    return out
