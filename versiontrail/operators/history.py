"""Type 2 history operators: first load, one snapshot applied, and its parts.

`apply_snapshot` is built from the same parts a user can take one by one:
the unchanged rows (`Transition.unchanged`), the versions closed by deletes
and updates (`Transition.closed_now`), and the versions opened by inserts and
updates (`Transition.opened`).  The change set is written once as a table in
the checkpoint folder, with its counts observed during that write, so all
parts read the same rows; closed history rows never pass through the join.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versiontrail.functions.columns import as_of_text, stamp_closed, stamp_open
from pyspark.sql import Observation

from versiontrail.operators.changes import (
    N_ROWS,
    SINGLE,
    change_metrics,
    label_changes,
    left_alone_rows,
    q,
    snapshot_side,
)
from versiontrail.operators.keys import dense_number, history_bounds
from versiontrail.session import materialize
from versiontrail.spec import (
    CURRENT_SUFFIX,
    DELETE,
    HISTORY_SUFFIX,
    INSERT,
    NOCHANGE,
    SKIPPED,
    UPDATE,
    DimensionError,
    DimensionSpec,
    check_drift,
    check_spec,
)

ORDER_GROUP = "__vt_group"
# Marks rows of the old side that this load closes.
CLOSING = "__vt_closing"


def open_versions(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Current versions: rows whose flag is true."""
    return history.where(q(spec.flag))


def closed_versions(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Expired versions: rows whose flag is false (null flags are neither)."""
    return history.where(~q(spec.flag))


def union_all(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """Bag union aligned by name, projected to ``columns``."""
    return reduce(DataFrame.unionByName, [p.select(*[q(c) for c in columns]) for p in parts])


def initial_load(
    snapshot: DataFrame,
    spec: DimensionSpec,
    as_of,
    payload: list[str] | None = None,
) -> DataFrame:
    """A fresh history: one open version per snapshot key, keys 1..n in key order.

    Exact copies count once; keys with two different rows are left out (or,
    with ``on_conflict="error"``, refuse the load), and a null key refuses it.
    The rows are written once before numbering, so that the counts and the
    numbering see the same rows.
    """
    as_of = as_of_text(as_of)
    if payload is None:
        payload = snapshot.columns
    check_spec(payload, None, spec)
    side = snapshot_side(snapshot, spec, payload)
    null_key = reduce(lambda a, b: a | b, [q(k).isNull() for k in spec.keys])
    observed = Observation("first_load")
    side = materialize(
        side,
        observed,
        [
            F.count(F.when(q(N_ROWS) > 1, 1)).alias("conflicts"),
            F.count(F.when(null_key, 1)).alias("null_keys"),
        ],
        name="first-load",
    )
    if observed.get["null_keys"]:
        raise DimensionError("the snapshot holds rows with a null key")
    if observed.get["conflicts"] and spec.on_conflict == "error":
        raise DimensionError(f"the snapshot holds {observed.get['conflicts']} keys with two different rows")
    rows = side.where(q(N_ROWS) == 1).select(*[q(c) for c in payload])
    numbered = dense_number(rows, list(spec.keys), spec.sk)
    return stamp_open(numbered, spec, as_of).select(*[q(c) for c in spec.history_columns(payload)])


def history_side(changes: DataFrame, action: str, spec: DimensionSpec, columns: list[str]) -> DataFrame:
    """The history rows of keys that got ``action``, as they were stored before the load."""
    return changes.where(q(spec.action) == F.lit(action)).select(*[q(c + HISTORY_SUFFIX).alias(c) for c in columns])


@dataclass
class Transition:
    """One snapshot applied to a history, split into its parts.

    ``counts`` maps each action to the number of distinct keys that got it;
    ``max_sk_after`` is the largest surrogate key of the resulting history.
    """

    spec: DimensionSpec
    payload: list[str]
    as_of: str
    changes: DataFrame
    kept_closed: DataFrame
    counts: dict = field(default_factory=dict)
    max_sk_before: int = 0
    source: DataFrame | None = None
    dedupe: bool = True

    @property
    def columns(self) -> list[str]:
        return self.spec.history_columns(self.payload)

    def _history_side(self, action: str) -> DataFrame:
        rows = self.changes.where(q(SINGLE)) if action == SKIPPED else self.changes
        return history_side(rows, action, self.spec, self.columns)

    @property
    def multi_rows(self) -> DataFrame:
        """Rows of left-alone keys with several or null-flag history rows, as stored."""
        if not self.counts.get(SKIPPED, 0) or self.source is None:
            return self.changes.where(F.lit(False)).select(
                *[q(c + HISTORY_SUFFIX).alias(c) for c in self.columns]
            )
        return left_alone_rows(self.source, self.changes, self.spec, self.dedupe).select(
            *[q(c) for c in self.columns]
        )

    @property
    def unchanged(self) -> DataFrame:
        """Open rows of ``NOCHANGE`` keys, exactly as stored."""
        return self._history_side(NOCHANGE)

    @property
    def skipped(self) -> DataFrame:
        """Non-closed rows of left-alone keys, exactly as stored."""
        return union_all([self._history_side(SKIPPED), self.multi_rows], self.columns)

    @property
    def closed_deleted(self) -> DataFrame:
        """Open rows of keys missing from the snapshot, closed at the load time."""
        return stamp_closed(self._history_side(DELETE), self.spec, self.as_of)

    @property
    def closed_updated(self) -> DataFrame:
        """Superseded rows of changed keys, closed at the load time."""
        return stamp_closed(self._history_side(UPDATE), self.spec, self.as_of)

    @property
    def old_side(self) -> DataFrame:
        """Every history-side row of the change set in one projection: kept
        as stored for unchanged and left-alone keys, closed at the load time
        for deleted and changed keys.  ``closing`` marks the closed rows."""
        return self._old_side(NOCHANGE, DELETE, UPDATE)

    def _old_side(self, *actions: str) -> DataFrame:
        """`old_side` for left-alone keys and those with one of ``actions``."""
        a = q(self.spec.action)
        closing = a.isin(DELETE, UPDATE)
        kept = a.isin(*actions) | ((a == F.lit(SKIPPED)) & F.coalesce(q(SINGLE), F.lit(False)))
        cols = []
        for c in self.columns:
            h = q(c + HISTORY_SUFFIX)
            if c == self.spec.valid_to:
                h = F.when(closing, F.lit(self.as_of)).otherwise(h)
            elif c == self.spec.flag:
                h = F.when(closing, F.lit(False)).otherwise(h)
            cols.append(h.alias(c))
        return self.changes.where(kept).select(*cols, closing.alias(CLOSING))

    @property
    def closed_now(self) -> DataFrame:
        return self.old_side.where(q(CLOSING)).drop(CLOSING)

    @property
    def max_sk_after(self) -> int:
        return self.max_sk_before + self.counts.get(INSERT, 0) + self.counts.get(UPDATE, 0)

    @property
    def update_offset(self) -> int:
        return self.max_sk_before + self.counts.get(INSERT, 0)

    @cached_property
    def opened(self) -> DataFrame:
        """New versions of inserted and changed keys.

        Keys continue after the largest existing one: inserts first, then
        updates, each in ascending key order.
        """
        new = self.changes.where(q(self.spec.action).isin(INSERT, UPDATE)).select(
            *[q(c + CURRENT_SUFFIX).alias(c) for c in self.payload],
            F.when(q(self.spec.action) == F.lit(INSERT), 0).otherwise(1).alias(ORDER_GROUP),
        )
        numbered = dense_number(new, [ORDER_GROUP, *self.spec.keys], self.spec.sk, offset=self.max_sk_before)
        return stamp_open(numbered, self.spec, self.as_of).select(*[q(c) for c in self.columns])

    @property
    def opened_inserted(self) -> DataFrame:
        return self.opened.where(q(self.spec.sk) <= F.lit(self.update_offset))

    @property
    def opened_updated(self) -> DataFrame:
        return self.opened.where(q(self.spec.sk) > F.lit(self.update_offset))

    @property
    def version_updated(self) -> DataFrame:
        """Both rows of every update: the old version closed, the new one opened."""
        return union_all([self.closed_updated, self.opened_updated], self.columns)

    @property
    def active(self) -> DataFrame:
        """Non-closed rows after the load: unchanged, left alone and newly opened."""
        return union_all(
            [self.old_side.where(~q(CLOSING)), self.multi_rows, self.opened], self.columns
        )

    def state(self, unchanged: bool = True) -> DataFrame:
        """The rows this load closed and the new active part, told apart by
        ``CLOSING``; two scans of the change set in all.  The change set keeps the
        ``unchanged`` rows, so a caller that reads them there need not write them again."""
        return union_all(
            [
                self.old_side if unchanged else self._old_side(DELETE, UPDATE),
                self.multi_rows.withColumn(CLOSING, F.lit(False)),
                self.opened.withColumn(CLOSING, F.lit(False)),
            ],
            self.columns + [CLOSING],
        )

    @property
    def delta(self) -> DataFrame:
        """Rows the load adds or rewrites, with ``change`` 'closed' or 'opened'."""
        return union_all(
            [
                self.closed_now.withColumn("change", F.lit("closed")),
                self.opened.withColumn("change", F.lit("opened")),
            ],
            self.columns + ["change"],
        )

    def history(self) -> DataFrame:
        """The next history: closed rows kept, the old side and the new versions."""
        return union_all([self.kept_closed, self.old_side, self.multi_rows, self.opened], self.columns)


def check_as_of(as_of: str, latest_change: str | None) -> None:
    """Refuse a load time before the newest change already recorded."""
    if latest_change is not None and as_of < latest_change:
        raise DimensionError(
            f"load time {as_of} is before the newest recorded change {latest_change}"
        )


def apply_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    as_of,
    dedupe_history: bool = True,
    bounds: tuple[int, str | None] | None = None,
    changes_path: str | None = None,
) -> Transition:
    """Apply one full snapshot to a history at load time ``as_of``.

    Checks run before any row is written: the configuration, schema drift,
    the load time against the newest recorded change, and null snapshot keys.
    ``bounds`` (largest key, newest change) may be passed when the caller
    already knows them, which saves a pass over the history.  The change set is
    written to ``changes_path``, or to a fresh folder.
    """
    as_of = as_of_text(as_of)
    payload = spec.payload_of_history(history)
    check_spec(snapshot.columns, history.columns, spec)
    check_drift(snapshot.columns, payload)
    max_sk, latest = bounds if bounds is not None else history_bounds(history, spec)
    check_as_of(as_of, latest)
    observed = Observation("changes")
    changes = materialize(
        label_changes(history, snapshot, spec, payload, dedupe_history=dedupe_history),
        observed,
        change_metrics(spec),
        name="changes",
        path=changes_path,
    )
    counts = {k: int(v) for k, v in observed.get.items()}
    if counts.pop("null_keys"):
        raise DimensionError("the snapshot holds rows with a null key")
    if counts.pop("conflict_rows") and spec.on_conflict == "error":
        sample = (
            changes.where(q(N_ROWS) > 1)
            .select(*[q(k + CURRENT_SUFFIX) for k in spec.keys])
            .limit(5)
            .collect()
        )
        raise DimensionError(
            f"the snapshot holds keys with two different rows, for example {[tuple(r) for r in sample]}"
        )
    kept = closed_versions(history, spec)
    if dedupe_history:
        kept = kept.distinct()
    return Transition(
        spec=spec,
        payload=payload,
        as_of=as_of,
        changes=changes,
        kept_closed=kept,
        counts=counts,
        max_sk_before=max_sk,
        source=history,
        dedupe=dedupe_history,
    )


def empty_history(snapshot: DataFrame, spec: DimensionSpec, payload: list[str]) -> DataFrame:
    """A history with no rows whose payload has the snapshot's types."""
    types = {f.name: f.dataType for f in snapshot.schema.fields}
    fields = [T.StructField(c, types[c], True) for c in payload] + [
        T.StructField(spec.sk, T.LongType(), True),
        T.StructField(spec.valid_from, T.StringType(), True),
        T.StructField(spec.valid_to, T.StringType(), True),
        T.StructField(spec.flag, T.BooleanType(), True),
    ]
    return snapshot.sparkSession.createDataFrame([], T.StructType(fields))
