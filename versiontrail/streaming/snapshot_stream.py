"""Streaming loads: snapshot rows arrive as they land and each snapshot is applied once it is complete.

`SnapshotStreamLoader.process_batch` is a ``foreachBatch`` sink.  It writes every micro-batch once,
late rows (landed more than ``late_seconds`` after their snapshot time) apart from the others, and
notes how far landing time has advanced.  Snapshot ``k`` is complete once landing time has passed
``snap_time_k + late_seconds``: no more on-time rows can arrive for it.  Complete snapshots are
applied in order, by the batch rules of `apply_snapshot`.

Everything is kept in Parquet tables with a partition per batch or load (`versiontrail.sources.batches`).
A load writes its change set, which holds the unchanged rows, and beside it the rows that it closed,
opened or left alone.  Its action counts are written last and mark it as done.  After a stop, a replayed
batch or a load that was cut off replaces its own partition; nothing is applied twice or lost.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versiontrail.functions.columns import parse_key
from versiontrail.operators.changes import q
from versiontrail.operators.history import CLOSING, apply_snapshot, history_side
from versiontrail.plans.publish import history_meta, next_meta
from versiontrail.plans.series import closed_versions_condition
from versiontrail.sources.batches import BATCH, batch_written, read_batches, write_batch
from versiontrail.spec import ACTIONS, NOCHANGE, DimensionSpec

LATE = "late"
LOADS = T.StructType(
    [T.StructField("Action", T.StringType()), T.StructField("n", T.LongType()), T.StructField("max_sk", T.LongType()), T.StructField("latest_change", T.StringType())]
)


def late_condition(late_seconds: int) -> Column:
    """True for rows that landed more than ``late_seconds`` after their snapshot time."""
    return F.col("landed_at") > F.col("snap_time") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(late_seconds)
    )


@dataclass
class SnapshotStreamLoader:
    spark: SparkSession
    root: str
    spec: DimensionSpec
    base_history: DataFrame
    snapshot_times: dict[int, tuple[str, object]]
    payload: list[str] = field(default_factory=lambda: ["id", "first_name", "last_name", "company", "role"])
    late_seconds: int = 86_400
    text_key: str = "id"

    def __post_init__(self) -> None:
        self.columns = self.spec.history_columns(self.spec.payload_of_history(self.base_history))
        types = self.base_history.select(*self.columns).schema.fields
        self.history_schema = T.StructType([*types, T.StructField(CLOSING, T.BooleanType())])
        texts = [T.StructField(c, T.StringType()) for c in [self.text_key, *self.payload[1:]]]
        times = [T.StructField(c, T.TimestampNTZType()) for c in ("snap_time", "landed_at")]
        self.landing_schema = T.StructType([*texts, *times, T.StructField(LATE, T.BooleanType()), T.StructField("snap_id", T.IntegerType())])
        # Where an earlier run stopped: how far landing time got, and the newest load.
        self.horizon = self._landed().agg(F.max("landed_at")).first()[0]
        self.done, self.meta = -1, {}
        for row in read_batches(self.spark, f"{self.root}/loads", LOADS).collect():
            if row[BATCH] > self.done:
                self.done, self.meta = row[BATCH], {"max_sk": row["max_sk"], "latest_change": row["latest_change"]}

    def _landed(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/landing", self.landing_schema)

    # --- the sink -------------------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        landing = f"{self.root}/landing"
        if not batch_written(self.spark, landing, batch_id):
            # A row whose snapshot was applied before it arrived is late whatever its landing time.
            late = late_condition(self.late_seconds) | (F.col("snap_id") <= self.done)
            seen = Observation("landed")
            rows = batch.withColumn(LATE, F.coalesce(late, F.lit(False))).select(*self.landing_schema.fieldNames())
            write_batch(rows.observe(seen, F.max("landed_at").alias("t")), landing, batch_id, (LATE, "snap_id"))
            self.horizon = max((t for t in (self.horizon, seen.get["t"]) if t is not None), default=None)
        self.apply_complete()

    # --- applying snapshots --------------------------------------------------

    def _write_load(self, load: int, state: DataFrame, meta: dict, counts: dict) -> None:
        """Write a load's rows other than the unchanged ones, then its counts, which mark it as done."""
        write_batch(state.select(*self.history_schema.fieldNames()), f"{self.root}/history", load, (CLOSING,))
        rows = [(a, int(counts.get(a, 0)), meta["max_sk"], meta["latest_change"]) for a in ACTIONS]
        write_batch(self.spark.createDataFrame(rows, LOADS).coalesce(1), f"{self.root}/loads", load)
        self.done, self.meta = load, meta

    def _start(self) -> None:
        base = self.base_history.select(*self.columns)
        state = base.distinct().withColumn(CLOSING, closed_versions_condition(self.spec))
        self._write_load(0, state, history_meta(base, self.spec), {})

    def on_time_rows(self, k: int) -> DataFrame:
        """Landed on-time rows of snapshot ``k`` from every batch."""
        return self._landed().where((F.col("snap_id") == k) & ~F.col(LATE))

    def apply_complete(self, final: bool = False) -> list[int]:
        """Apply, in order, every snapshot that can no longer receive on-time rows."""
        if self.done < 0:
            self._start()
        applied = []
        for k in sorted(k for k in self.snapshot_times if k > self.done):
            as_of, snap_time = self.snapshot_times[k]
            limit = snap_time + dt.timedelta(seconds=self.late_seconds)
            if not final and (self.horizon is None or self.horizon <= limit):
                break
            typed = self.on_time_rows(k).select(
                parse_key(q(self.text_key)).alias(self.spec.keys[0]),
                *[q(c) for c in self.payload[1:]],
            ).where(q(self.spec.keys[0]).isNotNull())
            bounds = (int(self.meta["max_sk"]), self.meta["latest_change"])
            t = apply_snapshot(
                self.active(), typed, self.spec, as_of, dedupe_history=False, bounds=bounds, changes_path=self._changes(k)
            )
            self._write_load(k, t.state(unchanged=False), next_meta(self.meta, t), t.counts)
            applied.append(k)
        return applied

    def finish(self) -> None:
        """End of input: every remaining snapshot is complete."""
        self.apply_complete(final=True)

    # --- results --------------------------------------------------------------

    def _changes(self, load: int) -> str:
        return f"{self.root}/changes/{BATCH}={load}"

    def _with_unchanged(self, written: Column) -> DataFrame:
        """The ``written`` rows of all loads so far, and those that the newest load left unchanged."""
        versions = read_batches(self.spark, f"{self.root}/history", self.history_schema)
        rows = versions.where((F.col(BATCH) <= self.done) & written).select(*self.columns)
        if self.done <= 0:
            return rows
        return rows.unionByName(history_side(self.spark.read.parquet(self._changes(self.done)), NOCHANGE, self.spec, self.columns))

    def history(self) -> DataFrame:
        """Every version after the newest load: what each load closed, and what is active now."""
        return self._with_unchanged(q(CLOSING) | (F.col(BATCH) == self.done))

    def active(self) -> DataFrame:
        """The versions that are not closed."""
        return self._with_unchanged(~q(CLOSING) & (F.col(BATCH) == self.done))

    def current(self) -> DataFrame:
        """The open version of every key."""
        return self.active().where(q(self.spec.flag))

    def action_counts(self) -> DataFrame:
        """Keys per action of every applied snapshot."""
        loads = read_batches(self.spark, f"{self.root}/loads", LOADS).where(F.col(BATCH) > 0)
        return loads.select(F.col(BATCH).cast("int").alias("snap_id"), "Action", "n")

    def late_rows(self) -> DataFrame:
        """Rows that no load has used."""
        return self._landed().where(LATE).drop(LATE, BATCH)


@dataclass
class LateRowFilter:
    """A stream's on-time rows, and its late ones beside them.  ``schema`` is that of the stream."""

    spark: SparkSession
    root: str
    schema: T.StructType
    late_seconds: int = 86_400

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        late = F.coalesce(late_condition(self.late_seconds), F.lit(False))
        write_batch(batch.withColumn(LATE, late), self.root, batch_id, (LATE,))

    def _rows(self) -> DataFrame:
        return read_batches(self.spark, self.root, T.StructType([*self.schema.fields, T.StructField(LATE, T.BooleanType())]))

    def on_time(self) -> DataFrame:
        return self._rows().where(~F.col(LATE)).select(*self.schema.fieldNames())

    def late(self) -> DataFrame:
        return self._rows().where(LATE).select(*self.schema.fieldNames())


def run_stream(stream: DataFrame, sink, checkpoint: str) -> None:
    """Run ``sink`` over everything the stream has now, in micro-batches.

    The checkpoint records offsets and committed batches, so running again
    with the same checkpoint resumes after the last committed batch; a batch
    whose sink failed is replayed.
    """
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
