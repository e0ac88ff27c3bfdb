"""Publishing jobs of the staff dimension: the monthly job and its safety nets.

Each job keeps its history in a fresh versioned folder under the session's
checkpoint folder and returns the rows read back from what it published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versiontrail.operators.changes import q
from versiontrail.operators.history import apply_snapshot
from versiontrail.plans.publish import (
    LoadStep,
    apply_to_version,
    land,
    load_dimension,
    new_store,
    publish_first,
    run_loads,
)
from versiontrail.plans.staff import (
    HISTORY_COLUMNS,
    STAFF,
    load_times,
    table,
    typed_snapshot,
)
from versiontrail.session import scratch_path
from versiontrail.sources.batches import read_newest, write_batch


def load_dimension_job(spark: SparkSession, tables: str, k: int = 1) -> DataFrame:
    """The monthly job for snapshot ``k`` against ``public.staff_dim``."""
    snaps = table(spark, tables, "staff_snapshots")
    return load_dimension(
        spark,
        listing=table(spark, tables, "table_catalog"),
        schema="public",
        name="staff_dim",
        stored_history=table(spark, tables, "staff_history"),
        snapshot_rows=snaps.where(q("snap_id") == F.lit(k)),
        as_of=load_times(spark, tables)[k],
        spec=STAFF,
        store=new_store(spark, "staff-dim"),
        work=scratch_path(spark, "staff-load"),
        label=str(k),
    )


def land_snapshot(spark: SparkSession, tables: str, k: int = 1) -> DataFrame:
    """Snapshot ``k`` landed as a typed source table; rejected rows are quarantined."""
    snaps = table(spark, tables, "staff_snapshots")
    return land(snaps.where(q("snap_id") == F.lit(k)), scratch_path(spark, "staff-landing"))


def _steps(spark: SparkSession, tables: str, ks: list[int]) -> list[LoadStep]:
    snaps = table(spark, tables, "staff_snapshots")
    times = load_times(spark, tables)
    return [LoadStep(k, typed_snapshot(snaps, k), times[k]) for k in ks]


def staged_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Three loads, each read from the target and published through staging."""
    store = new_store(spark, "staff-staged")
    history = table(spark, tables, "staff_history")
    run_loads(store, _steps(spark, tables, [1, 2, 3]), STAFF, first_history=history)
    return store.read()


def resume_interrupted_publish(spark: SparkSession, tables: str) -> DataFrame:
    """A load of snapshot 1 stopped between staging and publish, then a restart.

    The restart publishes the complete staged result, skips snapshot 1 and
    loads snapshot 2.
    """
    store = new_store(spark, "staff-resume")
    publish_first(store, table(spark, tables, "staff_history"), STAFF)
    first = _steps(spark, tables, [1])[0]
    t, _, meta = apply_to_version(store, store.latest(), first, STAFF)
    store.stage(t.history(), label="1", meta=meta)
    run_loads(store, _steps(spark, tables, [1, 2]), STAFF)
    return store.read()


def history_folder_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot 1 applied and published as a committed version partitioned by flag."""
    store = new_store(spark, "staff-folder")
    history = table(spark, tables, "staff_history")
    first = _steps(spark, tables, [1])[0]
    t = apply_snapshot(history, first.snapshot, STAFF, first.as_of)
    store.publish(t.history(), label="1")
    return store.read()


def history_merge_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot 1's changed and new versions added to the stored table, whose older versions of the same key they replace."""
    history, target = table(spark, tables, "staff_history"), scratch_path(spark, "staff-merge")
    write_batch(history, target, 0)
    first = _steps(spark, tables, [1])[0]
    t = apply_snapshot(read_newest(spark, target, history.schema, STAFF.sk), first.snapshot, STAFF, first.as_of)
    write_batch(t.delta.drop("change"), target, first.label)
    return read_newest(spark, target, history.schema, STAFF.sk).select(*HISTORY_COLUMNS).distinct()


def csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """The stored history written as headed CSV files to a new folder and read back."""
    from versiontrail.sources.files import csv_export as write_csv, csv_read

    history = table(spark, tables, "staff_history")
    path = scratch_path(spark, "staff-csv")
    write_csv(history, path)
    return csv_read(spark, path, history.schema)


def concurrent_dimension_loads(spark: SparkSession, tables: str) -> DataFrame:
    """All eight snapshots loaded by as many writers at once into one history."""
    from versiontrail.plans.publish import concurrent_loads

    store = new_store(spark, "staff-concurrent")
    publish_first(store, table(spark, tables, "staff_history"), STAFF)
    concurrent_loads(store, _steps(spark, tables, [3, 8, 1, 5, 2, 7, 4, 6]), STAFF)
    return store.read()
