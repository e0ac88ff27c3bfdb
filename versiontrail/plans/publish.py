"""Publishing loads safely: landing, staged publish, restart, merge by key.

The monthly job is `load_dimension`: look for the history in the table
listing, run the first load or apply the next snapshot, write the new
history completely to staging, verify it, and only then publish it.  The
history store is a `VersionedFolder`, so a failure at any step leaves the
previous history readable and unchanged, and `run_loads` finishes an
interrupted publish before it starts another load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from versiontrail.functions.columns import as_of_text
from versiontrail.operators.analytics import COPIES, LEFT_ALONE, distinct_history_checks, history_checks, with_copies
from versiontrail.operators.changes import q
from versiontrail.operators.history import apply_snapshot, initial_load
from versiontrail.operators.keys import history_bounds
from versiontrail.operators.snapshots import (
    CLEAN,
    KEY_PROBLEMS,
    classify_rows,
    refuse,
    report_classified,
    snapshot_report,
)
from versiontrail.session import materialize, scratch_path
from versiontrail.sources.catalog import exists as listing_exists
from versiontrail.sources.connector import ConnectorStore
from versiontrail.sources.files import VersionedFolder, read_table, write_table
from versiontrail.spec import DELETE, INSERT, UPDATE, DimensionSpec, check_drift, check_spec


def set_rejects_aside(snapshot_rows: DataFrame, root: str, text_key: str, payload: list[str], group: list[str]) -> DataFrame:
    """Sort raw snapshot rows with `classify_rows`; returns the sorted rows.

    Rows with a bad key, extra exact copies and all rows of conflicting keys go to
    ``root/quarantine`` with their status and copy count, and per-snapshot
    counts of those problems to ``root/snapshot_checks``.
    """
    group = [c for c in group if c in snapshot_rows.columns]
    classified = materialize(classify_rows(snapshot_rows, text_key, payload, group))
    clean = q("status") == F.lit(CLEAN)
    # Extra copies of clean rows are rejected too: one copy stays.
    rejected = classified.where(~clean | (q("n_copies") > 1)).withColumns({
        "reason": F.when(clean, F.lit("copy")).otherwise(q("status")), "n_copies": F.when(clean, q("n_copies") - 1).otherwise(q("n_copies")),
    })
    write_table(rejected, f"{root}/quarantine")
    if group:
        write_table(report_classified(classified, text_key, group[0]), f"{root}/snapshot_checks")
    return classified


def land(
    snapshot_rows: DataFrame,
    root: str,
    text_key: str = "id",
    payload: tuple[str, ...] = ("first_name", "last_name", "company", "role"),
    group: tuple[str, ...] = ("snap_id",),
) -> DataFrame:
    """Land raw snapshot rows as a typed source table at ``root/source``; returns it as written.

    Clean rows (one per key) are written with the parsed key; `set_rejects_aside` keeps the others.
    """
    classified = set_rejects_aside(snapshot_rows, root, text_key, list(payload), list(group))
    clean = classified.where(q("status") == F.lit(CLEAN))
    write_table(clean.select(q("key_value").alias(text_key), *[q(c) for c in payload]).distinct(), f"{root}/source")
    return read_table(snapshot_rows.sparkSession, f"{root}/source")


def history_meta(history: DataFrame, spec: DimensionSpec) -> dict:
    """What the next load needs to know of a copy-free history, from one pass."""
    max_sk, latest = history_bounds(history, spec)
    return {"copy_free": True, "max_sk": max_sk, "latest_change": latest}


def next_meta(meta: dict, t) -> dict:
    """Bounds after a load: keys grow by the new versions; the newest change
    is this load's time when it changed anything."""
    changed = any(t.counts.get(a, 0) for a in (INSERT, UPDATE, DELETE))
    return {
        "copy_free": True,
        "max_sk": t.max_sk_after,
        "latest_change": t.as_of if changed else meta.get("latest_change"),
    }


def publish_first(store: VersionedFolder, history: DataFrame, spec: DimensionSpec, label: str = "0") -> dict:
    """Publish a stored history, copies removed once, as the base of later loads."""
    clean = history.distinct()
    return store.publish(clean, label=label, meta=history_meta(clean, spec))


def apply_to_version(store: VersionedFolder, rec: dict, step: "LoadStep", spec: DimensionSpec):
    """Apply one step to a committed version, using what its manifest records."""
    meta = rec.get("meta") or {}
    history = store._read_version(rec)
    bounds = None
    if meta.get("copy_free"):
        bounds = (int(meta["max_sk"]), meta.get("latest_change"))
    t = apply_snapshot(
        history, step.snapshot, spec, step.as_of, dedupe_history=not meta.get("copy_free"), bounds=bounds
    )
    expected = rec["rows"] + t.counts.get(INSERT, 0) + t.counts.get(UPDATE, 0)
    if not meta.get("copy_free"):
        expected = None
    return t, expected, next_meta(meta, t)


@dataclass
class LoadStep:
    label: int
    snapshot: DataFrame
    as_of: str


def run_loads(
    store: VersionedFolder,
    steps: list[LoadStep],
    spec: DimensionSpec,
    first_history: DataFrame | None = None,
) -> VersionedFolder:
    """Apply ``steps`` in order, each read from and published to ``store``.

    On start, a complete staged result left by an interrupted publish is
    published; steps whose label is not after the newest published label are
    skipped, so no snapshot is applied twice.  Each load writes its full
    result to staging, checks the staged row count against the count the load
    implies, and only then commits it.  With an empty store and
    ``first_history`` given, that history is published first (label 0).
    Published histories are copy-free, so later loads neither de-duplicate
    the history nor scan it for its largest key.
    """
    store.recover()
    if not store.exists() and first_history is not None:
        publish_first(store, first_history, spec)
    for step in steps:
        latest = store.latest()
        done = -1 if latest is None else int(latest.get("label") or 0)
        if step.label <= done:
            continue
        if latest is None:
            new = initial_load(step.snapshot, spec, step.as_of)
            store.publish(new, label=str(step.label), meta=history_meta(new, spec))
            continue
        t, expected, meta = apply_to_version(store, latest, step, spec)
        staged = store.stage(t.history(), label=str(step.label), meta=meta)
        store.publish_staged(staged, expected_rows=expected)
    return store


def load_dimension(
    spark: SparkSession,
    listing: DataFrame,
    schema: str,
    name: str,
    stored_history: DataFrame | None,
    snapshot_rows: DataFrame,
    as_of: str,
    spec: DimensionSpec,
    store: VersionedFolder,
    work: str,
    label: str = "1",
    landing: tuple[str, ...] = ("snap_id", "snap_time", "landed_at"),
    strict: bool = False,
) -> DataFrame:
    """The monthly job for one snapshot; returns the history as published.

    ``listing`` is the database's table listing; when it names ``schema.name``
    as a base table, ``stored_history`` is that table's content and the
    snapshot is applied to it; otherwise the snapshot is landed and loaded
    first.  Configuration and schema drift are checked before any data is
    read; with ``strict``, keys that the load would set aside or leave alone are an error
    before anything is written; rejected snapshot rows are written to ``work/quarantine``; the new
    history is staged and verified before it is published to ``store``.
    """
    found = listing_exists(listing, schema, name)
    payload = [spec.keys[0], *[c for c in snapshot_rows.columns if c not in (spec.keys[0], *landing)]]
    check_spec(payload, stored_history.columns if found and stored_history is not None else None, spec)
    if found and stored_history is None:
        raise ValueError(f"{schema}.{name} exists but no stored history was given")
    if found:
        check_drift(payload, spec.payload_of_history(stored_history))
    if strict:
        refuse(snapshot_report(snapshot_rows.withColumn("__all", F.lit(0)), spec.keys[0], payload[1:], "__all"), KEY_PROBLEMS)
        if found:
            refuse(history_checks(stored_history, spec), LEFT_ALONE)
    if found:
        # Conflicting keys must reach the load to be left alone, so it gets every row with a valid key.
        rows = set_rejects_aside(snapshot_rows, work, spec.keys[0], payload[1:], ["snap_id"]).where(q("key_value").isNotNull())
        typed = rows.select(q("key_value").alias(spec.keys[0]), *[q(c) for c in payload[1:]])
        # Copies of history rows are removed once, for the checks, the load and the row count alike.
        seen = Observation("history")
        history = materialize(with_copies(stored_history), seen, [F.count(F.lit(1)).alias("rows")], name="history")
        write_table(distinct_history_checks(history, spec), f"{work}/history_checks")
        t = apply_snapshot(history.drop(COPIES), typed, spec, as_of, dedupe_history=False)
        expected = seen.get["rows"] + t.counts.get(INSERT, 0) + t.counts.get(UPDATE, 0)
        new = t.history()
    else:
        landed = land(snapshot_rows, work, spec.keys[0], tuple(payload[1:]))
        new = materialize(initial_load(landed, spec, as_of, payload))
        expected = new.count()
    staged = store.stage(new, label=label)
    store.publish_staged(staged, expected_rows=expected)
    return store.read()


def new_store(spark: SparkSession, name: str) -> VersionedFolder:
    """A fresh versioned history folder under the checkpoint folder."""
    return VersionedFolder(spark, scratch_path(spark, name))


def load_into_store(store, snapshot: DataFrame, spec: DimensionSpec, as_of: str, exists: bool) -> DataFrame:
    """The monthly load against a named data source; returns the rows read back.

    ``exists`` comes from asking the store (`store_exists`).  The history is
    read through the source, the new history is written to the store's
    staging table and published only after that write succeeded.
    """
    if exists:
        t = apply_snapshot(store.read(), snapshot, spec, as_of)
        new = t.history()
    else:
        new = initial_load(snapshot, spec, as_of)
    store.overwrite(new)
    return store.read()


def run_store_loads(store: ConnectorStore, steps: list[LoadStep], spec: DimensionSpec) -> DataFrame:
    """Apply ``steps`` in order to a history in a named data source; returns the rows at the end.

    Run it again after a stop: the store first finishes a replacement that was cut off, and loads whose time the
    history has reached are skipped.  A load that changed nothing leaves no trace and is applied again, to the same end.
    """
    for step in steps:
        history = store.read()
        bounds = history_bounds(history, spec)
        if bounds[1] is None or as_of_text(step.as_of) > bounds[1]:
            store.overwrite(apply_snapshot(history, step.snapshot, spec, step.as_of, bounds=bounds).history())
    return store.read()


def concurrent_loads(
    store: VersionedFolder,
    steps: list[LoadStep],
    spec: DimensionSpec,
    wait_seconds: float = 0.2,
) -> VersionedFolder:
    """Several writers, one per step, loading the same dimension at once.

    Each writer waits until the newest committed version is the one its
    snapshot follows, applies its snapshot to that version, stages the result
    and commits it with an exclusive create of the next version number.  If
    another writer committed first, it rebases and tries again, and a writer
    whose snapshot is already published stops.  The commit marker is the only
    synchronisation, so the writers may run in separate jobs or processes.
    """
    import time

    from pyspark import InheritableThread

    from versiontrail.sources.files import ConcurrentPublish

    errors: list[BaseException] = []
    latest = store.latest()
    done = -1 if latest is None else int(latest.get("label") or 0)
    waiting = sorted(s.label for s in steps if s.label > done)
    if waiting != list(range(done + 1, done + 1 + len(waiting))):
        raise ValueError(f"loads {waiting} do not follow load {done} without a gap")

    def writer(step: LoadStep) -> None:
        try:
            while not errors:
                latest = store.latest()
                done = -1 if latest is None else int(latest.get("label") or 0)
                if step.label <= done:
                    return
                if step.label != done + 1:
                    time.sleep(wait_seconds)
                    continue
                t, expected, meta = apply_to_version(store, latest, step, spec)
                staged = store.stage(t.history(), label=str(step.label), meta=meta)
                try:
                    store.publish_staged(staged, expected_rows=expected, version=latest["version"] + 1)
                    return
                except ConcurrentPublish:
                    continue
        except BaseException as e:
            errors.append(e)

    threads = [InheritableThread(target=writer, args=(s,)) for s in steps]
    for th in threads:
        th.start()
    for th in threads:
        th.join()
    if errors:
        raise errors[0]
    return store
