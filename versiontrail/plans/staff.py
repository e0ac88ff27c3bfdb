"""Jobs of the HR staff dimension.

The staff history is keyed on the employee number ``id`` and tracks
``company`` and ``role``; names are carried untracked.  Monthly snapshots
land as text (``staff_snapshots``); ``snapshot_loads`` gives each snapshot's
load time.  Every job here takes the folder holding those tables as
``<name>.parquet`` and returns a DataFrame; jobs that publish write under the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versiontrail.functions.columns import fingerprint, parse_key
from versiontrail.operators import analytics
from versiontrail.operators.changes import (
    CURRENT_SUFFIX,
    HISTORY_SUFFIX,
    hash_changes,
    public_changes,
    q,
    snapshot_side,
)
from versiontrail.operators.history import Transition, apply_snapshot, initial_load
from versiontrail.operators.keys import dense_number, history_bounds, max_surrogate_key
from versiontrail.operators.many_loads import ACTION, BEFORE, END, LOAD
from versiontrail.operators.snapshots import (
    CLEAN,
    classify_rows,
    KEY_PROBLEMS,
    refuse,
    snapshot_report,
    strict_keys,
)
from versiontrail.operators.snapshots import late_row_impact as snapshot_late_impact
from versiontrail.plans.series import Chain, run_chain, start_chain, start_chain_from_snapshot
from versiontrail.session import materialize, scratch_path
from versiontrail.sources.catalog import table_exists
from versiontrail.sources.files import write_table
from versiontrail.streaming.snapshot_stream import late_condition
from versiontrail.spec import (
    ACTIONS,
    COMPARE_MD5,
    DELETE,
    INSERT,
    NOCHANGE,
    UPDATE,
    DimensionSpec,
    drift,
    spec_problems,
)

STAFF = DimensionSpec(keys=("id",), tracked=("company", "role"))
STAFF_MD5 = DimensionSpec(keys=("id",), tracked=("company", "role"), compare=COMPARE_MD5)
PAYLOAD = ["id", "first_name", "last_name", "company", "role"]
LANDING = ["snap_id", "snap_time", "landed_at"]
HISTORY_COLUMNS = STAFF.history_columns(PAYLOAD)
# A staff row lands late when it arrives more than a day after its snapshot.
LATE_SECONDS = 86_400


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def load_times(spark: SparkSession, tables: str) -> dict[int, str]:
    """Load time text per snapshot id, from the small ``snapshot_loads`` table."""
    rows = table(spark, tables, "snapshot_loads").select("snap_id", "as_of").collect()
    return {int(r["snap_id"]): r["as_of"] for r in rows}


def typed_snapshot(snapshots: DataFrame, k: int) -> DataFrame:
    """Rows of snapshot ``k`` with a valid employee number, typed for a load.

    Exact copies and conflicting keys are resolved by the load itself.
    """
    return (
        snapshots.where(q("snap_id") == F.lit(k))
        .select(parse_key(q("id")).alias("id"), *[q(c) for c in PAYLOAD[1:]])
        .where(q("id").isNotNull())
    )


def clean_snapshot(snapshots: DataFrame, k: int) -> DataFrame:
    """Clean snapshot ``k``: one row per key whose rows all agree."""
    side = snapshot_side(typed_snapshot(snapshots, k), STAFF, PAYLOAD)
    return side.where(q("__vt_n_rows") == 1).select(*PAYLOAD)


def _first_load(spark: SparkSession, tables: str) -> Transition:
    snaps = table(spark, tables, "staff_snapshots")
    history = table(spark, tables, "staff_history")
    as_of = load_times(spark, tables)[1]
    return apply_snapshot(history, typed_snapshot(snaps, 1), STAFF, as_of)


# Snapshot hygiene -----------------------------------------------------------


def cast_snapshot_keys(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Every snapshot row's text employee number and its parsed bigint value.

    In strict mode the job fails, naming an invalid value, if any row has one.
    """
    snaps = table(spark, tables, "staff_snapshots")
    if strict:
        strict_keys(snaps, "id")
    key = parse_key(q("id"))
    return snaps.select(
        "snap_id", q("id").alias("id_text"), key.alias("id"), key.isNotNull().alias("valid")
    )


def quarantine_snapshot_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct snapshot row with its copy count, parsed key and status.

    The rows that are not clean are also written to a quarantine table.
    """
    snaps = table(spark, tables, "staff_snapshots")
    classified = materialize(classify_rows(snaps, "id", PAYLOAD[1:], ["snap_id"]))
    write_table(
        classified.where(q("status") != F.lit(CLEAN)), scratch_path(spark, "staff-quarantine")
    )
    return classified


def validate_snapshot(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Per snapshot: null, malformed, repeated and conflicting keys before loading.

    With ``strict``, a snapshot whose keys would be set aside is an error.
    """
    snaps = table(spark, tables, "staff_snapshots")
    report = snapshot_report(snaps, "id", PAYLOAD[1:], "snap_id")
    return refuse(report, KEY_PROBLEMS) if strict else report


def late_rows_report(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot rows that landed more than a day after their snapshot time."""
    snaps = table(spark, tables, "staff_snapshots")
    delay = F.timestamp_diff("SECOND", q("snap_time"), q("landed_at"))
    return (
        snaps.where(late_condition(LATE_SECONDS))
        .groupBy("snap_id", "id", "landed_at")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max(delay).cast("bigint").alias("delay_seconds"))
    )


def late_row_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Late snapshot rows classified as a new key, a difference or a repeat of
    their snapshot's on-time rows."""
    snaps = table(spark, tables, "staff_snapshots")
    return snapshot_late_impact(snaps, "id", PAYLOAD[1:], "snap_id", late_condition(LATE_SECONDS))


def approx_distinct_keys_per_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog estimate of the distinct valid keys of each snapshot."""
    snaps = table(spark, tables, "staff_snapshots")
    return snaps.groupBy("snap_id").agg(
        F.approx_count_distinct(parse_key(q("id")), rsd=0.01).cast("double").alias("est_keys")
    )


def dense_surrogate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct valid employee number of every snapshot, numbered 1..n."""
    snaps = table(spark, tables, "staff_snapshots")
    ids = materialize(snaps.select(parse_key(q("id")).alias("id")).where(q("id").isNotNull()).distinct())
    return dense_number(ids, ["id"], "seq")


def snapshot_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Consecutive clean snapshots compared directly, without the history."""
    snaps = table(spark, tables, "staff_snapshots")
    typed = snaps.select(
        "snap_id", parse_key(q("id")).alias("id"), *[q(c) for c in PAYLOAD[1:]]
    ).where(q("id").isNotNull())
    row = F.struct(*[q(c) for c in PAYLOAD[1:]])
    per_key = typed.groupBy("snap_id", "id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    per_key = per_key.select(
        "snap_id",
        "id",
        q("lo").eqNullSafe(q("hi")).alias("ok"),
        q("lo")["company"].alias("company"),
        q("lo")["role"].alias("role"),
    )
    prev = per_key.select(
        (q("snap_id") + 1).alias("snap_id"),
        "id",
        q("ok").alias("ok_prev"),
        q("company").alias("company_prev"),
        q("role").alias("role_prev"),
    )
    n_snaps = snaps.agg(F.max("snap_id")).first()[0] or 0
    cur = per_key.where(q("snap_id") > 1)
    prev = prev.where(q("snap_id") <= F.lit(n_snaps))
    joined = prev.join(cur, ["snap_id", "id"], "full_outer")
    conflicted = (q("ok_prev") == F.lit(False)) | (q("ok") == F.lit(False))
    change = (
        F.when(q("ok_prev").isNull(), F.lit("added"))
        .when(q("ok").isNull(), F.lit("removed"))
        .when(
            q("company_prev").eqNullSafe(q("company")) & q("role_prev").eqNullSafe(q("role")),
            F.lit("same"),
        )
        .otherwise(F.lit("changed"))
    )
    return joined.where(~F.coalesce(conflicted, F.lit(False))).select(
        q("snap_id").cast("int"), "id", change.alias("change")
    )


# One load -------------------------------------------------------------------


def detect_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Open history against snapshot 1, one labelled row per key."""
    t = _first_load(spark, tables)
    return public_changes(t.changes, STAFF, PAYLOAD)


def hash_detect_changes(spark: SparkSession, tables: str) -> DataFrame:
    """The same comparison with fingerprints of the tracked columns."""
    snaps = table(spark, tables, "staff_snapshots")
    history = table(spark, tables, "staff_history")
    as_of = load_times(spark, tables)[1]
    t = apply_snapshot(history, typed_snapshot(snaps, 1), STAFF_MD5, as_of)
    return hash_changes(t.changes, STAFF_MD5)


def carry_unchanged(spark: SparkSession, tables: str) -> DataFrame:
    return _first_load(spark, tables).unchanged


def open_inserted(spark: SparkSession, tables: str) -> DataFrame:
    return _first_load(spark, tables).opened_inserted


def close_deleted(spark: SparkSession, tables: str) -> DataFrame:
    return _first_load(spark, tables).closed_deleted


def version_updated(spark: SparkSession, tables: str) -> DataFrame:
    return _first_load(spark, tables).version_updated


def apply_snapshot_job(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot 1 applied to the stored history: the next history."""
    return _first_load(spark, tables).history()


def incremental_changes_delta(spark: SparkSession, tables: str) -> DataFrame:
    """Only the rows the load of snapshot 1 closes or opens."""
    return _first_load(spark, tables).delta


def next_key_offset(spark: SparkSession, tables: str) -> DataFrame:
    """Where inserted and updated versions take their keys in the load of snapshot 1."""
    t = _first_load(spark, tables)
    m, i, u = t.max_sk_before, t.counts.get(INSERT, 0), t.counts.get(UPDATE, 0)
    return spark.createDataFrame(
        [(m, i, u, m + i)], "max_sk bigint, n_inserts bigint, n_updates bigint, update_offset bigint"
    )


def untracked_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Unchanged keys whose untracked names differ between history and snapshot 1."""
    t = _first_load(spark, tables)
    c = t.changes.where(q(STAFF.action) == F.lit(NOCHANGE))
    differs = ~(
        q("first_name" + HISTORY_SUFFIX).eqNullSafe(q("first_name" + CURRENT_SUFFIX))
        & q("last_name" + HISTORY_SUFFIX).eqNullSafe(q("last_name" + CURRENT_SUFFIX))
    )
    return c.where(differs).select(
        q("id" + HISTORY_SUFFIX).alias("id"),
        q("sk_id" + HISTORY_SUFFIX).alias("sk_id"),
        q("first_name" + HISTORY_SUFFIX),
        q("first_name" + CURRENT_SUFFIX),
        q("last_name" + HISTORY_SUFFIX),
        q("last_name" + CURRENT_SUFFIX),
    )


def initial_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """A fresh history from snapshot 1 alone, keys 1..n in id order."""
    snaps = table(spark, tables, "staff_snapshots")
    as_of = load_times(spark, tables)[1]
    return initial_load(typed_snapshot(snaps, 1), STAFF, as_of, PAYLOAD)


# Chains of loads ------------------------------------------------------------


def _series(spark: SparkSession, tables: str, upto: int | None = None) -> Chain:
    snaps = table(spark, tables, "staff_snapshots")
    history = table(spark, tables, "staff_history")
    times = load_times(spark, tables)
    ks = sorted(times) if upto is None else [k for k in sorted(times) if k <= upto]
    chain = start_chain(history, STAFF)
    return run_chain(chain, [(k, typed_snapshot(snaps, k), times[k]) for k in ks])


def apply_snapshot_series(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshots 1..8 applied in order to the stored history."""
    return _series(spark, tables).history()


def action_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Keys per action at each load of the series, zero counts included."""
    chain = _series(spark, tables)
    times = sorted(load_times(spark, tables))
    rows = [
        (k, a, int(load["counts"].get(a, 0))) for k, load in zip(times, chain.loads) for a in ACTIONS
    ]
    return spark.createDataFrame(rows, "snap_id int, Action string, n bigint")


def company_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Joiners, leavers and movers per employer at each load of the series."""
    opened_by, closed_by, old = q(ACTION), q(END), q(BEFORE)["company"]
    opened, updated = q(LOAD) > 0, (q(LOAD) > 0) & (opened_by == F.lit(UPDATE))
    moved = updated & ~old.eqNullSafe(q("company"))
    event = lambda on, load, company, kind, n=1: F.when(on, F.struct(load.alias("load"), company.alias("company"), F.lit(kind).alias("kind"), F.lit(n).alias("n")))
    events = F.array(
        event(opened & (opened_by == F.lit(INSERT)), q(LOAD), q("company"), "joiners"),
        # Every closed version counts as a leaver, less those that an update replaced.
        event(closed_by.isNotNull(), closed_by, q("company"), "leavers"),
        event(updated, q(LOAD), old, "leavers", -1),
        event(moved, q(LOAD), q("company"), "moved_in"),
        event(moved, q(LOAD), old, "moved_out"),
    )
    rows = _series(spark, tables).versions.select(F.explode(F.array_compact(events)).alias("e")).select("e.*")
    kinds = ["joiners", "leavers", "moved_in", "moved_out"]
    flows = rows.groupBy("load", "company").agg(*[F.coalesce(F.sum(F.when(q("kind") == F.lit(k), q("n"))), F.lit(0)).alias(k) for k in kinds])
    snap_ids = F.array(*[F.lit(k) for k in sorted(load_times(spark, tables))])
    return flows.where(F.greatest(*kinds) > 0).select(F.get(snap_ids, q("load") - 1).cast("int").alias("snap_id"), "company", *kinds)


def history_rebuild_from_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """A history from the snapshots alone: first load of 1, then 2..8 applied."""
    snaps = table(spark, tables, "staff_snapshots")
    times = load_times(spark, tables)
    ks = sorted(times)
    chain = start_chain_from_snapshot(typed_snapshot(snaps, ks[0]), STAFF, times[ks[0]])
    run_chain(chain, [(k, typed_snapshot(snaps, k), times[k]) for k in ks[1:]])
    return chain.history()


def assignment_version_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Each assignment with the staff version valid at its snapshot time."""
    final = _series(spark, tables).history()
    assign = table(spark, tables, "assignment_snapshots")
    a = assign.select(
        "snap_id",
        "emp_id",
        "project_code",
        F.date_format(q("snap_time"), "yyyy-MM-dd HH:mm:ss").alias("__t"),
    ).distinct()
    v = final.select(q("id"), q("sk_id"), q("effective_date"), q("expiration_date"))
    cond = (
        (a["emp_id"] == v["id"])
        & (v["effective_date"] <= a["__t"])
        & (a["__t"] < v["expiration_date"])
    )
    return a.join(v, cond, "left").select("snap_id", "emp_id", "project_code", "sk_id")


# The stored history ---------------------------------------------------------


def _history(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "staff_history")


def row_fingerprint(spark: SparkSession, tables: str) -> DataFrame:
    """Change fingerprint of every history row from company and role."""
    return _history(spark, tables).select("sk_id", fingerprint(["company", "role"]).alias("hash_md5"))


def max_surrogate_key_job(spark: SparkSession, tables: str) -> DataFrame:
    return max_surrogate_key(_history(spark, tables), STAFF)


def surrogate_key_audit(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.key_audit(_history(spark, tables), STAFF)


def validate_history(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Per employee: problems of the stored history.  With ``strict``, those that loads leave alone are an error."""
    report = analytics.history_checks(_history(spark, tables), STAFF)
    return refuse(report, analytics.LEFT_ALONE) if strict else report


def current_dimension(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.current_view(_history(spark, tables), STAFF)


def expired_versions(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.expired_view(_history(spark, tables), STAFF)


def dedupe_history(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.dedupe(_history(spark, tables))


def point_in_time_dimension(spark: SparkSession, tables: str, t: str = "2024-06-15 00:00:00") -> DataFrame:
    """The staff dimension as it stood at ``t``."""
    v = analytics.valid_at(_history(spark, tables), STAFF, t)
    return v.select("id", "sk_id", "first_name", "last_name", "company", "role")


def version_counts_per_key(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.versions_per_key(_history(spark, tables), STAFF)


def returning_keys(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.gaps(_history(spark, tables), STAFF)


def value_flip_keys(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.value_flips(_history(spark, tables), STAFF)


def version_durations(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.durations(_history(spark, tables), STAFF)


def approx_version_duration_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.duration_quantiles(_history(spark, tables), STAFF)


def company_headcount_history(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.headcount_by(_history(spark, tables), STAFF, "company")


def backdated_load_check(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each snapshot's load time is at or after the newest recorded change."""
    _, latest = history_bounds(_history(spark, tables), STAFF)
    loads = table(spark, tables, "snapshot_loads")
    lit = F.lit(latest).cast(T.StringType())
    return loads.select(
        "snap_id",
        "as_of",
        lit.alias("latest_change"),
        F.coalesce(q("as_of") >= lit, F.lit(True)).alias("allowed"),
    )


def schema_drift_check(spark: SparkSession, tables: str) -> DataFrame:
    """Columns found only in the snapshot or only in the history's payload."""
    snaps = table(spark, tables, "staff_snapshots")
    history = _history(spark, tables)
    snap_payload = [c for c in snaps.columns if c not in LANDING]
    rows = drift(snap_payload, STAFF.payload_of_history(history))
    return spark.createDataFrame(rows, "column string, side string")


def dimension_spec_check(
    spark: SparkSession,
    tables: str,
    keys: tuple[str, ...] = ("id",),
    tracked: tuple[str, ...] = ("company", "role"),
    metadata: tuple[str, str, str, str] = STAFF.metadata,
) -> DataFrame:
    """Configuration problems of a load, one row per problem; none for the defaults.

    ``metadata`` names the surrogate key, the start and end of validity, and the open flag.
    """
    snaps = table(spark, tables, "staff_snapshots")
    history = _history(spark, tables)
    sk, valid_from, valid_to, flag = metadata
    spec = DimensionSpec(keys=keys, tracked=tracked, sk=sk, valid_from=valid_from, valid_to=valid_to, flag=flag)
    snap_payload = [c for c in snaps.columns if c not in LANDING]
    rows = spec_problems(snap_payload, history.columns, spec)
    return spark.createDataFrame(rows, "item string, problem string")


def history_exists(spark: SparkSession, tables: str, schema: str = "public", name: str = "staff_dim") -> DataFrame:
    """Whether the table listing holds the history as a base table."""
    return table_exists(table(spark, tables, "table_catalog"), schema, name)
