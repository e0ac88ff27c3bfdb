"""Staff jobs against their reference SQL in DuckDB, on the small and odd tables."""

import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from versiontrail.plans import assignments, staff, staff_publish
from versiontrail.plans import staff_sql as sql

CASES = [
    (staff.apply_snapshot_job, sql.STAFF_HISTORY_AFTER_SNAPSHOT_1),
    (staff.detect_changes, sql.STAFF_CHANGES_AT_SNAPSHOT_1),
    (staff.hash_detect_changes, sql.STAFF_FINGERPRINT_CHANGES_AT_SNAPSHOT_1),
    (staff.carry_unchanged, sql.UNCHANGED_AT_SNAPSHOT_1),
    (staff.open_inserted, sql.INSERTED_AT_SNAPSHOT_1),
    (staff.close_deleted, sql.DELETED_AT_SNAPSHOT_1),
    (staff.version_updated, sql.UPDATED_AT_SNAPSHOT_1),
    (staff.incremental_changes_delta, sql.DELTA_AT_SNAPSHOT_1),
    (staff.next_key_offset, sql.KEY_OFFSETS_AT_SNAPSHOT_1),
    (staff.untracked_drift, sql.NAME_DRIFT_AT_SNAPSHOT_1),
    (staff.initial_load_job, sql.INITIAL_HISTORY_FROM_SNAPSHOT_1),
    (staff.cast_snapshot_keys, sql.SNAPSHOT_KEYS_PARSED),
    (staff.validate_snapshot, sql.SNAPSHOT_VALIDATION_REPORT),
    (staff.validate_history, sql.HISTORY_VALIDATION_CHECKS),
    (staff.quarantine_snapshot_rows, sql.SNAPSHOT_ROWS_CLASSIFIED),
    (staff.late_rows_report, sql.LATE_SNAPSHOT_ROWS),
    (staff.late_row_impact, sql.LATE_ROW_IMPACT),
    (staff.dense_surrogate_keys, sql.DISTINCT_VALID_KEYS_NUMBERED),
    (staff.snapshot_diff, sql.CONSECUTIVE_SNAPSHOT_DIFF),
    (staff.row_fingerprint, sql.HISTORY_FINGERPRINTS),
    (staff.max_surrogate_key_job, sql.LARGEST_SURROGATE_KEY),
    (staff.surrogate_key_audit, sql.SURROGATE_KEY_AUDIT),
    (staff.backdated_load_check, sql.LOAD_TIMES_CHECKED),
    (staff.current_dimension, sql.OPEN_VERSIONS),
    (staff.expired_versions, sql.CLOSED_VERSIONS),
    (staff.dedupe_history, sql.DISTINCT_HISTORY_ROWS),
    (staff.point_in_time_dimension, sql.VERSIONS_VALID_MID_JUNE_2024),
    (staff.version_counts_per_key, sql.VERSIONS_PER_KEY),
    (staff.returning_keys, sql.HISTORY_GAPS),
    (staff.value_flip_keys, sql.VALUE_FLIPS),
    (staff.version_durations, sql.CLOSED_VERSION_DURATIONS),
    (staff.company_headcount_history, sql.HEADCOUNT_AT_LOAD_TIMES),
    (staff.history_exists, sql.HISTORY_TABLE_LISTED),
    (staff.schema_drift_check, sql.SNAPSHOT_HISTORY_COLUMN_DRIFT),
    (assignments.assignment_initial_load, sql.ASSIGNMENT_INITIAL_HISTORY),
    (staff_publish.land_snapshot, sql.CLEAN_SNAPSHOT_1),
    (staff_publish.load_dimension_job, sql.STAFF_HISTORY_AFTER_SNAPSHOT_1),
    (staff_publish.history_folder_publish, sql.STAFF_HISTORY_AFTER_SNAPSHOT_1),
    (staff_publish.history_merge_upsert, sql.STAFF_HISTORY_AFTER_SNAPSHOT_1),
    (staff_publish.csv_export, sql.ALL_HISTORY_ROWS),
]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def run_sql(folder, text):
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(text)
    return [d[0] for d in rel.description], rel.fetchall()


@pytest.mark.parametrize("job,text", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_job_matches_sql(spark, request, which, job, text):
    folder = request.getfixturevalue(which)
    df = job(spark, folder)
    got = df.collect()
    cols, expected = run_sql(folder, text)
    assert df.columns == cols
    assert Counter(norm(tuple(r)) for r in got) == Counter(norm(tuple(r)) for r in expected)
