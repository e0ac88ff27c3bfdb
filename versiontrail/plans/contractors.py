"""Jobs of the contractor dimension, built from raw monthly CSV deliveries.

``contractor_lines`` holds one row per physical line of each delivered file
(``file_name``, ``snap_id``, ``line_no``, ``line``).  The lines are parsed
with built-in expressions, bad lines are quarantined, and the months are
loaded in order into a history with the staff dimension's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versiontrail.operators.changes import q
from versiontrail.plans.series import run_chain, start_chain_from_snapshot
from versiontrail.plans.staff import PAYLOAD, STAFF, load_times, table
from versiontrail.session import materialize, scratch_path
from versiontrail.sources.csv_lines import ingest_lines, scan_lines
from versiontrail.sources.files import write_table


def csv_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every data line split into text fields, with its field count."""
    lines = table(spark, tables, "contractor_lines")
    scanned = scan_lines(lines, PAYLOAD, keep=["snap_id"])
    return scanned.select("file_name", "line_no", "snap_id", "n_fields", *PAYLOAD)


def ingest(lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Typed contractor rows; bad lines are written to ``quarantine_path`` when given."""
    rows, bad = ingest_lines(lines, PAYLOAD, "id", keep=["snap_id"])
    if quarantine_path is not None:
        write_table(bad, quarantine_path)
    return rows.select("file_name", "line_no", "snap_id", *PAYLOAD)


def csv_snapshot_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Valid contractor rows of every file; bad lines go to a quarantine table."""
    lines = table(spark, tables, "contractor_lines")
    return ingest(lines, scratch_path(spark, "contractor-quarantine"))


def contractor_load_series(spark: SparkSession, tables: str) -> DataFrame:
    """First load of month 1, then months 2..8 applied in order."""
    lines = table(spark, tables, "contractor_lines")
    rows = materialize(ingest(lines, scratch_path(spark, "contractor-quarantine")))
    times = load_times(spark, tables)
    ks = sorted(times)

    def month(k: int) -> DataFrame:
        return rows.where(q("snap_id") == F.lit(k)).select(*PAYLOAD)

    chain = start_chain_from_snapshot(month(ks[0]), STAFF, times[ks[0]])
    run_chain(chain, [(k, month(k), times[k]) for k in ks[1:]])
    return chain.history()
