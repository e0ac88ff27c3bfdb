"""Does a table exist?  Asked of a table listing, never guessed from an error.

A database's ``information_schema.tables`` (or any frame with the same
columns) is scanned with a filter Spark pushes to the source.  The match is
exact: schema and name compare case-sensitively with no trimming, and only
base tables count, so a view, a temporary table or a table of the same name
in another schema never starts an incremental load against the wrong data.
A listing that cannot be read raises; it is never taken to mean "missing".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_TABLE = "BASE TABLE"


def table_exists(listing: DataFrame, schema: str, name: str) -> DataFrame:
    """One row, ``exists``: whether ``schema.name`` is a base table of the listing."""
    hit = (
        (F.col("table_schema") == F.lit(schema))
        & (F.col("table_name") == F.lit(name))
        & (F.col("table_type") == F.lit(BASE_TABLE))
    )
    return listing.agg(F.coalesce(F.max(hit), F.lit(False)).alias("exists"))


def exists(listing: DataFrame, schema: str, name: str) -> bool:
    """`table_exists` as a Python bool (one aggregate row reaches the driver)."""
    return bool(table_exists(listing, schema, name).first()["exists"])


def targets_exist(listing: DataFrame, targets: tuple[str, ...]) -> DataFrame:
    """``target, exists`` for distinct full names ``project.dataset.table``; a listing without these parts is an error."""
    name = F.concat_ws(".", "table_catalog", "table_schema", "table_name")
    whole = F.col("table_catalog").isNotNull() & F.col("table_schema").isNotNull() & F.col("table_name").isNotNull()
    listed = listing.where(whole & name.isin(*targets) & (F.col("table_type") == F.lit(BASE_TABLE))).select(name.alias("target")).distinct()
    asked = listing.sparkSession.createDataFrame([(t,) for t in dict.fromkeys(targets)], "target string")
    return asked.join(listed.withColumn("found", F.lit(True)), "target", "left").select("target", F.coalesce("found", F.lit(False)).alias("exists"))
