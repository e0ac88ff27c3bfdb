"""A Parquet table written batch by batch, each batch in its own partition ``batch=<n>``.

Writing a batch again replaces that partition and nothing else.  So a batch that is replayed
after a stop, as streams do, leaves the table as if it had been written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versiontrail.sources.files import path_exists

BATCH = "batch"


def batch_written(spark: SparkSession, root: str, batch: int) -> bool:
    """Whether the batch was written to its end, as Spark's success marker says."""
    return path_exists(spark, f"{root}/{BATCH}={batch}/_SUCCESS")


def write_batch(rows: DataFrame, root: str, batch: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write the rows of one batch, in place of an earlier attempt."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{root}/{BATCH}={batch}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of all batches, or of those before one, with the columns of ``schema`` and ``batch``.

    ``schema`` includes the columns that batches are partitioned by.  A table without batches has no rows.
    """
    whole = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    if not path_exists(spark, root):
        return spark.createDataFrame([], whole)
    rows = spark.read.schema(whole).parquet(root).select(*whole.fieldNames())
    return rows if before is None else rows.where(F.col(BATCH) < before)


def read_newest(spark: SparkSession, root: str, schema: T.StructType, key: str | list[str]) -> DataFrame:
    """A table to which later batches add new versions of rows: of each ``key`` (one column or several), the rows of its newest batch.

    Only the keys of later batches are compared; the rows of the first one are read in place.
    """
    keys = [key] if isinstance(key, str) else key
    rows = read_batches(spark, root, schema)
    newest = rows.where(F.col(BATCH) > 0).groupBy(*keys).agg(F.max(BATCH).alias("newest"))
    kept = rows.join(newest, keys, "left").where(F.col(BATCH) >= F.coalesce("newest", F.lit(0)))
    return kept.select(*schema.fieldNames())
