"""Surrogate keys: the largest key in a history, and dense numbering at any size.

Dense numbering (1..n without gaps, in key order) is the one step of a load
that a naive plan runs in a single task: ``row_number()`` over a window with no
partition.  `dense_number` instead sorts the rows into ranges of the ordering
key, one per task, numbers them within their task, and adds the number of rows
in the tasks before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versiontrail.session import materialize
from versiontrail.spec import DimensionSpec


def max_surrogate_key(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row, ``max_sk``: the largest surrogate key over all rows, 0 when empty."""
    return history.agg(
        F.coalesce(F.max(spec.sk), F.lit(0)).cast(T.LongType()).alias("max_sk")
    )


def history_bounds(history: DataFrame, spec: DimensionSpec) -> tuple[int, str | None]:
    """Largest surrogate key (0 when empty) and newest recorded change, in one pass.

    The newest change is the largest opening time or closing time, the open-end
    sentinel excluded; validity text sorts in time order.
    """
    row = history.agg(
        F.coalesce(F.max(spec.sk), F.lit(0)).cast(T.LongType()).alias("m"),
        F.greatest(
            F.max(spec.valid_from),
            F.max(F.when(F.col(spec.valid_to) != F.lit(spec.open_end), F.col(spec.valid_to))),
        ).alias("latest"),
    ).first()
    return int(row["m"]), row["latest"]


def dense_number(df: DataFrame, order: list[str], out: str, offset: int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = offset + rank of each row in ascending ``order``, ranks 1..n.

    ``order`` must identify rows uniquely (ties get distinct but arbitrary
    ranks) and hold no nulls.  The rows are range-partitioned and written once with
    their place; the count of each partition, one number per task, gives the offsets.
    ``partitions`` fixes the number of ranges; by default Spark chooses it.
    """
    keys = [F.col(f"`{c}`") for c in order]
    ranges = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    # The lower 33 bits of the id count the rows of a partition from 0.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    placed = materialize(
        ranges.sortWithinPartitions(*keys).withColumns({"__part": F.spark_partition_id(), "__place": place}), name="numbered"
    )
    before, offsets = offset + 1, []
    for row in placed.groupBy("__part").count().orderBy("__part").collect():
        offsets.append((row["__part"], before))
        before += row["count"]
    # One row per task, whatever the number of rows.
    first = df.sparkSession.createDataFrame(offsets, "__part int, __first bigint")
    numbered = placed.join(F.broadcast(first), "__part").withColumn(out, F.col("__first") + F.col("__place"))
    return numbered.drop("__part", "__place", "__first").select(*[F.col(f"`{c}`") for c in df.columns if c != out], out)
