"""Streaming ingest of contractor CSV deliveries, each file parsed once.

`ContractorStreamIngest.process_batch` is a ``foreachBatch`` sink over a
stream of raw lines in which all lines of a file arrive together.  File
names already processed by an earlier batch are skipped, so a re-delivered
file is ignored.  Each batch writes its rows, quarantined lines and file names to
partitions of its own.  A batch replayed after a restart writes them again, so a
restart never loses or doubles a file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from versiontrail.sources.batches import BATCH, read_batches, write_batch
from versiontrail.sources.csv_lines import ingest_lines

PAYLOAD = ["id", "first_name", "last_name", "company", "role"]
ROWS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("snap_id", T.IntegerType()),
        T.StructField("id", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in PAYLOAD[1:]],
    ]
)
QUARANTINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("snap_id", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
FILES = T.StructType([T.StructField("file_name", T.StringType())])


@dataclass
class ContractorStreamIngest:
    spark: SparkSession
    root: str

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.dropDuplicates(["file_name", "line_no"])
        seen = read_batches(self.spark, f"{self.root}/files", FILES, before=batch_id)
        lines = lines.join(seen, "file_name", "left_anti")
        rows, bad = ingest_lines(lines, PAYLOAD, "id", keep=["snap_id"])
        write_batch(rows.select(*ROWS.fieldNames()), f"{self.root}/rows", batch_id)
        write_batch(bad, f"{self.root}/quarantine", batch_id)
        write_batch(lines.select("file_name").distinct(), f"{self.root}/files", batch_id)

    def rows(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/rows", ROWS).drop(BATCH)

    def quarantine(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/quarantine", QUARANTINE).drop(BATCH)
