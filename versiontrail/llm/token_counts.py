"""Token totals of a corpus, kept up to date by signed changes.

A batch of changes adds the counts of new texts and takes off those of removed ones; a
revised text does both.  Each batch is reduced to one row per source, language and
tokenizer version and written once under its number, so a repeated or restarted batch
changes nothing.  The totals are the sum of all batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versiontrail.llm.encoding import encoder_of, share_tokenizer
from versiontrail.sources.batches import batch_written, read_batches, write_batch

GROUP = ("source", "lang", "tokenizer")
TOTALS = T.StructType(
    [T.StructField(c, T.StringType()) for c in GROUP] + [T.StructField(c, T.LongType()) for c in ("documents", "tokens", "characters")]
)


def count_tokens(text: str, shared: Broadcast) -> Column:
    """Tokens of a text column; null and empty texts have none."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with encoder_of(shared) as encoder:
            for texts in batches:
                yield pd.Series([len(encoder.encode(t)) // 4 for t in texts], dtype="int64")

    return F.pandas_udf(count, "long")(text)


def inserted(rows: DataFrame) -> DataFrame:
    """Counted rows (``source, lang, tokenizer, tokens, characters``) that join the corpus."""
    return _signed(rows, 1)


def deleted(rows: DataFrame) -> DataFrame:
    """Counted rows that leave the corpus."""
    return _signed(rows, -1)


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows whose counts, source, language or tokenizer version changed: the old ones leave, the new ones join."""
    return deleted(before).unionByName(inserted(after))


def _signed(rows: DataFrame, sign: int) -> DataFrame:
    number = lambda c: (F.coalesce(F.col(c), F.lit(0)) * sign).cast("long").alias(c)
    return rows.select(*GROUP, F.lit(sign).cast("long").alias("documents"), number("tokens"), number("characters"))


@dataclass
class TokenTotals:
    """The totals stored under ``root``."""

    spark: SparkSession
    root: str

    def commit(self, batch: int, changes: DataFrame) -> bool:
        """Add a batch of signed changes; False, and no change, if that batch was committed before.

        Null group values are groups of their own.  The sums are formed before the shuffle, so a
        source holding most rows costs no more than any other.
        """
        if batch_written(self.spark, self.root, batch):
            return False
        write_batch(_summed(changes), self.root, batch)
        return True

    def totals(self) -> DataFrame:
        """Totals by source, language and tokenizer version, without groups that have become empty."""
        return _summed(read_batches(self.spark, self.root, TOTALS)).where("documents <> 0 OR tokens <> 0 OR characters <> 0")


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in ("documents", "tokens", "characters")))


def count_documents(docs: DataFrame, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """The documents as counted rows, with their ``doc_id``; the tokenizer's file names its version."""
    return docs.select(
        "doc_id", "source", "lang", F.lit(tokenizer.removesuffix(".json")).alias("tokenizer"),
        count_tokens("text", share_tokenizer(docs.sparkSession, tokenizer)).alias("tokens"), F.length("text").alias("characters"),
    )
