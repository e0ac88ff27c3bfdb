"""A quality classifier for documents: boosted trees over statistics of the whole text."""

from __future__ import annotations

import math
from collections import Counter
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versiontrail.llm.boosted_trees import Forest, fit

#: The trees are fitted on so many labelled documents at most, chosen by a hash of their ids.
FITTED_DOCS = 30_000

#: Shares of a text's bytes that count as features, by the characters they cover.
BYTE_GROUPS = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": "abcdefghijklmnopqrstuvwxyz", "digit": "0123456789", "blank": " \t",
    "line_end": "\n\r", "stop": ".,;:", "mark": "!?", "quote": "\"'`()", "symbol": "#$%&*@^~+=<>_\\/", "bar": "|{}[]", "dash": "-",
}
WORD_FEATURES = (
    "log_words", "word_length", "distinct_words", "repeats_of_last_word", "commonest_word", "long_words",
    "log_lines", "repeated_lines", "beyond_ascii", "entropy",
)
FEATURES = (*BYTE_GROUPS, *WORD_FEATURES)

_GROUP = np.zeros((256, len(BYTE_GROUPS)))
for _i, _chars in enumerate(BYTE_GROUPS.values()):
    _GROUP[[ord(c) for c in _chars], _i] = 1


def text_statistics(text: str | None) -> np.ndarray:
    """The values of ``FEATURES``; all zero for null and empty texts."""
    out = np.zeros(len(FEATURES))
    if not text:
        return out
    data = np.frombuffer(text.encode(), np.uint8)
    share = np.bincount(data, minlength=256) / len(data)
    some = share[share > 0]
    words, lines = text.split(), text.split("\n")
    n = len(words) or 1
    out[: len(BYTE_GROUPS)] = share @ _GROUP
    counts = Counter(words)
    out[len(BYTE_GROUPS) :] = (
        math.log1p(len(words)), len(text) / n, len(counts) / n, sum(map(eq, words, words[1:])) / n, max(counts.values(), default=0) / n,
        sum(len(w) > 20 for w in counts) / n, math.log1p(len(lines)), 1 - len(set(lines)) / len(lines), share[128:].sum(), -(some @ np.log(some)),
    )
    return out


def _statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([text_statistics(t).astype(np.float32) for t in texts], dtype=object)


def statistics_of(text: str) -> Column:
    """The ``FEATURES`` of a text column."""
    return F.pandas_udf(_statistics, "array<float>")(text)


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by their ids, from which no label is learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = FITTED_DOCS) -> Forest:
    """Learn from documents with a known ``quality`` that are not held out.

    Only their texts are measured: their ids, ``most`` at the most, are sent to the tasks that read the
    documents.  Rows without an id or label are passed over.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = labelled.select(statistics_of("text").alias("features"), "quality").toPandas()
    table = np.stack(rows["features"]).astype(float) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit(table, rows["quality"].to_numpy(float))


def score_with(forest: Forest, text: str) -> Column:
    """The score of a text column."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(forest.scores(np.stack([text_statistics(t) for t in texts]).astype(np.float32).astype(float)) if len(texts) else [], dtype=float)

    return F.pandas_udf(score, "double")(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` (1: good), ``predicted`` (score of 0.5 or more).

    Null and empty texts are scored by what the labels say of such texts.  Repeated rows each get their score.
    """
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_with(fit_quality(docs, labels), "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with all their columns.

    Rows are judged one by one: null and empty texts by what the labels say of such texts, repeated rows each.
    """
    return docs.where(score_with(fit_quality(docs, labels), "text") >= 0.5)


def quality_scores(spark, sf_dir: str) -> DataFrame:
    """Score every document's quality with a classifier learnt from the labelled ones."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
