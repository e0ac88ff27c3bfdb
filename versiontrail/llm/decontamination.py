"""Find benchmark questions in documents, also with other numbers, names or units.

Both sides are canonicalised: a number, a unit or a name becomes a placeholder of its type.
Windows of five canonical words are joined by hash, and so are plain ones of lower-cased
words, so that a copy is found whatever its words are taken for.  Where a benchmark item and a
document run side by side, one value of the item should always be replaced by the same value in
the document.  A word that breaks this counts as not found; the words around it still count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versiontrail.session import materialize

WINDOW = 5
#: A document holds an item if it has this share of the item's windows.
LEAST_SHARE = 0.75
#: Fewer literal words make a window too common to say anything.
LEAST_LITERAL = 3
#: Up to so many benchmark windows (8 bytes each) are sent to the tasks to drop other windows before the join.
SENT_WINDOWS = 2_000_000

UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons ml l litre litres liter liters "
    "second seconds minute minutes hour hours day days week weeks month months year years percent dollar dollars euro euros cent cents "
    "kmh mph degrees celsius fahrenheit volt volts watt watts joule joules newton newtons".split()
)
_NUMBER = re.compile(r"[+-]?[\d][\d.,/:]*(?:st|nd|rd|th)?")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

LITERAL, NUMBER, UNIT, NAME = range(4)


class _Words(dict):
    """Per raw word one number, found on first use: its hash in the upper 60 bits, below it
    whether any letter or digit is left of it, whether it ends a sentence, and its slot type.
    """

    def __init__(self, most: int = 300_000):
        super().__init__()
        self.most = most

    def __missing__(self, raw: str) -> int:
        ends, some = False, True
        if raw.isalpha() and raw.islower():  # most new words: nothing to strip or fold
            low, kind = raw, UNIT if raw in UNITS else LITERAL
        else:
            word = _EDGES.sub("", raw)
            low, some, ends = word.lower(), word != "", raw.rstrip("\"')]")[-1:] in (".", "!", "?", ":")
            if _NUMBER.fullmatch(low):
                kind = NUMBER
            elif low in UNITS:
                kind = UNIT
            else:
                kind = NAME if word[:1].isupper() and word[1:].islower() else LITERAL
        found = self[raw] = xxhash.xxh3_64_intdigest(low) & ~15 | some << 3 | ends << 2 | kind
        return found


def window_hashes(values: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """One hash for every ``width`` neighbouring values."""
    n = max(len(values) - width + 1, 0)
    hashes = np.zeros(n, np.uint64)
    for i in range(width if n else 0):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _FACTOR + values[i : i + n]
    return hashes


def canonical_windows(text: str | None, words: _Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Window hashes, whether each says enough, and the hash and slot type of every word."""
    if len(words) > words.most:
        words.clear()
    raw = (text or "").split()
    packed = np.fromiter(map(words.__getitem__, raw), np.uint64, len(raw))
    flags = (packed & np.uint64(15)).astype(np.int64)
    kind = flags & 3
    # The first word of a sentence has a capital whether it is a name or not.
    starts = np.concatenate([[True], flags[:-1] & 4 > 0])[: len(raw)]
    kind[starts & (kind == NAME)] = LITERAL
    some = flags & 8 > 0
    value, kind = packed[some] >> np.uint64(4), kind[some]
    n = len(value) - WINDOW + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, bool), value, kind
    literal = np.zeros(n, int)
    for i in range(WINDOW):
        literal += kind[i : i + n] == LITERAL
    return window_hashes(np.where(kind == LITERAL, value, kind.astype(np.uint64))), literal >= LEAST_LITERAL, value, kind


def windows(texts: DataFrame, only: np.ndarray | None = None, short: tuple[int, ...] | None = None) -> DataFrame:
    """Canonical and plain windows of ``id, text`` rows: ``id``, ``place``, ``window``, ``slots``, ``told``, ``width``.

    ``slots`` has the hashes of the values in placeholders, none for plain windows; ``told`` says
    whether the canonical window at that place says enough.  ``only`` keeps the windows whose hash is
    in that sorted array.  ``short`` lists further widths of plain windows; without it, a text of
    fewer words than a window is one window.
    """
    sent = None if only is None else texts.sparkSession.sparkContext.broadcast(only)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, known = _Words(), None if sent is None else sent.value
        if known is not None:
            quick = np.zeros(2**22, bool)  # most windows are dropped by one look
            quick[known >> np.uint64(42)] = True

        def wanted(hashes: np.ndarray, some: np.ndarray) -> list[int]:
            if known is not None and len(hashes):
                some = some & quick[hashes >> np.uint64(42)]
            at = np.flatnonzero(some)
            if known is not None and len(at):
                place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
                at = at[known[place] == hashes[at]]
            return at.tolist()

        for batch in batches:
            out = []
            for doc, text in zip(batch["id"], batch["text"]):
                hashes, enough, value, kind = canonical_windows(text, words)
                for i in wanted(hashes, enough):
                    filled = kind[i : i + WINDOW] != LITERAL
                    out.append((doc, i, hashes[i].astype(np.int64), value[i : i + WINDOW][filled].astype(np.int64), True, WINDOW))
                plain = window_hashes(value)
                for i in wanted(plain, plain != hashes):  # without placeholders both are the same
                    out.append((doc, i, plain[i].astype(np.int64), [], bool(enough[i]), WINDOW))
                for width in short if short is not None else [len(value)] if 0 < len(value) < WINDOW else []:
                    plain = window_hashes(value, width)
                    out += [(doc, i, plain[i].astype(np.int64), [], False, width) for i in wanted(plain, np.ones(len(plain), bool))]
            yield pd.DataFrame(out, columns=["id", "place", "window", "slots", "told", "width"])

    return texts.where("id IS NOT NULL").mapInPandas(find, "id long, place int, window long, slots array<long>, told boolean, width int")


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``doc_id``, ``item_id``, ``share`` of the item's windows found, ``changed``: whether other values fill its placeholders.

    The share is taken of all windows or of those with enough literal words, whichever is more.
    Items of fewer than five words are found as a whole, with the same values only.  Rows without an
    id and texts without words take no part; rows that repeat a document's id count as one document.
    """
    items = materialize(windows(benchmark.select(F.col("item_id").cast("long").alias("id"), "text")).distinct(), name="benchmark-windows")
    sizes = items.groupBy("id").agg(F.countDistinct("place").alias("n_all"), F.countDistinct(F.when(F.col("told"), F.col("place"))).alias("n_told"))
    short = tuple(r["width"] for r in items.where(F.col("width") < WINDOW).select("width").distinct().collect())
    only = None
    if items.count() <= SENT_WINDOWS:
        only = np.unique(items.select("window").distinct().toPandas()["window"].to_numpy(np.int64).view(np.uint64))
        if not len(only):
            only = np.zeros(1, np.uint64)
    found = windows(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), only, short).drop("told", "width")
    side = items.select(F.col("id").alias("item_id"), F.col("place").alias("item_place"), "window", F.col("slots").alias("item_slots"), "told")
    both = found.join(side, "window").select(
        F.col("id").alias("doc_id"), "item_id", (F.col("place") - F.col("item_place")).alias("shift"), "item_place", "told",
        F.arrays_zip(F.col("item_slots").alias("old"), F.col("slots").alias("new")).alias("slots"),
    )
    # Side by side at one shift there are at most twice as many rows as the item has windows.
    runs = both.groupBy("doc_id", "item_id", "shift").agg(F.collect_set(F.struct("item_place", "told", "slots")).alias("places"))
    every = F.flatten(F.col("places.slots"))
    runs = runs.withColumn("every", every).withColumn("uses", F.transform(F.array_distinct("every"), lambda s: F.struct(
        F.size(F.filter("every", lambda e: e == s)).alias("n"), s["new"].alias("new"), s["old"].alias("old"))))
    other = F.filter("uses", lambda u: u["old"] != u["new"])
    # A value of the item may stay or become its most frequent replacement.
    runs = runs.withColumn("other", other).withColumn("broken", F.transform(
        F.filter("other", lambda u: F.exists("other", lambda v: (v["old"] == u["old"]) & (F.struct(v["n"], v["new"]) > F.struct(u["n"], u["new"])))),
        lambda u: F.struct(u["old"].alias("old"), u["new"].alias("new"))))
    placed = runs.select("doc_id", "item_id", (F.size("other") > 0).alias("changed"), "broken", F.explode("places").alias("p"))
    wrong = F.size(F.filter("p.slots", lambda s: F.array_contains("broken", s)))
    best = placed.groupBy("doc_id", "item_id", F.col("p.item_place").alias("place")).agg(
        F.max(1 - wrong / WINDOW).alias("part"), F.max("p.told").alias("told"), F.max("changed").alias("changed"))
    whole = best.groupBy("doc_id", "item_id").agg(
        F.sum("part").alias("all"), F.sum(F.when(F.col("told"), F.col("part"))).alias("of_told"), F.max("changed").alias("changed"))
    share = F.greatest(F.col("all") / F.col("n_all"), F.when(F.col("n_told") > 0, F.col("of_told") / F.col("n_told")))
    return whole.join(sizes.withColumnRenamed("id", "item_id"), "item_id").where(share >= least_share).select("doc_id", "item_id", share.alias("share"), "changed")


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
