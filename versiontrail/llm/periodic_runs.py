"""Find and collapse passages that repeat themselves word for word, over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are the same) that
holds at least two periods and that no neighbouring word extends.  If a run starts at ``i``,
the same words start at ``i`` and at ``i + q``, and they differ in the word before and the word
after: a maximal pair.  A maximal pair of ``L`` common words whose distance is at most ``L`` is
a run of ``L`` plus the distance, with nothing left to extend.

Maximal pairs are read off the tree of LCP intervals, bottom up.  An interval lists the places
that share the same ``L`` words, in order, and every place belongs to the class of the word on its
left.  Where intervals are joined, new neighbours of different classes make a pair.  Only neighbours
matter: a third place between two that lie at most ``L`` apart would give the run a smaller period.
Smaller lists go into larger ones, so a text of n words costs O(n log n) steps whatever it repeats.

Runs have a least length, so only places whose first few words occur twice enter the tree.
Most texts have none, and cost one sort.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from operator import neg

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versiontrail.llm.chunk_encoding import by_size

#: Runs of fewer words are ordinary speech.
LEAST_WORDS = 12

RUNS = "array<struct<start: long, length: long, period: long>>"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, which only ASCII white space splits."""
    return (text or "").encode().split()


class Places:
    """The places of one interval in order; adding one at either end is cheap, as long runs do."""

    __slots__ = ("low", "high")

    def __init__(self, place: int):
        self.low: list[int] = []  # negated, so that the smallest place stands last
        self.high = [place]

    def __len__(self) -> int:
        return len(self.low) + len(self.high)

    def __iter__(self) -> Iterator[int]:
        yield from self.high
        yield from map(neg, self.low)

    def add(self, place: int) -> None:
        if place > self.high[0]:
            insort(self.high, place)
        else:
            insort(self.low, -place)

    def around(self, place: int) -> tuple[int | None, int | None]:
        """The neighbours of a place in the list."""
        low, high = self.low, self.high
        if place >= high[0]:
            at = bisect_left(high, place)
            before = high[at - 1] if at else -low[0] if low else None
            return before, high[at + 1] if at + 1 < len(high) else None
        at = bisect_left(low, -place)
        return -low[at + 1] if at + 1 < len(low) else None, -low[at - 1] if at else high[0]


def maximal_pairs(order: list[int], shared: list[int], words: list[int], least: int) -> list[tuple[int, int, int]]:
    """Start, length and period of the runs among places that share their first words.

    ``order`` sorts the places by the words that follow them, and ``shared`` counts the words that each has in common
    with the one before.  ``words`` numbers the words of the text and ends in a number of no word.
    """
    found, open_intervals = set(), []

    def put(interval: list, places: Places) -> None:
        held, new = interval[1], interval[2]
        if len(held) < len(places):
            interval[1], held, places = places, places, held
        for place in places:
            held.add(place)
            new.append(place)

    def close(interval: list) -> Places:
        length, held, new = interval
        for place in new:
            before, after = held.around(place)
            for i, j in ((before, place), (place, after)):
                if i is None or j is None or j - i > length or j - i + length < least:
                    continue
                if words[i + length] != words[j + length] and (i == 0 or words[i - 1] != words[j - 1]):
                    found.add((i, j - i + length, j - i))
        return held

    for place, common in zip(order, [*shared[1:], 0]):
        places = Places(place)
        while open_intervals and open_intervals[-1][0] > common:
            interval = open_intervals.pop()
            put(interval, places)
            places = close(interval)
        if open_intervals and open_intervals[-1][0] == common:
            put(open_intervals[-1], places)
        elif common:
            open_intervals.append([common, places, []])
    return sorted(found)


def _ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of every word, of every two words in a row, of every four and so on, until no two places are alike.

    A text that ends earlier ranks first.
    """
    ranks, span, n = [words], 1, len(words)
    while ranks[-1].max() < n:
        ahead = np.zeros(n, np.int64)
        ahead[:-span] = ranks[-1][span:]
        ranks.append(np.unique(ranks[-1] * (n + 1) + ahead, return_inverse=True)[1] + 1)
        span *= 2
    return ranks


def _common(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words follow alike from the places ``a`` and ``b``."""
    n, same = len(ranks[0]), np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        i, j = a + same, b + same
        inside = np.maximum(i, j) + (1 << k) <= n
        i, j = np.minimum(i, n - 1), np.minimum(j, n - 1)
        same += (inside & (ranks[k][i] == ranks[k][j])).astype(np.int64) << k
    return same


def _repeated(words: list[bytes], width: int) -> np.ndarray:
    """Places whose next ``width`` words occur elsewhere too, and few others."""
    n = len(words) - width + 1
    if n < 2:
        return np.zeros(0, np.int64)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    value = hashes[:n].copy()
    for i in range(1, width):
        value = (value ^ (value >> np.uint64(29))) * _FACTOR + hashes[i : i + n]
    order = np.argsort(value)
    same = np.diff(value[order]) == 0
    return order[np.append(same, False) | np.append(False, same)]


def runs_of(words: list[bytes], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of ``least`` words or more, by start and period."""
    width = -(-least // 2)  # of two periods and more, the first half comes again
    places = _repeated(words, width)
    if not len(places):
        return []
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], np.int64)
    ranks = _ranks(ids)
    order = places[np.argsort(ranks[-1][places])]
    shared = np.append(0, _common(ranks, order[:-1], order[1:]))
    shared[shared < width] = 0
    return maximal_pairs(order.tolist(), shared.tolist(), [*ids.tolist(), 0], least)


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: of each run its first period stays, unless another run repeats it."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, repeats in zip(words, change.cumsum().tolist()) if not repeats]


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its ``runs`` by start and period, and the text ``collapsed``, its words joined by spaces.

    Null and empty texts have no runs and collapse to an empty text.  Rows are read one by one, so
    null or repeated ids keep their rows; other columns are not read.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in by_size(batch):
                out = []
                for text in part["text"]:
                    words = words_of(text)
                    runs = runs_of(words, least)
                    out.append(([dict(zip(("start", "length", "period"), r)) for r in runs], b" ".join(collapse(words, runs)).decode()))
                yield pd.DataFrame(out, columns=["runs", "collapsed"]).assign(doc_id=part["doc_id"].to_numpy())[["doc_id", "runs", "collapsed"]]

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(find, f"doc_id {kind}, runs {RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    # Of equally long runs the first counts, then the one with the smallest period.
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    found = collapse_runs(docs).withColumns({"best": F.array_max(order), "lines": F.concat_ws("", F.transform(lines, lambda x: F.concat(x, F.lit("\n"))))})
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("(1000 * best.length) div -best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
