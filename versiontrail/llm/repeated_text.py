"""Remove every byte covered by a long string that also starts somewhere else in the corpus.

The suffixes of the corpus are compared as in a difference-cover sort, by a sample first and
the rest from it, but only as far as the wanted length:

1. Sample.  Of the positions in every ``LENGTH`` bytes the one with the smallest hash of the
   following ``GRAM`` bytes is an anchor.  Equal strings have their anchor at the same place,
   as equal suffixes share a position of a difference cover.  About one position in 140 is one.
2. Name.  The string starts that share an anchor form a block.  An anchor that occurs once
   cannot lie in a repeated string, and blocks that are equal as a whole repeat as a whole.
3. Merge.  One block of each remaining kind goes to the task of its anchor, where the strings
   of ``LENGTH`` bytes at all its starts are sorted and neighbours are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versiontrail.llm.chunk_encoding import by_size, rolling_hash
from versiontrail.session import materialize

LENGTH = 400
#: Bytes that the hash of an anchor covers, a power of two.
GRAM = 128
#: Blocks compared in one task.
TASK_BLOCKS = 20_000
#: An anchor with more kinds of blocks is compared start by start, over many tasks.
HOT_BLOCKS = 20_000

_PLACE = np.uint64(2**27 - 1)
#: Longer data is searched in stretches of so many places, fewer than ``_PLACE`` can tell apart.
STRETCH = 2**26


def _least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` values in a row, the place of the smallest, the first of equals."""
    n = len(hashes) - width + 1
    if n > STRETCH:
        return np.concatenate([_least_places(hashes[i : i + STRETCH + width - 1], width) + i for i in range(0, n, STRETCH)])
    keys = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
    rows = np.concatenate([keys, np.full(-len(keys) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    from_left = np.minimum.accumulate(rows, axis=1).ravel()
    from_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(from_right[:n], from_left[width - 1 : width - 1 + n]) & _PLACE).astype(np.int64)


def blocks_of(texts: list[bytes], length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """``text, low, high, anchor, block``: starts ``low`` to ``high`` of a text share an anchor.

    ``anchor`` is the hash at the anchor and ``block`` that of all bytes the strings at these starts cover.
    """
    data = b"".join(texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    hashes = rolling_hash(np.frombuffer(data, np.uint8), gram)
    place = _least_places(hashes, length - gram + 1)
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts)), np.maximum(sizes - length + 1, 0))  # the starts that leave room for a string
    begins = ends - sizes
    counts = np.maximum(sizes - length + 1, 0)
    start = np.arange(len(text)) + np.repeat(begins - (np.cumsum(counts) - counts), counts)
    if not len(start):
        return (np.zeros(0, np.int64),) * 5
    at = place[start]
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])]))
    last = np.concatenate([first[1:], [len(start)]]) - 1
    low, high, text = start[first], start[last], text[first]
    block = [xxhash.xxh3_64_intdigest(data[a : b + length]) for a, b in zip(low.tolist(), high.tolist())]
    return text, low - begins[text], high - begins[text], hashes[at[first]].view(np.int64), np.array(block, np.uint64).view(np.int64)


def start_names(covered: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The name of the string at every start of some blocks, and each name's block."""
    data = np.frombuffer(b"".join(covered), np.uint8)
    sizes = np.array([len(c) for c in covered], np.int64)
    counts = sizes - length + 1
    block = np.repeat(np.arange(len(covered)), counts)
    start = np.arange(len(block)) + np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts)
    names, at, left = np.zeros(len(start), np.uint64), 0, length
    while left:  # hashes of powers of two, the last one overlapping nothing
        part = 1 << left.bit_length() - 1
        values = rolling_hash(data, part)
        names = (names ^ (names >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25) + values[start + at]
        at, left = at + part, left - part
    return names ^ (names >> np.uint64(32)), block


def _runs(names: np.ndarray, block: np.ndarray, lows: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``block, low, high`` of neighbouring starts whose name occurs more than once."""
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    repeated = np.zeros(len(names), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    first_of = np.searchsorted(block, block)
    at = np.flatnonzero(repeated)
    if len(at):
        breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(block[at]) > 0)) + 1
        for run in np.split(at, breaks):
            offset = lows[block[run[0]]] - first_of[run[0]]
            yield block[run[0]], run[0] + offset, run[-1] + offset


def repeated_starts(docs: DataFrame) -> DataFrame:
    """``doc_id, low, high``: the strings at these byte positions of the document start elsewhere too."""

    def find_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in by_size(batch):
                text, low, high, anchor, block = blocks_of([(t or "").encode() for t in part["text"]])
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy()[text], "low": low, "high": high, "anchor": anchor, "block": block})

    blocks = materialize(docs.mapInPandas(find_blocks, "doc_id long, low int, high int, anchor long, block long"), name="blocks")
    kinds = blocks.groupBy("anchor", "block").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "low", "high")).alias("one"))
    # Only anchors met more than once matter; of their blocks those met more than once repeat as a whole.
    anchors = kinds.groupBy("anchor").agg(F.sum("n").alias("met"), F.count("*").alias("kinds")).where("met > 1")
    kinds = materialize(kinds.join(anchors, "anchor"), name="block-kinds")
    whole = blocks.join(kinds.where("n > 1").select("anchor", "block"), ["anchor", "block"]).select("doc_id", "low", "high")

    wanted = kinds.where("kinds > 1").select("one.*", "anchor", (F.col("kinds") > HOT_BLOCKS).alias("hot"))
    by_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high", "anchor", "hot")).alias("blocks"))

    def take_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in by_size(batch):
                out = []
                for doc_id, text, found in zip(part["doc_id"], part["text"], part["blocks"]):
                    data = text.encode()
                    out += [(doc_id, b["low"], b["anchor"], b["hot"], data[b["low"] : b["high"] + LENGTH]) for b in found]
                yield pd.DataFrame(out, columns=["doc_id", "low", "anchor", "hot", "covered"])

    covered = docs.join(by_doc, "doc_id").mapInPandas(take_bytes, "doc_id long, low int, anchor long, hot boolean, covered binary")
    covered = materialize(covered, name="open-blocks")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        names, block = start_names(list(part["covered"]))
        found = [(part["doc_id"].iat[b], low, high) for b, low, high in _runs(names, block, part["low"].to_numpy(np.int64))]
        return pd.DataFrame(found, columns=["doc_id", "low", "high"]).astype({"doc_id": "int64", "low": "int32", "high": "int32"})

    tasks = max(1, covered.where("NOT hot").count() // TASK_BLOCKS)
    near = covered.where("NOT hot").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks))).applyInPandas(compare, "doc_id long, low int, high int")
    return whole.unionByName(near).unionByName(_compare_hot(covered.where("hot")))


def _compare_hot(covered: DataFrame) -> DataFrame:
    """As the comparison in one task, with the names of all starts dealt out by name."""

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                names, block = start_names(list(batch["covered"]))
                start = np.arange(len(block)) - np.searchsorted(block, block) + batch["low"].to_numpy(np.int64)[block]
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[block], "start": start, "name": names.view(np.int64)})

    starts = covered.mapInPandas(name, "doc_id long, start int, name long")
    repeated = starts.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    return starts.join(repeated, "name").select("doc_id", F.col("start").alias("low"), F.col("start").alias("high"))


def cut_out(text: bytes, starts) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of a text, and the spans removed from it."""
    spans: list[tuple[int, int]] = []
    for low, high in sorted(starts):
        if spans and low <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], high + LENGTH))
        else:
            spans.append((low, high + LENGTH))
    edges = [0, *(e for s in spans for e in s), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), spans


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, ``removed`` (array of ``start, end`` in bytes), ``kept`` (binary).

    Texts count as UTF-8; null is empty.  A string that occurs twice within one document is
    removed at both places.  Rows without an id are returned whole and compared with nothing;
    rows that repeat an id should repeat its text, and then repeat each other.
    """
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    starts = repeated_starts(known.where("doc_id IS NOT NULL AND octet_length(text) >= " + str(LENGTH)))
    by_doc = starts.groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("starts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in by_size(batch):
                texts = [(t or "").encode() for t in part["text"]]
                done = [cut_out(t, [] if s is None else [(x["low"], x["high"]) for x in s]) for t, s in zip(texts, part["starts"])]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"], "n_bytes": [len(t) for t in texts],
                    "removed": [[{"start": a, "end": b} for a, b in spans] for _, spans in done], "kept": [k for k, _ in done],
                })

    return known.join(by_doc, "doc_id", "left").mapInPandas(cut, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")


def repeated_text_removed(spark, sf_dir: str) -> DataFrame:
    """What removing repeated strings takes from every document, with a digest of what is left."""
    found = remove_repeated(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
