"""How two tokenizers cut the same texts: which tokens cover each other, and how often.

Both tokenizers' tokens are laid out over the bytes of a text.  For the start of every token
`pandas.merge_asof`, keyed by document, finds the other side's token that covers it.  Of two
tokens that overlap, the later start always lies within the other one, so the union of both
directions is every overlap.  Where tokens of both sides end together, a group ends.

How many documents link a pair of ids is counted over the whole corpus.  Texts are aligned in
blocks of a few megabytes, and a block lists each of its pairs once.  The counts therefore
travel once per block and pair, not once per token, and no pair can pile up in one task.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versiontrail.session import materialize

#: Texts are aligned in blocks of so many characters, or one text.
BLOCK_CHARS = 2_000_000
#: The tokens of so many characters, or of one text, are laid out at a time.
PART_CHARS = 200_000

#: How byte-level tokenizers cut a text before they merge bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The sign by which piece tokenizers write a space.
SPACE = "▁"

AFTER_WORD, AFTER_BLANK = re.compile(r"(?<=\S) "), re.compile(r"\s ")

ALIGNED = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, "
    "block long, links array<int>, pairs array<long>, held array<int>"
)


#: A task remembers the tokens of so many words.
KEPT_WORDS = 250_000


@dataclass
class Side:
    """One tokenizer: ``encode`` gives the ids of a space and each text, ``tokens`` the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]

    def __post_init__(self) -> None:
        self.sizes = np.array([len(t) for t in self.tokens], np.int64)


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write the 256 bytes."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return {chr(b if b in printable else next(others)): b for b in range(256)}


def byte_level_side(spec: str) -> Side:
    """A byte-level tokenizer from its JSON, whose ids stand in the order of its merges; special tokens are plain text."""
    parts = json.loads(spec)
    special, letters = {t["content"] for t in parts["added_tokens"]}, byte_letters()
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in parts["model"]["vocab"].items() if t not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Side(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], tokens)


def piece_side(model: bytes) -> Side:
    """A piece tokenizer, which puts a space before each text by itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = pieces.id_to_piece(list(range(pieces.get_piece_size())))
    tokens = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
    space = names.index(SPACE)
    return Side(lambda texts: [ids or [space] for ids in pieces.encode(texts, num_threads=1)], tokens)  # no text leaves the space alone


def share_sides(spark: SparkSession, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model", folder: str | None = None) -> Broadcast:
    """Send both tokenizer files (a few MB whatever the corpus) to the executors."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return spark.sparkContext.broadcast(tuple(open(os.path.join(folder, name), "rb").read() for name in (a, b)))


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of every pair of tokens that share a byte, by the start of the later one.

    Both frames hold ``doc``, ``start`` (ascending) and ``row``; both sides cover the same bytes.
    """
    a_first = pd.merge_asof(b, a, on="start", by="doc", suffixes=("_b", "_a"))
    b_first = pd.merge_asof(a, b, on="start", by="doc", suffixes=("_a", "_b"))
    # Tokens that start together are found in both directions and count once.
    later = a["start"].to_numpy()[a_first["row_a"].to_numpy()] != a_first["start"].to_numpy()
    rows_a = np.concatenate([b_first["row_a"].to_numpy(), a_first["row_a"].to_numpy()[later]])
    rows_b = np.concatenate([b_first["row_b"].to_numpy(), a_first["row_b"].to_numpy()[later]])
    return rows_a, rows_b


class Aligner:
    """Aligns a block of texts."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        most = max(len(a.tokens), len(b.tokens))
        # What follows an id: another of its group, the other side's part of the group, or the next group.
        self.written = [f"{i}{after}" for after in ",|;" for i in range(most)]
        self.most = most
        # No token of either side goes on from a word into a space, so words are encoded one by one and remembered.
        self.by_word = not any(re.search(rb"[^ ] ", t) for t in b.tokens)
        self.words: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})
        self.unlike: set[str] = set()

    def _parts(self, text: str) -> list[str]:
        """The text cut at spaces after a word; a space that follows another blank or stands first stays in its part."""
        if not self.by_word:
            return [text]
        return AFTER_WORD.split(text) if text[0] == " " or AFTER_BLANK.search(text) else text.split(" ")

    def _learn(self, parts: set[str]) -> None:
        """Encode parts; those that a side does not give back byte for byte are noted as unlike."""
        if len(self.words[0]) > KEPT_WORDS:
            for known in (*self.words, self.unlike):
                known.clear()
        new = list(parts if not self.words[0] else parts - self.words[0].keys())
        text = (" " + " ".join(new)).encode()  # a space and each part, as the sides encode them
        for side, known in zip((self.a, self.b), self.words):
            found = side.encode(new)
            ids = array("i", chain.from_iterable(found))
            if b"".join(map(side.tokens.__getitem__, ids)) != text:
                self.unlike.update(p for p, f in zip(new, found) if b"".join(map(side.tokens.__getitem__, f)) != b" " + p.encode())
            data, stops = ids.tobytes(), [0, *accumulate(map(len, found))]
            known.update(zip(new, (data[4 * i : 4 * j] for i, j in zip(stops, stops[1:]))))

    def _tokens(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """The ids of both sides per text, as 32-bit integers; none unless both give back the text's bytes."""
        parts = [self._parts(t) if t else [] for t in texts]
        every = set(chain.from_iterable(parts))
        if len(self.words[0]) > KEPT_WORDS or not self.words[0].keys() >= every:
            self._learn(every)
        first, second = self.words
        same = [not self.unlike or self.unlike.isdisjoint(p) for p in parts]
        return [(b"".join(map(first.__getitem__, p)), b"".join(map(second.__getitem__, p))) if s else (b"", b"") for p, s in zip(parts, same)]

    def align(self, texts: list[str], block: int) -> dict[str, pa.Array]:
        """The columns of ``ALIGNED`` for the texts, and a last row that lists the pairs of the block."""
        # The frames of all tokens are many times as large as the text, so they are built for a part of the block at a time.
        found = [self._align_part(texts[i:j]) for i, j in _runs([len(t) for t in texts], PART_CHARS)]
        counts, groups, keys = zip(*found) if found else ([np.zeros((4, 0), np.int64)], [[]], [np.zeros(0, np.int64)])
        counts, keys = np.concatenate(counts, axis=1), np.concatenate(keys)
        n_links = counts[3]
        link, pairs = pd.factorize(keys)
        doc = np.repeat(np.arange(len(texts)), n_links)
        held = np.bincount(pd.unique(doc * max(1, len(pairs)) + link) % max(1, len(pairs)), minlength=len(pairs))
        numbers = [pa.array(np.append(n, 0), pa.int64()) for n in counts]
        own = pa.ListArray.from_arrays(np.append(0, n_links.cumsum()).astype(np.int32), link.astype(np.int32))
        return dict(zip(("n_a", "n_b", "n_groups", "n_links"), numbers)) | {
            "groups": pa.array([*chain.from_iterable(groups), None], pa.string()),
            "block": pa.array(np.full(len(texts) + 1, block), pa.int64()),
            "links": pa.concat_arrays([own, pa.nulls(1, own.type)]),
            "pairs": pa.array([None] * len(texts) + [pairs], pa.list_(pa.int64())),
            "held": pa.array([None] * len(texts) + [held], pa.list_(pa.int32())),
        }

    def _align_part(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Per text the numbers of tokens of both sides, of groups and of links, and its groups; the pair of ids of every link, text by text."""
        found = self._tokens(texts)
        sides, frames = (self.a, self.b), []
        for side in (0, 1):
            counts = np.array([len(f[side]) for f in found]) // 4
            ids = np.frombuffer(b"".join(f[side] for f in found), np.int32).astype(np.int64)
            end = sides[side].sizes[ids].cumsum()
            frames.append(pd.DataFrame({
                "doc": np.repeat(np.arange(len(texts)), counts), "start": end - sides[side].sizes[ids], "row": np.arange(len(ids)), "id": ids, "end": end,
            }))
        a, b = frames
        rows_a, rows_b = overlaps(a[["doc", "start", "row"]], b[["doc", "start", "row"]])
        doc = a["doc"].to_numpy()[rows_a]
        keys = a["id"].to_numpy()[rows_a] << 32 | b["id"].to_numpy()[rows_b]
        ends = np.intersect1d(a["end"].to_numpy(), b["end"].to_numpy(), assume_unique=True)
        n_groups, groups = self._groups(a, b, ends, len(texts))
        counts = [np.bincount(side["doc"], minlength=len(texts)) for side in (a, b)]
        return np.stack([*counts, n_groups, np.bincount(doc, minlength=len(texts))]), groups, keys[np.argsort(doc, kind="stable")]

    def _groups(self, a: pd.DataFrame, b: pd.DataFrame, ends: np.ndarray, texts: int) -> tuple[np.ndarray, list[str]]:
        """Per text, the number of groups and their ids: ``a1,a2|b1;a3|b2,b3``."""
        group = np.concatenate([np.searchsorted(ends, side["end"].to_numpy()) for side in (a, b)])
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.argsort(group * 2 + side, kind="stable")
        group, side = group[order], side[order]
        ids, doc = np.concatenate([a["id"], b["id"]])[order], np.concatenate([a["doc"], b["doc"]])[order]
        last = np.append(side[1:] != side[:-1], True) if len(side) else np.zeros(0, bool)
        after = np.where(last, side + 1, 0)  # a part ends where the side changes: groups always hold both sides
        signs = list(map(self.written.__getitem__, (ids + after * self.most).tolist()))
        stops = np.searchsorted(doc, np.arange(texts + 1))
        n = np.bincount(doc[after == 2], minlength=texts)
        return n, ["".join(signs[i:j])[:-1] for i, j in zip(stops, stops[1:])]


def align_documents(docs: DataFrame, shared: Broadcast | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id`` and the columns of ``ALIGNED`` per row of ``docs``, and one row per block.

    ``n_a`` and ``n_b`` count the tokens, ``groups`` lists the ids between common ends and ``links``
    names the overlapping pairs by their place in the block's ``pairs``.  Null and empty texts, and
    texts that a tokenizer does not give back byte for byte, have no tokens.  Rows are aligned one by
    one, so null or repeated ids keep their rows; other columns are not read.  Write the result
    before using it twice: blocks are numbered by task.
    """
    shared = shared or share_sides(docs.sparkSession)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec, model = shared.value
        aligner = Aligner(byte_level_side(spec.decode()), piece_side(model))
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in _blocks(batch, block_chars):
                ids = pa.concat_arrays([part["doc_id"], pa.nulls(1, part["doc_id"].type)])
                yield pa.RecordBatch.from_pydict({"doc_id": ids, **aligner.align([t or "" for t in part["text"].to_pylist()], block)})
                block += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {ALIGNED}")


def _blocks(batch: pa.RecordBatch, chars: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a bounded sum of text, or one row."""
    for start, stop in _runs(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False), chars):
        yield batch.slice(start, stop - start)


def _runs(sizes: Sequence[int], most: int) -> list[tuple[int, int]]:
    """Where to cut a row of texts of these sizes into runs of about ``most`` characters, or of one text."""
    run = np.cumsum(sizes, dtype=np.int64) // most
    stops = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(run)]
    return [(start, stop) for start, stop in zip(stops, stops[1:]) if start < stop]


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, ``documents``, ``best``: how many documents link two ids, and whether no partner of ``a`` has more."""
    listed = aligned.where("pairs IS NOT NULL").select(F.explode(F.arrays_zip("pairs", "held")).alias("p"))
    counts = listed.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.held").alias("documents"))
    counts = counts.select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(F.lit(2**32 - 1)).alias("b"), "documents")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def count_links(aligned: DataFrame) -> DataFrame:
    """The document rows of a written ``align_documents``, with ``n_best`` and ``count_sum`` in place of the links.

    ``count_sum`` adds up how many documents of the corpus hold each link of a document; ``n_best``
    counts the links whose pair is the most widely held one of its first id, ties included.
    """
    listed = aligned.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs")).alias("place", "p"))
    pair = F.shiftleft("a", 32).bitwiseOR(F.col("b"))
    counted = listed.join(pair_counts(aligned).withColumn("pair", pair), F.col("p.pairs") == F.col("pair"))
    documents = aligned.where("pairs IS NULL").drop("pairs", "held")
    kept = [f for f in documents.schema.fields if f.name not in ("links", "block")]

    def add(rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((len(counts), 2), np.int64)
        table[counts["place"]] = counts[["documents", "best"]]
        sums = [table[links].sum(axis=0) for links in rows["links"]]
        count_sum, n_best = np.array(sums, np.int64).reshape(-1, 2).T
        return rows[[f.name for f in kept]].assign(n_best=n_best, count_sum=count_sum)

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_best long, count_sum long"])
    counts = counted.select(F.col("block").alias("block"), "place", "documents", "best")  # a new column keeps the two sides apart
    return documents.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(add, schema)


def alignment_digests(spark, sf_dir: str) -> DataFrame:
    """Align the byte-level and the piece tokenizer on every document; groups are given by their digest."""
    aligned = align_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    written = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"), name="alignment")
    return count_links(written).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
