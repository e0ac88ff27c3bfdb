"""BPE encoding and decoding that encodes what documents share only once.

Texts are cut where a rolling hash of the last bytes says so, so a passage copied
into another document is cut at the same places there.  Documents are grouped by
their smallest chunk hash, which brings copies to the same task; a task keeps the ids
of the chunks it has met and encodes each once.  A cut may split a word, so a chunk
keeps only the ids of its whole words, and the words at each join are encoded again,
over as many chunks as it takes to reach white space on both sides.  From there on
the ids agree with those of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versiontrail.llm.encoding import TextEncoder, encoder_of, share_tokenizer

#: A cut falls on one byte in so many.
CHUNK_BYTES = 1024
#: The rolling hash covers so many bytes (a power of two).
HASHED_BYTES = 16
#: A task keeps chunks up to so many characters in all.
KEPT_CHARS = 8_000_000

_FACTOR = 0x9E3779B97F4A7C15


def rolling_hash(data: np.ndarray, width: int = HASHED_BYTES) -> np.ndarray:
    """The hash of every ``width`` bytes in a row, as uint64; shorter data has none."""
    value, factor, span = data.astype(np.uint64) + np.uint64(1), _FACTOR, 1
    while span < width:
        if len(value) <= span:
            return value[:0]
        value = value[:-span] * np.uint64(factor) + value[span:]
        factor, span = factor * factor % 2**64, span * 2
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


def cut(text: str, chunk_bytes: int = CHUNK_BYTES) -> tuple[list[str], int]:
    """The chunks of a text, which join up to it, and the smallest hash at a cut (0: no cut)."""
    data = text.encode()
    hashes = rolling_hash(np.frombuffer(data, np.uint8))
    at = np.flatnonzero(hashes % np.uint64(chunk_bytes) == 0)
    if not len(at):
        return [text], 0
    ends = at + HASHED_BYTES
    raw = np.frombuffer(data + b" ", np.uint8)
    while len(inside := np.flatnonzero(raw[ends] & 0xC0 == 0x80)):  # never within a character
        ends[inside] += 1
    ends = [0, *np.unique(ends).tolist(), len(data)]
    return [data[a:b].decode() for a, b in zip(ends, ends[1:]) if a < b], int(hashes[at].min() >> np.uint64(1))


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers the chunks."""

    def __init__(self, encoder: TextEncoder, kept_chars: int = KEPT_CHARS, chunk_bytes: int = CHUNK_BYTES):
        self.encoder, self.kept_chars, self.chunk_bytes = encoder, kept_chars, chunk_bytes
        self.known: dict[str, tuple[str, bytes, str] | None] = {}
        self.size = 0

    def parts(self, chunk: str) -> tuple[str, bytes, str] | None:
        """What stands before the chunk's first blank, the ids between, what stands after its last blank."""
        if chunk not in self.known:
            first, last = chunk.find(" "), chunk.rfind(" ")
            found = None if first < 0 else (chunk[:first], self.encoder.encode(chunk[first:last]), chunk[last:])
            if self.size > self.kept_chars:
                self.known.clear()
                self.size = 0
            self.known[chunk] = found
            self.size += len(chunk)
        return self.known[chunk]

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text."""
        if not text or not self.encoder.by_word:  # joins of other tokenizers never surely agree
            return self.encoder.encode(text)
        ids, open_text = [], []
        for chunk in cut(text, self.chunk_bytes)[0]:
            parts = self.parts(chunk)
            if parts is None:  # no blank: the join reaches into the next chunk
                open_text.append(chunk)
                continue
            before, inner, after = parts
            ids += [self.encoder.encode("".join([*open_text, before])), inner]
            open_text = [after]
        return b"".join([*ids, self.encoder.encode("".join(open_text))])


def encode_documents(docs: DataFrame, shared: Broadcast | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids and decoded text of every row: ``doc_id``, ``ids`` (binary, see ``ID_TYPE``), ``decoded``.

    Null and empty texts have no ids and decode to an empty text.  Rows are encoded one
    by one, so null or repeated ids keep their rows; other columns are not read.
    Copies are brought together by a rebalance, which splits groups too large for a task.
    """
    shared = shared or share_tokenizer(docs.sparkSession)

    @F.pandas_udf("long")
    def copies_key(texts: pd.Series) -> pd.Series:
        return pd.Series([cut(t)[1] or hash_of_start(t) if t else 0 for t in texts], dtype="int64")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with encoder_of(shared) as encoder:
            chunks = ChunkEncoder(encoder)
            for batch in batches:
                for part in by_size(batch):
                    ids = [chunks.encode(t) for t in part["text"]]
                    yield pd.DataFrame({"doc_id": part["doc_id"], "ids": ids, "decoded": [encoder.decode(i) for i in ids]})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    near = rows.withColumn("copies", copies_key("text")).hint("rebalance", "copies")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return near.select("doc_id", "text").mapInPandas(encode, f"doc_id {kind}, ids binary, decoded string")


def hash_of_start(text: str) -> int:
    """A key for texts too short to be cut, equal in every worker."""
    return int.from_bytes(text.encode()[:8], "little") >> 1


def by_size(batch: pd.DataFrame, chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Parts of a batch with a bounded sum of text, or one row."""
    if len(batch):
        part = batch["text"].str.len().fillna(0).cumsum() // chars
        for _, rows in batch.groupby(part.to_numpy()):
            yield rows


def encoding_digests(spark, sf_dir: str) -> DataFrame:
    """Length and digests of every document's ids and decoded text, to compare encoders by."""
    found = encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
