"""Token ids as directly addressable codes.

An id is split into chunks of a few bits.  Level 0 holds the lowest chunk of every id,
level 1 the next chunk of those ids that need one, and so on.  A bitmap per level says
which ids go on, and a rank directory counts the set bits up to every 512th id, so any
single id is found with one look at each level, without decoding its neighbours.

The codes lie in segments of whole documents, one row each of a Parquet table, which any
store that Spark writes to can hold.  Segments follow the order of document ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versiontrail.llm.encoding import ID_TYPE, encoder_of, share_tokenizer
from versiontrail.session import scratch_path

#: Bits of an id held by each level; the last takes what is left of 32 bits.
LEVEL_BITS = (8, 8, 16)
#: A rank directory has an entry for so many ids.
RANK_EVERY = 512
#: A segment is closed at so many ids; a longer document has one of its own.
SEGMENT_IDS = 500_000
#: Ends every document.
END_ID = 1

SEGMENT_SCHEMA = "part int, segment int, part_start long, n_ids long, doc_ids array<long>, lengths array<long>, codes binary"


def pack(ids: np.ndarray) -> bytes:
    """The codes of some ids: a count, then for each level its chunks, bitmap and rank directory."""
    rest, out = ids.astype(np.uint32), [np.array([len(ids)], "<u8").tobytes()]
    for bits in LEVEL_BITS:
        out.append((rest & np.uint32(2**bits - 1)).astype("<u2" if bits > 8 else "u1").tobytes())
        if bits == LEVEL_BITS[-1]:
            break
        rest = rest >> np.uint32(bits)
        more = rest > 0
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_EVERY), dtype="<u4") if len(more) else np.zeros(0, "<u4")
        out += [np.packbits(more, bitorder="little").tobytes(), (np.cumsum(counts) - counts).astype("<u4").tobytes()]
        rest = rest[more]
    return b"".join(out)


class PackedIds:
    """Reads codes written by ``pack``: all of them, or the id at any place."""

    def __init__(self, codes: bytes):
        n, at, self.levels = int(np.frombuffer(codes, "<u8", 1)[0]), 8, []
        self.n = n
        for bits in LEVEL_BITS:
            kind = np.dtype("<u2" if bits > 8 else "u1")
            chunks, at = np.frombuffer(codes, kind, n, at), at + n * kind.itemsize
            if bits == LEVEL_BITS[-1]:
                self.levels.append((bits, chunks, None, None))
                break
            bitmap, at = np.frombuffer(codes, "u1", -(-n // 8), at), at + -(-n // 8)
            ranks, at = np.frombuffer(codes, "<u4", -(-n // RANK_EVERY), at), at + 4 * -(-n // RANK_EVERY)
            self.levels.append((bits, chunks, bitmap, ranks))
            n = int(np.unpackbits(bitmap, count=n, bitorder="little").sum()) if n else 0

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = shift = 0
        for bits, chunks, bitmap, ranks in self.levels:
            value |= int(chunks[i]) << shift
            if bitmap is None or not bitmap[i // 8] >> (i % 8) & 1:
                break
            block = i // RANK_EVERY
            before = np.unpackbits(bitmap[block * RANK_EVERY // 8 : i // 8 + 1], bitorder="little")
            i, shift = int(ranks[block]) + int(before[: i - block * RANK_EVERY].sum()), shift + bits
        return value

    def all(self) -> np.ndarray:
        """Every id, in order."""
        value = None
        for (_, chunks, bitmap, _), shift in reversed(list(zip(self.levels, np.cumsum([0, *LEVEL_BITS])))):
            level = chunks.astype(np.uint32) << np.uint32(shift)
            if bitmap is not None:
                level[np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)] |= value
            value = level
        return value


def write_token_table(
    docs: DataFrame, path: str, shared: Broadcast | None = None, id_col: str = "doc_id", text_col: str = "text", segment_ids: int = SEGMENT_IDS
) -> None:
    """Encode every text, end it with ``END_ID`` and write the codes in order of document ids.

    Null and empty texts hold the end id alone.  Rows with a repeated id stay, next to each
    other; rows without an id come first.  One shuffle sorts the texts; they are encoded after it.
    """
    shared = shared or share_tokenizer(docs.sparkSession)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        end = np.array([END_ID], ID_TYPE).tobytes()
        doc_ids, coded, size, start, segment = [], [], 0, 0, 0

        def close() -> pd.DataFrame:
            lengths = [len(c) // 4 for c in coded]
            codes = pack(np.frombuffer(b"".join(coded), ID_TYPE))
            return pd.DataFrame([(part, segment, start, size, doc_ids, lengths, codes)], columns=["part", "segment", "part_start", "n_ids", "doc_ids", "lengths", "codes"])

        with encoder_of(shared) as encoder:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                    ids = encoder.encode(text) + end
                    if coded and size + len(ids) // 4 > segment_ids:
                        yield close()
                        doc_ids, coded, start, size, segment = [], [], start + size, 0, segment + 1
                    doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                    coded.append(ids)
                    size += len(ids) // 4
            if coded:
                yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    in_order = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    in_order.mapInPandas(encode, SEGMENT_SCHEMA).write.parquet(path)


def read_token_table(segments: DataFrame) -> DataFrame:
    """Every document with its ids: ``doc_id``, ``start`` (ids of all documents before it), ``ids`` (binary).

    What a part of the table starts at is the sum of the parts before it.  There is one
    part per task that wrote the table, so these sums are small whatever the corpus.
    """
    spark = segments.sparkSession
    sizes = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    starts, total = [], 0
    for row in sizes:
        starts.append((row["part"], total))
        total += row["n"]
    offsets = spark.createDataFrame(starts, "part int, before long")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = PackedIds(row.codes).all().astype(ID_TYPE)
                ends = np.cumsum(np.asarray(row.lengths, np.int64))
                begins = ends - row.lengths
                yield pd.DataFrame({
                    "doc_id": pd.array([None if i is None or i != i else int(i) for i in row.doc_ids], "Int64"),
                    "start": row.before + row.part_start + begins,
                    "ids": [ids[a:b].tobytes() for a, b in zip(begins, ends)],
                })

    found = segments.join(F.broadcast(offsets), "part").select("before", "part_start", "doc_ids", "lengths", "codes")
    return found.mapInPandas(decode, "doc_id long, start long, ids binary")


def token_at(segments: DataFrame, part: int, segment: int, place: int) -> int:
    """The id at one place of one segment; only that segment is read."""
    row = segments.where((F.col("part") == part) & (F.col("segment") == segment)).select("codes").first()
    return PackedIds(bytes(row["codes"]))[place]


def token_file_index(spark, sf_dir: str) -> DataFrame:
    """Write the corpus as a token table, read it back, and list where each document lies with its checksum."""
    path = scratch_path(spark, "tokens")
    write_token_table(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    found = read_token_table(spark.read.parquet(path))
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
