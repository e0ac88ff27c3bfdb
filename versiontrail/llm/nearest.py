"""Exact nearest neighbours by a block matrix join of vectors.

Queries and candidates are dealt into blocks; every pair of blocks is one tile.  A tile
multiplies the vectors as 8-bit integers, which gives each cosine within a known error.
Only pairs that the error still allows among the nearest are computed again from the
original vectors in double precision.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Vectors in a block of queries and in one of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 2_000, 10_000


def usable(vector: Column) -> Column:
    """Neither null, nor zero, nor with a component that is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, their scales, and how far each is off (Euclidean)."""
    unit = vectors / np.abs(vectors).max(1, keepdims=True)
    unit /= np.sqrt((unit**2).sum(1, keepdims=True))
    scale = np.abs(unit).max(1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.sqrt(((unit - whole * scale[:, None]) ** 2).sum(1))


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """In double precision, summed in one order, so that equal vectors score alike."""
    dot = np.einsum("ij,j->i", vectors, query)
    return dot / (np.sqrt(np.einsum("ij,ij->i", vectors, vectors)) * np.sqrt(np.einsum("j,j->", query, query)))


def nearest_in_tile(query_ids, queries, ids, vectors, k: int) -> list[tuple[int, int, float]]:
    """``(query, vector, cosine)`` of the ``k`` nearest candidates of each query, never itself."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Of equal vectors only the k + 1 smallest ids can be among the nearest.
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    place = pd.Series(same.ravel()).groupby(same.ravel()).cumcount().to_numpy()
    ids, vectors = ids[place <= k], vectors[place <= k]
    (qa, sa, ea), (qb, sb, eb) = quantise(queries), quantise(vectors)
    kind = np.float32 if queries.shape[1] * 127**2 < 2**24 else np.float64  # products of 8-bit integers stay exact
    qb = qb.astype(kind).T
    out = []
    for start in range(0, len(queries), 256):
        part = slice(start, start + 256)
        near = (qa[part].astype(kind) @ qb) * sa[part, None] * sb
        off = ea[part, None] * (1 + eb) + eb + 1e-6
        near[query_ids[part, None] == ids] = -np.inf
        low = near - off
        sure = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(near), -np.inf)
        maybe = (near + off >= sure[:, None]) & (near > -np.inf)
        for i, row in enumerate(maybe, start):
            at = np.flatnonzero(row)
            best = heapq.nsmallest(k, zip((-cosines(queries[i], vectors[at])).tolist(), ids[at].tolist()))
            out += [(int(query_ids[i]), vec, -score) for score, vec in best]
    return out


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id``, ``score``: the ``k`` candidates of largest cosine.

    Ties go to the smaller id; a candidate with the query's id is left out.  Vectors that are
    not ``usable`` take no part, and vectors of another length are never compared.
    """
    named = lambda df: df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(usable(F.col("v")) & F.col("id").isNotNull())
    queries, candidates = named(queries), named(candidates)
    rows, columns = -(-queries.count() // QUERY_BLOCK) or 1, -(-candidates.count() // CANDIDATE_BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = queries.select("id", "v", F.size("v").alias("size"), block(rows).alias("i"), every(columns).alias("j"))
    right = candidates.select("id", "v", F.size("v").alias("size"), block(columns).alias("j"), every(rows).alias("i"))

    def tile(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = nearest_in_tile(a["id"].to_numpy(), np.stack(a["v"]), b["id"].to_numpy(), np.stack(b["v"]), k) if len(a) and len(b) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ("size", "i", "j")
    tiles = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(tile, "query_id long, vec_id long, score double")
    ranked = tiles.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors.where("vec_id % 50 = 0"), vectors)
