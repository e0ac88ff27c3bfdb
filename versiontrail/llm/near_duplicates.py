"""Near duplicates: documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

One hash function orders all shingles, and the 32 smallest of a document are its sketch.

1. Documents with equal sets become one class, so exact copies cost nothing further.
2. Inverted lists of the sketch values bring similar classes together.  Similar documents
   share ten values or more, so each document is entered under its rarest shared values only;
   passages that many texts quote fall out.
3. In each list every member is compared with one hub, the member with the most widely held
   values; the sketch of the union estimates their similarity.  Members not far from their hubs form a family.
   A hub made of other passages than two similar members is far from both.  So where a list holds several
   families, their sketches are compared with each other too, and families with similar members become one.
4. Each member's full set is compared with that of its family's pivot.  The members that do
   not reach the threshold are then compared with all others of the family, in blocks.

Step 4 confirms every link on full sets.  No step writes out all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versiontrail.llm.components import components
from versiontrail.session import materialize

WORDS = 5
#: Documents are linked if 100 * common >= 75 * all shingles of both.
LEAST_PERCENT = 75
SKETCH = 32
#: Similar documents share so many sketch values; fewer have a chance of one in ten million.
SHARED = 10
#: Documents with a lower estimated similarity do not make a family: fewer than ``SHARED`` of the union's smallest hashes are in both.
FAMILY = 0.3
#: Members of a family or list in one block.
BLOCK = 2_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct shingle hashes; a text of fewer words is one shingle, one without words has none."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z changes, only ASCII white space splits
    if not words:
        return np.zeros(0, np.uint64)
    values = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = (out ^ (out >> np.uint64(29))) * _FACTOR + values[i : i + len(out)]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(out ^ (out >> np.uint64(32)))


def similar(common, a, b):
    """Whether sets of sizes ``a`` and ``b`` with so many shingles in common are linked."""
    return 100 * common >= LEAST_PERCENT * (a + b - common)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(t) for t in batch["text"]]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "n": [len(s) for s in sets], "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
            "sketch": [s[:SKETCH].astype(np.int64) for s in sets],
        })


def _families(classes: DataFrame) -> DataFrame:
    """``doc_id``, ``family``, ``pivot``, ``members`` of the classes that may have a similar one."""
    entries = classes.select("doc_id", F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    held = entries.groupBy("value").agg(F.count("*").alias("held")).where("held > 1")
    own = Window.partitionBy("doc_id")
    ranked = entries.join(held, "value").select(
        "*", F.row_number().over(own.orderBy("held", "value")).alias("place"), F.count("*").over(own).alias("shared"), F.sum(F.log("held")).over(own).alias("weight")
    )
    needed = F.greatest(F.lit(1), F.floor(F.col("k") * SHARED / SKETCH))
    lists = materialize(ranked.where(F.col("place") <= F.col("shared") - needed + 1).select("value", "doc_id", F.struct("weight", -F.col("doc_id")).alias("rank")), name="sketch-lists")
    hubs = lists.groupBy("value").agg((-F.max("rank")["col2"]).alias("hub"))
    pairs = lists.join(hubs, "value").where("doc_id <> hub").select("doc_id", "hub").distinct()
    sketch = classes.select(F.col("doc_id").alias("hub"), F.col("sketch").alias("hub_sketch"))
    both = pairs.join(classes.select("doc_id", "sketch"), "doc_id").join(sketch, "hub")
    union = F.slice(F.array_sort(F.transform(F.array_union("sketch", "hub_sketch"), _unsigned)), 1, SKETCH)
    common = F.array_intersect(union, F.transform(F.array_intersect("sketch", "hub_sketch"), _unsigned))
    near = both.where(F.size(common) >= FAMILY * F.size(union)).select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    near = materialize(near, name="hub-links")
    first = components(near).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    across = _across_families(lists.select("value", "doc_id"), first, classes)
    family = materialize(components(near.unionByName(across)).select(F.col("node").alias("doc_id"), F.col("component").alias("family")), name="family-members")
    weights = lists.groupBy("doc_id").agg(F.max("rank").alias("rank"))
    pivots = family.join(weights, "doc_id").groupBy("family").agg((-F.max("rank")["col2"]).alias("pivot"), F.count("*").alias("members"))
    return family.join(pivots, "family")


def _across_families(lists: DataFrame, families: DataFrame, classes: DataFrame) -> DataFrame:
    """Links ``a, b`` between families that have similar members in one list; documents without a family are one of their own."""
    placed = materialize(lists.join(families, "doc_id", "left").select("value", "doc_id", F.coalesce("family", "doc_id").alias("family")), name="placed-lists")
    parts = placed.groupBy("value", "family").agg(F.count("*").alias("n"), *(F.bit_xor(h).alias(f"h{i}") for i, h in enumerate((F.xxhash64("doc_id"), F.xxhash64("doc_id", F.lit(1))))))
    mixed = parts.groupBy("value").agg(
        F.max(F.struct("n", "family"))["family"].alias("main"), F.sum("n").alias("members"), F.count("*").alias("families"), F.bit_xor("h0").alias("h0"), F.bit_xor("h1").alias("h1")
    ).where("families > 1")
    # A shared passage gives several lists with the same members; one of them is enough.
    mixed = mixed.groupBy("members", "h0", "h1").agg(F.min(F.struct("value", "main")).alias("l")).select("l.*", "members")
    rows = materialize(placed.join(mixed, "value"), name="mixed-lists")

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    block, every = F.pmod(F.xxhash64("doc_id"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    sketched = rows.join(classes.select("doc_id", "sketch"), "doc_id")
    columns = [F.col(c).alias(c) for c in ("value", "family", "sketch")]
    # The largest family of a list is compared with the others, not with itself.
    asked = sketched.where("family <> main").select(*columns, block.alias("i"), every.alias("j"))
    members = sketched.select(*columns, block.alias("j"), every.alias("i"))
    bucket = F.pmod(F.xxhash64("value", "i", "j"), F.lit(max(1, rows.count() // 500)))

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        others, out = dict(list(b.groupby(["value", "i", "j"]))), []
        for key, part in a.groupby(["value", "i", "j"]):
            if key in others:
                o = others[key]
                out += linked_families(part["family"].to_numpy(), list(part["sketch"]), o["family"].to_numpy(), list(o["sketch"]))
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return asked.groupBy(bucket.alias("bucket")).cogroup(members.groupBy(bucket.alias("bucket"))).applyInPandas(compare, "a long, b long")


def estimates(sketch: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Estimated similarity of one sketch to each row of ``others``, of which the first ``sizes`` values count."""
    place = np.minimum(np.searchsorted(sketch, others), len(sketch) - 1)
    hits = (sketch[place] == others) & (np.arange(SKETCH) < sizes[:, None])
    common = hits.cumsum(axis=1)
    place += np.arange(2, SKETCH + 2) - common  # now the place in the union, from 1
    return (hits & (place <= SKETCH)).sum(axis=1) / np.minimum(len(sketch) + sizes - common[:, -1], SKETCH)


def linked_families(families: np.ndarray, sketches: list[np.ndarray], other_families: np.ndarray, other_sketches: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join up all families with similar members among the two groups."""
    sizes = np.array([len(s) for s in other_sketches])
    table = np.zeros((len(sizes), SKETCH), np.uint64)
    table[np.arange(SKETCH) < sizes[:, None]] = np.concatenate(other_sketches).view(np.uint64)
    families, other_families, out = families.copy(), other_families.copy(), []
    for i, sketch in enumerate(sketches):
        at = np.flatnonzero(other_families != families[i])
        if len(at):
            near = estimates(sketch.view(np.uint64), table[at], sizes[at]) >= FAMILY
            for other in np.unique(other_families[at[near]]).tolist():
                out.append((int(families[i]), other))
                other_families[other_families == other] = families[i]
                families[families == other] = families[i]
    return out


def _unsigned(value):
    """Hashes travel as signed longs; this restores their order."""
    return value.bitwiseXOR(F.lit(-(2**63)))


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.drop(columns="text").assign(shingles=[shingles(t).tobytes() for t in batch["text"]])


def _near_pivot(sets: pd.Series, pivots: pd.Series) -> pd.Series:
    out = []
    for a, b in zip(sets, pivots):
        a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        out.append(bool(similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))))
    return pd.Series(out, dtype=bool)


def links_in_block(ids: np.ndarray, sets: list[np.ndarray], others: np.ndarray, other_sets: list[np.ndarray], near: np.ndarray) -> list[tuple[int, int]]:
    """Links of some documents with others.  Of the others already ``near`` the pivot, one link each is enough."""
    sizes = np.array([len(s) for s in other_sets])
    order = np.argsort(sizes, kind="stable")
    sizes, others, near = sizes[order], others[order], near[order]
    joined, starts = np.concatenate([other_sets[i] for i in order]), np.concatenate([[0], np.cumsum(sizes)])
    out = []
    for doc, own in zip(ids.tolist(), sets):
        low, high = np.searchsorted(sizes, len(own) * LEAST_PERCENT / 100 - 1), np.searchsorted(sizes, len(own) * 100 / LEAST_PERCENT + 1)
        if low == high:
            continue
        part = joined[starts[low] : starts[high]]
        hits = own[np.minimum(np.searchsorted(own, part), len(own) - 1)] == part
        common = np.add.reduceat(hits, starts[low:high] - starts[low], dtype=np.int64)
        found = similar(common, len(own), sizes[low:high]) & (others[low:high] != doc)
        linked, is_near = others[low:high][found], near[low:high][found]
        out += [(doc, int(o)) for o in [*linked[~is_near], *linked[is_near][:1]]]
    return out


def _links(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Confirmed links ``a, b`` that join up all similar classes."""
    families = materialize(_families(classes), name="families")
    texts = docs.select("doc_id", "text").join(families, "doc_id")
    sets = materialize(texts.mapInPandas(_full_sets, "doc_id long, family long, pivot long, members long, shingles binary"), name="family-sets")
    pivots = sets.where("doc_id = pivot").select("family", F.col("shingles").alias("pivot_shingles"))
    near = F.pandas_udf(_near_pivot, "boolean")("shingles", "pivot_shingles")
    tested = materialize(sets.join(pivots, "family").select("family", "doc_id", "pivot", near.alias("near")), name="pivot-links")
    open_families = tested.where("NOT near").select("family").distinct()
    rest = sets.where("members > 2").join(open_families, "family").join(tested.select("doc_id", "near"), "doc_id")

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    block, every = F.pmod(F.xxhash64("doc_id"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    columns = [F.col(c).alias(c) for c in ("doc_id", "family", "near", "shingles")]  # new columns, so the two sides stay apart
    asked = rest.where("NOT near").select(*columns, block.alias("i"), every.alias("j"))
    members = rest.where("doc_id <> pivot").select(*columns, block.alias("j"), every.alias("i"))
    # Small families share a task: a few hundred documents each.
    size = max(1, rest.count() // 500)
    bucket = F.pmod(F.xxhash64("family", "i", "j"), F.lit(size))

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        unpack = lambda s: [np.frombuffer(x, np.uint64) for x in s]
        others, out = dict(list(b.groupby(["family", "i", "j"]))), []
        for key, part in a.groupby(["family", "i", "j"]):
            if key in others:
                o = others[key]
                out += links_in_block(part["doc_id"].to_numpy(), unpack(part["shingles"]), o["doc_id"].to_numpy(), unpack(o["shingles"]), o["near"].to_numpy(bool))
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    found = asked.groupBy(bucket.alias("bucket")).cogroup(members.groupBy(bucket.alias("bucket"))).applyInPandas(compare, "a long, b long")
    return tested.where("near").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).unionByName(found)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest id that links lead to, the document's own included, and
    ``kept`` marks that document.  Texts without words are linked with nothing.  Rows without
    an id have no component and are kept.  Rows that repeat an id should repeat its text.
    """
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = materialize(known.mapInPandas(_sketches, "doc_id long, n long, digest binary, sketch array<long>"), name="sketches")
    some = sketched.where("n > 0 AND doc_id IS NOT NULL")
    copies = some.groupBy("digest").agg(F.min("doc_id").alias("first"))
    of_class = materialize(some.select("doc_id", "digest").distinct().join(copies, "digest").select("doc_id", "first"), name="copies")
    classes = sketched.join(of_class.where("doc_id = first").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "sketch")
    first = known.join(of_class.where("doc_id = first").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    groups = components(_links(classes, first)).select(F.col("node").alias("first"), "component")
    placed = of_class.join(groups, "first", "left").select("doc_id", F.coalesce("component", "first").alias("component")).dropDuplicates(["doc_id"])
    found = sketched.select("doc_id", "n").join(placed, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_groups(spark, sf_dir: str) -> DataFrame:
    """Group the corpus into near duplicates and mark the document to keep of each group."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
