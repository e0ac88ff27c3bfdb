"""Find credentials in texts and tell copied examples from live ones by who holds them.

Three base patterns and one for long mixed tokens give candidates.  The hash of each
candidate's value is counted over the whole corpus by distinct owners and repositories:
a value that many owners hold is an example copied from a manual or a template, one that
stays with a single owner looks live.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versiontrail.session import materialize

ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Long runs that mix letters and digits, as generated keys do.
MIXED = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}")
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "live")
#: A value held by so many owners or more is a copied example.
EXAMPLE_OWNERS = 3

SPANS = "array<struct<start:int,kind:int,end:int,value:bigint>>"


def candidates(text: str | None) -> list[tuple[int, int, int, int]]:
    """``(start, kind, end, hash of the value)`` of every match, sorted.  Kind 3 are mixed tokens."""
    if not text:
        return []
    found = [(m.start(), 0, m.end(), m[1]) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    for m in MIXED.finditer(text):
        if len(set(m[0])) >= 10 and re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted((s, k, e, xxhash.xxh3_64_intdigest(v) >> 1) for s, k, e, v in found)


def _candidates(texts: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(("start", "kind", "end", "value"), c)) for c in candidates(t)] for t in texts], dtype=object)


def value_owners(found: DataFrame) -> DataFrame:
    """How many ``owners`` and ``repositories`` hold each candidate ``value``.

    Rows of one owner are reduced before the shuffle, so a value in a third of all
    texts costs one row per task and repository.
    """
    held = found.select("owner", "repository", F.explode("spans.value").alias("value")).distinct()
    by_owner = held.groupBy("value", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))


def find_secrets(docs: DataFrame, owner: Column, repository: Column, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text`` is not returned, ``base`` and ``live`` spans.

    Both are arrays of ``(start, kind, end, value)`` in code points, sorted.  ``base`` holds
    every match of the three patterns, ``live`` every candidate whose value fewer than
    ``example_owners`` owners hold.  Null and empty texts have empty arrays; a null owner
    counts as one owner; repeated rows are reported each.
    """
    found = docs.select("doc_id", owner.alias("owner"), repository.alias("repository"), F.pandas_udf(_candidates, SPANS)("text").alias("spans"))
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()), name="secret-candidates")
    some = found.where(F.size("spans") > 0)
    examples = value_owners(some).where(F.col("owners") >= example_owners).select("value")
    each = some.select("row", F.explode("spans").alias("span")).withColumn("value", F.col("span.value"))
    live = each.join(examples, "value", "left_anti").groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("live"))
    return found.join(live, "row", "left").select(
        "doc_id",
        F.filter("spans", lambda s: s["kind"] < 3).alias("base"),
        F.coalesce("live", F.array().cast(SPANS)).alias("live"),
    )


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def redact(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with every live credential replaced by ``[secret]``; ``n_chars`` follows the text."""
    spans = found.where(F.size("live") > 0).select(F.col("doc_id").alias("found_in"), "live").dropDuplicates(["found_in"])

    @F.pandas_udf("string")
    def blank(texts: pd.Series, live: pd.Series) -> pd.Series:
        return pd.Series([t if s is None or t is None else _without(t, s) for t, s in zip(texts, live)], dtype=object)

    joined = docs.join(spans, docs["doc_id"] == spans["found_in"], "left")
    text = F.when(F.col("live").isNull(), F.col("text")).otherwise(blank("text", "live"))
    size = F.when(F.col("live").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)
    return joined.withColumn("text", text).withColumn("n_chars", size).select(docs.columns)


def _without(text: str, spans) -> str:
    out, at = [], 0
    for s in spans:
        if s["end"] > at:
            if s["start"] >= at:
                out += [text[at : s["start"]], "[secret]"]
            at = s["end"]
    return "".join([*out, text[at:]])


def secret_spans(spark, sf_dir: str) -> DataFrame:
    """Every credential in every document; a source is an owner, its texts in one language a repository."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_secrets(docs, F.col("source"), F.struct("source", "lang"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    added = F.transform("live", lambda s: F.struct(s["start"].alias("start"), F.lit(3).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])),
        F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.array_sort(F.array_distinct(F.concat("base", added)))).alias("spans"),
    )
