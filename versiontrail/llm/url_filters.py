"""Judge pages by their addresses: fixed rules first, then what the rules and labels say of similar paths.

The paths of each host form a tree of segments.

1. Numbers and long hexadecimal names are wildcards.  Going down the tree, so is every other
   segment that few pages below its node share.  What is left are the host's path templates.
2. Going up again, branches that differ in one segment are merged where a Hoeffding bound cannot
   tell their shares of allowed, blocked and unlabelled pages apart.
3. A template is rejected if its share of blocked pages among the labelled ones, smoothed by the
   share of all hosts, is high.  Few labels therefore reject nothing.

Pages are reduced to one row per host and kind of path before anything is shuffled, so a host with
a third of all pages costs no more than another one.  Only rejected paths are joined to the pages.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versiontrail.session import materialize

ALLOW, BLOCK = "allow", "block"

#: A segment is kept if so many pages have it, and so large a share of those below its node.
FIXED_PAGES = 3
FIXED_SHARE = 0.02
#: Deeper segments are one wildcard.
LEVELS = 12
#: The chance to keep two branches apart that are alike.
MERGE_RISK = 0.5
#: Every template starts with so many labels of the average share.
PRIOR_LABELS = 10
#: Templates with this share of blocked pages are rejected.
LEAST_PURITY = 0.8

ANY, DEEPER = "*", "**"
#: Numbers, dates and hexadecimal names, with or without a file ending.
VARIABLE = r"^(?:[0-9][0-9._-]*|[0-9a-f-]{16,})(?:\.[A-Za-z]{1,5})?$"

#: Sites whose pages are settled: host with path, and the verdict.
SITE_RULES = (("org/", ALLOW), ("example.org/es/", BLOCK), ("example.org/en/1", BLOCK), ("com/fr/", ALLOW), ("com/de/", BLOCK))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of an address; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    part = lambda i: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*+)([^?#]*+)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule for the host, or a domain above it, whose path the page's path starts with; else null."""
    out = F.lit(None).cast("string")
    for rule in sorted((r for r, _ in rules), key=len):
        name, slash, start = rule.partition("/")
        out = F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)).otherwise(out)
    return out


def path_kind(path: Column) -> Column:
    """The segments of a path, variable ones as wildcards; a slash at the end does not count."""
    segments = F.split(F.regexp_replace(F.regexp_replace(path, "^/", ""), "/$", ""), "/")
    named = F.transform(F.slice(segments, 1, LEVELS), lambda s: F.when(s.rlike(VARIABLE), F.lit(ANY)).otherwise(s))
    return F.when(F.size(segments) > LEVELS, F.array_append(named, F.lit(DEEPER))).otherwise(named)


def _with(template: Column, level: int, segment: Column) -> Column:
    """The template with another segment at a level, from 0."""
    return F.transform(template, lambda s, i: F.when(i == level, segment).otherwise(s))


def _generalised(kinds: DataFrame, level: int) -> DataFrame:
    """Turn the segments of a level that few pages share into wildcards."""
    above = F.slice("template", 1, level)
    placed = kinds.withColumns({"above": above, "segment": F.get("template", F.lit(level))})
    children = placed.where("segment IS NOT NULL").groupBy("host", "above", "segment").agg(F.sum("pages").alias("held"))
    nodes = children.groupBy("host", "above").agg(F.sum("held").alias("all"))
    fixed = children.join(nodes, ["host", "above"]).where((F.col("held") >= FIXED_PAGES) & (F.col("held") >= FIXED_SHARE * F.col("all")))
    joined = placed.join(fixed.select("host", "above", "segment", F.lit(True).alias("fixed")), ["host", "above", "segment"], "left")
    # A path that ends above this level has no segment to replace.
    return joined.withColumn("template", F.when(F.col("fixed"), F.col("template")).otherwise(_with(F.col("template"), level, F.lit(ANY)))).select(*kinds.columns)


def _merged(kinds: DataFrame, level: int) -> DataFrame:
    """Merge branches that differ in the segment of a level and whose labels look the same.

    A node has at most ``1 / FIXED_SHARE`` named segments.  They are sorted by their labels, and each joins the one before if it is alike.
    """
    counts = kinds.groupBy("host", "template").agg(*(F.sum(c).alias(c) for c in ("pages", "allowed", "blocked")))
    shares = [(F.col(c) / F.col("pages")).alias(f"{c}_share") for c in ("allowed", "blocked")]
    parent = _with(F.col("template"), level, F.lit(ANY)).alias("parent")
    branches = counts.select("host", "template", "pages", *shares, parent, F.get("template", F.lit(level)).alias("segment"))
    siblings = Window.partitionBy("host", "parent").orderBy(F.col("blocked_share") - F.col("allowed_share"), "blocked_share", "segment")
    apart = F.greatest(*(F.abs(F.col(c) - F.lag(c).over(siblings)) for c in ("allowed_share", "blocked_share")))
    bound = math.sqrt(0.5 * math.log(2 / MERGE_RISK)) * (1 / F.sqrt("pages") + 1 / F.sqrt(F.lag("pages").over(siblings)))
    grouped = branches.withColumn("other", (apart > bound).cast("int")).withColumn("group", F.sum(F.coalesce("other", F.lit(0))).over(siblings))
    names = F.array_join(F.array_sort(F.collect_set("segment").over(Window.partitionBy("host", "parent", "group"))), "|")
    merged = grouped.select("host", "template", names.alias("names")).where(F.size("template") > level)
    found = kinds.join(merged, ["host", "template"], "left")
    return found.withColumn("template", F.when(F.col("names").isNull(), F.col("template")).otherwise(_with(F.col("template"), level, F.col("names")))).select(*kinds.columns)


def path_templates(labelled: DataFrame) -> DataFrame:
    """The template tree of pages with ``host``, ``path`` and ``verdict`` (null: no label).

    One row per host and ``kind`` of path: its ``template``, and ``purity``, the smoothed share of blocked pages in it.
    """
    label = lambda v: F.count(F.when(F.col("verdict") == v, 1))
    kinds = labelled.groupBy("host", path_kind(F.col("path")).alias("kind")).agg(
        F.count("*").alias("pages"), label(ALLOW).alias("allowed"), label(BLOCK).alias("blocked")
    )
    kinds = materialize(kinds.withColumn("template", F.col("kind")), name="path-kinds")
    seen = kinds.agg(F.max(F.size("kind")).alias("levels"), F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")).first()
    levels = seen["levels"] or 0
    for level in range(levels):
        kinds = materialize(_generalised(kinds, level), name="path-templates")
    for level in reversed(range(levels)):
        kinds = materialize(_merged(kinds, level), name="merged-templates")
    # Where most labels block, a path without labels must not be rejected for that.
    average = min(0.5, (seen["blocked"] or 0) / max(1, (seen["allowed"] or 0) + (seen["blocked"] or 0)))
    blocked, all_labels = F.sum("blocked"), F.sum("allowed") + F.sum("blocked")
    purity = kinds.groupBy("host", "template").agg(((blocked + PRIOR_LABELS * average) / (all_labels + PRIOR_LABELS)).alias("purity"))
    return kinds.join(purity, ["host", "template"]).select("host", "kind", "template", "purity")


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = SITE_RULES, labels: DataFrame | None = None) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    A fitting rule decides; ``rules`` is a short list.  Other pages are blocked if their path's template is rejected.
    Templates learn from the rules' verdicts and from ``labels`` (``page_id``, ``verdict``), if given; of several labels
    of a page one that blocks counts.  Addresses that are null or have no host are pages of one nameless host.
    Repeated rows are judged each and count each; other columns are not read.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    said = F.lit(None).cast("string")
    for rule, verdict in rules:
        said = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(said)
    known = ruled.withColumn("verdict", said)
    if labels is not None:
        given = labels.where(F.col("verdict").isin(ALLOW, BLOCK)).groupBy("page_id").agg(F.max("verdict").alias("given"))
        known = known.join(given, "page_id", "left").withColumn("verdict", F.coalesce("verdict", "given")).drop("given")
    rejected = path_templates(known).where(F.col("purity") >= LEAST_PURITY).select("host", "kind", F.lit(BLOCK).alias("learnt"))
    judged = ruled.withColumns({"said": said, "kind": path_kind(F.col("path"))}).join(rejected, ["host", "kind"], "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("said", "learnt", F.lit(ALLOW)).alias("verdict"))


def judged_pages(spark, sf_dir: str) -> DataFrame:
    """Judge the address of every page by the site rules and the templates learnt from them."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
