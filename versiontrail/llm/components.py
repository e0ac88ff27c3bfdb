"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versiontrail.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node of the links ``a, b`` (longs).

    Links are turned towards smaller nodes, first those of larger neighbours, then those of
    smaller ones, until every node links to the smallest of its component alone.  That takes
    a few rounds; each is written to the checkpoint folder, and nothing but a sum reaches the driver.
    Links of a node with itself give a component of one.
    """
    nodes = links.select(F.col("a").cast("long"), F.col("b").cast("long"))
    edges = materialize(nodes.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name="links")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b >= a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = materialize(small.select(F.col("e.a").alias("a"), F.col("e.m").alias("b")).distinct(), name="links")
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
