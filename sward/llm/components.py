"""Connected components of a link table, by joins over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sward.session import sorted_side, stored


def _finished(edges: DataFrame) -> bool:
    """True when every id points at one smallest id that points nowhere itself."""
    targets = edges.select(F.col("b").alias("id"), F.lit(1).alias("target"), F.lit(0).alias("pointers"))
    sources = edges.select(F.col("a").alias("id"), F.lit(0).alias("target"), F.lit(1).alias("pointers"))
    seen = targets.union(sources).groupBy("id").agg(F.max("target").alias("target"),
                                                    F.sum("pointers").alias("pointers"))
    return seen.where("pointers > 1 or pointers = 1 and target = 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); component is the smallest id reached.

    Alternates two star steps until only stars are left: every node first hands
    its larger neighbours, then its smaller ones, to the smallest id it knows.
    The rounds grow with the logarithm of the longest chain. Each round only
    needs grouped minima and joins, so a node with very many links is
    pre-aggregated and its join can be split. An empty table gives none.
    """
    edges = stored(links.where("a <> b")
                       .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _finished(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.where("b > a").join(sorted_side(least), "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(sorted_side(least), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        edges = stored(small)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
