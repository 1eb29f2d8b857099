"""Connected components of a graph whose links are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packrat.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``node, component``.

    ``links`` holds pairs ``a, b`` of bigints. Rounds of two steps hang every
    node on ever smaller ones: first each node's larger neighbours, then its
    smaller ones, are linked to the smallest neighbour. The number of rounds
    grows with the logarithm of the longest path. Each step joins nodes with one
    aggregated row each, so a node with very many neighbours is no single task's
    work, and is written to the shared checkpoint folder, which cuts the plan.
    """
    def smallest(pairs: DataFrame, also_self: bool) -> DataFrame:
        least = F.min("b")
        return pairs.groupBy("a").agg((F.least(least, F.col("a")) if also_self else least).alias("least"))

    def fingerprint(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = edges.checkpoint()
    before = fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(smallest(both, True), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        # Nodes smaller than all their neighbours pass nothing on; larger neighbours now hang on the smallest.
        least = smallest(large, False)
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = (small.unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()
                 .checkpoint())
        after = fingerprint(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
