"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.sources.store import stage


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (columns ``a``, ``b``) is connected to.

    Returns (``node``, ``component``) for every node that has an edge to another
    one.  Each round rewires larger neighbours, then smaller ones, to the
    smallest node known around them; the number of rounds grows with the
    logarithm of the longest path.  Only minima are gathered per node, so a node
    with very many edges never meets them all in one task.  Every round is
    written to the shared checkpoint folder; no edge comes to the driver.
    """
    now = stage(spark, _oriented(edges.select("a", "b")), "components")
    while not _is_flat(now):
        # larger neighbours of a node move to the smallest node around it
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _oriented(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        # a node and its smaller neighbours move to the smallest of them
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))))
        now = stage(spark, _oriented(small), "components")
    ends = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges between different nodes, the larger node first."""
    return (edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _is_flat(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, which has none itself: then it is the component's smallest."""
    ends = (edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    each = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return each.filter((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))).count() == 0
