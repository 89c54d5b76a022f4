"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.session import materialised


def connected_components(edges: DataFrame, source: str = "u", target: str = "v") -> DataFrame:
    """Each node of ``edges`` with the smallest node of its component: ``node``, ``component``.

    Alternating large-star and small-star steps (Kiveris et al., 2014) hang every
    node below ever smaller neighbours, so a chain of n nodes needs O(log n) double
    steps.  Steps repeat until no edge changes; there is no limit on rounds.  Each
    double step is written to the session's shared folder, which cuts the plan.  Minima
    are combined before the shuffle, so a node with very many neighbours is never
    gathered in one task.  Joins are merge joins: every side grows with the graph, so none is
    collected to be broadcast.  Edges with a null end are ignored; a self-loop makes a
    node of its own; repeated edges and either direction count once.
    """
    pairs = edges.select(F.col(source).alias("u"), F.col(target).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    nodes = pairs.select("u").union(pairs.select("v")).distinct()
    links = materialised(pairs.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while (state := _digest(links)) != before:
        before = state
        links = materialised(_small_star(_large_star(links)), "links")
    return nodes.join(links.hint("merge"), "u", "left").select(F.col("u").alias("node"), F.coalesce("v", "u").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node below the node's smallest neighbour (or the node)."""
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours below the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    hung = links.join(least.hint("merge"), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hung.union(least.select("u", F.col("m").alias("v"))).distinct()


def _digest(links: DataFrame) -> tuple:
    """Row count and order-free checksum, to see whether a step changed anything."""
    total = F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))
    return tuple(links.agg(F.count("*"), total).first())
