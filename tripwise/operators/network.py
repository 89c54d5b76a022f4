"""The station network: connected parts, PageRank and hop distances from a hub.

Trips link their departure and arrival stations.  Edges are aggregated to one
row per station pair before any iteration, so the iterative jobs below work on
the network (stations and distinct pairs), never on the trips.

Each algorithm is written so that one step reads the previous state exactly
once: a join of the edge table with the state, then a grouped aggregate.  A
self-loop per station carries a station's own value into the same aggregate.
Several steps are therefore chained lazily into one plan, and only after each
round of steps is the state written to the session's checkpoint folder
(``DataFrame.checkpoint``), which cuts the lineage, lets a lost executor be
recovered from the last written state, and gives the convergence test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.operators import components
from tripwise.session import checkpoint_root

DAMPING = 0.85
MAX_ROUNDS = 100
STEPS_PER_ROUND = 4
PAGERANK_STEPS_PER_ROUND = 6


class NotConverged(RuntimeError):
    """PageRank did not settle to the tolerance asked for."""


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stations(trips: DataFrame) -> DataFrame:
    """Distinct non-null departure and arrival stations, as exact text."""
    dep = trips.select(F.col("DepartureStation").alias("station"))
    arr = trips.select(F.col("ArrivalStation").alias("station"))
    return dep.union(arr).filter(F.col("station").isNotNull()).distinct()


def weighted_edges(trips: DataFrame, drop_loops: bool = True) -> DataFrame:
    """``src``, ``dst`` and ``trips`` per directed station pair with both ends known."""
    kept = trips.filter(F.col("DepartureStation").isNotNull() & F.col("ArrivalStation").isNotNull())
    if drop_loops:
        kept = kept.filter(F.col("DepartureStation") != F.col("ArrivalStation"))
    return kept.groupBy(F.col("DepartureStation").alias("src"), F.col("ArrivalStation").alias("dst")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def _self_loops(nodes: DataFrame) -> DataFrame:
    return nodes.select(F.col("station").alias("src"), F.col("station").alias("dst"))


def _min_propagation(edges: DataFrame, state: DataFrame, value: str, step_cost: str) -> DataFrame:
    """Iterates ``value(v) = min over edges u->v of value(u) + cost`` to a fixed point.

    ``edges`` must contain a zero-cost self-loop per station; ``step_cost`` names
    the edge column added along an edge.  Rounds go on until nothing changes.
    """
    current = _checkpointed(state)
    while True:
        nxt = current
        for _ in range(STEPS_PER_ROUND):
            moved = edges.join(nxt.withColumnRenamed("station", "src"), "src")
            offer = F.col(value) + F.col(step_cost)
            nxt = moved.groupBy(F.col("dst").alias("station")).agg(F.min(offer).alias(value))
        nxt = _checkpointed(nxt)
        changed = (
            nxt.join(current.withColumnRenamed(value, "_before"), "station", "full")
            .filter(~F.col(value).eqNullSafe(F.col("_before")))
            .limit(1)
            .count()
        )
        current = nxt
        if changed == 0:
            return current


def connected_components(trips: DataFrame) -> DataFrame:
    """Per station: ``component`` (the smallest station name connected to it) and the component's ``size``.

    Works on the distinct pairs; a chain of stations of any length is one component.
    """
    pairs = weighted_edges(trips, drop_loops=True).select("src", "dst")
    edges = pairs.union(_self_loops(stations(trips)))
    labels = components.connected_components(edges, "src", "dst").withColumnRenamed("node", "station")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("station", "component", "size")


def hops_from(trips: DataFrame, hub: str) -> DataFrame:
    """Least number of directed trips from ``hub`` to each reachable station (the hub itself at 0).

    Unit-cost shortest paths by min-propagation: a station's distance is the
    least of its own and its predecessors' distances plus one; unreached
    stations stay null and are left out.
    """
    nodes = stations(trips)
    pairs = weighted_edges(trips, drop_loops=True).select("src", "dst", F.lit(1).alias("cost"))
    edges = _checkpointed(pairs.unionByName(_self_loops(nodes).withColumn("cost", F.lit(0))))
    start = nodes.select("station", F.when(F.col("station") == hub, F.lit(0)).alias("hops"))
    dist = _min_propagation(edges, start, "hops", "cost")
    return dist.filter(F.col("hops").isNotNull()).select("station", F.col("hops").cast("int").alias("hops"))


def _pagerank_step(coefs: DataFrame, teleport: DataFrame, x: DataFrame) -> DataFrame:
    """One application of ``x -> (1 - d) / N + d * P^T x``: a join and one aggregate."""
    flow = coefs.join(x.withColumnRenamed("station", "src"), "src").select(
        F.col("dst").alias("station"), (F.col("coef") * F.col("x")).alias("x")
    )
    return flow.unionByName(teleport).groupBy("station").agg(F.sum("x").alias("x"))


def _l1_change(a: DataFrame, b: DataFrame) -> float:
    return a.join(b.withColumnRenamed("x", "_b"), "station").agg(F.sum(F.abs(F.col("x") - F.col("_b")))).first()[0]


def _aitken(x0: DataFrame, x1: DataFrame, x2: DataFrame) -> DataFrame:
    """Componentwise Aitken extrapolation of three successive iterates (falls back to ``x2``)."""
    j = x0.join(x1.withColumnRenamed("x", "x1"), "station").join(x2.withColumnRenamed("x", "x2"), "station")
    d1 = F.col("x1") - F.col("x")
    d2 = F.col("x2") - F.col("x1")
    den = d2 - d1
    y = F.col("x2") - d2 * d2 / den
    safe = (F.abs(den) > F.lit(1e-300)) & (y > 0)
    return j.select("station", F.when(safe, y).otherwise(F.col("x2")).alias("x"))


def pagerank(trips: DataFrame, damping: float = DAMPING, tol: float = 1e-11) -> DataFrame:
    """PageRank of every station over trip-weighted directed pairs (loops dropped), ranks summing to 1.

    Dangling stations (no trips to another station) spread their rank evenly
    over all stations.  Because that is the same distribution as the random
    jump, the PageRank vector is exactly proportional to the solution of
    ``x = (1 - d) / N + d * P^T x`` in which dangling stations pass nothing on;
    that system is iterated (each step one join and one aggregate) and
    normalised to sum 1 at the end.

    The iteration's error shrinks by ``d`` per step along its slowest mode, so
    at the end of each round three successive iterates are extrapolated
    (Aitken, per station).  The extrapolated vector is kept only when its own
    one-step change is smaller than that of the plain iterate, and the loop
    stops once a one-step L1 change falls below ``tol``, so the answer never
    rests on the extrapolation being right.
    """
    nodes = _checkpointed(stations(trips))
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    edges = weighted_edges(trips, drop_loops=True)
    out_weight = edges.groupBy("src").agg(F.sum("trips").alias("out_trips"))
    coefs = _checkpointed(
        edges.join(out_weight, "src").select("src", "dst", (damping * F.col("trips") / F.col("out_trips")).alias("coef"))
    )
    teleport = nodes.select("station", F.lit((1.0 - damping) / n).alias("x"))
    current = _checkpointed(nodes.select("station", F.lit(1.0 / n).alias("x")))
    for _ in range(MAX_ROUNDS):
        nxt = current
        for _ in range(PAGERANK_STEPS_PER_ROUND):
            nxt = _pagerank_step(coefs, teleport, nxt)
        x0 = _checkpointed(nxt)
        x1 = _checkpointed(_pagerank_step(coefs, teleport, x0))
        x2 = _checkpointed(_pagerank_step(coefs, teleport, x1))
        plain = _l1_change(x2, x1)
        if plain < tol:
            current = x2
            break
        y = _checkpointed(_aitken(x0, x1, x2))
        ty = _checkpointed(_pagerank_step(coefs, teleport, y))
        jumped = _l1_change(ty, y)
        current = ty if jumped < plain else x2
        if min(jumped, plain) < tol:
            break
    else:
        raise NotConverged(f"ranks still change by {min(jumped, plain)} a step after {MAX_ROUNDS} rounds")
    total = current.agg(F.sum("x")).first()[0]
    return current.select("station", (F.col("x") / F.lit(total)).alias("rank"))
