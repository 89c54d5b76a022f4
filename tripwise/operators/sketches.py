"""Approximate statistics: quantile and distinct-count sketches, sampling and heavy hitters.

Quantiles and distinct counts use Spark's mergeable sketches (the
Greenwald-Khanna summary behind ``percentile_approx`` and HyperLogLog++ behind
``approx_count_distinct``), which are built per partition and merged, so their
memory is fixed whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank accuracy of percentile_approx: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_delay_quantiles(trips: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Per route: exact trip count and approximate delay quantiles (``p50``, ``p90``, ``p99``)."""
    kept = trips.filter(F.col("Route").isNotNull() & F.col("Delay").isNotNull())
    q = F.percentile_approx("Delay", list(quantiles), QUANTILE_ACCURACY)
    agg = kept.groupBy("Route").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{round(x * 100)}" for x in quantiles]
    return agg.select("Route", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def approx_distinct_od_pairs(trips: DataFrame) -> DataFrame:
    """Per route: estimated number of distinct (departure, arrival) station pairs."""
    kept = trips.filter(
        F.col("Route").isNotNull() & F.col("DepartureStation").isNotNull() & F.col("ArrivalStation").isNotNull()
    )
    pair = F.struct("DepartureStation", "ArrivalStation")
    return kept.groupBy("Route").agg(F.approx_count_distinct(pair, DISTINCT_RSD).cast("double").alias("distinct_pairs"))


def sampled_route_stats(trips: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Trips and mean passengers per route estimated from a Bernoulli row sample."""
    sample = trips.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("Route").agg(
        (F.count(F.lit(1)) / F.lit(fraction)).alias("est_trips"),
        F.avg("Passengers").alias("est_avg_passengers"),
    )


def heavy_hitter_od_pairs(trips: DataFrame, share: float = 0.001) -> DataFrame:
    """Station pairs carrying more than ``share`` of all trips with both stations, with their counts.

    Pair counts are combined map-side, so the shuffle carries one partial
    count per pair and partition; the total is a scalar subquery over the
    pair counts, which reuses their shuffle instead of scanning the trips again.  The counts
    reported are exact, which is within any error bound an estimate allows.
    """
    kept = trips.filter(F.col("DepartureStation").isNotNull() & F.col("ArrivalStation").isNotNull())
    pairs = kept.groupBy("DepartureStation", "ArrivalStation").agg(F.count(F.lit(1)).alias("est_trips"))
    total = pairs.agg(F.sum("est_trips")).scalar()
    return pairs.filter(F.col("est_trips") > total * F.lit(share))
