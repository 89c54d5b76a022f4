"""Approximate answers stay inside their error bounds; text standardisation matches a direct computation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F

from tripwise.plans import QUERIES
from tripwise.sources.tables import trip_records, trips


def test_quantiles_within_rank_error(spark, sf001):
    got = {r["Route"]: r for r in QUERIES["approx_delay_quantiles"](spark, sf001).collect()}
    data = trips(spark, sf001).filter(F.col("Route").isNotNull() & F.col("Delay").isNotNull()).select("Route", "Delay").toPandas()
    for route, delays in data.groupby("Route")["Delay"]:
        n = len(delays)
        row = got[route]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            assert (delays < v).sum() <= q * n + 0.01 * n
            assert (delays <= v).sum() >= q * n - 0.01 * n


def test_distinct_pairs_within_five_percent(spark, sf001):
    got = {r["Route"]: r["distinct_pairs"] for r in QUERIES["approx_distinct_od_pairs"](spark, sf001).collect()}
    data = trips(spark, sf001).dropna(subset=["Route", "DepartureStation", "ArrivalStation"]).select(
        "Route", "DepartureStation", "ArrivalStation"
    ).toPandas()
    exact = data.drop_duplicates().groupby("Route").size()
    for route, count in exact.items():
        assert abs(got[route] - count) <= 0.05 * count


def test_heavy_hitters(spark, sf001):
    got = {(r["DepartureStation"], r["ArrivalStation"]): r["est_trips"] for r in QUERIES["heavy_hitter_od_pairs"](spark, sf001).collect()}
    data = trips(spark, sf001).dropna(subset=["DepartureStation", "ArrivalStation"]).select("DepartureStation", "ArrivalStation").toPandas()
    n = len(data)
    counts = data.groupby(["DepartureStation", "ArrivalStation"]).size()
    for pair, c in counts.items():
        if c > 0.001 * n:
            assert pair in got and abs(got[pair] - c) <= 0.0001 * n
        if c < 0.0005 * n:
            assert pair not in got


def _large_routes(spark, data_root):
    sf = f"{data_root}/sf0.1"
    got = {r["Route"]: r for r in QUERIES["sampled_route_stats"](spark, sf).collect()}
    exact = trips(spark, sf).groupBy("Route").agg(F.count(F.lit(1)).alias("n"), F.avg("Passengers").alias("p"), F.stddev("Passengers").alias("sd")).collect()
    large = [r for r in exact if r["n"] >= 100_000 and r["p"] is not None and r["p"] >= 10]
    assert large
    return got, large


def test_sampled_trip_counts_on_large_routes(spark, data_root):
    got, large = _large_routes(spark, data_root)
    for row in large:
        assert abs(got[row["Route"]]["est_trips"] - row["n"]) <= 0.05 * row["n"]


def test_sampled_mean_passengers_on_large_routes(spark, data_root):
    """Within four standard errors of a 1% sample; rare very large loads make that error differ by route."""
    got, large = _large_routes(spark, data_root)
    for row in large:
        error = row["sd"] / (0.01 * row["n"]) ** 0.5
        assert abs(got[row["Route"]]["est_avg_passengers"] - row["p"]) <= 4 * error


def _normal(v: str) -> str:
    return unicodedata.normalize("NFC", v.strip()).casefold()


def test_standardize_text_values(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = QUERIES["standardize_text_values"](spark, data_dir).toPandas()
    raw = trip_records(spark, data_dir).select("TransportType", "Route", "DepartureStation", "ArrivalStation").toPandas()
    values = pd.concat(
        [
            pd.DataFrame({"field": "TransportType", "raw": raw["TransportType"]}),
            pd.DataFrame({"field": "Route", "raw": raw["Route"]}),
            pd.DataFrame({"field": "Station", "raw": raw["DepartureStation"]}),
            pd.DataFrame({"field": "Station", "raw": raw["ArrivalStation"]}),
        ]
    ).dropna()
    counts = values.groupby(["field", "raw"]).size().rename("occurrences").reset_index()
    counts["norm"] = counts["raw"].map(_normal)
    best = counts.sort_values(["occurrences", "raw"], ascending=[False, True]).groupby(["field", "norm"]).first()["raw"]
    counts["canonical"] = [best[(f, nf)] for f, nf in zip(counts["field"], counts["norm"])]
    expected = {(f, r): (o, c) for f, r, o, c in zip(counts["field"], counts["raw"], counts["occurrences"], counts["canonical"])}
    actual = {(f, r): (o, c) for f, r, o, c in zip(got["field"], got["raw"], got["occurrences"], got["canonical"])}
    assert actual == expected
