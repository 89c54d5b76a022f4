"""Models beat their naive baselines on held-out months; descriptive models keep their shape."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwise.functions.delays import delay_category
from tripwise.operators.models import anomaly_scores, cluster_profiles, hourly_boarding_profiles, linear_trend_forecast, monthly_route_passengers
from tripwise.operators.quality import standardize_text_values
from tripwise.plans import QUERIES
from tripwise.plans import models
from tripwise.sources.tables import trips


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    return trips(spark, sf001).filter(F.col("Delay").isNotNull())


def _test_count(labelled, plausible=False):
    rows = labelled.filter(F.col("Date").between("2024-07-01", "2024-12-31"))
    if plausible:
        rows = rows.filter(F.col("Delay").between(-60, 1440))
    return rows.count()


def test_classifier_beats_majority_class(spark, sf001, labelled):
    pred = QUERIES["delay_category_classifier"](spark, sf001).cache()
    assert pred.count() == _test_count(labelled)
    truth = delay_category("Delay")
    accuracy = pred.select(F.avg((truth == F.col("predicted")).cast("double"))).first()[0]
    train = labelled.filter(F.col("Date") < "2024-07-01")
    majority = train.groupBy(truth.alias("c")).count().orderBy(F.desc("count")).first()["c"]
    baseline = pred.select(F.avg((truth == F.lit(majority)).cast("double"))).first()[0]
    assert accuracy >= baseline + 0.02


def test_regression_beats_median(spark, sf001, labelled):
    pred = QUERIES["delay_minutes_regression"](spark, sf001).cache()
    assert pred.count() == _test_count(labelled, plausible=True)
    train = labelled.filter((F.col("Date") < "2024-07-01") & F.col("Delay").between(-60, 1440))
    median = train.select(F.percentile("Delay", 0.5)).first()[0]
    mae = pred.select(F.avg(F.abs(F.col("Delay") - F.col("predicted_delay")))).first()[0]
    base = pred.select(F.avg(F.abs(F.col("Delay") - F.lit(median)))).first()[0]
    assert mae <= 0.9 * base


def test_forecast_clusters_and_scores_shape(spark, sf001):
    forecast = models.passenger_demand_forecast(spark, sf001).collect()
    per_route = {}
    for r in forecast:
        per_route.setdefault(r["Route"], []).append(r["horizon"])
        assert r["forecast_passengers"] >= 0
    assert all(sorted(h) == [1, 2, 3] for h in per_route.values())
    clusters = models.station_profile_clusters(spark, sf001).collect()
    names = [r["station"] for r in clusters]
    assert len(names) == len(set(names))
    assert {r["cluster"] for r in clusters} <= set(range(5))
    scores = models.anomalous_trip_scores(spark, sf001)
    assert scores.count() == trips(spark, sf001).count()
    assert scores.filter(F.col("score") < 0).count() == 0
    spread = scores.groupBy("Route", "DepartureHour").agg(F.avg("z_delay").alias("m")).filter(F.abs("m") > 1e-6)
    assert spread.count() == 0


def test_trend_forecast_matches_least_squares(spark):
    # Made-up monthly totals: a steady route, a growing route and a one-month route.
    rows = [("A", datetime.date(2023, m, 1), 100) for m in range(1, 13)]
    rows += [("B", datetime.date(2023, m, 1), 10 * m + (3 if m % 2 else -3)) for m in range(1, 13)]
    rows += [("C", datetime.date(2023, 5, 1), 42)]
    monthly = spark.createDataFrame(rows, "Route string, month_start date, passengers bigint")
    got = {(r["Route"], r["horizon"]): r for r in linear_trend_forecast(monthly, horizon=3).collect()}
    t = np.arange(1, 13, dtype=float)
    slope, intercept = np.polyfit(t, [10 * m + (3 if m % 2 else -3) for m in range(1, 13)], 1)
    for h in (1, 2, 3):
        assert got[("B", h)]["forecast_passengers"] == pytest.approx(intercept + slope * (12 + h), rel=1e-9)
        assert got[("A", h)]["forecast_passengers"] == pytest.approx(100.0)
        assert got[("C", h)]["forecast_passengers"] == pytest.approx(42.0)
    assert [got[("B", h)]["month"] for h in (1, 2, 3)] == ["2024_01", "2024_02", "2024_03"]


def test_clusters_are_a_kmeans_fixed_point(spark, sf001):
    data = trips(spark, sf001)
    profiles = hourly_boarding_profiles(data, standardize_text_values(data)).toPandas()
    clusters = cluster_profiles(spark.createDataFrame(profiles), k=5).toPandas()
    merged = profiles.merge(clusters[["station", "cluster"]], on="station")
    cols = [f"h{h}" for h in range(24)]
    points = merged[cols].to_numpy()
    centres = {c: points[merged["cluster"].to_numpy() == c].mean(axis=0) for c in sorted(merged["cluster"].unique())}
    labels = list(centres)
    dist = np.stack([((points - centres[c]) ** 2).sum(axis=1) for c in labels], axis=1)
    nearest = np.array(labels)[dist.argmin(axis=1)]
    assert (nearest == merged["cluster"].to_numpy()).mean() >= 0.99


def test_anomaly_scores_match_group_statistics(spark, sf0001):
    got = models.anomalous_trip_scores(spark, sf0001).select("Route", "DepartureHour", "Delay", "z_delay").toPandas()
    kept = got.dropna(subset=["Route", "DepartureHour", "Delay"])
    stats = kept.groupby(["Route", "DepartureHour"])["Delay"].agg(["mean", "std"]).reset_index()
    merged = kept.merge(stats, on=["Route", "DepartureHour"])
    merged = merged[merged["std"] > 0]
    expected = (merged["Delay"] - merged["mean"]) / merged["std"]
    assert np.allclose(merged["z_delay"].astype(float), expected, atol=1e-9)


def test_forecast_beats_last_month_on_held_out_months(spark, sf001):
    data = trips(spark, sf001)
    monthly = monthly_route_passengers(data, standardize_text_values(data), "2022-01-01", "2024-12-01").cache()
    truth = {(r["Route"], r["month_start"].strftime("%Y_%m")): r["passengers"] for r in monthly.collect()}
    model = naive = 0.0
    for last in ("2024-03-01", "2024-06-01", "2024-09-01"):
        for r in linear_trend_forecast(monthly, last_month=last).collect():
            actual = truth.get((r["Route"], r["month"]), 0)
            model += abs(r["forecast_passengers"] - actual)
            naive += abs(truth.get((r["Route"], last[:7].replace("-", "_")), 0) - actual)
    assert model < naive


def test_misspelt_names_and_uncounted_loads(spark):
    # Made-up trips: one route and station in three spellings, two loads that nobody counted.
    rows = [("M2", "Old Quay", 40), ("M2", "Old Quay", 60), ("m2", "OLD QUAY", 50), ("M2 ", "Old Quay ", 99999), ("M2", "Old Quay", -1)]
    data = spark.createDataFrame(
        [(datetime.date(2024, 1, 5), "Bus", r, "08:00", "08:30", p, s, s, 1, "b") for r, s, p in rows],
        "Date date, TransportType string, Route string, DepartureTime string, ArrivalTime string, Passengers int, "
        "DepartureStation string, ArrivalStation string, Delay int, batch string",
    )
    names = standardize_text_values(data)
    monthly = monthly_route_passengers(data, names, "2024-01-01", "2024-01-01").collect()
    assert [(r["Route"], r["passengers"]) for r in monthly] == [("M2", 150)]
    profile = hourly_boarding_profiles(data, names).collect()
    assert [(r["station"], r["trips"], r["h8"]) for r in profile] == [("Old Quay", 5, 1.0)]
    scores = {r["Passengers"]: r["z_passengers"] for r in anomaly_scores(data).filter("Route = 'M2'").collect()}
    assert scores[-1] < -3 and abs(scores[40]) < 1
