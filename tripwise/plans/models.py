"""Predictive queries: delay category and minutes, demand forecast, station clusters, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators import manifest as m
from tripwise.operators import models as md
from tripwise.operators.quality import standardize_text_values
from tripwise.sources.tables import raw_files, trips, weather_days

# The last six months of the data are held out and predicted; earlier trips train the models.
TEST_START, TEST_END = "2024-07-01", "2024-12-31"
# Delays outside this range are treated as recording errors by the regression.
DELAY_RANGE = (-60, 1440)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    data = trips(spark, data_dir).filter(F.col("Delay").isNotNull())
    return md.features(data, weather_days(spark, data_dir))


def delay_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts each trip's delay category for the last six months from a tree trained on earlier trips."""
    train, test = md.split_by_date(_labelled(spark, data_dir), TEST_START, TEST_END)
    return md.delay_category_classifier(train, test)


def delay_minutes_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts each trip's delay in minutes for the last six months from segment medians of earlier trips."""
    plausible = _labelled(spark, data_dir).filter(F.col("Delay").between(*DELAY_RANGE))
    train, test = md.split_by_date(plausible, TEST_START, TEST_END)
    return md.segment_median_regression(train, test)


def passenger_demand_forecast(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Forecasts each route's passengers for the next ``horizon`` months from its monthly history.

    History is limited to the months the raw files are named after, so stray
    dates years away from the data do not bend the trend.
    """
    months = m.monthly_files(m.data_files(raw_files(spark, data_dir))).agg(
        F.min("file_month").alias("lo"), F.max("file_month").alias("hi")
    ).first()
    data = trips(spark, data_dir)
    monthly = md.monthly_route_passengers(data, standardize_text_values(data), str(months["lo"]), str(months["hi"]))
    return md.linear_trend_forecast(monthly, horizon, last_month=str(months["hi"]))


def station_profile_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Groups departure stations into ``k`` clusters by their hourly boarding profile."""
    data = trips(spark, data_dir)
    return md.cluster_profiles(md.hourly_boarding_profiles(data, standardize_text_values(data)), k)


def anomalous_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores each trip for how unusual its delay, duration and load are for its route and hour."""
    return md.anomaly_scores(trips(spark, data_dir))
