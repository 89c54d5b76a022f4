"""Queries on the way from raw rows to published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.jobs.star import read_star, write_star
from tripwise.jobs.tables import account_rows
from tripwise.operators import lineage
from tripwise.plans.planning import clean_named_trips
from tripwise.session import work_folder
from tripwise.sources.tables import trip_records, trips, weather_days


def trip_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean trips published as facts with keys into date, transport type, route and station tables, and joined again."""
    path = work_folder(spark, "star")
    write_star(clean_named_trips(spark, data_dir), weather_days(spark, data_dir), path)
    return read_star(spark, path)


def batch_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and column, how far the values have moved from the batch before."""
    return lineage.batch_drift(trips(spark, data_dir))


def raw_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file, how many rows were published, quarantined, repeated or skipped."""
    return account_rows(spark, trip_records(spark, data_dir), work_folder(spark, "accounted"))


def as_coded_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the trip values and peak hours that change when the corrected tables replace the legacy job's."""
    return lineage.as_coded_differences(trips(spark, data_dir))
