"""Synthetic trips shaped by the real calendar and volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.operators import generate as g
from tripwise.operators import manifest as m
from tripwise.schema import RAW_SCHEMA, TRIP_COLUMNS
from tripwise.session import work_folder
from tripwise.sources.files import monthly_raw_sink, read_batches
from tripwise.sources.tables import raw_files, trips, weather_days

RAW_WITH_BATCH = T.StructType([*RAW_SCHEMA.fields, T.StructField("batch", T.StringType())])


def _spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.calendar_spine(m.monthly_files(m.data_files(raw_files(spark, data_dir))))


def generate_trips(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A seeded synthetic trip table with as many trips per day as the real data carries.

    Days are those of the months the raw files cover; five disruption days per
    month are drawn as the generator draws them.  The result does not depend on
    partitioning.
    """
    spine = _spine(spark, data_dir)
    volume = trips(spark, data_dir).filter(F.col("Date").isNotNull()).groupBy("Date").agg(F.count(F.lit(1)).alias("trips"))
    days = spine.join(volume, "Date", "left").select("Date", F.coalesce("trips", F.lit(0)).alias("trips"))
    generated = g.generate_trips(g.slots_from_counts(days), seed)
    weather = m.sample_days(spine, g.WEATHER_DAYS_PER_MONTH, seed)
    disrupted = g.apply_disruptions(generated, weather, seed)
    return g.with_month_batch(disrupted).select(*TRIP_COLUMNS, "batch", "disrupted")


def generate_monthly_raw_files(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generates 32 trips a day over the raw files' months, with five disruption days a month,
    writes one raw CSV partition per month and returns the rows read back from those files."""
    spine = _spine(spark, data_dir)
    bounds = spine.agg(F.min("Date").alias("lo"), F.max("Date").alias("hi")).first()
    slots = g.trip_slots(spark, str(bounds["lo"]), str(bounds["hi"]), g.TRIPS_PER_DAY)
    weather = m.sample_days(spine, g.WEATHER_DAYS_PER_MONTH, seed)
    generated = g.apply_disruptions(g.generate_trips(slots, seed), weather, seed)
    out = f"{work_folder(spark, 'generated')}/raw"
    monthly_raw_sink(generated.select(*TRIP_COLUMNS), out, "csv")
    return read_batches(spark, out, "csv", schema=RAW_WITH_BATCH)


def apply_disruptions(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Adds 10-60 minutes of delay to trips on reported disruption days and reroutes about a tenth,
    choosing among the routes the data already has."""
    data = trips(spark, data_dir)
    routes = g.numbered_routes(data)
    return g.apply_disruptions(data, weather_days(spark, data_dir), seed, routes, TRIP_COLUMNS + ["source_file"])
