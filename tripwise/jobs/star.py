"""The clean trips as a star schema: facts with keys into date, transport type, route and station tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.calendar import day_of_week
from tripwise.operators.reports import with_weather_flag
from tripwise.sources.files import read_batches, write_batches

# Each dimension's key columns in the fact table, with the trip column that each stands for.
DIMENSIONS = {
    "date": {"date_key": "Date"},
    "transport_type": {"type_key": "TransportType"},
    "route": {"route_key": "Route"},
    "station": {"departure_station_key": "DepartureStation", "arrival_station_key": "ArrivalStation"},
}
KEYS = [key for columns in DIMENSIONS.values() for key in columns]
MEASURES = ["Passengers", "Delay", "Duration", "batch"]
FACTS = ", ".join([*(f"{key} long" for key in KEYS), "Passengers int, Delay int, Duration int, batch string"])


class BrokenKeys(RuntimeError):
    """A fact has no key, or its key does not stand for exactly one row of its dimension."""


def write_star(trips: DataFrame, weather: DataFrame, path: str) -> None:
    """Writes the tables ``date``, ``transport_type``, ``route``, ``station`` and ``facts`` below the new folder ``path``.

    A dimension holds ``key`` and ``value``, one row per distinct value of the trips;
    ``date`` also has the calendar fields and ``weather_day``.  Dates are numbered
    ``yyyymmdd``, the others as they are written, so their numbers differ between
    publications.  Facts are partitioned by batch.  Fails with :class:`BrokenKeys` if
    the tables do not fit together or a trip is missing.
    """
    spark = trips.sparkSession
    for name, columns in DIMENSIONS.items():
        values = reduce(DataFrame.union, [trips.select(F.col(c).alias("value")) for c in columns.values()]).distinct()
        if name == "date":
            days = with_weather_flag(values.withColumnRenamed("value", "Date"), weather).withColumnRenamed("Date", "value")
            number = F.date_format("value", "yyyyMMdd").cast("long")
            calendar = [F.year("value").alias("Year"), F.month("value").alias("Month"), day_of_week("value").alias("DayOfWeek")]
            table = days.select(number.alias("key"), "value", *calendar, "weather_day")
        else:
            table = values.select(F.monotonically_increasing_id().alias("key"), "value")
        table.write.parquet(f"{path}/{name}")

    facts = trips
    for name, columns in DIMENSIONS.items():
        dimension = spark.read.parquet(f"{path}/{name}")
        for key, column in columns.items():
            # a trip without a value keeps its row and is found by the check
            facts = facts.join(dimension.select(F.col("key").alias(key), F.col("value").alias(column)), column, "left").drop(column)
    write_batches(facts.select(*KEYS, *MEASURES), f"{path}/facts")
    check_star(spark, path, trips.count())


def check_star(spark: SparkSession, path: str, trips: int) -> None:
    """Fails unless there are ``trips`` facts and each of their keys occurs exactly once in its dimension, as does each value."""
    facts = read_batches(spark, f"{path}/facts", schema=FACTS)
    found = facts.count()
    if found != trips:
        raise BrokenKeys(f"{found} facts for {trips} trips")
    for name, columns in DIMENSIONS.items():
        dimension = spark.read.parquet(f"{path}/{name}")
        if not dimension.groupBy("value").count().filter("count > 1").isEmpty():
            raise BrokenKeys(f"a value of {name} has several keys")
        rows = dimension.groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
        for column in columns:
            used = facts.select(F.col(column).alias("key")).distinct()
            wrong = used.join(rows, "key", "left").filter(F.coalesce("rows", F.lit(0)) != 1)
            if not wrong.isEmpty():
                raise BrokenKeys(f"{column} {wrong.first()['key']} does not stand for one row of {name}")


def read_star(spark: SparkSession, path: str) -> DataFrame:
    """Every fact with its keys and the values they stand for."""
    facts = read_batches(spark, f"{path}/facts", schema=FACTS)
    for name, columns in DIMENSIONS.items():
        dimension = spark.read.parquet(f"{path}/{name}")
        more = ["weather_day"] if name == "date" else []
        for key, column in columns.items():
            facts = facts.join(dimension.select(F.col("key").alias(key), F.col("value").alias(column), *more), key)
    values = [column for columns in DIMENSIONS.values() for column in columns.values()]
    return facts.select(*KEYS, "Date", "weather_day", *values[1:], *MEASURES)
