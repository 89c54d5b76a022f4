"""The per-batch aggregates: peak hours and route statistics.

Every aggregate is scoped by ``by`` (default ``["batch"]``; empty for the
whole table).  Means are exact ``avg`` aggregates rounded half away from zero
to two decimals, computed with partial (map-side) aggregation so a hot route or
batch never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from tripwise.functions.clocks import departure_hour


def _clock_text(df: DataFrame, column: str) -> Column:
    """The clock as ``HH:mm`` text; Spark infers timestamps when it reads clocks from CSV without a schema."""
    timed = isinstance(df.schema[column].dataType, (TimestampType, TimestampNTZType))
    return F.date_format(column, "HH:mm") if timed else F.col(column)


def hourly_passengers(df: DataFrame, by: Sequence[str] = ("batch",), mode: str = "corrected") -> DataFrame:
    """Per scope and departure hour: mean passengers (2 decimals) and the raw sum and count behind it.

    Clocks may be text or timestamps.
    """
    hour = departure_hour(_clock_text(df, "DepartureTime"), _clock_text(df, "ArrivalTime"), mode).alias("DepartureHour")
    return (
        df.select(*by, hour, F.col("Passengers").cast("long").alias("p"))
        .groupBy(*by, "DepartureHour")
        .agg(F.sum("p").alias("p_sum"), F.count("p").alias("p_n"))
        .withColumn("AvgPassengers", F.round(F.try_divide(F.col("p_sum"), F.col("p_n")), 2))
    )


def mean_passengers(df: DataFrame, by: Sequence[str] = ("batch",)) -> DataFrame:
    """Unrounded mean passengers over all trips of a scope (not the mean of hourly means)."""
    return df.groupBy(*by).agg(F.avg("Passengers").alias("MeanPassengers"))


def peak_hours(df: DataFrame, by: Sequence[str] = ("batch",), mode: str = "corrected") -> DataFrame:
    """The ``peakhour`` table: an hour is a peak if its rounded mean is >= the scope's unrounded mean.

    One scan: hourly sums and counts are aggregated once, and the scope totals
    are summed over those (small) hourly rows with a window, instead of a second
    pass over the trips.
    """
    if not by:
        return peak_hours_global(df, mode)
    hourly = hourly_passengers(df, by, mode)
    scope = Window.partitionBy(*by)
    overall = F.try_divide(F.sum("p_sum").over(scope), F.sum("p_n").over(scope))
    return hourly.select(
        *by,
        "DepartureHour",
        "AvgPassengers",
        (F.col("AvgPassengers") >= overall).alias("Peak_hour"),
    )


def peak_hours_global(df: DataFrame, mode: str = "corrected") -> DataFrame:
    """Peak hours over the whole table, comparing each hour to the overall mean.

    The trips are scanned once: the overall mean is summed from the hourly
    sums and counts, which are at most 25 rows (24 hours and the unreadable
    clocks), so gathering them for the total costs nothing.
    """
    hourly = hourly_passengers(df, (), mode)
    overall = F.try_divide(F.sum("p_sum").over(Window.partitionBy()), F.sum("p_n").over(Window.partitionBy()))
    return hourly.select("DepartureHour", "AvgPassengers", (F.col("AvgPassengers") >= overall).alias("Peak_hour"))


def route_stats(df: DataFrame, by: Sequence[str] = ("batch",), mode: str = "corrected") -> DataFrame:
    """The ``routes`` table: mean passengers and delay (2 decimals) and trips per scope and route.

    ``corrected`` counts every trip, so trips of a scope sum to its row count;
    ``as_coded`` counts non-null routes, so the null-route group shows 0 trips.
    """
    trips = F.count(F.lit(1)) if mode != "as_coded" else F.count("Route")
    return df.groupBy(*by, "Route").agg(
        F.round(F.avg("Passengers"), 2).alias("AvgPassengers"),
        F.round(F.avg("Delay"), 2).alias("AvgDelay"),
        trips.alias("Trips"),
    )
