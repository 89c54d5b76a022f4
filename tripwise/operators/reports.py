"""Analytical reports over trips.

Input is a trip DataFrame with the nine trip columns and ``batch``.  Every
report first aggregates to its own keys with partial (map-side) aggregation,
then ranks, shifts or accumulates over those aggregated rows, so windows run on
bounded groups (days of a route, distinct delay values of a route) rather than
on the raw trips of a hot route or station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.calendar import day_of_week, month_key, month_start
from tripwise.functions.clocks import clock_hour, clock_minutes, minute_of_day, trip_duration
from tripwise.functions.delays import delay_category
from tripwise.schema import TRIP_COLUMNS


def _share(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den)


def reported_days(weather: DataFrame) -> DataFrame:
    """Distinct dates with any weather report, flagged ``weather_day``."""
    return weather.select("Date").distinct().withColumn("weather_day", F.lit(True))


def with_weather_flag(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Adds ``weather_day``: the trip's date has a report (repeated reports add nothing)."""
    joined = df.join(reported_days(weather), "Date", "left")
    return joined.withColumn("weather_day", F.coalesce("weather_day", F.lit(False)))


def delay_category_mix(trips: DataFrame) -> DataFrame:
    """Per batch and delay category (null a group): trips and share of the batch's trips."""
    counts = trips.groupBy("batch", delay_category("Delay").alias("DelayCategory")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    batch = Window.partitionBy("batch")
    return counts.withColumn("share", _share(F.col("trips"), F.sum("trips").over(batch)))


def transport_type_performance(trips: DataFrame) -> DataFrame:
    """Per batch and transport type as stored: trips, mean delay, on-time share, mean duration."""
    return trips.groupBy("batch", "TransportType").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("Delay").alias("avg_delay"),
        _share(F.count(F.when(F.col("Delay") <= 0, 1)), F.count("Delay")).alias("on_time_share"),
        F.avg(trip_duration("DepartureTime", "ArrivalTime")).alias("avg_duration"),
    )


def daily_service_summary(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Per service day: trips, passengers, mean delay and whether it was a disruption day."""
    daily = (
        trips.filter(F.col("Date").isNotNull())
        .groupBy("Date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(F.col("Passengers").cast("long")).alias("passengers"),
            F.avg("Delay").alias("avg_delay"),
        )
    )
    return with_weather_flag(daily, weather).select("Date", "trips", "passengers", "avg_delay", "weather_day")


def _with_previous_month(monthly: DataFrame, keys: Sequence[str], value: str, prev_name: str) -> DataFrame:
    """Joins each row to the same keys' row of the previous calendar month (null when absent)."""
    prev = monthly.select(
        *keys, F.add_months("_month", 1).alias("_month"), F.col(value).alias(prev_name)
    )
    return monthly.join(prev, [*keys, "_month"], "left")


def monthly_passenger_trend(trips: DataFrame) -> DataFrame:
    """Passengers and trips per service month, with the change from the previous calendar month."""
    monthly = (
        trips.filter(F.col("Date").isNotNull())
        .groupBy(month_start("Date").alias("_month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum(F.col("Passengers").cast("long")), F.lit(0)).cast("long").alias("passengers"),
        )
    )
    joined = _with_previous_month(monthly, [], "passengers", "_prev")
    change = F.col("passengers") - F.col("_prev")
    return joined.select(
        month_key("_month").alias("month"),
        "trips",
        "passengers",
        change.alias("change"),
        F.when(F.col("_prev") != 0, _share(change, F.col("_prev"))).alias("pct_change"),
    )


def route_month_trend(trips: DataFrame) -> DataFrame:
    """Per route and service month: passengers and trips, with the change from the route's previous month."""
    monthly = (
        trips.filter(F.col("Route").isNotNull() & F.col("Date").isNotNull())
        .groupBy("Route", month_start("Date").alias("_month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum(F.col("Passengers").cast("long")), F.lit(0)).cast("long").alias("passengers"),
        )
    )
    joined = _with_previous_month(monthly, ["Route"], "passengers", "prev_passengers")
    change = F.col("passengers") - F.col("prev_passengers")
    return joined.select(
        "Route",
        month_key("_month").alias("month"),
        "trips",
        "passengers",
        "prev_passengers",
        F.when(F.col("prev_passengers") != 0, _share(change, F.col("prev_passengers"))).alias("pct_change"),
    )


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows per ``by`` group in ``order``, numbered ``rank`` 1..k.

    Used on aggregated rows (routes of a batch, stations of a batch), whose
    groups are bounded by the number of distinct names, not by the trips.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k)


def route_delay_ranking(trips: DataFrame, k: int = 5) -> DataFrame:
    """Per batch, the ``k`` routes with the highest mean delay."""
    per_route = (
        trips.filter(F.col("Route").isNotNull())
        .groupBy("batch", "Route")
        .agg(F.avg("Delay").alias("avg_delay"), F.count(F.lit(1)).alias("trips"))
        .filter(F.col("avg_delay").isNotNull())
    )
    ranked = top_k(per_route, ["batch"], [F.col("avg_delay").desc(), F.col("Route").asc()], k)
    return ranked.select("batch", "rank", "Route", "avg_delay", "trips")


def busiest_departure_stations(trips: DataFrame, k: int = 10) -> DataFrame:
    """Per batch, the ``k`` departure stations that board the most passengers."""
    per_station = (
        trips.filter(F.col("DepartureStation").isNotNull())
        .groupBy("batch", F.col("DepartureStation").alias("station"))
        .agg(
            F.coalesce(F.sum(F.col("Passengers").cast("long")), F.lit(0)).cast("long").alias("passengers"),
            F.count(F.lit(1)).alias("trips"),
        )
    )
    ranked = top_k(per_station, ["batch"], [F.col("passengers").desc(), F.col("station").asc()], k)
    return ranked.select("batch", "rank", "station", "passengers", "trips")


def station_pair_flows(trips: DataFrame) -> DataFrame:
    """Origin-destination matrix per batch: trips and passengers between each pair of stations."""
    return (
        trips.filter(F.col("DepartureStation").isNotNull() & F.col("ArrivalStation").isNotNull())
        .groupBy("batch", "DepartureStation", "ArrivalStation")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(F.col("Passengers").cast("long")).alias("passengers"))
    )


def hour_of_week_profile(trips: DataFrame) -> DataFrame:
    """Trips, mean passengers and mean delay for each weekday and departure hour."""
    return (
        trips.select(
            day_of_week("Date").alias("DayOfWeek"),
            clock_hour("DepartureTime").alias("DepartureHour"),
            "Passengers",
            "Delay",
        )
        .filter(F.col("DayOfWeek").isNotNull() & F.col("DepartureHour").isNotNull())
        .groupBy("DayOfWeek", "DepartureHour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("Passengers").alias("avg_passengers"),
            F.avg("Delay").alias("avg_delay"),
        )
    )


def on_time_rate_by_route(trips: DataFrame) -> DataFrame:
    """Per route and service month: trips, on-time trips and their share."""
    return (
        trips.filter(F.col("Route").isNotNull() & F.col("Date").isNotNull() & F.col("Delay").isNotNull())
        .groupBy("Route", month_key("Date").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.count(F.when(F.col("Delay") <= 0, 1)).alias("on_time"))
        .withColumn("on_time_rate", _share(F.col("on_time"), F.col("trips")))
    )


def weather_delay_impact(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Each route's delay on disruption days against other days."""
    kept = trips.filter(F.col("Route").isNotNull() & F.col("Date").isNotNull())
    return (
        with_weather_flag(kept, weather)
        .groupBy("Route", "weather_day")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("Delay").alias("avg_delay"),
            _share(F.count(F.when(F.col("Delay") > 20, 1)), F.count("Delay")).alias("long_delay_share"),
        )
    )


def nearest_rank_percentiles(
    values: DataFrame, by: Sequence[str], value: str, percents: dict[str, int]
) -> DataFrame:
    """Exact nearest-rank percentiles of an integer column per group.

    ``percents`` maps output names to whole percents q; each result is the
    smallest value v with at least q% of the group's values <= v.  Values are
    counted per distinct (group, value) first, so the running count is taken
    over distinct values only and a hot group costs no more than a cold one.
    """
    counts = values.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(Window.partitionBy(*by)))
    picks = [
        F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * q, F.col(value))).cast("int").alias(name)
        for name, q in percents.items()
    ]
    return cum.groupBy(*by).agg(
        F.max("_n").alias("n"),
        (F.sum(F.col(value).cast("double") * F.col("_c")) / F.sum("_c")).alias("_mean"),
        *picks,
    )


def delay_percentiles_by_route(trips: DataFrame) -> DataFrame:
    """Exact median, 90th and 95th percentile of delay per route."""
    kept = trips.filter(F.col("Route").isNotNull() & F.col("Delay").isNotNull()).select("Route", "Delay")
    return nearest_rank_percentiles(kept, ["Route"], "Delay", {"p50": 50, "p90": 90, "p95": 95}).select(
        "Route", "n", "p50", "p90", "p95"
    )


def _overnight(trips: DataFrame) -> DataFrame:
    dep = clock_minutes("DepartureTime")
    arr = clock_minutes("ArrivalTime")
    return trips.withColumn("Duration", trip_duration("DepartureTime", "ArrivalTime")).withColumn(
        "_overnight", dep.isNotNull() & arr.isNotNull() & ((arr >= 1440) | (arr < dep))
    )


def overnight_arrivals(trips: DataFrame) -> DataFrame:
    """Per batch and route: trips arriving after midnight, wrapped or not, and their longest duration."""
    return (
        _overnight(trips)
        .filter("_overnight")
        .groupBy("batch", "Route")
        .agg(F.count(F.lit(1)).alias("overnight_trips"), F.max("Duration").alias("max_duration"))
    )


def short_turnaround_trips(trips: DataFrame, max_minutes: int = 5) -> DataFrame:
    """Trips whose whole journey, delay included, took at most ``max_minutes``."""
    with_duration = trips.withColumn("Duration", trip_duration("DepartureTime", "ArrivalTime"))
    return with_duration.filter(F.col("Duration") <= max_minutes).select(*TRIP_COLUMNS, "batch", "Duration")


def night_service_trips(trips: DataFrame, night_end_minute: int = 300) -> DataFrame:
    """Per batch, route and transport type: trips departing between midnight and 04:59."""
    return (
        trips.filter(minute_of_day("DepartureTime") < night_end_minute)
        .groupBy("batch", "Route", "TransportType")
        .agg(F.count(F.lit(1)).alias("night_trips"), F.sum(F.col("Passengers").cast("long")).alias("passengers"))
    )


def route_headway_gaps(trips: DataFrame) -> DataFrame:
    """Per route, day and departure station: departures and the longest gap between consecutive ones.

    Departures are first counted per minute of the day, so each group holds at
    most 1440 rows however many trips share it; the gap is taken between
    consecutive distinct minutes, and a repeated minute alone gives a gap of 0.
    """
    keys = ["Route", "Date", "DepartureStation"]
    per_minute = (
        trips.filter(F.col("Route").isNotNull() & F.col("Date").isNotNull() & F.col("DepartureStation").isNotNull())
        .select(*keys, minute_of_day("DepartureTime").alias("_m"))
        .filter(F.col("_m").isNotNull())
        .groupBy(*keys, "_m")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*keys).orderBy("_m")
    gaps = per_minute.withColumn("_gap", F.col("_m") - F.lag("_m").over(w))
    return gaps.groupBy(*keys).agg(
        F.sum("_c").alias("departures"),
        F.when(F.sum("_c") > 1, F.coalesce(F.max("_gap"), F.lit(0))).cast("int").alias("max_gap"),
    )


def _daily_route(trips: DataFrame) -> DataFrame:
    return (
        trips.filter(F.col("Route").isNotNull() & F.col("Date").isNotNull())
        .groupBy("Route", "Date")
        .agg(
            F.count(F.lit(1)).alias("_trips"),
            F.sum(F.col("Delay").cast("long")).alias("_d_sum"),
            F.count("Delay").alias("_d_n"),
            F.sum(F.col("Passengers").cast("long")).alias("_p_sum"),
        )
    )


def rolling_7day_route_delay(trips: DataFrame, days: int = 7) -> DataFrame:
    """Per route and day with trips: trips and mean delay over the ``days`` days ending that day."""
    daily = _daily_route(trips)
    w = Window.partitionBy("Route").orderBy(F.unix_date("Date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "Route",
        "Date",
        F.sum("_trips").over(w).alias("trips_7d"),
        F.try_divide(F.sum("_d_sum").over(w).cast("double"), F.sum("_d_n").over(w)).alias("avg_delay_7d"),
    )


def cumulative_passengers_ytd(trips: DataFrame) -> DataFrame:
    """Per route and day with trips: passengers that day and the running total since 1 January."""
    daily = _daily_route(trips).withColumn("_p_sum", F.coalesce("_p_sum", F.lit(0)).cast("long"))
    w = (
        Window.partitionBy("Route", F.year("Date"))
        .orderBy("Date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "Route",
        "Date",
        F.col("_p_sum").alias("passengers_day"),
        F.sum("_p_sum").over(w).cast("long").alias("passengers_ytd"),
    )


def route_rank_monthly(trips: DataFrame) -> DataFrame:
    """Routes ranked by passengers in each service month (dense rank, ties share a rank)."""
    monthly = (
        trips.filter(F.col("Route").isNotNull() & F.col("Date").isNotNull())
        .groupBy(month_key("Date").alias("month"), "Route")
        .agg(F.coalesce(F.sum(F.col("Passengers").cast("long")), F.lit(0)).cast("long").alias("passengers"))
    )
    w = Window.partitionBy("month").orderBy(F.col("passengers").desc())
    return monthly.withColumn("rank", F.dense_rank().over(w).cast("int"))


def peak_hour_stability(peaks: DataFrame) -> DataFrame:
    """For each departure hour of a peak-hour table: batches having it, those where it was a peak, share."""
    return (
        peaks.filter(F.col("DepartureHour").isNotNull())
        .groupBy("DepartureHour")
        .agg(F.count(F.lit(1)).alias("batches"), F.count(F.when(F.col("Peak_hour"), 1)).alias("peak_batches"))
        .withColumn("peak_share", _share(F.col("peak_batches"), F.col("batches")))
    )


def station_delay_hotspots(trips: DataFrame, k: int = 20, min_observations: int = 100) -> DataFrame:
    """The ``k`` arrival stations with the highest mean delay among those with enough delay observations."""
    per_station = (
        trips.filter(F.col("ArrivalStation").isNotNull() & F.col("Delay").isNotNull())
        .groupBy(F.col("ArrivalStation").alias("station"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("Delay").alias("avg_delay"))
        .filter(F.col("n") >= min_observations)
    )
    order = [F.col("avg_delay").desc(), F.col("station").asc()]
    top = per_station.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "station", "n", "avg_delay"
    )


def route_running_times(trips: DataFrame) -> DataFrame:
    """Per route and departure hour: trips, mean duration and exact nearest-rank p50 and p90."""
    timed = trips.select(
        "Route",
        clock_hour("DepartureTime").alias("DepartureHour"),
        trip_duration("DepartureTime", "ArrivalTime").alias("Duration"),
    ).filter(F.col("Route").isNotNull() & F.col("Duration").isNotNull())
    stats = nearest_rank_percentiles(timed, ["Route", "DepartureHour"], "Duration", {"p50": 50, "p90": 90})
    return stats.select("Route", "DepartureHour", "n", F.col("_mean").alias("avg_duration"), "p50", "p90")


def weather_kind_impact(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Delay by kind of weather on reported days, and on days without any report (kind ``none``).

    Trips are summed per day first; the day totals are then joined to the
    distinct (day, kind) reports, so a day with several kinds counts once per kind.
    """
    daily = (
        trips.filter(F.col("Date").isNotNull())
        .groupBy("Date")
        .agg(
            F.count(F.lit(1)).alias("_trips"),
            F.sum(F.col("Delay").cast("long")).alias("_d_sum"),
            F.count("Delay").alias("_d_n"),
            F.count(F.when(F.col("Delay") > 20, 1)).alias("_long"),
        )
    )
    kinds = weather.select("Date", "kind").distinct()
    with_kind = daily.join(kinds, "Date")
    without = daily.join(kinds.select("Date"), "Date", "left_anti").withColumn("kind", F.lit("none"))
    return (
        with_kind.unionByName(without)
        .groupBy("kind")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("_trips").alias("trips"),
            F.try_divide(F.sum("_d_sum").cast("double"), F.sum("_d_n")).alias("avg_delay"),
            F.try_divide(F.sum("_long").cast("double"), F.sum("_d_n")).alias("long_delay_share"),
        )
    )


def batch_route_delay_share(trips: DataFrame) -> DataFrame:
    """Per batch and route: delay minutes and their share of all the batch's delay minutes.

    Early arrivals (negative delays) count as zero minutes of delay.  Shows
    which routes make up a month's lateness, not just which are late on average.
    """
    per_route = (
        trips.filter(F.col("Route").isNotNull())
        .groupBy("batch", "Route")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum(F.greatest(F.col("Delay"), F.lit(0)).cast("long")), F.lit(0)).cast("long").alias("delay_minutes"),
        )
    )
    batch = Window.partitionBy("batch")
    return per_route.withColumn("delay_share", _share(F.col("delay_minutes"), F.sum("delay_minutes").over(batch)))


# Largest table of per-group statistics joined back to trips by broadcast.
MAX_BROADCAST_ROWS = 2_000_000


def route_reliability(trips: DataFrame, tolerance: int = 5) -> DataFrame:
    """Per route and service month: share of trips whose running time is within ``tolerance`` minutes
    of the median running time of their route and departure hour.

    Running time is the duration without the delay.  Trips are first counted
    per (route, hour, month, running minutes); the exact nearest-rank medians
    come from those counts summed over months, and the counts, not the trips,
    are joined to the medians.  The median table has one row per route and
    hour and is broadcast only after its size is checked.
    """
    timed = trips.select(
        "Route",
        month_key("Date").alias("month"),
        clock_hour("DepartureTime").alias("DepartureHour"),
        (trip_duration("DepartureTime", "ArrivalTime") - F.col("Delay")).alias("running"),
    ).filter(F.col("Route").isNotNull() & F.col("month").isNotNull() & F.col("running").isNotNull())
    counts = timed.groupBy("Route", "DepartureHour", "month", "running").agg(F.count(F.lit(1)).alias("_c"))
    per_value = counts.groupBy("Route", "DepartureHour", "running").agg(F.sum("_c").alias("_c"))
    w = Window.partitionBy("Route", "DepartureHour").orderBy("running").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.withColumn("_cum", F.sum("_c").over(w)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy("Route", "DepartureHour"))
    )
    medians = ranked.groupBy("Route", "DepartureHour").agg(
        F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * 50, F.col("running"))).alias("median")
    )
    n = medians.count()
    right = F.broadcast(medians) if n <= MAX_BROADCAST_ROWS else medians
    joined = counts.join(right, ["Route", "DepartureHour"])
    reliable = F.abs(F.col("running") - F.col("median")) <= tolerance
    return (
        joined.groupBy("Route", "month")
        .agg(F.sum("_c").alias("trips"), F.coalesce(F.sum(F.when(reliable, F.col("_c"))), F.lit(0)).cast("long").alias("reliable"))
        .withColumn("reliable_share", _share(F.col("reliable"), F.col("trips")))
    )
