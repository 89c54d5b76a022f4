"""Analytical reports over the trips of data files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.operators import reports as r
from tripwise.operators.aggregates import peak_hours
from tripwise.sources.tables import trips, weather_days


def delay_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, how trips split across the four delay categories."""
    return r.delay_category_mix(trips(spark, data_dir)).select("batch", "DelayCategory", "trips", "share")


def transport_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and transport type: trips, mean delay, on-time share and mean duration."""
    return r.transport_type_performance(trips(spark, data_dir))


def daily_service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service day: trips, passengers, mean delay and disruption flag."""
    return r.daily_service_summary(trips(spark, data_dir), weather_days(spark, data_dir))


def monthly_passenger_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers and trips per service month with the change from the previous month."""
    return r.monthly_passenger_trend(trips(spark, data_dir))


def route_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and month: passengers and trips with the change from the route's previous month."""
    return r.route_month_trend(trips(spark, data_dir))


def route_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the five routes with the highest mean delay."""
    return r.route_delay_ranking(trips(spark, data_dir), 5)


def busiest_departure_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the ten departure stations boarding the most passengers."""
    return r.busiest_departure_stations(trips(spark, data_dir), 10)


def station_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination matrix per batch."""
    return r.station_pair_flows(trips(spark, data_dir))


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly demand and delay profile by weekday and departure hour."""
    return r.hour_of_week_profile(trips(spark, data_dir))


def on_time_rate_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and month, the share of trips that arrived on time."""
    return r.on_time_rate_by_route(trips(spark, data_dir))


def weather_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's mean delay on disruption days against other days."""
    return r.weather_delay_impact(trips(spark, data_dir), weather_days(spark, data_dir))


def delay_percentiles_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 90th and 95th percentile of delay per route."""
    return r.delay_percentiles_by_route(trips(spark, data_dir))


def overnight_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and route, trips arriving after midnight."""
    return r.overnight_arrivals(trips(spark, data_dir))


def short_turnaround_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that took five minutes or less, delay included."""
    return r.short_turnaround_trips(trips(spark, data_dir), 5)


def night_service_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, route and transport type: trips departing between midnight and 04:59."""
    return r.night_service_trips(trips(spark, data_dir))


def route_headway_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, day and departure station: departures and the longest gap between them."""
    return r.route_headway_gaps(trips(spark, data_dir))


def rolling_7day_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and day, the mean delay over the seven days ending that day."""
    return r.rolling_7day_route_delay(trips(spark, data_dir), 7)


def cumulative_passengers_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and day: passengers and the running total since the start of the year."""
    return r.cumulative_passengers_ytd(trips(spark, data_dir))


def route_rank_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes ranked by passengers within each service month."""
    return r.route_rank_monthly(trips(spark, data_dir)).select("month", "Route", "passengers", "rank")


def peak_hour_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each departure hour, in how many batches it was a peak hour."""
    return r.peak_hour_stability(peak_hours(trips(spark, data_dir), ["batch"], "corrected"))


def station_delay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty arrival stations with the highest mean delay among those with 100+ observations."""
    return r.station_delay_hotspots(trips(spark, data_dir), 20, 100)


def route_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip duration per route and departure hour: mean, exact p50 and p90."""
    return r.route_running_times(trips(spark, data_dir))


def weather_kind_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay on disruption days by kind of weather, against days without any report."""
    return r.weather_kind_impact(trips(spark, data_dir), weather_days(spark, data_dir))


def batch_route_delay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and route: delay minutes and their share of the batch's delay minutes."""
    return r.batch_route_delay_share(trips(spark, data_dir))


def route_reliability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and month: share of trips running within 5 minutes of their route-hour median running time."""
    return r.route_reliability(trips(spark, data_dir), 5)
