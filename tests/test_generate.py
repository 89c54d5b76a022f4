"""The generator is seeded, partition-independent and follows its draw ranges."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tripwise.functions.clocks import clock_minutes
from tripwise.operators import generate as g
from tripwise.operators.manifest import calendar_spine, sample_days
from tripwise.plans import generate as plans
from tripwise.sources.tables import trips, weather_days


def test_volume_and_independence_of_partitioning(spark):
    slots = g.trip_slots(spark, "2021-01-01", "2023-12-31")
    trips = g.generate_trips(slots, seed=7)
    assert trips.count() == 1095 * 32
    a = trips.orderBy("Date", "slot").limit(500).collect()
    b = g.generate_trips(slots.repartition(13), seed=7).orderBy("Date", "slot").limit(500).collect()
    assert a == b
    c = g.generate_trips(slots, seed=8).orderBy("Date", "slot").limit(500).collect()
    assert a != c


def test_draw_ranges_and_arrival_arithmetic(spark):
    trips = g.generate_trips(g.trip_slots(spark, "2021-01-01", "2021-03-31"), seed=3)
    stats = trips.select(
        F.min("Passengers"), F.max("Passengers"), F.min("Delay"), F.max("Delay"),
        F.min(clock_minutes("DepartureTime")), F.max(clock_minutes("DepartureTime")),
        F.max(clock_minutes("ArrivalTime") - clock_minutes("DepartureTime") - F.col("Delay")),
        F.min(clock_minutes("ArrivalTime") - clock_minutes("DepartureTime") - F.col("Delay")),
        F.countDistinct("Route"), F.countDistinct("DepartureStation"),
    ).first()
    assert (stats[0], stats[1]) == (1, 100)
    assert (stats[2], stats[3]) == (0, 15)
    assert stats[4] >= 3 * 60 and stats[5] <= 22 * 60 + 59
    assert stats[6] <= 120 and stats[7] >= 1
    assert stats[8] == 10 and stats[9] == 20
    night = trips.filter(clock_minutes("DepartureTime") < 300)
    assert night.filter(F.col("TransportType") != "Bus").count() == 0


def test_disruption_days(spark):
    months = spark.createDataFrame([(datetime.date(2021, m, 1),) for m in range(1, 13)], "file_month date")
    spine = calendar_spine(months)
    assert spine.count() == 365
    days = sample_days(spine, 5, seed=1)
    assert days.count() == 60
    assert days.groupBy("month_key").count().filter("count != 5").count() == 0
    trips = g.generate_trips(g.trip_slots(spark, "2021-01-01", "2021-12-31"), seed=1)
    hit = g.apply_disruptions(trips, days, seed=1)
    extra = hit.filter("disrupted").agg(F.min("extra_delay"), F.max("extra_delay"), F.count(F.lit(1))).first()
    assert extra[0] >= 10 and extra[1] <= 60 and extra[2] == 60 * 32
    assert hit.filter(~F.col("disrupted") & (F.col("extra_delay") != 0)).count() == 0
    rerouted = hit.join(trips.select("Date", "slot", F.col("Route").alias("before")), ["Date", "slot"]).filter(
        F.col("Route") != F.col("before")
    )
    assert 0 < rerouted.count() < 0.2 * 60 * 32
    assert rerouted.filter(~F.col("disrupted")).count() == 0


def test_slots_from_counts_split_busy_days(spark):
    days = spark.createDataFrame(
        [(datetime.date(2021, 1, 1), 7), (datetime.date(2021, 1, 2), 0), (datetime.date(2021, 1, 3), 23)], "Date date, trips int"
    )
    slots = g.slots_from_counts(days, chunk=5).collect()
    per_day = {}
    for r in slots:
        per_day.setdefault(r["Date"], []).append(r["slot"])
    assert sorted(per_day[datetime.date(2021, 1, 1)]) == list(range(7))
    assert sorted(per_day[datetime.date(2021, 1, 3)]) == list(range(23))
    assert datetime.date(2021, 1, 2) not in per_day


def test_generated_volume_follows_the_data(spark, sf0001):
    generated = plans.generate_trips(spark, sf0001).groupBy("Date").count()
    real = trips(spark, sf0001).filter(F.col("Date").between("2022-01-01", "2024-12-31")).groupBy("Date").count()
    diff = generated.join(real, "Date", "full").filter(~F.coalesce(generated["count"], F.lit(0)).eqNullSafe(F.coalesce(real["count"], F.lit(0))))
    assert diff.count() == 0


def test_disruptions_on_reported_days_only(spark, sf0001):
    out = plans.apply_disruptions(spark, sf0001)
    assert out.count() == trips(spark, sf0001).count()
    days = {r["Date"] for r in weather_days(spark, sf0001).select("Date").distinct().collect()}
    rows = out.select("Date", "disrupted", "extra_delay", "Delay").collect()
    for r in rows:
        assert r["disrupted"] == (r["Date"] in days)
        assert (10 <= r["extra_delay"] <= 60) if r["disrupted"] else r["extra_delay"] == 0


def test_routes_are_numbered_without_gaps(spark):
    names = spark.range(2_000).select(F.concat(F.lit("R"), F.col("id") % 700).alias("Route")).union(spark.sql("SELECT CAST(NULL AS string)"))
    got = g.numbered_routes(names).collect()
    assert sorted(r["number"] for r in got) == list(range(700))
    assert {r["Route"] for r in got} == {f"R{i}" for i in range(700)}


def test_many_tasks_share_the_slots(spark):
    days = spark.createDataFrame([(datetime.date(2021, 1, 1), 300), (datetime.date(2021, 1, 2), 100)], "Date date, trips int")
    tasks = g.slots_from_counts(days, chunk=10).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 5 and max(r["count"] for r in tasks) <= 100 and sum(r["count"] for r in tasks) == 400
