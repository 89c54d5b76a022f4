"""Seven hand-checked trips covering each delay boundary, arrivals past midnight and a peak tie."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tripwise.operators.aggregates import mean_passengers, peak_hours, route_stats
from tripwise.operators.enrich import enrich_trips
from tripwise.schema import RAW_SCHEMA

GOLDEN = [
    ("2021-01-01", "Bus", "Route_1", "08:00", "08:30", 10, "Station_1", "Station_2", 0),
    ("2021-01-01", "Train", "Route_1", "08:40", "09:24", 80, "Station_2", "Station_3", 1),
    ("2021-01-02", "Tram", "Route_1", "09:05", "10:25", 55, "Station_3", "Station_3", 10),
    ("2021-01-03", "Metro", "Route_2", "22:30", "24:10", 20, "Station_4", "Station_5", 11),
    ("2021-01-04", "Train", "Route_2", "22:50", "25:05", 100, "Station_5", "Station_6", 20),
    ("2021-01-04", "Bus", "Route_3", "03:15", "03:40", 1, "Station_6", "Station_7", 21),
    ("2021-01-04", "Tram", "Route_3", "22:59", "26:14", 49, "Station_7", "Station_8", 75),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(datetime.date.fromisoformat(r[0]), *r[1:]) for r in GOLDEN]
    return spark.createDataFrame(rows, RAW_SCHEMA).withColumn("batch", F.lit("TransportDataOf_2021_01"))


def test_transport_corrected(golden):
    out = enrich_trips(golden).orderBy("Date", "DepartureTime").collect()
    assert [r["Day"] for r in out] == [1, 1, 2, 3, 4, 4, 4]
    assert [r["DayOfWeek"] for r in out] == [5, 5, 6, 7, 1, 1, 1]
    assert [r["DelayCategory"] for r in out] == [
        "On Time", "Short Delay", "Short Delay", "Medium Delay", "Long Delay", "Medium Delay", "Long Delay"
    ]
    by_dep = {r["DepartureTime"]: r for r in out}
    assert by_dep["22:30"]["ArrivalTime"] == "00:10" and by_dep["22:30"]["Duration"] == 100
    assert by_dep["22:50"]["ArrivalTime"] == "01:05" and by_dep["22:50"]["Duration"] == 135
    assert by_dep["22:59"]["ArrivalTime"] == "02:14" and by_dep["22:59"]["Duration"] == 195
    assert by_dep["03:15"]["Duration"] == 25
    assert all(r["Year"] == 2021 and r["Month"] == 1 for r in out)


def test_transport_as_coded(golden):
    out = {r["DepartureTime"]: r for r in enrich_trips(golden, "as_coded").collect()}
    assert "DayOfWeek" not in enrich_trips(golden, "as_coded").columns
    assert (out["22:30"]["ArrivalTime"], out["22:30"]["Duration"]) == ("00:10", -620)
    assert (out["22:50"]["ArrivalTime"], out["22:50"]["Duration"]) == ("00:05", -645)
    assert (out["22:59"]["ArrivalTime"], out["22:59"]["Duration"]) == ("26:14", None)
    assert out["08:40"]["ArrivalTime"] == "09:24"


def test_mean_passengers_is_over_trips_not_hours(golden):
    assert [tuple(r) for r in mean_passengers(golden).collect()] == [("TransportDataOf_2021_01", 45.0)]
    assert [tuple(r) for r in mean_passengers(golden, []).collect()] == [(45.0,)]
    assert {r["Route"]: r["MeanPassengers"] for r in mean_passengers(golden, ["Route"]).collect()} == {"Route_1": 145 / 3, "Route_2": 60.0, "Route_3": 25.0}


def test_peakhour_both_modes(golden):
    corrected = {r["DepartureHour"]: (r["AvgPassengers"], r["Peak_hour"]) for r in peak_hours(golden).collect()}
    assert corrected == {3: (1.0, False), 8: (45.0, True), 9: (55.0, True), 22: (56.33, True)}
    coded = {r["DepartureHour"]: (r["AvgPassengers"], r["Peak_hour"]) for r in peak_hours(golden, mode="as_coded").collect()}
    assert coded == {
        0: (60.0, True), 3: (1.0, False), 8: (10.0, False), 9: (80.0, True), 10: (55.0, True), None: (49.0, True)
    }


def test_routes(golden):
    for mode in ("corrected", "as_coded"):
        got = {r["Route"]: (r["AvgPassengers"], r["AvgDelay"], r["Trips"]) for r in route_stats(golden, mode=mode).collect()}
        assert got == {"Route_1": (48.33, 3.67, 3), "Route_2": (60.0, 15.5, 2), "Route_3": (25.0, 48.0, 2)}


def test_edge_values(spark):
    rows = [
        (datetime.date(2021, 1, 5), "Bus", None, "23:50", "00:20", 1, "A", "B", None),
        (datetime.date(2021, 1, 5), "Bus", None, "x", "10:75", 1, "A", "B", -3),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA).withColumn("batch", F.lit("b"))
    out = enrich_trips(df).orderBy("Delay").collect()
    assert [r["DelayCategory"] for r in out] == [None, "On Time"]
    assert [r["Duration"] for r in out] == [30, None]
    assert [r["DelayCategory"] for r in enrich_trips(df, "as_coded").orderBy("Delay").collect()] == ["Long Delay", "On Time"]
    assert [r["Duration"] for r in enrich_trips(df, "as_coded").orderBy("Delay").collect()] == [-690, None]
    corrected = route_stats(df).collect()[0]
    coded = route_stats(df, mode="as_coded").collect()[0]
    assert (corrected["Trips"], coded["Trips"]) == (2, 0)


def test_rounding_is_half_away_from_zero(spark):
    rows = [(datetime.date(2021, 1, 1), "Bus", "R", "08:00", "08:10", 1, "A", "B", 1)] * 39 + [
        (datetime.date(2021, 1, 1), "Bus", "R", "08:00", "08:10", 1, "A", "B", 2)
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA).withColumn("batch", F.lit("b"))
    assert route_stats(df).collect()[0]["AvgDelay"] == 1.03
    tie = spark.createDataFrame(
        [(datetime.date(2021, 1, 1), "Bus", "R", "08:00", "08:10", p, "A", "B", 0) for p in (1, 1, 2)], RAW_SCHEMA
    ).withColumn("batch", F.lit("b"))
    assert [r["Peak_hour"] for r in peak_hours(tie).collect()] == [False]


def test_timestamp_clocks_give_the_same_peak_hours(golden):
    timed = golden.withColumn("DepartureTime", F.concat(F.lit("2024-01-05 "), "DepartureTime").try_cast("timestamp"))
    kept = golden.filter(F.concat(F.lit("2024-01-05 "), "DepartureTime").try_cast("timestamp").isNotNull())
    expected = {tuple(r) for r in peak_hours(kept).collect()}
    assert expected == {tuple(r) for r in peak_hours(timed.filter(F.col("DepartureTime").isNotNull())).collect()}
    assert {hour for _, hour, *_ in expected} != {None}
