"""Star schema, row accounting and drift: their laws on small tables, and checks that can fail."""

from __future__ import annotations

import datetime
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripwise.jobs import star
from tripwise.jobs.tables import RowCountMismatch, check_same_rows
from tripwise.operators.lineage import batch_drift
from tripwise.plans import QUERIES

FACTS = "Date date, TransportType string, Route string, DepartureStation string, ArrivalStation string, Passengers int, Delay int, Duration int, batch string"


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_star_holds_every_clean_trip(spark, data_root, size):
    folder = f"{data_root}/{size}"
    found = [r.asDict() for r in QUERIES["trip_star_schema"](spark, folder).collect()]
    names = {(r["field"], r["raw"]): r["canonical"] for r in QUERIES["standardize_text_values"](spark, folder).collect()}
    bad = {r["Date"] for r in spark.read.parquet(f"{folder}/weather_days.parquet").collect()}
    wanted = Counter(
        (t["Date"], t["Date"] in bad, t["TransportType"], names["Route", t["Route"]], names["Station", t["DepartureStation"]], names["Station", t["ArrivalStation"]], *(t[m] for m in star.MEASURES))
        for t in QUERIES["clean_transport"](spark, folder).collect()
    )
    columns = ["Date", "weather_day", "TransportType", "Route", "DepartureStation", "ArrivalStation", *star.MEASURES]
    assert Counter(tuple(r[c] for c in columns) for r in found) == wanted
    for keys in star.DIMENSIONS.values():
        pairs = {(r[key], r[column]) for r in found for key, column in keys.items()}
        assert len(pairs) == len({k for k, _ in pairs}) == len({v for _, v in pairs}) and None not in {k for k, _ in pairs}


def test_star_check_finds_broken_keys(spark):
    trips = spark.createDataFrame([(datetime.date(2022, 1, 3), "Bus", "B1", "A", "B", 5, 0, 10, "x"), (datetime.date(2022, 1, 4), "Bus", "B2", "B", "C", 5, 0, 10, "y")], FACTS)
    weather = spark.createDataFrame([(datetime.date(2022, 1, 3),)] * 2, "Date date")
    root = tempfile.mkdtemp(prefix="tripwise-star-")
    star.write_star(trips, weather, f"{root}/good")
    assert sorted((r["Date"].day, r["weather_day"]) for r in star.read_star(spark, f"{root}/good").collect()) == [(3, True), (4, False)]
    with pytest.raises(star.BrokenKeys, match="2 facts for 3 trips"):
        star.check_star(spark, f"{root}/good", 3)
    spark.read.parquet(f"{root}/good/route").limit(1).write.mode("append").parquet(f"{root}/good/route")
    with pytest.raises(star.BrokenKeys, match="route"):
        star.check_star(spark, f"{root}/good", 2)
    with pytest.raises(star.BrokenKeys):
        star.write_star(trips.withColumn("Route", F.when(F.col("batch") == "x", F.col("Route"))), weather, f"{root}/nulls")
    star.write_star(trips.limit(0), weather, f"{root}/empty")
    assert star.read_star(spark, f"{root}/empty").isEmpty()


def test_accounted_rows_sum_up(spark, data_root):
    folder = f"{data_root}/odd"
    found = QUERIES["raw_row_accounting"](spark, folder).collect()
    assert all(r["rows"] == r["published"] + r["quarantined"] + r["repeated"] + r["skipped"] for r in found)
    assert sum(r["published"] for r in found) == QUERIES["clean_transport"](spark, folder).count()


def test_missing_and_extra_rows_are_found(spark):
    table = spark.createDataFrame([(1, "a", "x"), (2, None, "x"), (3, "c", "y")], "n int, t string, batch string")
    check_same_rows(table, table.orderBy(F.desc("n")).select("batch", "t", "n"))
    changed = table.withColumn("t", F.when(F.col("n") == 1, "b").otherwise(F.col("t")))
    for wrong in (table.filter("n <> 3"), table.union(table.limit(1)), changed):
        with pytest.raises(RowCountMismatch):
            check_same_rows(table, wrong)


def test_drift_of_equal_and_disjoint_batches(spark):
    # made-up batches: the second repeats the mix of the first three times, the third shares no value with it
    first = [("Bus", "B1", "08:00", "08:10", 1, "A", "B", 0), ("Bus", None, "09:00", "x", 2, "A", "C", 1), ("Tram", "T1", "09:30", None, 2, "B", "C", 1)]
    third = [("Metro", "M1", "12:00", "12:10", 7, "X", "Y", 9)]
    rows = [(*r, "a") for r in first] + [(*r, "b") for r in first * 3] + [(*r, "c") for r in third]
    trips = spark.createDataFrame(rows, "TransportType string, Route string, DepartureTime string, ArrivalTime string, Passengers int, DepartureStation string, ArrivalStation string, Delay int, batch string")
    found = {(r["batch"], r["field"]): r for r in batch_drift(trips).collect()}
    assert len(found) == 24
    assert {r["drift"] for (batch, _), r in found.items() if batch == "a"} == {None}
    assert {r["drift"] for (batch, _), r in found.items() if batch == "b"} == {0.0}
    assert [r["drift"] for (batch, _), r in found.items() if batch == "c"] == pytest.approx([1.0] * 8)
    assert found["b", "Route"]["null_share"] == pytest.approx(1 / 3) and found["b", "DepartureTime"]["distinct_values"] == 2
    assert batch_drift(trips.limit(0)).count() == 0
