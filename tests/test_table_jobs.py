"""Table jobs write what their queries return, keep row-count laws and rebuild single batches."""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import functions as F
from tripwise.jobs.tables import backfill, write_clean_transport, write_deduplicated, write_quarantine
from tripwise.sources.files import read_batches
from tripwise.sources.tables import trip_records, trips

SCHEMA = "Date date, TransportType string, Route string, DepartureTime string, ArrivalTime string, Passengers int, DepartureStation string, ArrivalStation string, Delay int, source_file string"


def _records(spark):
    good = (datetime.date(2021, 1, 5), "Bus", "R1", "08:00", "08:20", 10, "A", "B", 3)
    late = (datetime.date(2020, 12, 30), "Tram", "T1", "09:00", "09:40", 20, "B", "C", 0)
    rows = [
        (*good, "rawTransportDataOf_2021_01.csv"),
        (*good, "rawTransportDataOf_2021_01.csv"),
        (*good, "rawTransportDataOf_2021_02.csv"),
        (*late, "rawTransportDataOf_2021_01.csv"),
        (datetime.date(2021, 1, 6), "bus", "R1", "7h05", "08:00", 5000, "A", None, 2000, "rawTransportDataOf_2021_01.csv"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_quarantine_split_accounts_for_every_row(spark):
    root = tempfile.mkdtemp(prefix="tripwise-q-")
    counts = write_quarantine(spark, _records(spark), f"{root}/clean", f"{root}/quarantine")
    assert counts == {"input": 5, "clean": 4, "quarantined": 1}
    held = spark.read.parquet(f"{root}/quarantine").first()
    assert held["reasons"] == ["bad_clock", "bad_delay", "bad_passengers", "bad_type", "null_field"]


def test_quarantine_replaces_files_given_again_and_keeps_others(spark):
    root = tempfile.mkdtemp(prefix="tripwise-q-")
    january = _records(spark).filter("source_file like '%2021_01.csv'")
    february = _records(spark).filter("source_file like '%2021_02.csv'")
    assert write_quarantine(spark, january, f"{root}/clean", f"{root}/quarantine")["quarantined"] == 1
    assert write_quarantine(spark, february, f"{root}/clean", f"{root}/quarantine")["clean"] == 1
    assert write_quarantine(spark, january.filter("TransportType <> 'bus'"), f"{root}/clean", f"{root}/quarantine")["quarantined"] == 0
    assert spark.read.parquet(f"{root}/clean").count() == 4


def test_clean_table_follows_a_trip_into_another_batch(spark):
    root = tempfile.mkdtemp(prefix="tripwise-d-")
    lines = _records(spark).withColumn("batch", F.regexp_extract("source_file", r"^(?:raw)?([^.]*)", 1))
    write_clean_transport(spark, lines, f"{root}/clean")
    write_clean_transport(spark, lines.filter("batch <> 'TransportDataOf_2021_01'"), f"{root}/clean")
    assert [r["batch"] for r in read_batches(spark, f"{root}/clean").collect()] == ["TransportDataOf_2021_02"]


def test_dedupe_and_clean_table(spark):
    root = tempfile.mkdtemp(prefix="tripwise-d-")
    lines = _records(spark).withColumn("batch", F.regexp_extract("source_file", r"^(?:raw)?([^.]*)", 1))
    write_deduplicated(spark, lines, f"{root}/dedupe")
    dedupe = read_batches(spark, f"{root}/dedupe")
    assert dedupe.count() == 3
    assert dedupe.filter(F.col("Route") == "R1").filter(F.col("copies") == 3).first()["batch"] == "TransportDataOf_2021_01"
    write_clean_transport(spark, lines, f"{root}/clean")
    clean = read_batches(spark, f"{root}/clean")
    assert clean.count() == 2
    assert {r["batch"] for r in clean.collect()} == {"TransportDataOf_2021_01"}


def test_backfill_matches_queries_and_is_stable_when_written_again(spark, sf0001):
    root = tempfile.mkdtemp(prefix="tripwise-b-")
    data = trips(spark, sf0001)
    backfill(spark, data, f"{root}/out")
    assert read_batches(spark, f"{root}/out/transport").count() == data.count()
    assert read_batches(spark, f"{root}/out/routes").agg(F.sum("Trips")).first()[0] == data.count()
    write_clean_transport(spark, data, f"{root}/clean")
    before = {r["batch"]: r["count"] for r in read_batches(spark, f"{root}/clean").groupBy("batch").count().collect()}
    write_clean_transport(spark, data, f"{root}/clean")
    after = {r["batch"]: r["count"] for r in read_batches(spark, f"{root}/clean").groupBy("batch").count().collect()}
    assert before == after
    assert trip_records(spark, sf0001).count() >= data.count()
