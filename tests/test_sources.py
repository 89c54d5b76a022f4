"""Raw zones, listings and batch sinks: round trips lose nothing, rewrites touch one batch."""

from __future__ import annotations

import csv
import datetime
import os
import tempfile

from pyspark.sql import functions as F

from tripwise.schema import RAW_SCHEMA, TRIP_COLUMNS
from tripwise.sources.catalog import catalog_sql, preview
from tripwise.sources.files import NULL_MARKER, CsvZone, csv_batch_sink, file_manifest, monthly_raw_sink, read_batches, write_batches, write_raw_files
from tripwise.sources.tables import read_table


def _rows(n, month=1):
    return [
        (datetime.date(2021, month, 1 + i % 28), "Tram", f"R {i % 2} ", "08:00", "25:05", i, "Élahaven Hill", "B", i - 2)
        for i in range(n)
    ]


def test_listing_covers_flat_files_and_folders(spark):
    root = tempfile.mkdtemp(prefix="tripwise-src-")
    raw = os.path.join(root, "raw")
    os.makedirs(os.path.join(raw, "rawTransportDataOf_2021_02.csv"))
    with open(os.path.join(raw, "rawTransportDataOf_2021_01.csv"), "w", newline="") as fh:
        csv.writer(fh).writerows([TRIP_COLUMNS, ["2021-01-01", "Bus", "R1", "08:00", "08:10", "3", "A", "B", "0"]])
    spark.createDataFrame(_rows(4, 2), RAW_SCHEMA).coalesce(2).write.option("header", True).mode("overwrite").csv(
        os.path.join(raw, "rawTransportDataOf_2021_02.csv")
    )
    with open(os.path.join(raw, "_SUCCESS"), "w"):
        pass
    listing = {r["file_name"]: r for r in file_manifest(spark, raw).collect()}
    assert set(listing) == {"rawTransportDataOf_2021_01.csv", "rawTransportDataOf_2021_02.csv"}
    zone = CsvZone(spark, raw)
    lines = zone.read([(n, r["file_path"]) for n, r in listing.items()])
    counts = {r["source_file"]: r["count"] for r in lines.groupBy("source_file").count().collect()}
    assert counts == {"rawTransportDataOf_2021_01.csv": 1, "rawTransportDataOf_2021_02.csv": 4}


def test_csv_batch_sink_round_trip_and_single_batch_rewrite(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tripwise-sink-"), "t")
    df = spark.createDataFrame(_rows(6, 1) + _rows(5, 2), RAW_SCHEMA).withColumn(
        "batch", F.concat(F.lit("TransportDataOf_2021_0"), F.month("Date").cast("string"))
    )
    csv_batch_sink(df, out)
    back = spark.read.option("header", True).schema(df.schema).csv(out)
    assert sorted(map(tuple, back.select(*df.columns).collect())) == sorted(map(tuple, df.collect()))
    write_batches(df.filter(F.col("batch") == "TransportDataOf_2021_01").limit(2), out, "csv")
    counts = {r["batch"]: r["count"] for r in read_batches(spark, out, "csv").groupBy("batch").count().collect()}
    assert counts == {"TransportDataOf_2021_01": 2, "TransportDataOf_2021_02": 5}


def test_monthly_raw_files_take_little_space(spark, tmp_path):
    monthly_raw_sink(spark.createDataFrame(_rows(5000), RAW_SCHEMA), str(tmp_path / "raw"))
    parts = list(tmp_path.glob("raw/batch=*/part-*"))
    assert parts and sum(p.stat().st_size for p in parts) < 15 * 5000
    assert sorted(map(tuple, CsvZone(spark, str(tmp_path / "raw"), null_value=NULL_MARKER).scan().select(*TRIP_COLUMNS).collect())) == sorted(_rows(5000))


def test_monthly_raw_sink_rebatches_by_service_month(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tripwise-monthly-"), "raw")
    rows = _rows(3, 1) + _rows(2, 3) + [(None, "Bus", "R", "08:00", "08:05", 1, "A", "B", 0)]
    monthly_raw_sink(spark.createDataFrame(rows, RAW_SCHEMA), out)
    folders = sorted(f for f in os.listdir(out) if f.startswith("batch="))
    assert folders == ["batch=TransportDataOf_2021_01", "batch=TransportDataOf_2021_03"]
    back = spark.read.option("header", True).schema(RAW_SCHEMA).csv(out)
    assert back.count() == 5


def test_catalog_sql_restores_namespace(spark):
    root = tempfile.mkdtemp(prefix="tripwise-cat-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS tripwise_cat LOCATION '{root}/tripwise_cat.db'")
    spark.createDataFrame(_rows(30), RAW_SCHEMA).write.mode("overwrite").saveAsTable("tripwise_cat.trips")
    before = spark.catalog.currentDatabase()
    df = preview(catalog_sql(spark, "SELECT * FROM trips", "tripwise_cat"))
    assert spark.catalog.currentDatabase() == before
    assert df.count() == 20


# made-up names with everything that CSV could take for something else
ODD_TEXTS = ["North\nGate", "a\r\nb", "\r", "\\N", "\\n", "\\", "a\\", "\\-", '"', 'a"b', '\\"', '"a\\"', "a,b", "", " ", " x ", "# x", None, "é\u2028"]


def test_every_text_survives_csv(spark):
    root = tempfile.mkdtemp(prefix="tripwise-text-")
    rows = [(datetime.date(2022, 1 + i % 2, 1), "Bus", t, "08:00", t, i, t, "B", 0) for i, t in enumerate(ODD_TEXTS)]
    trips = spark.createDataFrame(rows, RAW_SCHEMA).repartition(3)
    key = lambda rows: sorted(map(tuple, rows), key=lambda row: row[5])
    monthly_raw_sink(trips, f"{root}/batches")
    assert key(read_batches(spark, f"{root}/batches", "csv", schema=RAW_SCHEMA).select(*TRIP_COLUMNS).collect()) == rows
    write_raw_files(trips, f"{root}/raw", parts=2)
    zone = CsvZone(spark, f"{root}/raw", null_value=NULL_MARKER)
    assert key(zone.scan().select(*TRIP_COLUMNS).collect()) == rows
    entries = [(r["file_name"], r["file_path"]) for r in zone.listing().collect()]
    assert sorted(n for n, _ in entries) == ["rawTransportDataOf_2022_01.csv", "rawTransportDataOf_2022_02.csv"]
    assert key(zone.read(entries).select(*TRIP_COLUMNS).collect()) == rows


def test_raw_files_have_more_parts_if_there_are_many_rows(spark, monkeypatch):
    monkeypatch.setattr("tripwise.sources.files.ROWS_PER_TASK", 50)
    columns = [F.lit(datetime.date(2021, 1, 5)).alias("Date"), *[F.col("id").cast("string").alias(c) for c in TRIP_COLUMNS if c != "Date"]]
    root = f"{tempfile.mkdtemp()}/raw"
    write_raw_files(spark.range(400).select(*columns), root, parts=2)
    parts = [f for f in os.listdir(f"{root}/rawTransportDataOf_2021_01.csv") if f.endswith(".csv")]
    assert len(parts) == 8 and spark.read.option("header", True).csv(root, recursiveFileLookup=True).count() == 400


def test_tasks_read_few_bytes_of_a_table_unless_the_session_says_otherwise(spark):
    limit, folder = "spark.sql.files.maxPartitionBytes", tempfile.mkdtemp()
    spark.range(3).write.parquet(f"{folder}/numbers.parquet")
    before = spark.conf.get(limit)
    try:
        for own, expected in (("128m", 16 << 20), ("1g", 1 << 30)):
            spark.conf.set(limit, own)
            assert read_table(spark, folder, "numbers").count() == 3
            assert int(spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()) == expected
    finally:
        spark.conf.set(limit, before)
