"""Retention moves the oldest data file's rows, by path, and loses nothing."""

from __future__ import annotations

import datetime
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tripwise.jobs import retention
from tripwise.jobs.retention import archive_oldest, restore_file
from tripwise.schema import RAW_SCHEMA


@pytest.fixture()
def db(spark):
    name = f"retention_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tempfile.mkdtemp(prefix='tripwise-ret-')}/{name}.db'")
    return name


def _tables(spark, db, files):
    rows = []
    listing = []
    for i, name in enumerate(files):
        for k in range(3 + i):
            rows.append((datetime.date(2021, 1, 1 + k), "Bus", "R1", "08:00", "08:10", k, "A", "B", 1, name))
        landed = datetime.datetime(2022, 1, 1) - datetime.timedelta(days=i)
        listing.append((f"raw/{name}", name, landed, landed))
    schema = RAW_SCHEMA.simpleString()[7:-1] + ",source_file:string"
    spark.createDataFrame(rows, schema.replace(":", " ")).write.partitionBy("source_file").format("parquet").saveAsTable(f"{db}.live")
    spark.createDataFrame(listing, "file_path string, file_name string, landed_at timestamp, modified_at timestamp").write.format(
        "parquet"
    ).saveAsTable(f"{db}.listing")
    return len(rows)


def test_only_the_oldest_by_path_moves(spark, db):
    files = ["rawTransportDataOf_2021_12.csv", "rawTransportDataOf_2022_01.csv", "rawTransportDataOf_2022_02.csv"]
    total = _tables(spark, db, files)
    moved = archive_oldest(spark, f"{db}.live", f"{db}.archive", f"{db}.listing", f"{db}.archived_listing")
    assert {r["source_file"] for r in moved.collect()} == {"rawTransportDataOf_2021_12.csv"}
    assert moved.count() == 3
    assert moved.select("batch").distinct().first()[0] == "TransportDataOf_2021_12"
    live = spark.table(f"{db}.live")
    assert live.count() + spark.table(f"{db}.archive").count() == total
    assert live.filter(F.col("source_file") == "rawTransportDataOf_2021_12.csv").count() == 0
    assert [r["file_name"] for r in spark.table(f"{db}.archived_listing").collect()] == ["rawTransportDataOf_2021_12.csv"]
    assert spark.table(f"{db}.listing").count() == 2


def test_nothing_to_archive(spark, db):
    _tables(spark, db, [])
    moved = archive_oldest(spark, f"{db}.live", f"{db}.archive", f"{db}.listing", f"{db}.archived_listing")
    assert moved.count() == 0
    assert not spark.catalog.tableExists(f"{db}.archive")


def test_retention_can_be_limited_to_committed_batches(spark, db):
    files = ["rawTransportDataOf_2021_12.csv", "rawTransportDataOf_2022_01.csv"]
    _tables(spark, db, files)
    committed = spark.createDataFrame([("TransportDataOf_2022_01",)], "batch string")
    moved = archive_oldest(spark, f"{db}.live", f"{db}.archive", f"{db}.listing", f"{db}.archived_listing", committed=committed)
    assert {r["source_file"] for r in moved.collect()} == {"rawTransportDataOf_2022_01.csv"}
    assert spark.table(f"{db}.live").filter(F.col("source_file") == "rawTransportDataOf_2021_12.csv").count() == 3


@pytest.mark.parametrize("overwrite", ["static", "dynamic"])
def test_repeated_runs_keep_every_row(spark, db, overwrite):
    files = [f"rawTransportDataOf_2022_0{i}.csv" for i in (1, 2, 3, 4)]
    total = _tables(spark, db, files)
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", overwrite)
    try:
        for run in (1, 2, 3):
            archive_oldest(spark, f"{db}.live", f"{db}.archive", f"{db}.listing", f"{db}.archived_listing")
            assert spark.table(f"{db}.live").count() + spark.table(f"{db}.archive").count() == total
            assert spark.table(f"{db}.archived_listing").count() == run
        # a file of an archived name lands again: both deliveries are kept
        again = spark.table(f"{db}.archive").filter(F.col("source_file") == files[0]).drop("move")
        again.select(spark.table(f"{db}.live").columns).write.mode("append").format("parquet").partitionBy("source_file").saveAsTable(f"{db}.live")
        landed = datetime.datetime(2023, 1, 1)
        spark.createDataFrame([(f"raw/{files[0]}", files[0], landed, landed)], spark.table(f"{db}.listing").schema).write.mode("append").insertInto(f"{db}.listing")
        archive_oldest(spark, f"{db}.live", f"{db}.archive", f"{db}.listing", f"{db}.archived_listing")
        assert spark.table(f"{db}.archive").filter(F.col("source_file") == files[0]).count() == 6
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


@pytest.mark.parametrize("broken", ["after archiving", "before the listing"])
def test_a_broken_run_is_completed_by_the_next(spark, db, monkeypatch, broken):
    total = _tables(spark, db, ["rawTransportDataOf_2022_01.csv", "rawTransportDataOf_2022_02.csv"])
    run = lambda: archive_oldest(spark, f"{db}.live", f"{db}.archive", f"{db}.listing", f"{db}.archived_listing")

    def stop(*_):
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patched:
        if broken == "after archiving":
            sql = type(spark).sql
            patched.setattr(type(spark), "sql", lambda self, text, *a, **k: stop() if "DROP IF EXISTS PARTITION" in text else sql(self, text, *a, **k))
        else:
            patched.setattr(retention, "_remove_listing_entries", stop)
        with pytest.raises(RuntimeError, match="made-up"):
            run()
    assert run().count() == 3
    assert spark.table(f"{db}.live").count() + spark.table(f"{db}.archive").count() == total
    assert spark.table(f"{db}.archived_listing").count() == 1 and spark.table(f"{db}.listing").count() == 1


def _contents(spark, db):
    """Rows of each file in the live table and in the archive, and the entries of both listings."""
    rows = lambda table: sorted(tuple(r) for r in spark.table(f"{db}.{table}").select("source_file", "Date", "Passengers").collect())
    names = lambda table: sorted(r[0] for r in spark.table(f"{db}.{table}").select("file_name").collect())
    return rows("live"), rows("archive"), names("listing"), names("archived_listing")


def test_a_file_archived_and_restored_three_times_keeps_every_row(spark, db):
    files = ["rawTransportDataOf_2022_01.csv", "rawTransportDataOf_2022_02.csv"]
    _tables(spark, db, files)
    names = [f"{db}.{t}" for t in ("live", "archive", "listing", "archived_listing")]
    restore_file(spark, *names, files[0])
    before = sorted(tuple(r) for r in spark.table(f"{db}.live").select("source_file", "Date", "Passengers").collect())
    for _ in range(3):
        assert archive_oldest(spark, *names).count() == 3
        assert _contents(spark, db)[2:] == (files[1:], files[:1])
        restore_file(spark, *names, files[0])
        restore_file(spark, *names, files[0])
        assert _contents(spark, db) == (before, [], files, [])


def test_deliveries_with_the_same_entry_are_all_kept(spark, db):
    name = "rawTransportDataOf_2022_01.csv"
    total = _tables(spark, db, [name])
    names = [f"{db}.{t}" for t in ("live", "archive", "listing", "archived_listing")]
    delivery, entry = spark.table(f"{db}.live").toPandas(), spark.table(f"{db}.listing").collect()
    for again in range(1, 4):
        assert archive_oldest(spark, *names).count() == total
        assert spark.table(f"{db}.archive").count() == again * total
        # the file lands again, unchanged and with the same listing entry
        spark.createDataFrame(delivery, spark.table(f"{db}.live").schema).write.mode("append").partitionBy("source_file").format("parquet").saveAsTable(f"{db}.live")
        spark.createDataFrame(entry, spark.table(f"{db}.listing").schema).write.mode("append").insertInto(f"{db}.listing")
    restore_file(spark, *names, name)
    assert spark.table(f"{db}.live").count() == 4 * total and spark.table(f"{db}.archive").count() == 0


@pytest.mark.parametrize("action", ["archive", "restore"])
def test_a_crash_at_any_step_is_completed_by_a_rerun(spark, db, monkeypatch, action):
    files = ["rawTransportDataOf_2022_01.csv", "rawTransportDataOf_2022_02.csv"]
    _tables(spark, db, files)
    names = [f"{db}.{t}" for t in ("live", "archive", "listing", "archived_listing")]
    archive, restore = lambda: archive_oldest(spark, *names), lambda: restore_file(spark, *names, files[0])
    live = _contents_after(spark, db, archive, restore)
    builder = f"_{action}_steps"
    steps = getattr(retention, builder)
    for broken in range(5 if action == "archive" else 6):
        if action == "restore":
            archive()

        def crashing(*given):
            name, take = steps(*given)[broken]

            def crash(paths):
                # the step has done its work, but is not in the log
                take(paths)
                raise RuntimeError("made-up crash")

            return [*steps(*given)[:broken], (name, crash), *steps(*given)[broken + 1 :]]

        with monkeypatch.context() as patched:
            patched.setattr(retention, builder, crashing)
            with pytest.raises(RuntimeError, match="made-up"):
                (archive if action == "archive" else restore)()
        if action == "archive":
            assert archive().count() == 3
            assert _contents(spark, db)[2:] == (files[1:], files[:1])
        restore()
        assert _contents(spark, db) == (live, [], files, [])


def _contents_after(spark, db, archive, restore):
    """The live rows, once the archive tables exist."""
    archive()
    restore()
    return _contents(spark, db)[0]
