"""Queries over the raw zone's listing and the processing log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.batches import batch_key
from tripwise.operators import manifest as m
from tripwise.sources.tables import batch_commits, raw_files, trip_records, weather_days


def raw_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw zone's data files with their batch keys; other entries are ignored."""
    files = m.data_files(raw_files(spark, data_dir))
    return files.select("file_path", "file_name", "batch", "landed_at", "modified_at")


def batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file of the trip lines: its batch key, its rows, and whether another file shares the key."""
    per_file = trip_records(spark, data_dir).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    keyed = per_file.withColumn("batch", batch_key("source_file"))
    return m.key_collisions(keyed, "source_file").select("source_file", "batch", "rows", "collides")


def pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw batches no earlier run has processed."""
    files = m.data_files(raw_files(spark, data_dir))
    return m.pending_batches(files, batch_commits(spark, data_dir)).select("batch", "file_path", "landed_at")


def next_batches(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The pending batches the next incremental run takes: the first ``n`` by name."""
    files = m.data_files(raw_files(spark, data_dir))
    pending = m.pending_batches(files, batch_commits(spark, data_dir))
    return m.next_batches(pending.select("batch"), n).select("batch", "rank")


def oldest_batches(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The raw file retention archives next: the oldest by path, not by time."""
    files = m.data_files(raw_files(spark, data_dir))
    return m.oldest_batches(files.select("file_path", "batch"), n).select("file_path", "batch", "rank")


def run_summary(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """What the next incremental run would process, as the message the run returns."""
    files = m.data_files(raw_files(spark, data_dir))
    pending = m.pending_batches(files, batch_commits(spark, data_dir))
    return m.run_summary(m.next_batches(pending.select("batch", "file_name"), n))


def commit_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per batch, first and last commit time, runs, and whether the raw file is still listed."""
    files = m.data_files(raw_files(spark, data_dir))
    return m.commit_log_audit(batch_commits(spark, data_dir), files).select(
        "batch", "commits", "first_committed_at", "last_committed_at", "runs", "has_file"
    )


def changed_after_commit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files modified after their batch was processed."""
    files = m.data_files(raw_files(spark, data_dir))
    return m.changed_after_commit(files, batch_commits(spark, data_dir))


def file_landing_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each monthly raw file landed after its month, and whether a later month overtook it."""
    return m.landing_lateness(m.data_files(raw_files(spark, data_dir)))


def calendar_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of the months the raw files cover, with month key, weekday and disruption flag."""
    months = m.monthly_files(m.data_files(raw_files(spark, data_dir)))
    return m.calendar_spine(months, weather_days(spark, data_dir)).select("Date", "month_key", "DayOfWeek", "weather_day")


def sample_weather_days(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """``k`` distinct random days in every month of the calendar, as the generator picks disruption days."""
    months = m.monthly_files(m.data_files(raw_files(spark, data_dir)))
    return m.sample_days(m.calendar_spine(months), k, seed).select("Date", "month_key")
