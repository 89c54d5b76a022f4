"""Data-quality queries: validation, deduplication, audits, the clean trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.jobs.tables import stored, write_monthly_split, write_quarantine
from tripwise.operators import quality as q
from tripwise.operators import sketches as s
from tripwise.schema import TRIP_COLUMNS
from tripwise.session import work_folder
from tripwise.sources.files import read_batches
from tripwise.sources.tables import trip_records, trips


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip line with ``valid`` and the sorted list of rules it breaks, read from the clean and the quarantine table."""
    records, work = trip_records(spark, data_dir), work_folder(spark, "quarantine")
    write_quarantine(spark, records, f"{work}/clean", f"{work}/quarantine")
    lines = records.select(*TRIP_COLUMNS, "source_file")
    flagged = lines.withColumn("reasons", F.array().cast("array<string>"))
    clean = read_batches(spark, f"{work}/clean", schema=lines.schema).withColumn("reasons", F.array().cast("array<string>"))
    rows = clean.unionByName(read_batches(spark, f"{work}/quarantine", schema=flagged.schema))
    return rows.select(*TRIP_COLUMNS, "source_file", (F.size("reasons") == 0).alias("valid"), "reasons")


def dedupe_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct trip across data files, with its smallest batch and number of copies."""
    return stored(q.dedupe(trips(spark, data_dir)).select(*TRIP_COLUMNS, "batch", "copies"), "dedupe", gather=False)


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, distinct rows, repeats and rows shared with another file."""
    return q.duplicate_row_report(trip_records(spark, data_dir))


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file: rows dated in its month, before, after, or undated."""
    return q.late_record_report(trip_records(spark, data_dir))


def clock_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: unreadable clocks and overnight arrivals, wrapped or not."""
    return q.clock_parse_audit(trips(spark, data_dir))


def monthly_raw_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips re-batched by their own service month."""
    path = work_folder(spark, "monthly-split")
    write_monthly_split(trips(spark, data_dir), path)
    split = q.monthly_raw_split(trips(spark, data_dir))
    return read_batches(spark, path, "csv", schema=split.schema).select(split.columns)


def clean_transport(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched trip table over validated, deduplicated trips: the table analysts should query."""
    return stored(q.clean_transport(trips(spark, data_dir)), "clean", gather=False)


def standardize_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical spelling of each transport type, route and station value."""
    return q.standardize_text_values(trip_records(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delay per route."""
    return s.approx_delay_quantiles(trips(spark, data_dir))


def approx_distinct_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct origin-destination pairs per route."""
    return s.approx_distinct_od_pairs(trips(spark, data_dir))


def sampled_route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean passengers per route estimated from a 1% sample."""
    return s.sampled_route_stats(trips(spark, data_dir), 0.01, 42)


def heavy_hitter_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station pairs carrying more than 0.1% of all trips."""
    return s.heavy_hitter_od_pairs(trips(spark, data_dir), 0.001)
