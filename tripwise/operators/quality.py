"""Validation, deduplication and audits of raw trip lines.

Raw files are dirty: exact repeats inside a file, a re-delivered file repeating
rows of another, late records from earlier months, unreadable clocks and
inconsistent spellings.  These operators measure and remove that dirt with
grouped aggregates keyed by the trip's own columns, which combine map-side, so
even a group of copies holding a large share of all rows is summed in pieces.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions.batches import BATCH_PREFIX, file_month
from tripwise.functions.clocks import clock_minutes, is_valid_clock
from tripwise.operators.enrich import enrich_trips
from tripwise.schema import TRANSPORT_COLUMNS, TRIP_COLUMNS

# The transport types a valid row may carry, spelt exactly.
TRANSPORT_TYPES = ("Bus", "Tram", "Metro", "Train")
# Plain range rules of a valid row.
PASSENGER_RANGE = (0, 2000)
DELAY_RANGE = (-60, 1440)
# Rule codes in sorted order, as listed in ``reasons``.
RULES = ("bad_clock", "bad_date", "bad_delay", "bad_passengers", "bad_type", "null_field")
# Largest number of distinct files whose parsed names are joined by broadcast.
MAX_BROADCAST_FILES = 1_000_000
# Rows that a task groups by trip, and how many of its copies a sample holds of a trip that would fill a task alone.
TASK_ROWS = 500_000
SAMPLED_COPIES = 100
# Columns a valid row must fill (clocks are checked by bad_clock instead).
REQUIRED_COLUMNS = [c for c in TRIP_COLUMNS if c not in ("DepartureTime", "ArrivalTime")]


def with_file_month(df: DataFrame, source_col: str = "source_file", names: DataFrame | None = None) -> DataFrame:
    """Adds ``_file_month``, the month the row's file is named after (null when it names none).

    The name is parsed once per distinct file rather than once per row; the
    file table is broadcast when its checked size is small, and shuffled
    otherwise (adaptive execution then splits files holding many rows).
    ``names`` (one column of file names) supplies the files when ``df`` is
    costly to scan twice, e.g. the output of an aggregation.
    """
    source = df.select(source_col) if names is None else names.toDF(source_col)
    files = source.distinct().withColumn("_file_month", file_month(F.col(source_col)))
    n = files.count()
    right = F.broadcast(files) if n <= MAX_BROADCAST_FILES else files
    return df.join(right, source_col, "left")


def rule_checks(month_col: str = "_file_month") -> dict[str, Column]:
    """One boolean Column per rule code, true when the row breaks it.

    ``month_col`` holds the month named by the row's file (see
    :func:`with_file_month`).  A rule whose column is null is left to
    ``null_field``; clocks are the exception, since a missing clock is itself
    a bad clock.
    """
    dep, arr = F.col("DepartureTime"), F.col("ArrivalTime")
    month = F.col(month_col)
    date = F.col("Date")
    passengers, delay = F.col("Passengers"), F.col("Delay")
    return {
        "bad_clock": F.coalesce(~is_valid_clock(dep), F.lit(True))
        | F.coalesce(~is_valid_clock(arr), F.lit(True))
        | F.coalesce(clock_minutes(dep) >= 24 * 60, F.lit(False)),
        "bad_date": date.isNotNull()
        & F.coalesce(~date.between(F.add_months(month, -1), F.last_day(month)), F.lit(True)),
        "bad_delay": F.coalesce(~delay.between(*DELAY_RANGE), F.lit(False)),
        "bad_passengers": F.coalesce(~passengers.between(*PASSENGER_RANGE), F.lit(False)),
        "bad_type": F.coalesce(~F.col("TransportType").isin(*TRANSPORT_TYPES), F.lit(False)),
        "null_field": F.greatest(*[F.col(c).isNull() for c in REQUIRED_COLUMNS]),
    }


def validate(df: DataFrame, source_col: str = "source_file", names: DataFrame | None = None) -> DataFrame:
    """Adds ``reasons`` (the sorted codes of broken rules) and ``valid`` (no reason).

    ``source_col`` names the file each row is judged against; ``names``
    optionally lists the possible files (see :func:`with_file_month`).
    """
    checks = rule_checks()
    reasons = F.array_compact(F.array(*[F.when(checks[code], F.lit(code)) for code in RULES]))
    tagged = with_file_month(df, source_col, names)
    return tagged.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0).drop("_file_month")


def by_trip(rows: DataFrame, group: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``group(rows)``, for a ``group`` that treats equal trips together, moving rows only once.

    Rows are dealt in order of date, about :data:`TASK_ROWS` to a task.  Equal trips then share a
    task, and a task holds the trips of few batches, so that neither grouping nor writing the
    result by batch moves them again.  Trips with more copies than that are told by a sample and
    grouped the usual way, which adds up copies before it moves them.
    """
    trip = F.xxhash64(*TRIP_COLUMNS)
    sampled = rows.sample(min(1.0, SAMPLED_COPIES / TASK_ROWS), seed=1).groupBy(trip.alias("trip")).agg(F.count(F.lit(1)).alias("n"))
    many = [r["trip"] for r in sampled.filter(F.col("n") > SAMPLED_COPIES).collect()]
    tasks = max(1, -(-rows.count() // TASK_ROWS))

    def dealt(some: DataFrame) -> DataFrame:
        return group(some.repartitionByRange(tasks, *TRIP_COLUMNS))

    if not many:
        return dealt(rows)
    return dealt(rows.filter(~trip.isin(many))).unionByName(group(rows.filter(trip.isin(many))))


def dedupe(trips: DataFrame) -> DataFrame:
    """One row per distinct nine-column trip (null matches null), with the smallest batch and the copies.

    ``first_source`` is the source file of that smallest batch, for judging the
    trip against the file it is kept under.
    """
    grouped = by_trip(
        trips.select(*TRIP_COLUMNS, "batch", "source_file"),
        lambda rows: rows.groupBy(*TRIP_COLUMNS).agg(F.min(F.struct("batch", "source_file")).alias("_first"), F.count(F.lit(1)).alias("copies")),
    )
    return grouped.select(*TRIP_COLUMNS, F.col("_first.batch").alias("batch"), "copies", F.col("_first.source_file").alias("first_source"))


def duplicate_row_report(records: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows, repeats within the file, and rows also found in another file.

    Rows are first counted per (trip, file); the number of files holding a trip
    is then taken over those counts, so each trip group is at most as large as
    the number of files.
    """
    trip = Window.partitionBy(*[F.col(c) for c in TRIP_COLUMNS])

    def held(rows: DataFrame) -> DataFrame:
        per_file = rows.groupBy(*TRIP_COLUMNS, "source_file").agg(F.count(F.lit(1)).alias("_c"))
        return per_file.select("source_file", "_c", F.count(F.lit(1)).over(trip).alias("_files"))

    return by_trip(records.select(*TRIP_COLUMNS, "source_file"), held).groupBy("source_file").agg(
        F.sum("_c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_c") - F.count(F.lit(1))).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col("_files") > 1, F.col("_c"))), F.lit(0)).cast("long").alias("shared_rows"),
    )


def late_record_report(records: DataFrame) -> DataFrame:
    """Per monthly file (any extension): rows dated inside its month, before it, after it, or undated.

    Rows are counted per (file, date) first, so the file name is parsed once
    per file and date, not once per row.
    """
    per_day = records.groupBy("source_file", "Date").agg(F.count(F.lit(1)).alias("_c"))
    month = F.col("_month")
    date = F.col("Date")

    def rows(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_c"))), F.lit(0)).cast("long")

    return (
        per_day.withColumn("_month", file_month("source_file"))
        .filter(month.isNotNull())
        .groupBy("source_file")
        .agg(
            F.sum("_c").alias("rows"),
            rows(date.between(month, F.last_day(month))).alias("in_month"),
            rows(date < month).alias("earlier"),
            rows(date > F.last_day(month)).alias("later"),
            rows(date.isNull()).alias("no_date"),
        )
    )


def clock_parse_audit(trips: DataFrame) -> DataFrame:
    """Per batch: unreadable clocks and arrivals past midnight, written unwrapped or already wrapped."""
    dep, arr = clock_minutes("DepartureTime"), clock_minutes("ArrivalTime")
    return trips.groupBy("batch").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(dep.isNull(), 1)).alias("bad_departure"),
        F.count(F.when(arr.isNull(), 1)).alias("bad_arrival"),
        F.count(F.when(arr >= 1440, 1)).alias("unwrapped_overnight"),
        F.count(F.when((arr < 1440) & (arr < dep), 1)).alias("wrapped_overnight"),
    )


def monthly_raw_split(trips: DataFrame) -> DataFrame:
    """Trips re-batched by their own service month; undated trips are left out, repeats stay."""
    return trips.filter(F.col("Date").isNotNull()).select(
        *TRIP_COLUMNS, F.concat(F.lit(BATCH_PREFIX), F.date_format("Date", "yyyy_MM")).alias("batch")
    )


def normal_form(text: str | None) -> str | None:
    """Surrounding white space removed, Unicode NFC, then case folding."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text.strip()).casefold()


@F.pandas_udf(T.StringType())
def normal_form_udf(values: pd.Series) -> pd.Series:
    return values.map(normal_form)


def standardize_text_values(records: DataFrame) -> DataFrame:
    """Canonical spelling of every transport type, route and station value.

    Values are counted per field and distinct spelling first; only those
    distinct spellings pass through the Python normaliser.  The canonical
    spelling of a normal form is its most frequent raw spelling, ties to the
    smallest in binary order.
    """
    fields = F.explode(
        F.array(
            F.struct(F.lit("TransportType").alias("field"), F.col("TransportType").alias("raw")),
            F.struct(F.lit("Route").alias("field"), F.col("Route").alias("raw")),
            F.struct(F.lit("Station").alias("field"), F.col("DepartureStation").alias("raw")),
            F.struct(F.lit("Station").alias("field"), F.col("ArrivalStation").alias("raw")),
        )
    )
    counts = (
        records.select(fields.alias("v"))
        .select("v.field", "v.raw")
        .filter(F.col("raw").isNotNull())
        .groupBy("field", "raw")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    normed = counts.withColumn("_norm", normal_form_udf("raw"))
    best = Window.partitionBy("field", "_norm").orderBy(F.col("occurrences").desc(), F.col("raw").asc())
    return normed.withColumn("canonical", F.first("raw").over(best.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).select(
        "field", "raw", "occurrences", "canonical"
    )


def clean_transport(trips: DataFrame) -> DataFrame:
    """Enriched trips over validated, deduplicated trips, each under the smallest batch of its copies.

    Each distinct trip is judged by the rules against the file of that smallest batch.
    """
    valid = validate(dedupe(trips), "first_source", trips.select("source_file")).filter(F.col("valid"))
    return enrich_trips(valid, "corrected").select(*TRANSPORT_COLUMNS)
