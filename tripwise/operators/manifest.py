"""Operators on the raw zone's listing and the processing log.

A listing has one row per entry of the raw zone with at least ``file_path``,
``file_name`` and ``modified_at``; the log (``batch_commits``) has one row per
commit of a batch.  Both are metadata tables, small next to the trips, but the
operators stay set-based: anti and semi joins, grouped aggregates and
ordered limits, never a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.batches import batch_key, file_month, file_stem, is_data_file
from tripwise.functions.calendar import day_of_week, month_key

# Messages the incremental run reports, as the legacy job worded them.
UP_TO_DATE_MESSAGE = "All raw data are transformed, You are up to date !"
DONE_MESSAGE_PREFIX = "Transformation done for : "


def data_files(listing: DataFrame) -> DataFrame:
    """Entries whose name ends in ``.csv`` (case-sensitive), with their batch key."""
    return listing.filter(is_data_file("file_name")).withColumn("batch", batch_key("file_name"))


def key_collisions(files: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Adds ``collides``: true when another distinct name gives the same batch key."""
    names = Window.partitionBy("batch")
    return files.withColumn("collides", F.size(F.collect_set(name_col).over(names)) > 1)


def pending_batches(files: DataFrame, commits: DataFrame) -> DataFrame:
    """Data files whose batch key has no commit (repeated commits change nothing)."""
    done = commits.select("batch")
    return files.join(done, "batch", "left_anti")


def first_by(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """The ``n`` rows that sort first by ``order_col`` (binary order), with ``rank`` 1..n.

    ``orderBy().limit()`` plans a per-partition top-n merged at the end, so only
    ``n`` rows per partition move; the rank is numbered over those ``n`` rows.
    """
    top = df.orderBy(F.col(order_col).asc()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(order_col).asc())).cast("int"))


def next_batches(pending: DataFrame, n: int = 2) -> DataFrame:
    """The pending batches the next run takes: the first ``n`` keys, each with its first file."""
    others = [c for c in pending.columns if c != "batch"]
    keys = pending.groupBy("batch").agg(F.min(F.struct(*others)).alias("_file")) if others else pending.distinct()
    return first_by(keys.select("batch", "_file.*").select(pending.columns) if others else keys, "batch", n)


def oldest_batches(files: DataFrame, n: int = 1) -> DataFrame:
    """The entries retention archives next: the ``n`` smallest paths, whatever their times."""
    return first_by(files, "file_path", n)


def run_summary(taken: DataFrame) -> DataFrame:
    """One row: how many batches were taken and the message the run returns.

    ``taken`` holds the run's batches (at most the run's cap) with ``batch`` and
    ``file_name``; the message lists their file stems in key order.
    """
    stems = F.array_sort(F.collect_list(F.struct(F.col("batch"), file_stem("file_name").alias("stem"))))
    listed = F.array_join(F.transform(stems, lambda s: F.concat(F.lit(" - "), s["stem"])), "")
    n = F.count(F.lit(1)).cast("int")
    return taken.agg(
        n.alias("processed"),
        F.when(n == 0, F.lit(UP_TO_DATE_MESSAGE)).otherwise(F.concat(F.lit(DONE_MESSAGE_PREFIX), listed)).alias("message"),
    )


def commit_log_audit(commits: DataFrame, files: DataFrame) -> DataFrame:
    """Per committed batch: commits, first and last commit time, runs, and whether its file is still listed."""
    listed = files.select("batch").distinct().withColumn("has_file", F.lit(True))
    audit = commits.groupBy("batch").agg(
        F.count(F.lit(1)).alias("commits"),
        F.min("committed_at").alias("first_committed_at"),
        F.max("committed_at").alias("last_committed_at"),
        F.countDistinct("run_id").alias("runs"),
    )
    return audit.join(listed, "batch", "left").withColumn("has_file", F.coalesce("has_file", F.lit(False)))


def changed_after_commit(files: DataFrame, commits: DataFrame) -> DataFrame:
    """Data files modified after their batch's first commit; the incremental run never takes them again."""
    first = commits.groupBy("batch").agg(F.min("committed_at").alias("first_committed_at"))
    return (
        files.join(first, "batch")
        .filter(F.col("modified_at") > F.col("first_committed_at"))
        .select("file_path", "batch", "modified_at", "first_committed_at")
    )


def monthly_files(files: DataFrame) -> DataFrame:
    """Data files named after a month (``rawTransportDataOf_yyyy_MM``), with ``file_month``."""
    return files.withColumn("file_month", file_month("file_name")).filter(F.col("file_month").isNotNull())


def landing_lateness(files: DataFrame) -> DataFrame:
    """How many whole days after its month ended each monthly file landed, and whether it was overtaken.

    A file is overtaken when a file of a later month landed strictly earlier.
    The earliest landing per month is aggregated first, so the running minimum
    over later months runs on one row per month.
    """
    monthly = monthly_files(files)
    due = F.unix_date(F.add_months("file_month", 1)).cast("long") * 86400
    per_month = monthly.groupBy("file_month").agg(F.min("landed_at").alias("first_landed"))
    later = Window.orderBy(F.col("file_month").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later_first = per_month.select("file_month", F.min("first_landed").over(later).alias("later_first_landed"))
    return monthly.join(later_first, "file_month").select(
        "file_path",
        "file_month",
        F.floor((F.unix_micros("landed_at") / 1_000_000 - due) / 86400).cast("int").alias("days_late"),
        F.coalesce(F.col("later_first_landed") < F.col("landed_at"), F.lit(False)).alias("overtaken"),
    )


def calendar_spine(months: DataFrame, weather: DataFrame | None = None) -> DataFrame:
    """One row per day from the first month's first day to the last month's last day, without gaps.

    ``months`` has a ``file_month`` column.  Adds ``month_key``, ``DayOfWeek`` and,
    when ``weather`` is given, ``weather_day`` (the date has any report).
    """
    bounds = months.agg(F.min("file_month").alias("lo"), F.max("file_month").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", F.last_day("hi"))).alias("Date")
    )
    spine = days.select("Date", month_key("Date").alias("month_key"), day_of_week("Date").alias("DayOfWeek"))
    if weather is None:
        return spine
    reported = weather.select("Date").distinct().withColumn("weather_day", F.lit(True))
    return spine.join(reported, "Date", "left").withColumn("weather_day", F.coalesce("weather_day", F.lit(False)))


def sample_days(days: DataFrame, k: int = 5, seed: int = 42, by: str = "month_key") -> DataFrame:
    """``min(k, days in the group)`` distinct days per group, uniformly at random, repeatable.

    Each day gets a draw from a hash of the seed and its date, so the choice does
    not depend on partitioning; the ``k`` smallest draws per group win.
    """
    draw = F.xxhash64(F.lit(seed), F.col("Date"))
    per_group = Window.partitionBy(by).orderBy(draw, F.col("Date"))
    return days.withColumn("_pick", F.row_number().over(per_group)).filter(F.col("_pick") <= k).drop("_pick")
