"""Where raw rows end up, how deliveries change, and what the corrected tables change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.clocks import normalize_clock, trip_duration
from tripwise.functions.delays import delay_category
from tripwise.operators.aggregates import peak_hours
from tripwise.schema import TRIP_COLUMNS
from tripwise.session import materialised

CLOCKS = ("DepartureTime", "ArrivalTime")


def batch_drift(trips: DataFrame) -> DataFrame:
    """Per batch and trip column other than the date: ``null_share``, ``distinct_values`` and ``drift``.

    ``drift`` is the share of trips that would need another value for the batch to have
    the mix of the one before it by name: 0 for equal mixes, 1 if they share no value,
    null for the first batch.  Null counts as a value.  Clocks are compared by their
    hour as written, since single minutes differ between any two batches.

    Trips are counted by value once.  Each count then goes to its own batch and, with
    the opposite sign, to the next one, so no two batches are joined.
    """
    fields = [c for c in TRIP_COLUMNS if c != "Date"]
    values = [F.struct(F.lit(c).alias("field"), (F.substring_index(c, ":", 1) if c in CLOCKS else F.col(c).cast("string")).alias("value")) for c in fields]
    counts = trips.select("batch", F.inline(F.array(*values))).groupBy("batch", "field", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = materialised(counts, "value-counts")

    missing = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
    in_order = Window.partitionBy("field").orderBy("batch")
    batches = (
        counts.groupBy("batch", "field")
        .agg(F.sum("n").alias("trips"), missing.alias("missing"), F.count("value").alias("distinct_values"))
        .select("*", F.lead("batch").over(in_order).alias("next"), F.lag("batch").over(in_order).alias("previous"))
    )
    shares = counts.join(batches.select("batch", "field", "trips", "next"), ["batch", "field"]).withColumn("share", F.col("n") / F.col("trips"))
    both = shares.select("batch", "field", "value", "share").union(shares.filter(F.col("next").isNotNull()).select("next", "field", "value", -F.col("share")))
    moved = both.groupBy("batch", "field", "value").agg(F.sum("share").alias("moved")).groupBy("batch", "field").agg((F.sum(F.abs("moved")) / 2).alias("drift"))
    return batches.join(moved, ["batch", "field"]).select(
        "batch", "field", (F.col("missing") / F.col("trips")).alias("null_share"), "distinct_values", F.when(F.col("previous").isNotNull(), F.col("drift")).alias("drift")
    )


def row_outcomes(records: DataFrame, judged: DataFrame) -> DataFrame:
    """Per source file: its ``rows`` and how many were ``published``, ``quarantined``, ``repeated`` and ``skipped``.

    ``records`` are all trip lines with ``data_file``, false for lines of files that no
    job reads.  ``judged`` holds one row per distinct trip of the data files, with the
    file that its copy is kept from (``first_source``) and whether it is ``valid``.  All
    other rows of a data file are copies.
    """
    rows = records.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("data_file")).alias("skipped"))
    kept = judged.groupBy(F.col("first_source").alias("source_file")).agg(F.count_if("valid").alias("published"), F.count_if(~F.col("valid")).alias("quarantined"))
    both = rows.join(kept, "source_file", "left").fillna(0, ["published", "quarantined"])
    repeated = F.col("rows") - F.col("skipped") - F.col("published") - F.col("quarantined")
    return both.select("source_file", "rows", "published", "quarantined", repeated.alias("repeated"), "skipped")


def as_coded_differences(trips: DataFrame) -> DataFrame:
    """Per batch: trips whose arrival, delay category or duration change from the legacy values to the corrected ones, and peak hours gained and lost.

    A null differs from every value but not from null.  An hour without trips, or whose mean is unknown, is no peak.
    """
    def changed(corrected, legacy):
        return F.count_if(~corrected.eqNullSafe(legacy))

    values = trips.groupBy("batch").agg(
        F.count(F.lit(1)).alias("trips"),
        changed(normalize_clock("ArrivalTime"), normalize_clock("ArrivalTime", "as_coded")).alias("arrival_changed"),
        changed(delay_category("Delay"), delay_category("Delay", "as_coded")).alias("category_changed"),
        changed(trip_duration("DepartureTime", "ArrivalTime"), trip_duration("DepartureTime", "ArrivalTime", "as_coded")).alias("duration_changed"),
    )
    peaks = [
        peak_hours(trips, mode=mode).filter("Peak_hour and DepartureHour is not null").select("batch", "DepartureHour", F.lit(side).alias("side"))
        for mode, side in (("corrected", 1), ("as_coded", -1))
    ]
    # an hour that is a peak in both tables adds up to 0
    hours = peaks[0].union(peaks[1]).groupBy("batch", "DepartureHour").agg(F.sum("side").alias("side"))
    moved = hours.groupBy("batch").agg(F.count_if(F.col("side") > 0).alias("peaks_gained"), F.count_if(F.col("side") < 0).alias("peaks_lost"))
    return values.join(moved, "batch", "left").fillna(0, ["peaks_gained", "peaks_lost"])
