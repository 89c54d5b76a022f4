"""The enriched trip table (``transport``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions.calendar import day_of_week
from tripwise.functions.clocks import normalize_clock, trip_duration
from tripwise.functions.delays import delay_category
from tripwise.schema import TRIP_COLUMNS


def clocks_as_text(df: DataFrame) -> DataFrame:
    """Turn timestamp-typed clock columns (as CSV inference can produce) back into ``HH:mm`` text."""
    out = df
    for name in ("DepartureTime", "ArrivalTime"):
        if name in df.columns and dict(df.dtypes)[name].startswith("timestamp"):
            out = out.withColumn(name, F.date_format(F.col(name), "HH:mm"))
    return out


def enrich_trips(df: DataFrame, mode: str = "corrected", keep: list[str] | None = None) -> DataFrame:
    """One output row per input trip, built in a single projection.

    Adds ``Year``, ``Month``, ``Day`` (and ``DayOfWeek`` in ``corrected`` mode),
    ``DelayCategory`` and ``Duration``, and brings ``ArrivalTime`` back into the
    day.  ``keep`` lists extra input columns carried after them (default
    ``["batch"]`` when present).  Nothing is filtered or deduplicated.
    """
    df = clocks_as_text(df)
    if keep is None:
        keep = [c for c in ("batch",) if c in df.columns]
    date = F.col("Date").try_cast("date") if dict(df.dtypes)["Date"] != "date" else F.col("Date")
    passthrough = [
        normalize_clock("ArrivalTime", mode).alias("ArrivalTime") if c == "ArrivalTime" else F.col(c)
        for c in TRIP_COLUMNS
        if c != "Date"
    ]
    calendar = [F.year(date).alias("Year"), F.month(date).alias("Month"), F.dayofmonth(date).alias("Day")]
    if mode != "as_coded":
        calendar.append(day_of_week(date).alias("DayOfWeek"))
    return df.select(
        date.alias("Date"),
        *passthrough,
        *calendar,
        delay_category("Delay", mode).alias("DelayCategory"),
        trip_duration("DepartureTime", "ArrivalTime", mode).alias("Duration"),
        *[F.col(c) for c in keep],
    )
