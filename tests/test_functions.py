"""Column functions on clocks, dates and file names, including junk values."""

from __future__ import annotations

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripwise.functions import (
    add_minutes,
    base_name,
    batch_key,
    clock_hour,
    clock_minutes,
    date_parts,
    day_of_week,
    file_month,
    is_data_file,
    month_key,
    normalize_clock,
    normalize_date,
    trip_duration,
)

# Made-up clock texts: valid forms and the kinds of junk raw files carry.
CLOCKS = ["07:05", "7:05", "00:00", "23:59", "24:10", "29:59", "", "7h05", "10:75", "25:61", "12:30:00", "0815", "n/a", "--:--", " 07:05", "07:05 ", None]


def test_clock_parsing(spark):
    df = spark.createDataFrame([(c,) for c in CLOCKS], "c string")
    got = {r["c"]: (r["m"], r["h"], r["n"]) for r in df.select("c", clock_minutes("c").alias("m"), clock_hour("c").alias("h"), normalize_clock("c").alias("n")).collect()}
    assert got["07:05"] == (425, 7, "07:05")
    assert got["7:05"] == (425, 7, "07:05")
    assert got["24:10"] == (1450, 0, "00:10")
    assert got["29:59"] == (1799, 5, "05:59")
    for junk in ("", "7h05", "10:75", "25:61", "12:30:00", "0815", "n/a", "--:--", " 07:05", "07:05 "):
        assert got[junk] == (None, None, junk)
    assert got[None] == (None, None, None)
    coded = {r["c"]: r["n"] for r in df.select("c", normalize_clock("c", "as_coded").alias("n")).collect()}
    assert coded["24:10"] == "00:10" and coded["25:61"] == "00:61" and coded["29:59"] == "29:59"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 23 * 60 + 59), st.integers(0, 1439)), min_size=1, max_size=200))
def test_duration_inverts_clock_addition(spark, pairs):
    df = spark.createDataFrame(pairs, "dep int, m int").select(
        "m", F.concat(F.lpad((F.col("dep") / 60).cast("int").cast("string"), 2, "0"), F.lit(":"), F.lpad((F.col("dep") % 60).cast("string"), 2, "0")).alias("dep")
    )
    out = df.select("m", trip_duration("dep", add_minutes("dep", F.col("m"))).alias("d")).collect()
    assert all(r["d"] == r["m"] for r in out)


def test_dates(spark):
    df = spark.createDataFrame([(datetime.date(2021, 1, 4), "2021-01-03"), (None, "not a date")], "d date, t string")
    row, empty = df.select(*date_parts("d"), day_of_week("d").alias("w"), month_key("d").alias("k"), normalize_date("t").alias("n")).collect()
    assert (row["Year"], row["Month"], row["Day"], row["w"], row["k"], row["n"]) == (2021, 1, 4, 1, "2021_01", datetime.date(2021, 1, 3))
    assert (empty["Year"], empty["w"], empty["k"], empty["n"]) == (None, None, None, None)


def test_file_names(spark):
    names = [
        "rawTransportDataOf_2021_01.csv",
        "rawTransportDataOf_2022_09_resend.csv",
        "rawTransportDataOf_2023_06_extra.CSV",
        "rawTransportDataOf_2024_12.csv.tmp",
        "raw.csv",
        "notes.txt",
        "rawrawX.csv",
        "rawTransportDataOf_2021_13.csv",
    ]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r["n"]: (r["b"], r["d"], r["m"]) for r in df.select("n", batch_key("n").alias("b"), is_data_file("n").alias("d"), file_month("n").alias("m")).collect()}
    assert got["rawTransportDataOf_2021_01.csv"] == ("TransportDataOf_2021_01", True, datetime.date(2021, 1, 1))
    assert got["rawTransportDataOf_2022_09_resend.csv"] == ("TransportDataOf_2022_09_resend", True, datetime.date(2022, 9, 1))
    assert got["rawTransportDataOf_2023_06_extra.CSV"][1] is False
    assert got["rawTransportDataOf_2024_12.csv.tmp"] == ("TransportDataOf_2024_12", False, datetime.date(2024, 12, 1))
    assert got["raw.csv"][0] == "" and got["notes.txt"] == ("notes", False, None)
    assert got["rawrawX.csv"][0] == "rawX"
    assert got["rawTransportDataOf_2021_13.csv"][2] is None
    paths = spark.createDataFrame([("file:/lake/raw/a%20b.csv",), ("/lake/raw/plain.csv",)], "p string")
    assert [r[0] for r in paths.select(base_name("p")).collect()] == ["a b.csv", "plain.csv"]
