"""Calendar fields of service days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_date(c: Column | str) -> Column:
    """A date from a date, timestamp or ``yyyy-MM-dd`` text; null when it cannot be read."""
    return _col(c).try_cast("date")


def date_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """``Year``, ``Month`` and ``Day`` of the month, as integers."""
    d = _col(c)
    return F.year(d).alias("Year"), F.month(d).alias("Month"), F.dayofmonth(d).alias("Day")


def day_of_week(c: Column | str) -> Column:
    """ISO day of the week: Monday 1 to Sunday 7."""
    return (F.weekday(_col(c)) + 1).cast("int")


def month_key(c: Column | str) -> Column:
    """``yyyy_MM`` of a date; sorts in calendar order."""
    return F.date_format(_col(c), "yyyy_MM")


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")
