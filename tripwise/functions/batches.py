"""Batch keys and raw-file names.

A batch is one raw file.  Its key is the file's base name without a leading
``raw`` and without everything from the first dot, so
``rawTransportDataOf_2021_01.csv`` belongs to batch ``TransportDataOf_2021_01``.
Keys are opaque strings that sort like the file names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix of the files the batch jobs read; the test is case-sensitive, so X.CSV is not a data file.
DATA_FILE_SUFFIX = ".csv"
# Prefix and month stamp of a monthly raw file name: rawTransportDataOf_yyyy_MM...
MONTHLY_FILE_PATTERN = r"^rawTransportDataOf_([0-9]{4})_([0-9]{2})"
# Prefix of a batch key written for a month.
BATCH_PREFIX = "TransportDataOf_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """Last component of a path or URI, with ``%xx`` escapes decoded."""
    name = F.substring_index(_col(path), "/", -1)
    return F.when(name.contains("%"), F.try_url_decode(name)).otherwise(name)


def batch_key(name: Column | str) -> Column:
    """Batch key of a file name: a single leading ``raw`` removed, cut before the first dot."""
    return F.regexp_extract(_col(name), r"^(?:raw)?([^.]*)", 1)


def is_data_file(name: Column | str) -> Column:
    """True for names ending in ``.csv`` exactly (case-sensitive)."""
    return _col(name).endswith(DATA_FILE_SUFFIX)


def file_stem(name: Column | str) -> Column:
    """File name without everything from its first dot."""
    return F.substring_index(_col(name), ".", 1)


def file_month(name: Column | str) -> Column:
    """First day of the month a monthly raw file is named after; null for other names."""
    n = _col(name)
    y = F.regexp_extract(n, MONTHLY_FILE_PATTERN, 1)
    m = F.regexp_extract(n, MONTHLY_FILE_PATTERN, 2)
    return F.when(
        n.rlike(MONTHLY_FILE_PATTERN) & m.between("01", "12"),
        F.make_date(y.cast("int"), m.cast("int"), F.lit(1)),
    )


def month_batch_key(d: Column | str) -> Column:
    """Batch key of the month a date falls in: ``TransportDataOf_yyyy_MM``."""
    return F.concat(F.lit(BATCH_PREFIX), F.date_format(_col(d), "yyyy_MM"))
