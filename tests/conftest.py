"""Shared fixtures: a local Spark session and the trip tables at three sizes."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("trip_records", "raw_files", "batch_commits", "weather_days")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tripwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripwise-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``data_dir`` as views, clocks in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        elif s.dtype == object:
            out[c] = s.map(_plain)
    return out


def _plain(v):
    """Timestamps as naive UTC text; floats and integers kept; other values as text."""
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, (bool, int, float)):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return str([_plain(x) for x in v])
    return str(v)


def _cell_equal(a, b, tol: float) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return str(a) == str(b)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Equal as multisets of rows, column by column, floats within ``tol``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))

    def key(df: pd.DataFrame) -> pd.Series:
        def cell(v):
            if isinstance(v, float) and not math.isnan(v):
                return f"{v:.6e}"
            return str(v)

        return df.apply(lambda row: "\x1f".join(cell(v) for v in row), axis=1)

    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _normalise(actual)
    e = _normalise(expected)
    a = a.assign(_k=key(a)).sort_values("_k", kind="stable").drop(columns="_k").reset_index(drop=True)
    e = e.assign(_k=key(e)).sort_values("_k", kind="stable").drop(columns="_k").reset_index(drop=True)
    bad = []
    for i in range(len(a)):
        for c in a.columns:
            if not _cell_equal(a.at[i, c], e.at[i, c], tol):
                bad.append((i, c, a.at[i, c], e.at[i, c]))
                break
        if len(bad) > 5:
            break
    assert not bad, bad


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns, dtype=object)


def duck_rows(con, sql: str) -> pd.DataFrame:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return pd.DataFrame(res.fetchall(), columns=cols, dtype=object)
