"""Querying catalog tables by short name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def catalog_sql(spark: SparkSession, query: str, namespace: str | None = None) -> DataFrame:
    """Runs ``query`` with ``namespace`` as the current namespace, then restores the caller's.

    The query is analysed while the namespace is current, so its short table
    names stay bound to that namespace after it is restored.
    """
    previous = spark.catalog.currentDatabase()
    try:
        if namespace:
            spark.catalog.setCurrentDatabase(namespace)
        return spark.sql(query)
    finally:
        spark.catalog.setCurrentDatabase(previous)


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a result, optionally in a given order."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def table_preview(spark: SparkSession, namespace: str, table: str, n: int = 20) -> DataFrame:
    """Twenty rows (by default) of ``SELECT *`` from a table named by its short name inside ``namespace``."""
    return preview(catalog_sql(spark, f"SELECT * FROM `{table}`", namespace), n)
