"""Gapless ranks over rows of any number, without sorting a large group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task ranks together, on average.
ROWS_PER_BUCKET = 20_000


def buckets(rows: int) -> int:
    return max(1, rows // ROWS_PER_BUCKET)


def ranked(rows: DataFrame, groups: list[str], bucket: Column, order: list[str], into: str) -> DataFrame:
    """``rows`` with their rank from 0 within ``groups`` in column ``into``.

    ``bucket`` is an integer that never falls as ``order`` rises, and splits each group
    evenly.  Rows are ranked within a bucket; the sizes of the buckets before it are
    added.  Null group values form a group.
    """
    cut = rows.withColumn("__bucket", bucket)
    before = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy(*groups, "__bucket").agg(F.count("*").alias("__n"))
    sizes = sizes.select(*[F.col(g).alias(f"__{g}") for g in groups], F.col("__bucket").alias("__b"), F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy(*groups, "__bucket").orderBy(*order)
    placed = cut.withColumn("__nth", F.row_number().over(within) - 1)
    same = F.col("__bucket") == F.col("__b")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"__{g}"))
    return placed.join(sizes, same).withColumn(into, F.col("__before") + F.col("__nth")).drop("__bucket", "__b", "__before", "__nth", *[f"__{g}" for g in groups])
