"""Deal rows into shards that all have the mixture of the whole.

Rows of each source are shuffled by a seeded hash and ranked.  A row's fractional
rank says how far through its source it lies; sorting all rows by it interleaves the
sources in proportion, so any stretch of that order has the overall mixture.  The
order is cut into shards of equal row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.ranking import buckets, ranked
from tripwise.session import materialised


def interleaved_shards(rows: DataFrame, shards: int, strata: str = "source", id_col: str = "doc_id", seed: int = 42) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in the shard from 0 without gaps.

    Shard sizes differ by at most one row, and so does each source's share in them,
    give or take one.  The result depends only on the rows and the seed.  Rows with a
    null source are a source of their own; null and repeated ids are dealt out like
    others; an empty table gives an empty one.  Existing columns ``shard`` and ``slot``
    are replaced.  All given columns are shuffled, so pass only those needed.
    """
    plain = [c for c in rows.columns if c not in ("shard", "slot")]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in dict.fromkeys([id_col, *plain])]), 11) / F.lit(float(2**53))
    drawn = materialised(rows.select(*plain, draw.alias("__draw")), "draws")
    sizes = drawn.groupBy(strata).agg(F.count("*").alias("__size")).withColumnRenamed(strata, "__stratum")
    total = drawn.count()
    parts = buckets(total)
    shuffled = ranked(drawn, [strata], F.floor(F.col("__draw") * parts), ["__draw", id_col], "__rank")
    shares = shuffled.join(sizes, F.col(strata).eqNullSafe(F.col("__stratum"))).withColumn("__share", (F.col("__rank") + 0.5) / F.col("__size"))
    placed = ranked(shares, [], F.floor(F.col("__share") * parts), ["__share", "__draw", id_col], "__place")
    shard = F.expr(f"cast(__place * {shards} div {max(total, 1)} as int)")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).withColumn("slot", F.col("__place") - first).select(*plain, "shard", "slot")
