"""Long texts reach Python workers in small batches."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from tripwise.llm import bytetext


def test_batches_are_limited_by_size(spark, monkeypatch):
    monkeypatch.setattr(bytetext, "BATCH_BYTES", 10_000)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    try:
        bytetext.bound_batches(spark)
        rows = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), F.when(F.col("id") == 7, 50_000).otherwise(1_000).cast("int")).alias("text"))

        def sizes(batches):
            for batch in batches:
                yield pa.record_batch({"rows": pa.array([batch.num_rows])})

        counts = [row.rows for row in rows.mapInArrow(sizes, "rows long").collect()]
    finally:
        spark.conf.set(setting, before)
    assert sum(counts) == 40
    assert max(counts) <= 11
