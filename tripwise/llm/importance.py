"""Draw the documents that most resemble a target corpus, by importance resampling.

Runs of one to three words are hashed into buckets.  A bucket's gain is the logarithm of
how much more often the target uses it than the documents do; a document's weight is the
sum over its runs.  Adding Gumbel noise to the weights and taking the highest scores
draws without replacement in proportion to the weights.  The lowest score drawn is found
by a distributed quickselect, so only the documents drawn are ever sorted.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripwise.llm.bytetext import text_bytes
from tripwise.llm.ranking import buckets, ranked
from tripwise.session import materialised

#: Number of buckets that word runs are hashed into; the gains of all of them fit into 80 kB.
BUCKETS = 10_000
#: Documents with fewer words are scored but never drawn.
MIN_WORDS = 20
#: Scores and gains are this many times their logarithm, rounded down.
SCALE = 1000
#: Pivots that quickselect tries at once.
PIVOTS = 15

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_WORDS_AT_ONCE = 100_000
_CODE = np.dtype("<u2")


def _codes(text: str | None) -> tuple[int, bytes]:
    """The number of words in ``text``, and the buckets of its runs of one to three words as 16-bit numbers."""
    n, out, one, two = 0, [], [], []
    for some in batched(map(re.Match.group, _WORD.finditer((text or "").encode().lower())), _WORDS_AT_ONCE):
        spaced = [b" " + w for w in some]

        def longer(runs: list[int]) -> list[int]:
            """Checksums of ``runs`` with the word after each; the last run ends at the last word, so it has none."""
            return list(map(zlib.crc32, spaced[len(spaced) - len(runs) + 1 :], runs))

        last_one, last_two = one[-1:], two[-1:]
        one = list(map(zlib.crc32, some))
        two = longer(last_one + one)
        runs = np.array([*one, *two, *longer(last_two + two)], dtype=np.uint32)
        n += len(some)
        out.append((runs % BUCKETS).astype(_CODE).tobytes())
    return n, b"".join(out)


def _word_runs(texts: pa.Array) -> pa.Array:
    counts, codes = [], []
    for text in texts:
        n, found = _codes(text.as_py())
        counts.append(n)
        codes.append(found)
    return pa.StructArray.from_arrays([pa.array(counts, type=pa.int64()), pa.array(codes, type=pa.binary())], ["n_words", "codes"])


def _with_runs(docs: DataFrame, text: str, into: str) -> DataFrame:
    # if it were deterministic, Spark would hash the words again for every field that is used
    return docs.withColumn(into, F.arrow_udf(_word_runs, "struct<n_words:long,codes:binary>").asNondeterministic()(F.col(text)))


def bucket_counts(codes: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the one column of ``codes``.  Every partition adds up its own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            total += np.bincount(text_bytes(batch.column(0))[0].view(_CODE), minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.record_batch({"bucket": at, "n": total[at]})

    out = np.zeros(BUCKETS, dtype=np.int64)
    for row in codes.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, the scaled log of its share in the target over its share in the source, each count plus one."""
    s, t = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(SCALE * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(source.tolist(), target.tolist())], dtype=np.int64)


def importance_draw(docs: DataFrame, target: DataFrame, percent: int, id_col: str = "doc_id", text: str = "text", seed: int = 42, into: str = "draw") -> DataFrame:
    """The columns of ``docs`` but its text, with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` in the struct ``into``.

    ``percent`` of the documents with at least :data:`MIN_WORDS` words are drawn, rounded
    down, and ranked from 1 by falling score; the others have a null rank.  Ties go to
    smaller ids, null ids before all others; of rows equal in both any may be drawn.  A
    null or wordless text has weight 0.  An empty target gives every word run a gain by how rare
    it is in ``docs``.  An existing column ``into`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, into)]
    held = F.struct(*kept) if kept else F.struct(F.lit(None).alias("none"))
    coded = materialised(_with_runs(docs.select(held.alias("row"), F.col(id_col).alias("id"), F.col(text).alias("text")), "text", "runs").drop("text"), "word-runs")
    wanted = _with_runs(target.select(F.col(text).alias("text")), "text", "runs")
    gain = gains(bucket_counts(coded.select("runs.codes")), bucket_counts(wanted.select("runs.codes")))

    def weigh(codes: pa.Array) -> pa.Array:
        raw, at = text_bytes(codes)
        total = np.r_[0, np.cumsum(gain[raw.view(_CODE)])][at // _CODE.itemsize]
        return pa.array(np.diff(total))

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-SCALE * F.log(-F.log((draw + 0.5) / 4294967296.0))).cast("long")
    weighed = coded.select(
        "row", "id", "runs.n_words", (F.octet_length("runs.codes") / _CODE.itemsize).cast("long").alias("n_features"),
        F.arrow_udf(weigh, "long")("runs.codes").alias("weight"), noise.alias("noise"),
    )
    scored = materialised(weighed.withColumn("score", F.col("weight") + F.col("noise")), "scores")

    key = F.struct((-F.col("score")).alias("score"), "id")
    eligible = F.col("n_words") >= MIN_WORDS
    size = scored.where(eligible).count() * percent // 100
    last = kth_smallest(scored.where(eligible).select(key.alias("key")), size) if size else None
    drawn = eligible & (key <= last) if size else F.lit(False)
    # sorted ranges of the rows drawn are ranked apart, then moved up by the sizes of those before
    ranges = scored.where(drawn).repartitionByRange(buckets(size), F.desc("score"), F.asc("id")).withColumn("range", F.spark_partition_id())
    winners = ranked(materialised(ranges, "drawn"), [], F.col("range"), [F.desc("score"), F.asc("id")], "before").withColumn("rank", F.col("before") + 1)
    winners = winners.withColumn("rank", F.when(F.col("rank") <= size, F.col("rank")))
    everyone = winners.drop("before", "range").unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))
    return everyone.select("row.*", F.struct("n_words", "n_features", "weight", "score", "rank").alias(into)).select(*kept, into)


def kth_smallest(keys: DataFrame, k: int) -> Column:
    """The ``k``-th smallest (from 1) value of the one struct column ``key`` of ``keys``, which has at least ``k`` rows.

    Random rows serve as pivots.  Counting the keys below and equal to each of them, over
    all rows, tells between which two pivots the value lies; the next round goes on there.
    """
    fields = keys.schema["key"].dataType.fields
    literal = lambda p: F.struct(*[F.lit(p[f.name]).cast(f.dataType).alias(f.name) for f in fields])
    within, before = F.lit(True), 0
    while True:
        left = keys.where(within)
        pivots = list(dict.fromkeys(r["key"] for r in left.orderBy(F.rand()).limit(PIVOTS).collect()))
        sides = [F.struct(F.count_if(F.col("key") < literal(p)).alias("below"), F.count_if(F.col("key") == literal(p)).alias("equal")) for p in pivots]
        counts: list[Row] = list(left.agg(*[s.alias(f"p{i}") for i, s in enumerate(sides)]).first())
        low, high = None, None
        for count, pivot in sorted(zip(counts, pivots), key=lambda pair: pair[0]["below"]):
            if before + count["below"] >= k:
                high = pivot
                break
            if before + count["below"] + count["equal"] >= k:
                return literal(pivot)
            low, passed = pivot, count["below"] + count["equal"]
        if low is not None:
            within &= F.col("key") > literal(low)
            before += passed
        if high is not None:
            within &= F.col("key") < literal(high)
