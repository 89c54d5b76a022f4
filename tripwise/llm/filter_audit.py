"""How quality filters overlap: what each removes in every order in which they can be applied.

A document's outcome depends only on which filters it fails, on its part of the corpus
and on its labels.  Documents are therefore counted by these first.  Each combination of
failed filters stands for one big integer with a field for every order, step and measure;
the counts times these integers, summed over a part, hold all of its results at once.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.spans import text_key
from tripwise.session import materialised

#: Too short, too few different words, too many capitals, symbols, copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = re.compile(rb"[#$%&*|]")

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_COPY = 1 << FILTERS.index("E")
_MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
#: A field has 64 bits.  Its sum is at most the number of documents, so no field runs over into the next.
_FIELD = np.dtype("<u8")


def _text_failures(texts: pa.Array) -> pa.Array:
    """For each text, the filters on the text alone that it fails, as bits in the order of :data:`FILTERS`."""
    out = []
    for text in texts:
        text = text.as_py() or ""
        raw = text.encode()
        words = raw.split()
        capitals = len(raw) - len(raw.translate(None, _CAPITALS))
        out.append(
            (len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITAL_PERCENT * len(text)) << 2
            | (SYMBOLS.search(raw) is not None) << 3
        )
    return pa.array(out, type=pa.int32())


def failure_counts(docs: DataFrame, labels: DataFrame, part: str | Column = "lang", id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents ``n`` by ``part``, ``mask`` (bits of the filters they fail), ``good`` and ``toxic``.

    A null text is empty, a null part is the empty string.  A document is a copy if one
    with a smaller id has the same text; of rows that share text and id, one is the original.
    A null id is smaller than all others.  A document without a label is neither good nor toxic; of several
    labels any that says so counts.  Only digests and flags are shuffled, never texts, and copies
    are found by an aggregate, so a text that many documents share burdens no single task.
    """
    part = F.col(part) if isinstance(part, str) else part
    failed = F.arrow_udf(_text_failures, "int")(F.col(text))
    flags = docs.select(F.col(id_col).alias("id"), F.coalesce(part, F.lit("")).alias("part"), text_key(text).alias("key"), failed.alias("mask"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    none = F.lit(False)
    known = materialised(flags, "failures").join(marks, "id", "left").withColumns({"good": F.coalesce("good", none), "toxic": F.coalesce("toxic", none)})

    kinds = ["part", "mask", "good", "toxic"]
    originals = known.groupBy("key").agg(F.min(F.struct("id", *kinds)).alias("first")).select("first.*").groupBy(*kinds).agg(F.count("*").alias("n"))
    # every document counts as a copy at first; then the originals move over
    copies = known.groupBy(*kinds).agg(F.count("*").alias("n")).unionByName(originals.withColumn("n", -F.col("n"))).withColumn("mask", F.col("mask").bitwiseOR(F.lit(_COPY)))
    return copies.unionByName(originals).groupBy(*kinds).agg(F.sum("n").alias("n")).where("n > 0")


@cache
def _orders() -> list[tuple[int, ...]]:
    return list(permutations(range(len(FILTERS))))


@cache
def _outcomes(mask: int, good: bool, toxic: bool) -> int:
    """One document's 0 or 1 in the field of every order, step and measure, as one integer."""
    fields = np.zeros((len(_orders()), len(FILTERS), len(_MEASURES)), dtype=_FIELD)
    for order, row in zip(_orders(), fields):
        gone = False
        for step, f in enumerate(order):
            fails = bool(mask >> f & 1)
            removed = fails and not gone
            row[step] = (not gone and not fails, removed, fails and gone, mask == 1 << f, removed and good, removed and toxic)
            gone |= fails
    return int.from_bytes(fields.tobytes(), "little")


def _unpacked(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
    """All results of one part, from its at most 128 rows of counts."""
    total = sum(int(n) * _outcomes(int(mask), bool(good), bool(toxic)) for mask, good, toxic, n in zip(counts["mask"], counts["good"], counts["toxic"], counts["n"]))
    shape = (len(_orders()) * len(FILTERS), len(_MEASURES))
    fields = np.frombuffer(total.to_bytes(shape[0] * shape[1] * _FIELD.itemsize, "little"), dtype=_FIELD).reshape(shape).astype(np.int64)
    out = pd.DataFrame(fields, columns=list(_MEASURES))
    names = ["".join(FILTERS[f] for f in order) for order in _orders()]
    out.insert(0, "part", key[0])
    out.insert(1, "filter_order", np.repeat(names, len(FILTERS)))
    out.insert(2, "step", np.tile(np.arange(1, len(FILTERS) + 1), len(names)))
    out["shapley"] = out["removed"].groupby(np.array(_orders()).ravel()).transform("sum")
    return out


def interactions(counts: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: what that step's filter does to the documents.

    ``counts`` is the result of :func:`failure_counts`.  ``kept`` are left after the step,
    ``removed`` go in it, ``redundant`` fail its filter but had gone before, ``unique_fails``
    fail no other filter; ``good_lost`` and ``toxic_lost`` are removed documents with that
    label.  ``shapley`` is what the filter removes summed over all orders.
    """
    measures = ", ".join(f"{m} long" for m in (*_MEASURES, "shapley"))
    return counts.groupBy("part").applyInPandas(_unpacked, f"part string, filter_order string, step int, {measures}")
