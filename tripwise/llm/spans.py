"""Spans to cut from texts: collected per text, merged, and joined to the documents."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int>>"


def column_function(returns: str) -> Callable[[Callable], Callable[..., Column]]:
    """Turn a function of pandas series into one of columns.  The Spark function is made per call, so that workers can import the module, and declared nondeterministic, so that filters on its result do not run it again."""
    return lambda function: lambda *columns: F.pandas_udf(function, returns).asNondeterministic()(*columns)


def text_key(text: str | Column) -> Column:
    """128 bits that stand for a text's bytes; a null text counts as an empty one."""
    return F.unhex(F.md5(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))))


def merge(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs covered by ``spans``; touching spans join."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


@column_function(SPANS)
def merged(spans: pd.Series) -> pd.Series:
    return spans.map(lambda s: [{"start": a, "end": b} for a, b in merge((x["start"], x["end"]) for x in s)])


def unused(docs: DataFrame, name: str, *others: str) -> str:
    """``name``, lengthened until neither ``docs`` nor ``others`` has it."""
    taken = {c.lower() for c in (*docs.columns, *others)}
    while name in taken:
        name += "_"
    return name


def with_spans(docs: DataFrame, spans: DataFrame, text: str, into: str) -> DataFrame:
    """``docs`` with the merged spans of each row's text in column ``into`` (none: an empty array).

    ``spans`` has ``key`` (see :func:`text_key`), ``start`` and ``end``.  Equal
    texts share one entry, so copies add no rows to the join's other side.
    """
    per_text = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("s"))
    key, found = unused(docs, "__key", into), unused(docs, "__spans", into)
    per_text = per_text.select(F.col("key").alias(key), merged("s").alias(found))
    keyed = docs.withColumn(key, text_key(text)).join(per_text, key, "left")
    return keyed.withColumn(into, F.coalesce(found, F.array().cast(SPANS))).drop(key, found)


def flagged_runs(flags: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every run of true flags that stays within one group."""
    at = np.flatnonzero(flags)
    if not len(at):
        return at, at
    new = np.flatnonzero((np.diff(at) != 1) | (np.diff(groups[at]) != 0)) + 1
    return at[np.r_[0, new]], at[np.r_[new - 1, len(at) - 1]]


def repeated(values: np.ndarray) -> np.ndarray:
    """Flags the values that occur more than once."""
    order = np.argsort(values)
    same = values[order[1:]] == values[order[:-1]]
    out = np.zeros(len(values), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def kept_parts(parts: bytes | list, spans: Iterable) -> Iterator:
    """The stretches of ``parts`` outside merged ``spans``, in order."""
    at = 0
    for x in spans:
        yield parts[at : x["start"]]
        at = x["end"]
    yield parts[at:]


@column_function("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
def byte_digest(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """What is left of each text's bytes once ``spans`` are cut."""
    rows = []
    for t, s in zip(text, spans):
        raw = t.encode() if t is not None else b""
        left = b"".join(kept_parts(raw, s))
        rows.append((len(raw), len(raw) - len(left), len(s), hashlib.sha256(left).hexdigest()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])


@column_function("n_words long, n_removed long, kept_sha256 string")
def word_digest(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """What is left of each text's words once ``spans`` (in words) are cut."""
    rows = []
    for t, s in zip(text, spans):
        words = t.encode().split() if t is not None else []
        left = [w for part in kept_parts(words, s) for w in part]
        rows.append((len(words), len(words) - len(left), hashlib.sha256(b" ".join(left)).hexdigest()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])


@column_function("string")
def cut_bytes(text: pd.Series, spans: pd.Series) -> pd.Series:
    """The text without ``spans``; a character that a span cuts through goes whole."""
    return pd.Series([None if t is None else t if not len(s) else b"".join(kept_parts(t.encode(), s)).decode(errors="ignore") for t, s in zip(text, spans)], dtype=object)
