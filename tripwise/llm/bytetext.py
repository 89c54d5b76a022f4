"""Vectorised work on the UTF-8 bytes of an Arrow text column.

Tasks read whole texts from Arrow record batches.  These helpers see a slice of
rows as one byte array plus row offsets, find words in it and hash words and
windows with polynomials modulo 2**64, so that no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes of text handled at once; a longer text is handled alone and whole.
SLICE_BYTES = 250_000
#: Bytes of rows that Spark hands to a Python worker at once; a longer row goes alone.
BATCH_BYTES = 4 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[tuple[int, bool], np.ndarray] = {}


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by their size, for this session from now on.

    Spark counts only rows by default.  With long texts a batch, its copy in the
    executor and what the worker keeps of it would grow with the texts' length.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Row slices of ``batch`` whose ``column`` holds about ``limit`` bytes; each row stays whole."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    group = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def gathered(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch | None:
    """All rows of a partition in one batch; none if it has no rows."""
    some = [b for b in batches if b.num_rows]
    return pa.concat_batches(some) if some else None


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column end to end, and the rows' offsets in them (null: empty)."""
    filled = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = filled.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def word_spans(letter: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of true flags that stays within a row, and the rows' offsets in that list."""
    n = len(letter)
    begins, ends = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    ends[:-1] &= ~letter[1:]
    cuts = rows[(rows > 0) & (rows < n)]
    begins[cuts] = letter[cuts]
    ends[cuts - 1] = letter[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, rows)


def powers(base: int, n: int, inverse: bool = False) -> np.ndarray:
    """``base`` (odd), or its inverse, to the powers 0 to n-1 modulo 2**64."""
    have = _powers.get((base, inverse))
    if have is None or len(have) < n:
        factor = np.full(max(n, SLICE_BYTES + 1), pow(base, -1, 2**64) if inverse else base, dtype=np.uint64)
        factor[0] = 1
        have = np.multiply.accumulate(factor)
        if n <= 6 * SLICE_BYTES:
            _powers[base, inverse] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BYTE_BASE) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every span: a polynomial in ``base``, scrambled.

    Equal contents give equal hashes wherever they lie.
    """
    total = _prefix_sums(values, base)
    return mix((total[ends] - total[starts]) * powers(base, len(values) + 1, inverse=True)[starts] + (ends - starts).astype(np.uint64))


def _prefix_sums(values: np.ndarray, base: int) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(base, len(values)), out=total[1:])
    return total


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """The hash of each of the ``len(symbols) - length + 1`` windows of ``length`` symbols (Rabin-Karp)."""
    n = len(symbols)
    if n < length:
        return np.zeros(0, dtype=np.uint64)
    total = _prefix_sums(symbols, _WORD_BASE)
    return mix((total[length:] - total[: n - length + 1]) * powers(_WORD_BASE, n - length + 1, inverse=True))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out
