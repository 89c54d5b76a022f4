"""Find passages that repeat word for word, by counting hashes of all word windows.

Every window of ``length`` consecutive words gets a Rabin-Karp hash.  To count
them across documents without one shuffled row per window, consecutive windows
travel together: windows that share their smallest hash of ``ANCHOR_WORDS`` words
form a run, and runs are dealt out by that hash.  Equal windows have the same
smallest hash, so they meet in one partition, where they are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.bytetext import WHITE_SPACE, gathered, mix, sliding_min, slices, span_hashes, text_bytes, window_hashes, word_spans
from tripwise.llm.spans import flagged_runs, repeated, text_key, with_spans

#: Words hashed to choose where a window is counted.
ANCHOR_WORDS = 6
#: Bytes sent of each window's hash; 64 bits of the anchor come on top.
HASH_BYTES = 6

_RUNS = "anchor long, key binary, start int, hashes binary"


def repeated_word_windows(docs: DataFrame, length: int = 35, text: str = "text", into: str = "repeated") -> DataFrame:
    """``docs`` with the maximal word spans covered by windows that occur elsewhere too.

    Words are runs of anything but ASCII white space, compared unchanged.  A window
    counts as repeated if its words also start at any other place, in the same
    document or another, overlaps included.  Spans go to column ``into`` (replaced
    if there) as word offsets, end exclusive.  A null or empty text, or one shorter
    than a window, has none; every copy of a repeated row has the same spans.
    """
    if length < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(text_key(text).alias("key"), F.col(text).alias("text"))
    runs = texts.mapInArrow(lambda batches: _runs(batches, length), _RUNS)
    spans = runs.repartition("anchor").mapInArrow(lambda batches: _count(batches, length), "key binary, start int, end int")
    return with_spans(docs, spans, text, into)


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    grams = min(ANCHOR_WORDS, length)
    for batch in batches:
        for rows in slices(batch, "text"):
            raw, at_byte = text_bytes(rows.column("text"))
            begins, ends, at = word_spans(~WHITE_SPACE[raw], at_byte)
            words = span_hashes(raw, begins, ends)
            if len(words) < length:
                continue
            last = np.repeat(at[1:], np.diff(at))
            inside = np.flatnonzero(np.arange(length, len(words) + 1) <= last[: len(words) - length + 1])
            if not len(inside):
                continue
            anchors = sliding_min(window_hashes(words, grams), length - grams + 1)[inside]
            hashes = window_hashes(words, length)[inside]
            first = np.flatnonzero(np.r_[True, (np.diff(inside) != 1) | (anchors[1:] != anchors[:-1])])
            doc = np.searchsorted(at, inside[first], "right") - 1
            packed = hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
            offsets = (np.r_[first, len(inside)] * HASH_BYTES).astype(np.int32)
            yield pa.record_batch({
                "anchor": pa.array(anchors[first].view(np.int64)),
                "key": rows.column("key").take(pa.array(doc)),
                "start": pa.array((inside[first] - at[doc]).astype(np.int32)),
                "hashes": pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]),
            })


def _count(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of the windows that occur twice or more among a partition's runs."""
    runs = gathered(batches)
    if runs is None:
        return
    packed, at = text_bytes(runs.column("hashes"))
    sizes = np.diff(at) // HASH_BYTES
    run = np.repeat(np.arange(len(sizes)), sizes)
    hashes = np.zeros((len(run), 8), dtype=np.uint8)
    hashes[:, :HASH_BYTES] = packed.reshape(-1, HASH_BYTES)
    anchors = np.asarray(runs.column("anchor")).view(np.uint64)
    twice = repeated(mix(hashes.view(np.uint64).ravel() + mix(anchors)[run]))
    first, last = flagged_runs(twice, run)
    if len(first):
        begin = np.asarray(runs.column("start"))[run[first]] + first - (at // HASH_BYTES)[run[first]]
        yield pa.record_batch({
            "key": runs.column("key").take(pa.array(run[first])),
            "start": pa.array(begin.astype(np.int32)),
            "end": pa.array((begin + (last - first) + length).astype(np.int32)),
        })
