"""Find byte strings that repeat anywhere in a corpus, with suffix arrays built by difference cover.

Only suffixes that may share a long prefix need sorting together.  Each window of
``length`` bytes is filed under its smallest hash of :data:`ANCHOR_BYTES` bytes; equal
windows have the same one.  Anchors found once are dropped.  Around the others, the
text is sent to one partition per anchor and its suffixes are sorted there:

* suffixes at word starts by the difference-cover algorithm over words: sort the
  triples of two thirds of the positions, recurse on their names, merge in the rest;
* any suffix by the rest of the word it begins in, then by the next word's suffix.

Neighbours in that order are compared: a window repeats if a neighbour has the same
``length`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.bytetext import WHITE_SPACE, sliding_min, slices, span_hashes, text_bytes, window_hashes
from tripwise.llm.spans import flagged_runs, text_key, unused, with_spans
from tripwise.session import materialised

ANCHOR_BYTES = 32
#: Bytes of text sorted at once; the passages of one anchor always stay together.
SORT_BYTES = 1_000_000

_RUNS = "anchor long, key binary, start int, windows int, again boolean"
_PASSAGES = "anchor long, key binary, start int, windows int, passage binary"


def repeated_strings(docs: DataFrame, length: int = 400, text: str = "text", into: str = "repeated") -> DataFrame:
    """``docs`` with the maximal byte spans covered by strings of ``length`` bytes that also start elsewhere.

    Texts are UTF-8.  A string counts as repeated if it starts at any other place, in
    the same document or another, overlaps included; none crosses documents.  Spans go
    to column ``into`` (replaced if there) as byte offsets, end exclusive.  Null, empty
    and shorter texts have none.  Equal texts are sorted once and all repeat whole.
    """
    if length < ANCHOR_BYTES:
        raise ValueError(f"strings need at least {ANCHOR_BYTES} bytes")
    key, anchors = unused(docs, "__key", into), unused(docs, "__runs")
    keyed = docs.withColumn(key, text_key(text))
    texts = keyed.select(F.col(key).alias("key"), F.col(text).alias("text"))
    runs = materialised(texts.where(F.octet_length("text") >= length).mapInArrow(lambda batches: _runs(batches, length), _RUNS), "anchors")
    # copies of a text have the same anchors at the same places, which count as one
    place = F.xxhash64("key", "start")
    found = runs.groupBy("anchor").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.max("again").alias("again"))
    wanted = runs.join(found.where("a <> b OR again").select("anchor"), "anchor").groupBy(F.col("key").alias(key))
    wanted = wanted.agg(F.collect_set(F.struct("anchor", "start", "windows")).alias(anchors))
    # the same columns are shuffled by the same key here and in with_spans, so Spark shuffles the texts once
    passages = keyed.join(wanted, key, "left").mapInArrow(lambda batches: _passages(batches, text, key, anchors, length), _PASSAGES)
    spans = passages.repartition("anchor").sortWithinPartitions("anchor", "key", "start").mapInArrow(lambda batches: _repeats(batches, length), "key binary, start int, end int")
    copies = texts.groupBy("key").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("end")).where((F.col("n") > 1) & (F.col("end") >= length))
    return with_spans(docs, spans.union(copies.select("key", F.lit(0), "end")), text, into)


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Stretches of window starts that share their anchor; ``again`` if it occurs twice close by, as in periodic text."""
    for batch in batches:
        for rows in slices(batch, "text"):
            raw, at = text_bytes(rows.column("text"))
            grams = window_hashes(raw, ANCHOR_BYTES)
            anchors = sliding_min(grams, length - ANCHOR_BYTES + 1)
            grams = np.sort(grams)  # not in place, as with the shortest strings they are the anchors too
            double = np.r_[grams[1:][grams[1:] == grams[:-1]], np.uint64(2**64 - 1)]
            new = np.r_[True, anchors[1:] != anchors[:-1]]
            inside = np.zeros(len(anchors) + 1, dtype=np.int8)
            np.add.at(inside, at[:-1], 1)
            np.add.at(inside, at[1:] - length + 1, -1)
            inside = np.cumsum(inside[:-1]).astype(bool)
            new[at[:-1]] = True
            new[1:] |= inside[1:] != inside[:-1]
            first = np.flatnonzero(new)
            sizes = np.diff(np.r_[first, len(anchors)])
            first, sizes = first[inside[first]], sizes[inside[first]]
            row = np.searchsorted(at, first, "right") - 1
            yield pa.record_batch({
                "anchor": anchors[first].view(np.int64), "key": rows.column("key").take(pa.array(row)),
                "start": (first - at[row]).astype(np.int32), "windows": sizes.astype(np.int32),
                "again": double[np.minimum(np.searchsorted(double, anchors[first]), len(double) - 1)] == anchors[first],
            })


def _passages(batches: Iterator[pa.RecordBatch], text: str, key: str, anchors: str, length: int) -> Iterator[pa.RecordBatch]:
    """The bytes under the windows of each run.  Copies of a text follow each other after a sorted join; the first is enough."""
    last = None
    for batch in batches:
        keys = batch.column(key).to_pylist()
        fresh = [own != before for own, before in zip(keys, [last, *keys])]
        last = keys[-1] if keys else last
        batch = batch.filter(pa.compute.and_(pa.array(fresh, type=pa.bool_()), batch.column(anchors).is_valid()))
        for rows in slices(batch, text):
            runs = rows.column(anchors)
            owner = np.repeat(np.arange(rows.num_rows), np.asarray(pa.compute.list_value_length(runs)))
            anchor, start, windows = runs.flatten().flatten()
            raw, at = text_bytes(rows.column(text))
            raw, begins = raw.tobytes(), at[owner] + np.asarray(start)
            ends = begins + np.asarray(windows) + length - 1
            yield pa.record_batch({
                "anchor": anchor, "key": rows.column(key).take(pa.array(owner)), "start": start, "windows": windows,
                "passage": pa.array([raw[a:b] for a, b in zip(begins.tolist(), ends.tolist())], type=pa.binary()),
            })


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sort a partition's passages anchor by anchor, many small anchors at a time."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = np.asarray(batch.column("anchor"))
        cuts = np.r_[0, np.flatnonzero(np.diff(anchors)) + 1, len(anchors)]
        ends = np.r_[0, np.cumsum(np.asarray(pa.compute.binary_length(batch.column("passage")), dtype=np.int64))]
        last = 0
        for at in cuts.tolist():
            fresh = at or (held and held[-1].column("anchor")[-1].as_py() != anchors[0])
            if at < len(anchors) and fresh and size + ends[at] - ends[last] >= SORT_BYTES:
                yield from _sort_and_compare(pa.concat_batches([*held, batch.slice(last, at - last)]), length)
                held, size, last = [], 0, at
        held.append(batch.slice(last))
        size += int(ends[-1] - ends[last])
    if held:
        yield from _sort_and_compare(pa.concat_batches(held), length)


def _sort_and_compare(rows: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    # a text that came in several copies may have sent the same passage again
    places = np.c_[text_bytes(rows.column("key"))[0].reshape(rows.num_rows, -1), np.ascontiguousarray(rows.column("start")).view(np.uint8).reshape(-1, 4)]
    rows = rows.filter(pa.array(np.r_[True, (places[1:] != places[:-1]).any(axis=1)]))
    raw, at = text_bytes(rows.column("passage"))
    # passages that are equal throughout repeat in every window; one of them stands for all
    _, one, group, copies = np.unique(span_hashes(raw, at[:-1], at[1:]), return_index=True, return_inverse=True, return_counts=True)
    passages = [raw[at[i] : at[i + 1]] for i in one.tolist()]
    windows = np.asarray(rows.column("windows"))[one]
    bounds = np.r_[0, np.cumsum([len(p) + 1 for p in passages])]
    line = np.concatenate([part for p in passages for part in (p, _BREAK)])
    owner = np.repeat(np.arange(len(one)), windows)
    begins = np.arange(len(owner)) - (np.cumsum(windows) - windows)[owner] + bounds[owner]
    again = _shares_prefix(line, begins, length) | (copies > 1)[owner]
    first, last = flagged_runs(again, owner)
    if not len(first):
        return
    # spans of each distinct passage, given to all rows that hold it
    offset = begins[first] - bounds[owner[first]]
    size = last - first + length
    order = np.argsort(group, kind="stable")
    row_at = np.cumsum(copies) - copies
    times = copies[owner[first]]
    span = np.repeat(np.arange(len(first)), times)
    row = order[row_at[owner[first]][span] + np.arange(len(span)) - (np.cumsum(times) - times)[span]]
    begin = np.asarray(rows.column("start"))[row] + offset[span]
    yield pa.record_batch({"key": rows.column("key").take(pa.array(row)), "start": begin.astype(np.int32), "end": (begin + size[span]).astype(np.int32)})


_BREAK = np.zeros(1, dtype=np.uint8)


def _shares_prefix(line: np.ndarray, begins: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes, given by where they begin, have a neighbour in sorted order with the same first ``length`` bytes."""
    # a word ends with one byte of white space, so no word is the beginning of another and words sort as the text does
    ends = np.flatnonzero(WHITE_SPACE[line] | (line == 0)) + 1
    starts = np.r_[0, ends[:-1]]
    flat = line.tobytes()
    words = [flat[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    names = {word: name for name, word in enumerate(sorted(set(words)), 1)}
    ranks = suffix_ranks(np.array([names[word] for word in words], dtype=np.int64))

    # the next word after a suffix begins follows from the suffix's own bytes, whatever stands before it
    following = np.searchsorted(starts, begins, "right")
    near = np.r_[starts, len(line)][following]
    far = near - begins >= length
    rest = span_hashes(line, begins, np.where(far, begins + length, near))
    rank = np.where(far, 0, np.r_[ranks, 0][following])
    order = np.argsort(np.unique(rest, return_inverse=True)[1] * (len(words) + 1) + rank)
    prefix = span_hashes(line, begins, begins + length)[order]
    same = prefix[1:] == prefix[:-1]
    out = np.zeros(len(begins), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Place of every suffix of ``text`` (positive integers) in sorted order, by the difference cover {1, 2} modulo 3."""
    n = len(text)
    if n < 3:
        return np.argsort(sorted(range(n), key=lambda i: text[i:].tolist()))
    padded = np.r_[text, 0, 0, 0]
    sampled = np.r_[np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)]
    names = np.unique(_packed(padded[sampled], padded[sampled + 1], padded[sampled + 2]), return_inverse=True)[1] + 1
    place = suffix_ranks(names) if names.max() < len(names) else names - 1
    rank = np.zeros(n + 3, dtype=np.int64)
    rank[sampled] = place + 1

    others = np.arange(0, n, 3)
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before = np.zeros(len(others), dtype=np.int64)
    for group, ahead in ((ones, 1), (twos, 2)):
        both = np.r_[others, group]
        middle = padded[both + 1] if ahead == 2 else np.zeros(len(both), dtype=np.int64)
        keys = _packed(padded[both], middle, rank[both + ahead])
        before += np.searchsorted(np.sort(keys[len(others) :]), keys[: len(others)])
    # among the rest, the order is by first symbol and the rank of what follows
    turn = np.empty(len(others), dtype=np.int64)
    turn[np.argsort(_packed(padded[others], np.zeros_like(others), rank[others + 1]))] = np.arange(len(others))
    final = np.empty(n + 3, dtype=np.int64)
    final[others] = before + turn
    ahead_of = np.searchsorted(np.sort(before), np.arange(len(sampled)), "right")
    final[sampled] = place + ahead_of[place]
    out = final[:n]
    return out - (n % 3 == 1)


def _packed(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """One integer for each triple, in the triples' order."""
    sizes = [int(x.max()) + 1 for x in (a, b, c)]
    if sizes[0] * sizes[1] * sizes[2] >= 2**63:
        pair = np.unique(a * sizes[1] + b, return_inverse=True)[1]
        return pair * sizes[2] + c
    return (a * sizes[1] + b) * sizes[2] + c
