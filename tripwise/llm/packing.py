"""Pack tokenised documents into sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of
squared piece lengths).  All three needs of a piece follow from its length, so
sequences are planned from the table of lengths and their counts, which has at most
as many rows as a sequence has tokens.  An open sequence takes, again and again, the
piece that fits under every constraint and scores best against what is left; the
pattern found is repeated while the counts last.  Pieces then look up their place by
length and rank, so no task or group ever holds all pieces.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.bytetext import slices
from tripwise.llm.ranking import buckets, ranked
from tripwise.llm.spans import unused
from tripwise.session import materialised

#: How the byte-level BPE vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each need counts when pieces are compared."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    #: ``dot``: largest weighted dot product of need and residual; ``norm``: smallest weighted norm of what would be left.
    score: str = "dot"


@cache
def _encoding(ranks_file: str, specials: tuple[tuple[str, int], ...] = ()) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=dict(specials))


def token_pieces(docs: DataFrame, ranks_file: str, length: int, end_id: int, text: str = "text", specials: tuple[tuple[str, int], ...] = ()) -> DataFrame:
    """The columns of ``docs`` but its text, with a row for each piece: ``piece``, ``start``, ``length``, ``ids``.

    A document is its tokens and ``end_id``.  One longer than ``length`` is cut into
    pieces of that length, of which the first may be shorter.  ``ids`` are the piece's
    token ids; end to end, a document's pieces are all of its tokens.  A null or empty
    text is ``end_id`` alone.  ``ranks_file`` is a tiktoken vocabulary readable on every
    worker.  ``specials`` are strings with ids of their own; without them, a text that
    spells out a special token is ordinary text.  Existing columns of the four names are
    replaced.
    """
    def pieces(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks_file, specials)
        encode = partial(encoding.encode, allowed_special="all", disallowed_special=()) if specials else encoding.encode_ordinary
        return _cut([np.array([*encode(t or ""), end_id], dtype=np.int32) for rows in slices(pa.record_batch({"t": texts}), "t") for t in rows.column(0).to_pylist()], length)

    # if it were deterministic, Spark would tokenise twice: once only to skip documents without pieces
    column = F.arrow_udf(pieces, "array<struct<piece:int,start:long,length:long,ids:array<int>>>").asNondeterministic()
    cut = unused(docs, "__pieces")
    kept = [c for c in docs.columns if c not in (text, "piece", "start", "length", "ids")]
    return docs.select(*kept, column(F.col(text)).alias(cut)).select("*", F.inline(cut)).drop(cut)


def _cut(docs: list[np.ndarray], length: int) -> pa.Array:
    """The pieces of each document, given as its token ids."""
    cuts = [np.r_[0, np.arange(len(ids) % length or length, len(ids) + 1, length)] for ids in docs]
    none = np.zeros(0, dtype=np.int64)
    start, size = np.concatenate([none, *(c[:-1] for c in cuts)]), np.concatenate([none, *(np.diff(c) for c in cuts)])
    piece = np.concatenate([none, *(np.arange(len(c) - 1) for c in cuts)]).astype(np.int32)
    ids = pa.ListArray.from_arrays(np.r_[0, np.cumsum(size)].astype(np.int32), np.concatenate([none.astype(np.int32), *docs]))
    rows = pa.StructArray.from_arrays([pa.array(piece), pa.array(start), pa.array(size), ids], ["piece", "start", "length", "ids"])
    return pa.ListArray.from_arrays(np.cumsum([0, *(len(c) - 1 for c in cuts)]).astype(np.int32), rows)


def plan(counts: dict[int, int], capacity: Capacity) -> list[tuple[int, list[tuple[int, int]]]]:
    """Sequence patterns for pieces of given lengths: how often each is used, and its (length, number) entries."""
    lengths = np.array(sorted(counts), dtype=np.int64)
    left = np.array([counts[n] for n in lengths.tolist()], dtype=np.int64)
    needs = np.stack([lengths, np.ones_like(lengths), lengths * lengths])
    whole = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=np.int64)
    if (needs > whole[:, None]).any():
        raise ValueError("a piece does not fit into an empty sequence")
    share, weights = needs / whole[:, None], np.array(capacity.weights)
    patterns = []
    while left.any():
        room, used = whole.copy(), np.zeros_like(left)
        while len(fits := np.flatnonzero((used < left) & (needs <= room[:, None]).all(axis=0))):
            rest = (room / whole)[:, None]
            score = weights @ (share[:, fits] * rest) if capacity.score == "dot" else -(weights @ (rest - share[:, fits]) ** 2)
            best = fits[np.argmax(score)]
            used[best] += 1
            room -= needs[:, best]
        some = np.flatnonzero(used)
        times = int((left[some] // used[some]).min())
        left -= times * used
        patterns.append((times, [(int(lengths[i]), int(used[i])) for i in some[::-1]]))
    return patterns


def pack(pieces: DataFrame, capacity: Capacity, order: list[str]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their first token's place in the sequence.

    Sequences are filled from offset 0 without gaps and never beyond any capacity.
    ``order`` names columns that tell pieces apart; it settles which of two equally
    long pieces goes first.  Only lengths and row numbers are ranked; the pieces themselves
    are shuffled once, to take in their places.  Existing columns of the two names are replaced.
    """
    row = unused(pieces, "__row")
    pieces = materialised(pieces.drop("sequence_id", "offset").withColumn(row, F.monotonically_increasing_id()), "pieces")
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    parts = buckets(sum(counts.values()))
    keys, first, number, offset = _lookup(plan(counts, capacity))

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        size, rank = np.asarray(lengths), np.asarray(ranks)
        at = np.searchsorted(keys, (size << 44) | rank, "right") - 1
        nth = rank - (keys[at] & ((1 << 44) - 1))
        return pa.StructArray.from_arrays([pa.array(first[at] + nth // number[at]), pa.array(offset[at] + nth % number[at] * size)], ["sequence_id", "offset"])

    names = [f"by{i}" for i in range(len(order))]
    narrow = pieces.select("length", F.col(row).alias("row"), *[F.col(c).alias(n) for c, n in zip(order, names)])
    turns = ranked(narrow, ["length"], F.pmod(F.xxhash64(*names), F.lit(parts)), [*names, "row"], "rank")
    where = F.arrow_udf(place, "struct<sequence_id:long,offset:long>")("length", "rank")
    places = turns.select(F.col("row").alias(row), where.alias("place")).select(row, "place.*")
    return pieces.join(places, row).drop(row)


def _lookup(patterns: list[tuple[int, list[tuple[int, int]]]]) -> tuple[np.ndarray, ...]:
    """For each pattern entry: length and first rank (packed, ascending), first sequence, pieces per sequence, offset."""
    rows, seen, sequence = [], {}, 0
    for times, entries in patterns:
        at = 0
        for length, number in entries:
            rows.append(((length << 44) | seen.get(length, 0), sequence, number, at))
            seen[length] = seen.get(length, 0) + times * number
            at += length * number
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return tuple(table.T.copy())
