"""SimHash near-duplicates, found through fuzzy keys from the binary Golay code.

The (23,12) Golay code is perfect: every 23-bit value lies within 3 bits of exactly
one codeword.  A value's keys are the codewords that it, or any value one bit away,
decodes to: one key, or six for most values.  Two values one bit apart always share
a key.  A 64-bit fingerprint is cut into three segments; if two fingerprints differ
in at most two bits, then for one of three pairings the first segment is equal and
the second differs in at most one bit, so they share (first segment, key of second).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.bytetext import slices
from tripwise.llm.spans import unused
from tripwise.operators.components import connected_components
from tripwise.session import materialised

#: Generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: The hash of a shingle is XXH64 with this seed.
SEED = 42
#: First bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 23), (23, 23), (46, 18))


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``docs`` with the 64-bit SimHash of each whole text in column ``into`` (a long).

    Words are runs of anything but ASCII white space, A-Z lower-cased.  Every shingle
    votes, repeats included; a bit is set if over half of the shingles' hashes have
    it.  Fewer words than a shingle vote as one; a null, empty or blank text has
    fingerprint zero.
    """
    return docs.withColumn(into, _simhash(shingle)(F.col(text)))


def _simhash(shingle: int):
    def simhash(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(_votes(rows.column(0).to_pylist(), shingle) for rows in slices(batch, "text"))]))

    return F.arrow_udf(simhash, "long")


def _votes(texts: list[str | None], shingle: int) -> np.ndarray:
    """Fingerprints of some texts, as signed 64-bit values."""
    digest, hashes, counts = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = text.encode().lower().split() if text is not None else []
        if len(words) <= shingle:
            hashes += [digest(b" ".join(words), SEED)] * bool(words)
            counts.append(bool(words))
            continue
        line = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]).tolist()
        hashes += [digest(line[a : b - 1], SEED) for a, b in zip([0, *ends], ends[shingle - 1 :])]
        counts.append(len(words) - shingle + 1)
    counts = np.array(counts, dtype=np.int64)
    out = np.zeros(len(texts), dtype=np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        ones = _bit_counts(np.array(hashes, dtype=np.uint64), counts[some])
        bits = (2 * ones > counts[some, None]).astype(np.uint8)
        out[some] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()
    return out.view(np.int64)


def _bit_counts(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many of each group's hashes have each of the 64 bits; groups follow each other.

    Bits are added eight lanes at a time, in blocks of at most 255 so that no lane overflows.
    """
    ends = np.cumsum(counts)
    blocks = -(-counts // 255)
    group = np.repeat(np.arange(len(counts)), blocks)
    first = np.cumsum(blocks) - blocks
    starts = (ends - counts)[group] + 255 * (np.arange(len(group)) - first[group])
    lanes = np.uint64(0x0101010101010101)
    ones = np.empty((len(counts), 8, 8), dtype=np.int64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, starts)
        ones[:, :, bit] = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8), first, axis=0, dtype=np.int64)
    return ones.reshape(-1, 64)


def _remainder(values: np.ndarray) -> np.ndarray:
    """The syndrome of 23-bit values: their remainder by the generator polynomial."""
    left = values.copy()
    for bit in range(22, 10, -1):
        left ^= np.where((left >> bit) & 1, GENERATOR << (bit - 11), 0)
    return left


@cache
def _neighbour_errors() -> np.ndarray:
    """Per syndrome, the six error patterns that lead to the keys; a single key is repeated."""
    bits = [1 << i for i in range(23)]
    patterns = np.array([0, *bits, *(a | b for a in bits for b in bits if a < b), *(a | b | c for a in bits for b in bits if a < b for c in bits if b < c)])
    leader = np.zeros(2048, dtype=np.int64)
    leader[_remainder(patterns)] = patterns
    flips = np.array([0, *bits])
    table = np.empty((2048, 6), dtype=np.int64)
    for syndrome in range(2048):
        table[syndrome] = np.resize(np.unique(flips ^ leader[syndrome ^ _remainder(flips)]), 6)
    return table


def golay_keys(values: np.ndarray) -> np.ndarray:
    """For 23-bit values, the 12-bit indices of their six (or one, repeated) nearby codewords."""
    return (values[:, None] ^ _neighbour_errors()[_remainder(values)]) >> 11


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each key of each fingerprint: which pairing, the equal segment and the codeword."""
    for batch in batches:
        prints = np.asarray(batch.column(0)).view(np.uint64)
        parts = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
        out = []
        for pairing in range(3):
            near = golay_keys(parts[(pairing + 1) % 3])
            keys = (parts[pairing][:, None] << 14) | (near << 2) | pairing
            fresh = np.ones(keys.shape, dtype=bool)
            fresh[:, 1:] = keys[:, 1:] != keys[:, :1]
            out.append((np.broadcast_to(prints.view(np.int64)[:, None], keys.shape)[fresh], keys[fresh]))
        yield pa.record_batch({"fp": np.concatenate([x for x, _ in out]), "key": np.concatenate([k for _, k in out])})


def link_fingerprints(prints: DataFrame, column: str = "fingerprint") -> DataFrame:
    """Each distinct fingerprint with its component over links of at most 2 differing bits: ``fp``, ``component``.

    Only fingerprints that share a Golay key with another one can have a link.  For
    those, links are verified without comparing all pairs of a bucket: two values
    differ in at most 2 bits exactly if some value is at most 1 bit away from both,
    so each is tied to the smallest fingerprint around every value next to it.

    Here and below, tables that grow with the documents are merged, never broadcast:
    a broadcast passes whole through the driver.
    """
    distinct = materialised(prints.select(F.col(column).alias("fp")).where("fp IS NOT NULL").distinct(), "fingerprints")
    keys = distinct.mapInArrow(_keys, "fp long, key long")
    shared = keys.groupBy("key").agg(F.min("fp").alias("a"), F.max("fp").alias("b")).where("a <> b").select("key")
    candidates = materialised(keys.join(shared.hint("merge"), "key").select("fp").distinct(), "candidates")
    around = F.explode(F.concat(F.array("fp"), F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("fp").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))))
    near = candidates.select("fp", around.alias("centre"))
    stars = near.groupBy("centre").agg(F.min("fp").alias("least"), F.max("fp").alias("most")).where("least <> most").select("centre", "least")
    edges = near.join(stars.hint("merge"), "centre").where("fp <> least").select("fp", "least").distinct()
    linked = connected_components(edges, "fp", "least")
    return distinct.join(linked.hint("merge"), distinct.fp == linked.node, "left").select("fp", F.coalesce("component", "fp").alias("component"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The columns of ``docs`` but its text, with ``fingerprint`` and ``component_id``, the smallest id of the row's group.

    Rows are linked if their fingerprints (see :func:`fingerprints`) differ in at most
    2 bits, and grouped by all links together.  Blank texts share fingerprint zero and
    are linked like any other.  Rows with a null id take part and get the group's id
    (null if the whole group has none); existing columns of these names are replaced.
    """
    marked = materialised(fingerprints(docs.drop("component_id"), shingle, text).drop(text), "simhash")
    groups = link_fingerprints(marked)
    ids = marked.groupBy("fingerprint").agg(F.min(id_col).alias("__id"))
    labelled = materialised(groups.join(ids.hint("merge"), groups.fp == ids.fingerprint).select("fp", "component", "__id"), "groups")
    least = labelled.groupBy("component").agg(F.min("__id").alias("component_id"))
    named = labelled.join(least.hint("merge"), "component").select(F.col("fp").alias("fingerprint"), "component_id")
    return marked.join(named.hint("merge"), "fingerprint", "left").select(*marked.columns, "component_id")


def representatives(docs: DataFrame, shingle: int = 3, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: one with the group's smallest id.

    Ids may be missing or repeated: a group without any id keeps one row too, and of
    several rows with the smallest id one stays.
    """
    # rows are told apart by a number that is written with them, as only that stays the same when they are read again
    number, mark = unused(docs, "__row"), unused(docs, "__fingerprint")
    rows = materialised(fingerprints(docs, shingle, text, mark).withColumn(number, F.monotonically_increasing_id()), "rows")
    order = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(number).alias("row"))
    first = rows.groupBy(F.col(mark).alias("print")).agg(F.min(order).alias("first"))
    groups = link_fingerprints(rows, mark)
    chosen = first.join(groups.hint("merge"), F.col("print") == F.col("fp")).groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(chosen.select(F.col("first.row").alias(number)).hint("merge"), number, "left_semi").select(docs.columns)
