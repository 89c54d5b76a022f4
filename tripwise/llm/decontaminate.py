"""Find benchmark passages in training documents with a generalised suffix automaton.

The automaton accepts every run of words that occurs in some benchmark item.  A
document's words are streamed through it, which gives at every word the longest
match that ends there; matches of at least ``window`` words, and whole items that are
shorter, are hits.  Words are compared after lower-casing A-Z; ASCII characters
other than letters and digits separate words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.bytetext import slices, span_hashes, text_bytes, word_spans
from tripwise.llm.spans import kept_parts, merge
from tripwise.session import materialised

#: Upper-case ASCII letters mapped to lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: Bytes that belong to words once lower-cased: digits, a-z and all of non-ASCII text.
WORD = np.zeros(256, dtype=bool)
WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Benchmark words held by one automaton.  A larger benchmark is matched in as many passes over the same rows.
WORDS_PER_AUTOMATON = 1_000_000

FOUND = "struct<n_words:int,hits:array<struct<start:int,end:int>>,items:array<string>>"


class ItemAutomaton:
    """Suffix automaton over several word sequences, with the items behind each match."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: dict[int, set[str]] = {}
        self.whole: dict[int, set[tuple[str, int]]] = {}
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        for name, words in items:
            self._attribute(name, words)
        self.words = np.unique(word_hashes({w for _, words in items for w in words}))
        self.shortest = min([window, *(len(words) for _, words in items)])

    def _new(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(moves)
        return len(self.next) - 1

    def _split(self, parent: int, word: bytes, child: int) -> int:
        """The state for ``parent`` followed by ``word`` alone, parted from ``child`` if that also holds longer runs."""
        if self.length[child] == self.length[parent] + 1:
            return child
        twin = self._new(self.length[parent] + 1, self.link[child], dict(self.next[child]))
        self.link[child] = twin
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = twin
            parent = self.link[parent]
        return twin

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return self._split(last, word, known)
        state, parent = self._new(self.length[last] + 1, 0, {}), last
        while parent >= 0 and word not in self.next[parent]:
            self.next[parent][word] = state
            parent = self.link[parent]
        if parent >= 0:
            self.link[state] = self._split(parent, word, self.next[parent][word])
        return state

    def walk(self, words: Iterable[bytes]) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest match that ends with it."""
        state = matched = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            following = self.next[state].get(word)
            if following is None:
                state = matched = 0
            else:
                state, matched = following, matched + 1
            yield state, matched

    def shortened(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a match in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _attribute(self, name: str, words: list[bytes]) -> None:
        """Note the item at the state of each of its windows, or of the whole item if it is shorter."""
        for state, matched in self.walk(words):
            if matched >= self.window:
                self.items.setdefault(self.shortened(state, self.window), set()).add(name)
        if len(words) < self.window:
            self.whole.setdefault(self.shortened(state, len(words)), set()).add((name, len(words)))

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of ``words`` inside an occurrence of a window, and the items with such windows."""
        hits, names = [], set()
        for at, (state, matched) in enumerate(self.walk(words), 1):
            if matched >= self.window:
                hits.append((at - self.window, at))
                names |= self.items[self.shortened(state, self.window)]
            while self.whole and state > 0:
                for name, size in self.whole.get(state, ()):
                    if size <= matched:
                        hits.append((at - size, at))
                        names.add(name)
                state = self.link[state]
        return hits, names


def normalised_words(text: str | None) -> list[bytes]:
    raw = LOWER[np.frombuffer((text or "").encode(), dtype=np.uint8)]
    starts, ends, _ = word_spans(WORD[raw], np.array([0, len(raw)]))
    line = raw.tobytes()
    return [line[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


def _cut_words(texts: pa.Array, hits: pa.Array) -> pa.Array:
    out = []
    for text, spans in zip(texts.to_pylist(), hits.to_pylist()):
        if text and spans:
            raw = text.encode()
            codes = LOWER[np.frombuffer(raw, dtype=np.uint8)]
            starts, ends, _ = word_spans(WORD[codes], np.array([0, len(raw)]))
            text = b"".join(kept_parts(raw, [{"start": int(starts[x["start"]]), "end": int(ends[x["end"] - 1])} for x in spans])).decode()
        out.append(text)
    return pa.array(out, type=pa.string())


def cut_words(text: str, hits: str) -> Column:
    """The text without the words in ``hits`` (see :func:`find_benchmark_passages`) and all between them."""
    return F.arrow_udf(_cut_words, "string")(F.col(text), F.col(hits))


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    words = list(words)
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    raw = np.frombuffer(b"".join(words), dtype=np.uint8)
    return span_hashes(raw, np.r_[0, ends[:-1]].astype(np.int64), ends) if words else np.zeros(0, dtype=np.uint64)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", into: str = "passages",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``docs`` with a struct ``into``: ``n_words``, the merged word spans ``hits`` and the sorted ``items`` found.

    A hit is a run of ``window`` consecutive words of an item or, for an item with
    fewer words, all of it.  Null and wordless texts and items have no hits; repeated
    items are all named; a null item id is left out of ``items`` though its text
    still hits.  Items are read in blocks, each small enough for one automaton in a
    task's memory; all blocks see all documents, one after another.  An existing column
    ``into`` is replaced.
    """
    marked = docs.withColumn(into, F.lit(None).cast(FOUND))
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    for number, block in enumerate(_blocks(items)):
        if number:
            marked = materialised(marked, "passages")
        automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(block, window))
        marked = marked.withColumn(into, _scan_with(automaton)(text, into))
    return marked


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    block, size = [], 0
    for row in items.toLocalIterator():
        words = normalised_words(row.text)
        if block and size + len(words) > WORDS_PER_AUTOMATON:
            yield block
            block, size = [], 0
        block.append((row.id, words))
        size += len(words)
    yield block


def _scan_with(automaton: Broadcast):
    kind = pa.struct({"n_words": pa.int32(), "hits": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})), "items": pa.list_(pa.string())})

    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts, "before": before})
        found = [x for rows in slices(batch, "text") for x in _scan(automaton.value, rows.column("text"), rows.column("before").to_pylist())]
        return pa.array(found, type=kind)

    # if it were deterministic, a filter on the result would scan every text again
    return F.arrow_udf(scan, FOUND).asNondeterministic()


def _scan(automaton: ItemAutomaton, texts: pa.Array, before: list[dict | None]) -> list[dict]:
    """Stream the words of each text.  No match spans a word that no item has, so only the runs between such words are walked."""
    raw, rows = text_bytes(texts)
    raw = LOWER[raw]
    starts, ends, at = word_spans(WORD[raw], rows)
    hashes = span_hashes(raw, starts, ends)
    place = np.searchsorted(automaton.words, hashes)
    known = automaton.words[np.minimum(place, len(automaton.words) - 1)] == hashes if len(automaton.words) else np.zeros(len(hashes), dtype=bool)
    first, last, _ = word_spans(known, at)
    out = [{"n_words": int(n), "hits": (b or {}).get("hits") or [], "items": (b or {}).get("items") or []} for n, b in zip(np.diff(at), before)]
    line = raw.tobytes()
    for run in np.flatnonzero(last - first >= automaton.shortest).tolist():
        a, b = int(first[run]), int(last[run])
        hits, names = automaton.find([line[s:e] for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist())])
        if hits:
            doc = int(np.searchsorted(at, a, "right")) - 1
            shift = a - int(at[doc])
            spans = [(h["start"], h["end"]) for h in out[doc]["hits"]] + [(x + shift, y + shift) for x, y in hits]
            out[doc]["hits"] = [{"start": x, "end": y} for x, y in merge(spans)]
            out[doc]["items"] = sorted({*out[doc]["items"], *(n for n in names if n is not None)})
    return out
