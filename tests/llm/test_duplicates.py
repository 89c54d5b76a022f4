"""Repeated strings, word windows and SimHash groups against plain counting."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import xxhash
from tripwise.llm.simhash_dedup import fingerprints, golay_keys, link_fingerprints, near_duplicate_groups, representatives
from tripwise.llm.substring_dedup import repeated_word_windows
from tripwise.llm.suffix_dedup import repeated_strings, suffix_ranks
from tripwise.operators.components import connected_components


def _covered(parts, length, counts):
    out = np.zeros(len(parts) + 2, dtype=int)
    for i in range(len(parts) - length + 1):
        if counts[tuple(parts[i : i + length])] > 1:
            out[i + 1 : i + length + 1] = 1
    return list(zip(np.flatnonzero(np.diff(out) == 1).tolist(), np.flatnonzero(np.diff(out) == -1).tolist()))


@pytest.mark.parametrize(("operator", "length", "split"), [(repeated_strings, 100, lambda t: t.encode()), (repeated_strings, 32, lambda t: t.encode()), (repeated_word_windows, 12, lambda t: t.encode().split())])
def test_spans_cover_exactly_what_repeats(docs, texts, operator, length, split):
    parts = {i: split(t or "") for i, t in texts.items()}
    counts = Counter(tuple(p[i : i + length]) for p in parts.values() for i in range(len(p) - length + 1))
    found = operator(docs, length).collect()
    assert {r["doc_id"]: [(s["start"], s["end"]) for s in r["repeated"]] for r in found} == {i: _covered(p, length, counts) for i, p in parts.items()}
    assert len(found) == len(texts)
    assert all(r["__key"] == "extra" for r in found)
    assert operator(docs.limit(0), length).count() == 0


def test_only_long_enough_passages_are_cut(spark):
    # made-up documents: each passage of 300 to 600 bytes stands in two of them, between text that is found nowhere else
    draw = np.random.default_rng(11)
    word = lambda n: "".join(chr(97 + c) for c in draw.integers(0, 26, n))
    passage = {n: " ".join(word(6) for _ in range(100))[:n] for n in range(300, 601, 20)}
    rows = [(n, f"{word(50)} {i}{p}{i} {word(50)}") for n, p in passage.items() for i in "AB"]
    found = repeated_strings(spark.createDataFrame(rows, "length int, text string"), 400).collect()
    assert {(r["length"], *[s["end"] - s["start"] for s in r["repeated"]]) for r in found} == {(n, n) if n >= 400 else (n,) for n in passage}
    assert all(r["text"].encode()[s["start"] : s["end"]].decode() == passage[r["length"]] for r in found for s in r["repeated"])


def test_suffix_ranks_sort_suffixes():
    draw = np.random.default_rng(3)
    for _ in range(300):
        text = draw.integers(1, draw.integers(2, 6), draw.integers(1, 50))
        order = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_ranks(text)[order].tolist() == list(range(len(text)))


def test_values_one_bit_apart_share_a_golay_key():
    values = np.random.default_rng(5).integers(0, 1 << 23, 400)
    own = [set(k) for k in golay_keys(values).tolist()]
    for bit in range(23):
        assert all(a & set(b) for a, b in zip(own, golay_keys(values ^ (1 << bit)).tolist()))


def test_simhash_groups(docs, texts):
    prints = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    found = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in near_duplicate_groups(docs).collect()}
    assert found == {i: (prints[i], group[i]) for i in prints}
    assert {r["doc_id"] for r in representatives(docs).collect()} == set(group.values())
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_are_found_without_broadcasts(docs, capsys):
    # the last joins read what earlier ones wrote; all of them grow with the documents
    for table in (near_duplicate_groups(docs), representatives(docs), link_fingerprints(fingerprints(docs)), connected_components(docs.selectExpr("doc_id AS u", "doc_id + 1 AS v"))):
        table.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
