"""Language, decontamination, packing, sharding and quality rules on odd rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tripwise.llm import decontaminate, language_crf, line_quality, packing, queries, sharding


def test_languages_of_held_out_texts_and_of_switched_words(docs, texts):
    model = language_crf.train(docs.where("doc_id % 4 <> 1"))
    found = {r["doc_id"]: r["language"] for r in language_crf.predict(docs, model).collect()}
    assert all(found[i]["lang_pred"] == "north" for i in range(1, 40, 4))
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (52, 53, 54, 57))
    # every text that was held out, followed by one in the other language
    switched = [f"{' '.join(texts[i].split()[:20])} {' '.join(texts[i + 1].split()[:20])}" for i in range(1, 39, 4)]
    chances, _ = language_crf.word_languages(switched, model)
    assert (chances.argmax(axis=1) == ([0] * 20 + [1] * 20) * len(switched)).mean() > 0.95
    assert language_crf.predict(docs, language_crf.train(docs.limit(0))).where("language.lang_pred <> 'und'").count() == 0


def test_forward_backward_equals_enumeration():
    draw = np.random.default_rng(1)
    scores, moves, first = draw.normal(size=(7, 3)), draw.dirichlet(np.ones(3), 3), draw.dirichlet(np.ones(3))
    begins = np.array([True, False, False, False, True, False, False])
    forward, backward = language_crf.forward_backward(scores, begins, moves, first)
    chances = forward * backward / (forward * backward).sum(axis=1, keepdims=True)
    exact = np.zeros((7, 3))
    for path in np.ndindex(*[3] * 7):
        weight = np.prod([np.exp(scores[t, k]) * (first[k] if begins[t] else moves[path[t - 1], k]) for t, k in enumerate(path)])
        exact[np.arange(7), path] += weight
    assert np.allclose(chances, exact / exact.sum(axis=1, keepdims=True))


@pytest.mark.parametrize("block", [1_000_000, 10])
def test_benchmark_passages(spark, docs, texts, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "WORDS_PER_AUTOMATON", block)
    words = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    items = [("a", " ".join(texts[5].split()[3:18]).upper().replace("Ø", "ø")), ("b", "34"), ("c", None), ("d", "!"), (None, texts[6]), ("e", texts[6]), ("e", texts[6])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows: dict = {}
    for name, text in items:
        w = words(text)
        for i in range(max(0, len(w) - 10) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(name)
    for row in decontaminate.find_benchmark_passages(docs, benchmark).collect():
        w, hit, names = words(row["text"]), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= {*range(i, i + size)}
                    names |= windows[tuple(w[i : i + size])]
        found = row["passages"]
        assert (found["n_words"], {k for h in found["hits"] for k in range(h["start"], h["end"])}, found["items"]) == (len(w), hit, sorted(names - {None}))


def test_packing_keeps_every_token_within_every_capacity(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(docs.select("doc_id", "text"), ranks, 256, 2)
    for capacity in (packing.Capacity(256, 256, 256 * 256), packing.Capacity(256, 3, 256 * 256, score="norm"), packing.Capacity(300, 9, 66_000)):
        packed = packing.pack(pieces, capacity, ["doc_id", "piece"]).toPandas().sort_values(["sequence_id", "offset"])
        assert len(packed) == pieces.count()
        for _, rows in packed.groupby("sequence_id"):
            assert rows.offset.tolist() == [0, *rows.length.cumsum().tolist()[:-1]]
            assert rows.length.sum() <= capacity.tokens and len(rows) <= capacity.documents and (rows.length**2).sum() <= capacity.attention
    assert packing.pack(pieces.limit(0), packing.Capacity(), ["doc_id", "piece"]).count() == 0


def test_packed_pieces_are_those_of_the_named_tokenizer(spark, docs, texts, tmp_path):
    odd = {**texts, 60: "a<|endoftext|> b", 61: "it's 12  words\n\n <|endoftext|>"}
    spark.createDataFrame(list(odd.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.packed_sequences(spark, str(tmp_path)).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {}
    for i, text in odd.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        expected |= {(i, p): (a, b - a, zlib.crc32(np.array(ids[a:b], dtype="<u4").tobytes())) for p, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows.itertuples()} == expected and len(rows) == len(expected)
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= 1024


def test_packing_replaces_clashing_columns(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    clashing = docs.select("doc_id", "text", *[F.lit("old").alias(c) for c in ("piece", "length", "ids", "sequence_id", "__pieces", "__row", "row", "rank")])
    packed = packing.pack(packing.token_pieces(clashing, ranks, 256, 2), packing.Capacity(256), ["doc_id", "piece"])
    assert packed.columns == ["doc_id", "__pieces", "__row", "row", "rank", "piece", "start", "length", "ids", "sequence_id", "offset"]
    assert packed.where("row = 'old' and size(ids) = length").count() == packed.count() > docs.count()


def test_shards_match_the_mixture(spark, monkeypatch):
    monkeypatch.setattr("tripwise.llm.ranking.ROWS_PER_BUCKET", 50)
    rows = spark.range(1003).select(F.when(F.col("id") % 50 > 0, F.col("id")).alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 > 0, "small").alias("source"), F.lit(1).alias("shard"))
    dealt = sharding.interleaved_shards(rows, 7).toPandas()
    assert len(dealt) == 1003 and sorted(dealt.groupby("shard").size()) == [143] * 5 + [144] * 2
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in dealt.groupby("shard"))
    mixture = dealt.groupby(["source", "shard"], dropna=False).size().unstack()
    assert (mixture.max(axis=1) - mixture.min(axis=1)).max() <= 2
    assert sharding.interleaved_shards(rows.limit(0), 7).count() == 0


def test_counts_and_frequent_lines(spark, docs, texts):
    found = {r["doc_id"]: r for r in line_quality.text_counts(docs).collect()}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        counts = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        again = {j for k in range(len(w) - 4) if counts[tuple(w[k : k + 5])] > 1 for j in range(k, k + 5)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (len(w), sum(map(len, w)), len(again))
    menu = "home about contact prices jobs press help terms imprint privacy"
    own = lambda i: " ".join("word" + chr(97 + i % 26) * (i // 26 + 1) + chr(97 + k) for k in range(12))  # digits are compared as one
    rows = [(i, f"{menu}\n{own(i) if i % 10 else 'x'}", "h") for i in range(60)] + [(100 + i, f"{menu}\n{own(0)}", "other") for i in range(60)]
    kept = {r["doc_id"]: r["kept"] for r in line_quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    # where all pages are copies of one, its lines are not frequent; a page of little but the menu is depleted
    assert all(kept[i] for i in kept if i % 10 or i >= 100) and not any(kept[i] for i in range(0, 60, 10))
    assert line_quality.quality_verdicts(docs.limit(0)).count() == 0


def test_frequent_lines_of_small_and_very_large_hosts(spark):
    menu = "home about contact prices jobs press help terms imprint privacy"
    own = F.regexp_replace(F.translate(F.sha2(F.col("id").cast("string"), 256), "0123456789", "ghijklmnop"), "(.{4})", "$1 ")
    # made-up hosts of 8 and 30,000 texts; the menu is in half of the small one's and in one of 300 of the large one's
    small, has_menu = F.col("id") < 8, F.when(F.col("id") < 8, F.col("id") % 2 == 0).otherwise(F.col("id") % 300 == 8)
    text = F.when(has_menu, F.concat(F.lit(menu + "\n"), F.substring(own, 1, 12))).otherwise(own)
    docs = spark.range(30_008).select(F.when(small, "small").otherwise("large").alias("source"), has_menu.alias("has_menu"), text.alias("text"))
    found = line_quality.quality_verdicts(docs).groupBy("source", "has_menu", "kept").count().collect()
    assert {tuple(r) for r in found} == {("small", True, False, 4), ("small", False, True, 4), ("large", True, False, 100), ("large", False, True, 29_900)}


def test_a_sentence_that_few_of_many_texts_share_stays(spark):
    # made-up host of 100,000 texts, 20 of which consist of one ordinary sentence and a few words
    own = F.regexp_replace(F.translate(F.sha2(F.col("id").cast("string"), 256), "0123456789", "ghijklmnop"), "(.{4})", "$1 ")
    text = F.when(F.col("id") < 20, F.concat(F.lit("thank you very much for your help with this, it works for me now\n"), F.substring(own, 1, 12))).otherwise(own)
    docs = spark.range(100_000).select(F.lit("forum").alias("source"), text.alias("text"))
    assert line_quality.quality_verdicts(docs).where("NOT kept").count() == 0
