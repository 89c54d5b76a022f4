"""Importance resampling, filter interactions and address verdicts against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tripwise.llm import filter_audit, importance, queries, url_model


def read(spark, path, name):
    return [r.asDict() for r in spark.read.parquet(f"{path}/{name}.parquet").collect()]


def word_runs(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return len(words), [b" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected_draw(docs, target, percent):
    """Every document's features, weight, score and rank, by sorting all of them."""
    runs = {i: word_runs(t) for i, t in docs.items()}
    bucket = lambda run: zlib.crc32(run) % 10_000
    s, t = Counter(bucket(r) for _, rs in runs.values() for r in rs), Counter(bucket(r) for text in target for r in word_runs(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
    out = {}
    for i, (_, rs) in runs.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(r)) for r in rs)
        out[i] = [len(rs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i in docs if runs[i][0] >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[: len(able) * percent // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_benchmark_like_documents(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    wanted = expected_draw({r["doc_id"]: r["text"] for r in read(spark, path, "documents")}, [r["text"] for r in read(spark, path, "benchmark")], 5)
    found = queries.benchmark_like_documents(spark, path).collect()
    assert len(found) == len(wanted)
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found} == wanted


@pytest.mark.parametrize("chunk", [1, 2, 100_000])
def test_draw_from_odd_rows(docs, texts, monkeypatch, chunk):
    monkeypatch.setattr(importance, "_WORDS_AT_ONCE", chunk)
    monkeypatch.setattr("tripwise.llm.ranking.ROWS_PER_BUCKET", 3)
    assert all(len(importance._codes(t)[1]) == 2 * len(word_runs(t)[1]) for t in texts.values())
    target = docs.where("doc_id % 2 = 1 and doc_id < 20")
    clashing = docs.withColumns({"id": F.lit("kept"), "row": F.lit(1), "score": F.lit(2), "draw": F.lit(3)})
    drawn = importance.importance_draw(clashing, target, 50)
    assert drawn.columns == [c for c in clashing.columns if c not in ("text", "draw")] + ["draw"]
    found = {r["doc_id"]: r for r in drawn.collect()}
    assert {i: [r["draw"][k] for k in ("n_features", "weight", "score", "rank")] for i, r in found.items()} == expected_draw(texts, [texts[i] for i in range(1, 20, 2)], 50)
    assert all((r["id"], r["row"], r["score"]) == ("kept", 1, 2) for r in found.values())
    assert importance.importance_draw(docs.limit(0), target, 50).count() == 0


def test_draw_among_repeated_rows_and_null_ids(spark):
    # made-up rows: one text under one id many times, and rows without an id
    words = " ".join(f"w{i}" for i in range(30))
    rows = [(1, words)] * 70 + [(None, words)] * 30 + [(i, words + f" x{i}") for i in range(2, 22)]
    drawn = importance.importance_draw(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], "text string"), 50).select("doc_id", "draw.*").collect()
    ranked = sorted((r["rank"], -r["score"]) for r in drawn if r["rank"])
    assert len(drawn) == 120 and [r for r, _ in ranked] == list(range(1, 61)) and [s for _, s in ranked] == sorted(s for _, s in ranked)
    assert min(-s for _, s in ranked) >= max(r["score"] for r in drawn if r["rank"] is None)


def test_smallest_key_at_every_place(spark):
    values = [(5, "b"), (5, None), (-3, "z"), (5, "b"), (7, "a"), (5, "a")]
    keys = spark.createDataFrame([(v,) for v in values], "key struct<score:long,id:string>")
    ordered = sorted(values, key=lambda v: (v[0], v[1] is not None, v[1] or ""))
    assert [tuple(spark.range(1).select(importance.kth_smallest(keys, k).alias("k")).first()["k"]) for k in range(1, 7)] == ordered


def expected_interactions(docs, labels):
    """Applies the filters to every document in every order."""
    first = {}
    for i, (text, _) in docs.items():
        first[text or ""] = min(i, first.get(text or "", i))
    out = defaultdict(Counter)
    for i, (text, lang) in docs.items():
        text, words = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i,
        }
        quality, toxic = labels.get(i, (None, None))
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, f in enumerate(order, 1):
                removed = fails[f] and not gone
                out[lang or "", order, step].update(
                    kept=not gone and not fails[f], removed=removed, redundant=fails[f] and gone, unique_fails=fails[f] and sum(fails.values()) == 1,
                    good_lost=removed and quality == 1, toxic_lost=removed and toxic == 1,
                )
                gone |= fails[f]
    sums = Counter()
    for (part, order, step), row in out.items():
        sums[part, order[step - 1]] += row["removed"]
    return {key: {**row, "shapley": sums[key[0], key[1][key[2] - 1]]} for key, row in out.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_filter_interactions(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    docs = {r["doc_id"]: (r["text"], r["lang"]) for r in read(spark, path, "documents")}
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in read(spark, path, "labels")}
    found = queries.filter_interactions(spark, path).collect()
    assert len(found) == 600 * len({lang or "" for _, lang in docs.values()})
    assert {(r["part"], r["filter_order"], r["step"]): {k: r[k] for k in r.asDict() if k not in ("part", "filter_order", "step")} for r in found} == expected_interactions(docs, labels)


def test_interactions_of_more_documents_than_32_bits_count(spark, docs):
    counts = spark.createDataFrame([("p", 1, True, False, 3 << 40), ("p", 3, False, True, 5), (None, 0, False, False, 1)], "part string, mask int, good boolean, toxic boolean, n long")
    found = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.interactions(counts).collect()}
    row = found["p", "ABCDE", 1]
    assert (row["kept"], row["removed"], row["unique_fails"], row["good_lost"], row["toxic_lost"]) == (0, (3 << 40) + 5, 3 << 40, 3 << 40, 5)
    assert found["p", "BACDE", 2]["redundant"] == 5 and found["p", "ABCDE", 1]["shapley"] == 120 * (3 << 40) + 60 * 5
    assert filter_audit.interactions(filter_audit.failure_counts(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_rules_decide_addresses(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    found = {r["page_id"]: r for r in queries.url_verdicts(spark, path).collect()}
    pages = {r["page_id"]: r["url"] for r in read(spark, path, "pages")}
    assert found.keys() == pages.keys()
    for i, url in pages.items():
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, file = (match[1].lower(), match[2]) if match else ("", "")
        fits = [f"{h}{p}" for h, p in (("net", "/"), ("example.net", "/en/"), ("example.com", "/de/"), ("org", "/fr/")) if f".{host}".endswith(f".{h}") and file.startswith(p)]
        rule = max(fits, key=len, default=None)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, file, rule)
        assert found[i]["verdict"] == {"net/": "block", "example.com/de/": "block"}.get(rule, "allow" if rule else found[i]["verdict"])


def chance(run, counts, symbols):
    """Witten-Bell chance of the last character of ``run`` after the others."""
    if not run:
        return 1 / symbols
    followers = {r: n for r, n in counts[len(run)].items() if r[:-1] == run[:-1] and n}
    lower, total = chance(run[1:], counts, symbols), sum(followers.values())
    return (followers.get(run, 0) + len(followers) * lower) / (total + len(followers)) if total else lower


def test_scores_are_the_models_likelihood_difference(spark):
    # made-up addresses: accepted and rejected ones in two folds, and two that nobody has judged
    rows = [(0, "news/a", True, 0), (1, "news/b", True, 1), (2, "casino", False, 0), (3, "cash-casino/win", False, 1), (4, "newscast", None, 2), (5, "", None, 2)]
    found = {r["id"]: r["score"] for r in url_model.scores(spark.createDataFrame(rows, "id long, text string, allow boolean, fold int")).collect()}
    n = url_model.ORDER + 1
    runs = lambda text: [("\x02" * url_model.ORDER + text + "\x03")[i : i + n] for i in range(len(text) + 1)]
    symbols = len({r[-1] for _, text, _, _ in rows for r in runs(text)})
    for i, text, _, fold in rows:
        models = [{k: Counter(r[-k:] for _, t, a, f in rows if a is allow and f != fold for r in runs(t)) for k in range(1, n + 1)} for allow in (True, False)]
        logs = [sum(math.log(chance(r, model, symbols)) for r in runs(text)) for model in models]
        assert found[i] == pytest.approx((logs[0] - logs[1]) / (len(text) + 1))


def test_addresses_without_a_rule_are_judged_by_likeness(spark):
    # made-up hosts: wanted ones are built from one set of syllables, unwanted ones from another
    name = lambda i, parts: "".join(parts[(i // 7**k) % 7] for k in range(4))
    good, bad = ["lib", "rary", "mus", "eum", "sci", "ence", "art"], ["xx", "win", "bet", "$$", "pills", "hot", "zz"]
    host = lambda i: name(i // 2, bad if i % 2 else good)
    rows = [(i, f"http://{host(i)}.{'net' if i % 2 else 'org'}/fr/{i}" if i < 2000 else f"http://{host(i)}.com/{i}") for i in range(2400)]
    pages = spark.createDataFrame([*rows, (3000, None), (3000, "no address")], "page_id long, url string").withColumn("id", F.lit("kept"))
    judged = url_model.judge_urls(pages, queries.URL_RULES)
    assert judged.columns == ["page_id", "url", "id", "judged"]
    found = judged.where("page_id between 2000 and 2999").select("page_id", "judged.allow").collect()
    assert sum(r["allow"] == (r["page_id"] % 2 == 0) for r in found) > 0.95 * len(found)
    assert url_model.judge_urls(pages, []).where("judged.allow").count() == pages.count()
    assert url_model.judge_urls(pages.limit(0), queries.URL_RULES).count() == 0
