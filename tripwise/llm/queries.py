"""The operators applied to the tables of a data folder: ``f(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import decontaminate, filter_audit, importance, language_crf, line_quality, main_text, packing, sharding, simhash_dedup, spans, substring_dedup, suffix_dedup, url_model, warc_archive
from tripwise.llm.bytetext import bound_batches
from tripwise.session import work_folder


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 35 words found elsewhere are cut."""
    marked = substring_dedup.repeated_word_windows(documents(spark, data_dir).select("doc_id", "text"), 35)
    return marked.select("doc_id", spans.word_digest("text", "repeated").alias("d")).select("doc_id", "d.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of each document and the smallest id among its near-duplicates."""
    grouped = simhash_dedup.near_duplicate_groups(documents(spark, data_dir).select("doc_id", "text"), 3)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold 10-word passages of benchmark items, how many words, and of which items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontaminate.find_benchmark_passages(documents(spark, data_dir).select("doc_id", "text"), benchmark, 10)
    n_hit = F.aggregate("passages.hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    return found.select("doc_id", "passages").select(
        "doc_id",
        F.col("passages.n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (F.size("passages.hits") > 0).alias("contaminated"),
    )


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt into 40 shards of equal row count, each with the sources' overall mixture."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, data_dir).select("doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = sharding.interleaved_shards(rows, 40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents tokenised and packed into sequences of at most 1024 tokens; the result has a checksum of each piece's ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(documents(spark, data_dir).select("doc_id", "text"), ranks, 1024, 2, specials=(("<|endoftext|>", 50256),))
    digests = pieces.select("doc_id", "piece", "start", "length", F.arrow_udf(_ids_crc32, "long")("ids").alias("ids_crc32"))
    return packing.pack(digests, packing.Capacity(tokens=1024), ["doc_id", "piece"])


def _ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each row's token ids as little-endian 32-bit numbers."""
    at, values = ids.offsets.to_pylist(), np.asarray(ids.values).astype("<u4")
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(at, at[1:])], type=pa.int64())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic counts of each document and whether it passes the quality rules."""
    judged = line_quality.quality_verdicts(documents(spark, data_dir).select("doc_id", "source", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "left_share")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC records in ZIP packages, and what reading those gives back."""
    packages = warc_archive.write_packages(spark.read.parquet(f"{data_dir}/pages.parquet"), work_folder(spark, "archive"))
    records = warc_archive.read_packages(spark, packages)
    return records.select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the labels of three quarters of them."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_crf.train(docs.where(~held_out))
    return language_crf.predict(docs.drop("lang"), model).select("doc_id", held_out.alias("held_out"), "language.*")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once strings of 400 bytes found elsewhere are cut."""
    marked = suffix_dedup.repeated_strings(documents(spark, data_dir).select("doc_id", "text"), 400)
    return marked.select("doc_id", spans.byte_digest("text", "repeated").alias("d")).select("doc_id", "d.*")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five percent of the documents, drawn by how much their words resemble the benchmark's."""
    docs, benchmark = documents(spark, data_dir).select("doc_id", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return importance.importance_draw(docs, benchmark, 5).select("doc_id", "draw.n_features", "draw.weight", "draw.score", "draw.rank", "draw.n_words")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order of the filters."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return filter_audit.interactions(filter_audit.failure_counts(documents(spark, data_dir), labels))


#: Sites that are known to be unwanted, and the parts of them and of others that are wanted.
URL_RULES = (
    url_model.Rule(False, "net", "/"),
    url_model.Rule(True, "example.net", "/en/"),
    url_model.Rule(False, "example.com", "/de/"),
    url_model.Rule(True, "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by their address: as the rules say, or else as character models of it judge."""
    judged = url_model.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "judged.host", "judged.path", "judged.rule", F.when(F.col("judged.allow"), "allow").otherwise("block").alias("verdict"), "judged.score")
