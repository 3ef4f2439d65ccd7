"""Corpus jobs over the tables of one folder, each as ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import (
    compression_model, decontamination, language_id, ngram_quality, packing, quality_rules, secret_scan, sharding,
    simhash, substring_dedup, target_sampling, token_alignment, toxicity,
)
from daybook.session import new_work_dir
from daybook.sources.tables import read_table

# Special tokens of the byte-level tokenizer.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents", ["doc_id", "text"])


def tokenizer_file(name: str) -> bytes:
    """A file of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def rank_file() -> bytes:
    """The byte-level BPE rank file in the folder that TOKENIZER_DIR names."""
    return tokenizer_file("byte_bpe_50k.tiktoken")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether line-first cleaning keeps it."""
    return quality_rules.apply_rules(documents(spark, root)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(documents(spark, root))
    return groups.select("doc_id", simhash.hex_digits(F.col("print")).alias("fingerprint"), "component_id")


def shard_plan(spark: SparkSession, root: str) -> DataFrame:
    """A shard of nearly equal bytes and a slot in it for every document."""
    return sharding.assign_shards(documents(spark, root), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by pattern and all spans."""
    found = secret_scan.scan(documents(spark, root))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("row.doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secret_scan.span_digest(F.col("base")), 256).alias("base_sha256"),
                        secret_scan.span_digest(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, as it stands or with changed values."""
    return decontamination.find_leaks(documents(spark, root), read_table(spark, root, "benchmark", ["item_id", "text"]))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document piece in sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, root), rank_file(), length=1024, end_id=2, special=SPECIAL_TOKENS)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is never learned from."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = language_id.train_network(docs.where(~held_out))
    return language_id.identify(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 20 or more words that occur earlier."""
    kept = substring_dedup.remove_repeats(documents(spark, root), length=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Word-frequency and PPM scores of every document; a fifth of them is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"]).withColumnRenamed("lang", "kind")
    scores = compression_model.score_documents(docs.withColumn("train", ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def perplexity_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document and whether it is as fluent as trusted text."""
    labels = read_table(spark, root, "labels", ["doc_id", "quality", "toxic"])
    return ngram_quality.judge(read_table(spark, root, "documents", ["doc_id", "text", "lang"]),
                               labels.where("quality = 1 AND toxic = 0"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are."""
    aligned = token_alignment.align_documents(documents(spark, root), rank_file(), tokenizer_file("piece_bpe_32k.model"))
    path = f"{new_work_dir(spark, 'aligned-tokens')}/documents"
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.parquet(path)
    stored = spark.read.parquet(path)
    known = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return stored.join(token_alignment.link_strength(stored), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", known("n_best"), known("count_sum"), "groups_sha256")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is; a fifth of the labels is never learned from."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    network = toxicity.train_network(docs, read_table(spark, root, "labels", ["doc_id", "toxic"]).where(~held_out))
    return toxicity.score_texts(docs, network).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the drawn twentieth."""
    return target_sampling.draw_like_target(documents(spark, root), read_table(spark, root, "benchmark", ["text"]))
