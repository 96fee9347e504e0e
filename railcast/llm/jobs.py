"""Published jobs of the text operators: functions of a session and a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.llm import (
    byte_tokens, decontamination, filter_audit, infill, language, language_model, near_duplicates, neighbours, packing, quality,
    repeats, token_counts, url_rules,
)
from railcast.llm.frames import read_table, remainder_of_id

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    split = docs.select("doc_id", "text", "lang", (remainder_of_id("doc_id", 4) == 2).alias("held_out"))
    profiles = language.learn_profiles(split.filter("not held_out"))
    return language.predict_language(split.drop("lang"), profiles).drop("text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, and what is left after removing passages of 20 words that occur earlier."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = repeats.remove_repeats(docs, 20, rejoin=True)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return kept.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, at 85 percent overlap of five-word runs."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain most of a benchmark item."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Grade of every document, learned from ratings: 0 toxic, 1 poor, 2 good."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    grade = F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality"))
    return quality.grade_documents(docs, quality.learn_quality(docs, labels.select("doc_id", grade.alias("grade"))))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    rows = docs.select("doc_id", (remainder_of_id("doc_id", 7) == 2).alias("held_out"), "text")
    return language_model.score_texts(rows, rows.filter("not held_out"))


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to."""
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_tokens.encode_texts(read_table(spark, folder, "documents"), vocabulary)
    decoded = byte_tokens.decode_ids(encoded, vocabulary)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters keep and remove in each source, step by step, in all 120 orders."""
    failures = filter_audit.text_failures(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    audit = filter_audit.audit_filters(failures, "ABCDE", marks=("good", "bad"))
    return audit.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
        F.col("bad_lost").alias("toxic_lost"), "shapley",
    )


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document rewritten for fill-in-the-middle training, and of the text restored from it."""
    moved = infill.move_middles(read_table(spark, folder, "documents"))
    digests = [F.sha2(column.cast("binary"), 256) for column in (F.col("output"), infill.restored_text("output", "form"))]
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digests[0].alias("output_sha256"), digests[1].alias("restored_sha256")
    )
