"""The corpus operators applied to the tables of a folder, one result per document or page.

Each function takes (spark, folder) and reads the tables it needs from
``<folder>/<table>.parquet``. Vocabulary files come from the folder that
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baobab.llm import benchmark_leaks, byte_encoding, compression_rules, license_scan, page_language, personal_data, quality_model, secret_scan, similar_texts, token_counts, word_encoding
from baobab.llm.secret_scan import span_list
from baobab.llm.tables import read_table


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def span_digests(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts and a digest of the findings of ``kinds``, and all findings as text."""
    of = lambda *wanted: F.filter("spans", lambda s: s["kind"].isin(*wanted))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(span_list(of(*kinds)), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per kind and all spans."""
    return span_digests(secret_scan.scan_secrets(read_table(spark, folder, "documents")), secret_scan.BASE_KINDS)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    return span_digests(personal_data.find_personal_data(read_table(spark, folder, "documents")), personal_data.BASE_KINDS)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of similar texts and its number of links."""
    return similar_texts.join_similar_texts(read_table(spark, folder, "documents")).select("doc_id", "group_id", "n_links", "first")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    joined = lambda labels: F.array_join(labels, ",")
    found = license_scan.scan_licenses(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", joined("base_labels").alias("base_labels"), joined("labels").alias("labels"), "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model learned from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    return quality_model.score_quality(docs, quality_model.fit_on_labels(docs, read_table(spark, folder, "labels")))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it was found."""
    return benchmark_leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("text_key")


def compression_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and compression rules for every document."""
    return compression_rules.quality_rules(read_table(spark, folder, "documents"))


def languages_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, from its text, markup and address."""
    return page_language.page_languages(read_table(spark, folder, "pages"), read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Tokens of every document, and whether they exceed ``limit``."""
    counted = token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def encoding_digests(encoded: DataFrame) -> DataFrame:
    digest = lambda text: F.sha2(text, 256)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest(F.array_join("ids", " ")).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return encoding_digests(word_encoding.encode_and_decode(read_table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json")))


def byte_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with a byte-level vocabulary and decoded again, as digests."""
    return encoding_digests(byte_encoding.encode_and_decode(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.tiktoken")))
