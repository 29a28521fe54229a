"""Prepare a document corpus for language-model training.

Each stage takes (spark, docs, folder) and returns the documents that the next
stage works on, with the same columns; the last one returns their encoding.
``run`` writes every stage's result as Parquet to the shared checkpoint folder
and reads it back.

1. Documents that the quality model rejects go.
2. Of each group of near-duplicates, one document stays.
3. Documents that contain a benchmark item go.
4. Secrets are replaced by a mark; all documents stay.
5. Texts are encoded and decoded with a BPE vocabulary.

Columns beside ``doc_id`` and ``text`` are carried along unread. Documents with
a null or empty text score 0 for quality and go in the first stage; empty
tables pass through all stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baobab.llm import benchmark_leaks, quality_model, queries, secret_scan, similar_texts, word_encoding
from baobab.llm.tables import read_table
from baobab.sources.warehouse import storage_root


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str, threshold: float = 0.3) -> DataFrame:
    """Documents that the quality model scores at ``threshold`` or higher."""
    model = quality_model.fit_on_labels(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_model.quality_score(F.col("text"), model) >= threshold)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return similar_texts.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item was found."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their text replaced by a mark."""
    return secret_scan.remove_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text per document."""
    return queries.encoding_digests(word_encoding.encode_and_decode(docs, queries.vocabulary_file("word_bpe_49k.json")))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    target = f"{storage_root(spark)}/baobab/corpus-{uuid.uuid4().hex[:12]}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{i}")
        docs = spark.read.parquet(f"{target}/{i}")
    return docs
