"""Reading corpus tables and cutting lineage for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baobab.sources.warehouse import storage_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the stored copy, so a lost executor costs a reread and
    not a recomputation, and rows keep the values they were first given.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(storage_root(df.sparkSession))
    return df.checkpoint()
