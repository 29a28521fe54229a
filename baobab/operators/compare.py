"""Comparing two versions of a table row by row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def paired_rows(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(key, old, new): one row per non-NULL key, with the row of each version or NULL.

    Both versions go through one shuffle. Where a version repeats a key, the
    greatest of its rows stands for it.
    """
    side = lambda df, mine, other: df.where(F.col(key).isNotNull()).select(key, F.struct(*columns).alias(mine)).withColumn(other, F.lit(None).cast(df.select(F.struct(*columns).alias("row")).schema["row"].dataType))
    both = side(old, "old", "new").unionByName(side(new, "new", "old"))
    return both.groupBy(key).agg(F.max("old").alias("old"), F.max("new").alias("new"))


def differing_columns(columns: Sequence[str]) -> Column:
    """Names of the columns in which ``old`` and ``new`` differ, in alphabetical order."""
    return F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(columns))))
