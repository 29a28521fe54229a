"""Join patterns of a star schema: re-routing keys, zero-filling, semi and anti joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_key(
    df: DataFrame,
    mapping: DataFrame,
    key: str,
    mapped: str,
    unknown: int = -1,
) -> DataFrame:
    """Replace ``df[key]`` by its mapped value, or ``unknown`` when it has none.

    ``mapping`` holds (key, mapped); when a key maps to several values the
    smallest is used, so the join is many-to-one and never repeats a row.
    """
    m = mapping.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(mapped).alias("_mapped"))
    joined = df.join(m, on=key, how="left")
    cols = [F.coalesce(F.col("_mapped"), F.lit(unknown).cast("long")).alias(key) if c == key else F.col(c) for c in df.columns]
    return joined.select(*cols)


def attach_zero_filled(dim: DataFrame, measures: DataFrame, key: str, fill: dict) -> DataFrame:
    """Left-join aggregated measures to a dimension, filling rows with no activity."""
    return dim.join(measures, on=key, how="left").fillna(fill)


def keep_matching(df: DataFrame, other: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other`` (semi join)."""
    return df.join(other, on=keys, how="left_semi")


def drop_matching(df: DataFrame, other: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other`` (anti join)."""
    return df.join(other, on=keys, how="left_anti")


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global figure) to every row.

    The one-row side is broadcast, so this is a map-side join with no shuffle.
    """
    return df.crossJoin(F.broadcast(one_row))
