"""Flags for repeated attempts: the first success of a group and its retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def flag_retries(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    success: Column,
    flags: tuple[str, str, str] = ("est_reussi", "vrai_reussi", "est_doublon"),
    in_place: bool = False,
) -> DataFrame:
    """Rank rows by ``order`` (ascending, NULL first) within ``group`` and flag them.

    Adds three 0/1 columns: succeeded, first success (succeeded and rank 1) and
    retried success (succeeded and rank above 1). Identical rows take
    consecutive ranks, so a copied first success counts once as first and
    then as a retry.

    Rank 1 is found without sorting a whole group in one task: the group's
    first value of ``order`` comes from a combinable aggregate, and only the
    rows tied on that value are numbered by a window over (group, order),
    which holds copies of one row at most.

    ``in_place`` is for rows that are already dealt by a column of ``group``
    with no very large group: a window ranks them where they are.
    """
    g = list(group)
    ok = F.coalesce(success, F.lit(False))
    if in_place:
        rank = F.row_number().over(Window.partitionBy(*g).orderBy(F.col(order).asc_nulls_first()))
        return _flagged(df.withColumn("_rank", rank), df.columns, ok, F.col("_rank") == 1, flags)
    firsts = df.groupBy(*g).agg(
        F.max(F.col(order).isNull()).alias("_has_null"),
        F.min(order).alias("_min"),
    )
    tie = Window.partitionBy(*g, order).orderBy(F.lit(1))
    ranked = (
        df.join(firsts, on=[df[c].eqNullSafe(firsts[c]) for c in g], how="inner")
        .select(df["*"], "_has_null", "_min")
        .withColumn("_copy", F.row_number().over(tie))
    )
    at_first = F.when(F.col("_has_null"), F.col(order).isNull()).otherwise(F.col(order) == F.col("_min"))
    rank_one = at_first & (F.col("_copy") == 1)
    return _flagged(ranked, df.columns, ok, rank_one, flags)


def _flagged(ranked: DataFrame, columns: Sequence[str], ok: Column, rank_one: Column, flags: tuple[str, str, str]) -> DataFrame:
    succeeded, first, retry = flags
    return ranked.select(
        *columns,
        F.when(ok, 1).otherwise(0).cast("long").alias(succeeded),
        F.when(ok & rank_one, 1).otherwise(0).cast("long").alias(first),
        F.when(ok & ~rank_one, 1).otherwise(0).cast("long").alias(retry),
    )
