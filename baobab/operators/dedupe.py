"""Survivor selection and identity maps for duplicate entities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_survivor(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys``: the smallest by ``order``, NULLs first, ascending.

    The pick is a ``min`` over a struct that starts with the ordering columns
    (struct comparison puts NULL first), followed by every other column as a
    deterministic tie-break. ``min`` is combinable, so each partition
    pre-aggregates before the shuffle: a key holding a third of all rows (all
    blank e-mails, say) is reduced map-side instead of being sorted in one
    window task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + rest]).select(*df.columns)


def identity_map(
    raw_keys: DataFrame,
    survivors: DataFrame,
    match: str,
    key: str,
    survivor_key: str,
) -> DataFrame:
    """Map every raw ``key`` to the surviving ``key`` that shares its ``match`` value.

    ``raw_keys`` holds (key, match) for every raw row; rows whose match value is
    NULL get no mapping. Survivors map to themselves. The result is distinct.
    """
    raw = raw_keys.where(F.col(match).isNotNull()).select(key, match).distinct()
    surv = survivors.select(F.col(match), F.col(key).alias(survivor_key))
    return raw.join(surv, on=match, how="inner").select(key, survivor_key).distinct()
