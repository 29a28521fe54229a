"""Data Vault building blocks: hubs, links and satellites keyed by hashes.

Hubs hold distinct business keys, links relate hub keys, satellites carry
descriptive attributes with a ``hash_diff`` for change detection. All three
are projections plus one ``distinct``: a single shuffle each, with map-side
pre-aggregation, however skewed the keys. Hashes are made after it: they are
several times as long as the ids they stand for, and do not compress.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baobab.functions.hashing import hash_key


def _typed_hash(df: DataFrame, cols: Sequence[str]) -> Column:
    types = [df.schema[c].dataType for c in cols]
    return hash_key(*[F.col(c) for c in cols], types=types)


def audit_columns(load_date: dt.datetime, record_source: str) -> list[Column]:
    return [
        F.lit(load_date).cast("timestamp_ntz").alias("load_date"),
        F.lit(record_source).alias("record_source"),
    ]


def _distinct_inputs(df: DataFrame, *groups: Sequence[str]) -> DataFrame:
    """Distinct rows of every column named in ``groups``."""
    return df.select(*dict.fromkeys(c for group in groups for c in group)).distinct()


def hub(df: DataFrame, key: str, hk: str, business_key: str, load_date: dt.datetime, record_source: str) -> DataFrame:
    """One row per distinct business key (NULL included once), keyed by its hash."""
    keys = df.select(F.col(key).alias(business_key)).distinct()
    return keys.select(_typed_hash(keys, [business_key]).alias(hk), business_key, *audit_columns(load_date, record_source))


def link(
    df: DataFrame,
    link_hk: tuple[str, Sequence[str]],
    hub_keys: Sequence[tuple[str, Sequence[str]]],
    carry: Sequence[str],
    load_date: dt.datetime,
    record_source: str,
) -> DataFrame:
    """Distinct rows of a link: its own hash key, the hub hash keys it joins, carried ids."""
    name, cols = link_hk
    rows = _distinct_inputs(df, cols, *[c for _, c in hub_keys], carry)
    return rows.select(
        _typed_hash(rows, cols).alias(name),
        *[_typed_hash(rows, c).alias(h) for h, c in hub_keys],
        *carry,
        *audit_columns(load_date, record_source),
    )


def satellite(
    df: DataFrame,
    parent_hk: tuple[str, Sequence[str]],
    attributes: Sequence[str],
    diff_cols: Sequence[str],
    load_date: dt.datetime,
    record_source: str,
) -> DataFrame:
    """Distinct descriptive rows with their parent hash key and a change hash."""
    name, cols = parent_hk
    rows = _distinct_inputs(df, cols, attributes, diff_cols)
    return rows.select(
        _typed_hash(rows, cols).alias(name),
        *attributes,
        _typed_hash(rows, diff_cols).alias("hash_diff"),
        *audit_columns(load_date, record_source),
    )
