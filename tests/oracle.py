"""Compare a Spark result with the reference DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from baobab.plans.reference_sql import reference_sql
from baobab.sources.raw import ALL_TABLES


def duck_rows(source_dir: str, query: str, params: dict | None = None):
    con = duckdb.connect()
    for t in ALL_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    sql = reference_sql(query)
    for k, v in (params or {}).items():
        sql = sql.replace("{" + k + "}", str(v))
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if x is not None else (True, "", "") for x in row)


def assert_same_rows(spark_df, source_dir: str, query: str, ordered: bool = False, params: dict | None = None):
    cols, expected = duck_rows(source_dir, query, params)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    assert len(got) == len(exp), f"{query}: {len(got)} rows from Spark, {len(exp)} expected"
    for g, e in zip(got, exp):
        assert g == e, f"{query}: {g} != {e}"
