"""Compare a Spark result with reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["posts", "comment_ids", "archive_comments", "archive_replies", "live_rechecks", "live_comments", "profiles", "activity",
          "categories", "allowlist", "word_list", "lexicon", "profane_terms"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, Decimal):
        return round(float(value), digits) + 0.0
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dict):
        if set(value.keys()) == {"key", "value"} and isinstance(value["key"], list):
            value = dict(zip(value["key"], value["value"]))
        return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return norm(value.asDict(), digits)
    return value


def rows_of(records, columns, digits):
    out = []
    for r in records:
        out.append(tuple(norm(r[i], digits) for i in range(len(columns))))
    return sorted(out, key=repr)


def spark_rows(df, digits: int = 6):
    cols = df.columns
    return cols, rows_of([tuple(r) for r in df.collect()], cols, digits)


def sql_rows(base: str, sql: str, digits: int = 6):
    con = duck(base)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rows_of(rel.fetchall(), cols, digits)


def assert_same(df, base: str, sql: str, digits: int = 6):
    s_cols, s_rows = spark_rows(df, digits)
    d_cols, d_rows = sql_rows(base, sql, digits)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if s_rows != d_rows:
        s_set, d_set = set(s_rows), set(d_rows)
        only_s = sorted(s_set - d_set, key=repr)[:5]
        only_d = sorted(d_set - s_set, key=repr)[:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; only spark: {only_s}; "
                             f"only sql: {only_d}")
