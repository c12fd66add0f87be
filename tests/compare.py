"""Row-set comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

TABLES = ["manifest_lines", "landed_tables", "landed_rows", "landed_row_batches", "control_totals", "control_runs", "incidents",
          "work_requests", "request_comments", "quality_rules", "gov_users", "register_changes"]


def duck(base: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    got = rel.columns
    assert [c.lower() for c in got] == [c.lower() for c in columns], (got, columns)
    return Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def assert_same(df, con, sql):
    a = spark_rows(df)
    b = duck_rows(con, sql, df.columns)
    only_spark = a - b
    only_duck = b - a
    assert not only_spark and not only_duck, (
        f"spark-only {sum(only_spark.values())}: {list(only_spark)[:3]}\n"
        f"duck-only {sum(only_duck.values())}: {list(only_duck)[:3]}")
