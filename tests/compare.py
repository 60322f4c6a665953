"""Compare a Spark result with DuckDB reference SQL over the same tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["statuses", "topic_records", "review_files", "tracking_config", "search_requests"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def canon(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return canon(v.asDict(recursive=False), digits)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, tables_dir: str, sql: str, digits: int = 6, ignore: tuple[str, ...] = ()):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    left = Counter(tuple(canon(r[i], digits) for i in keep) for r in s_rows)
    right = Counter(tuple(canon(r[i], digits) for i in keep) for r in d_rows)
    only_spark = left - right
    only_sql = right - left
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} rows only in SQL, e.g. {list(only_sql)[:3]}")
