"""Compare a Spark job's result with its reference SQL run in DuckDB."""

from __future__ import annotations

import collections
import datetime
import glob
import math
import os

import duckdb


def duckdb_over(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(table_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> tuple[int, int, list, list]:
    """``(spark_count, sql_count, only_in_spark, only_in_sql)`` as
    multisets, with up to ``limit`` examples each."""
    a = collections.Counter(spark_rows(spark_df))
    _, rows = sql_rows(con, sql)
    b = collections.Counter(rows)
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    return sum(a.values()), sum(b.values()), only_a[:limit], only_b[:limit]
