"""Row comparison helpers: Spark results against DuckDB reference SQL, as multisets."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row


def _plain(value):
    if isinstance(value, Row):
        return {k: _plain(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 9)
    return value


def spark_rows(df: DataFrame) -> list[dict]:
    return [_plain(r) for r in df.collect()]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [_plain(dict(zip(names, r))) for r in cur.fetchall()]


def key(row: dict) -> str:
    return json.dumps(row, sort_keys=True, default=str)


def assert_same_rows(actual: list[dict], expected: list[dict], show: int = 3) -> None:
    a, e = Counter(map(key, actual)), Counter(map(key, expected))
    if a == e:
        return
    missing = list((e - a).elements())[:show]
    extra = list((a - e).elements())[:show]
    raise AssertionError(
        f"{len(actual)} rows vs {len(expected)} expected\n"
        f"missing ({sum((e - a).values())}): {missing}\nextra ({sum((a - e).values())}): {extra}")
