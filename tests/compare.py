"""Compare a Spark result with DuckDB reference SQL as exact multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("sensor_messages", "message_lines", "sensor_registry", "registry_adds",
          "registry_deletes", "threshold_sets")


def duck(data_dir: str, variables: dict | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    for key, value in (variables or {}).items():
        con.execute(f"SET VARIABLE {key} = {value}")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return ("nan",)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(spark_df, con, sql: str) -> int:
    """Spark DataFrame and DuckDB SQL give the same multiset of rows."""
    lc, a = spark_rows(spark_df)
    rc, b = duck_rows(con, sql)
    assert lc == rc, (lc, rc)
    a.sort(key=_key)
    b.sort(key=_key)
    assert len(a) == len(b), f"{len(a)} Spark rows vs {len(b)} reference rows"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
    return len(a)
