"""Helpers to compare Spark results with DuckDB or Python results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("envelopes", "schemas", "topic_configs", "outbox", "json_landing", "committed_offsets")


def norm(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex().upper()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql).fetchall()
    return sorted((tuple(norm(x) for x in r) for r in res), key=repr)


def assert_same_rows(got, expected, limit: int = 5):
    assert len(got) == len(expected), f"row counts differ: {len(got)} != {len(expected)}"
    if got != expected:
        diff_g = [r for r in got if r not in set(expected)][:limit]
        diff_e = [r for r in expected if r not in set(got)][:limit]
        raise AssertionError(f"rows differ\nonly in result: {diff_g}\nonly in expected: {diff_e}")
