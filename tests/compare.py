"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "master_ads", "ad_queue", "media_catalog", "scrape_log", "scrape_runs",
    "run_batches", "ad_snapshots", "media_files",
]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, root: str, sql: str) -> None:
    cols, expected = duck_rows(root, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == list(cols), (df.columns, cols)
    g, e = normalized(got), normalized(expected)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{len(missing)} rows missing, {len(extra)} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
