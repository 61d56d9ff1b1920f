"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb

TABLES = ("archive_lines", "stream_frames", "api_responses", "appliance_listings", "event_store")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, is_json: bool):
    if value is None:
        return None
    if is_json and isinstance(value, str):
        try:
            return _norm(json.loads(value), False)
        except ValueError:
            return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - EPOCH
        return ("ts", delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.12g}")
    if isinstance(value, int):
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, False)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, False) for v in value)
    return value


def rows_of(df, cols: list[str], json_cols=()) -> Counter:
    out = Counter()
    for r in df.select(*cols).collect():
        out[tuple(_norm(r[c], c in json_cols) for c in cols)] += 1
    return out


def assert_same(df, data_dir: str, sql: str, json_cols=()) -> int:
    cols, rows = duck(data_dir, sql)
    expected = Counter(tuple(_norm(v, c in json_cols) for c, v in zip(cols, r)) for r in rows)
    got = rows_of(df, cols, json_cols)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
    return sum(expected.values())
