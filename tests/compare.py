"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "places",
    "geo_photos",
    "photo_uploads",
    "photo_uploads_v2",
    "photo_loads",
    "search_requests",
]


def data_dir(name: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``odd``...) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_norm(x) for x in r) for r in rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 3)) for x in row)


def assert_same(df, con, sql: str, ignore: tuple[str, ...] = ()) -> int:
    """Assert the DataFrame equals the SQL result as a multiset of rows; return the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if "rank" in s_cols and "rank" not in ignore:
        # Rows tied on every ordering key may swap ranks, so ranks are checked
        # against the ordering key alone and rows are compared without them.
        key_cols = [c for c in ("request_id", "query_id", "owner_id", "image_id", "spatial_index", "rank") if c in s_cols]
        ki = [s_cols.index(c) for c in key_cols]
        sk = Counter(tuple(r[i] for i in ki) for r in s_rows)
        dk = Counter(tuple(r[i] for i in ki) for r in d_rows)
        assert sk == dk, f"ranks differ: {list((sk - dk).items())[:3]} vs {list((dk - sk).items())[:3]}"
        ignore = tuple(ignore) + ("rank",)
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    s_rows = [tuple(r[i] for i in keep) for r in s_rows]
    d_rows = [tuple(r[i] for i in keep) for r in d_rows]
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}"
    if Counter(s_rows) == Counter(d_rows):
        return len(s_rows)
    s_sorted = sorted(s_rows, key=_sort_key)
    d_sorted = sorted(d_rows, key=_sort_key)
    bad = [(a, b) for a, b in zip(s_sorted, d_sorted) if not _close(a, b)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(s_rows)
