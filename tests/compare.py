"""Result comparison between a Spark DataFrame and a DuckDB query."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ["access_log_lines", "click_lines", "flight_lines", "carrier_json", "airports",
          "taxi_trip_counts", "community_areas", "lexicon_lines", "stopword_lines",
          "corpus_files", "price_bars", "site_pages", "lineitem"]


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck, rel: float = 1e-9, ordered: bool = False,
                     round_floats: int | None = 6):
    left = [tuple(_norm(x) for x in r) for r in spark_rows]
    right = [tuple(_norm(x) for x in r) for r in duck]
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    if not ordered:
        def sk(r):
            return _key(tuple(round(x, round_floats) if isinstance(x, float) and round_floats is not None
                              else x for x in r))
        left.sort(key=sk)
        right.sort(key=sk)
    for a, b in zip(left, right):
        assert _close(a, b, rel), f"{a} != {b}"
