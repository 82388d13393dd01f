"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "scan_objects",
    "label_sheet",
    "label_aliases",
    "work_list",
    "export_manifest",
    "rerun_manifest",
    "image_listing",
    "split_rows",
    "model_scores",
    "loss_history",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) - v.utcoffset()
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    only_s = list((spark_rows - duck_rows).elements())[:limit]
    only_d = list((duck_rows - spark_rows).elements())[:limit]
    return f"spark-only {only_s}\nduckdb-only {only_d}"
