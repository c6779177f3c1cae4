"""Comparing a Spark result with rows from SQL, as unordered multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from offerwatch.sources.schemas import SCHEMAS


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.10g}") if v != v.to_integral_value() else int(v)
    if isinstance(v, (list, tuple)):
        return tuple(map(_norm, v))
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.date, dt.datetime, str)):
        return v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = normalise(spark_rows), normalise(sql_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark rows {sum(a.values())}, sql rows {sum(b.values())}; "
        f"only in spark: {only_a}; only in sql: {only_b}"
    )
