"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "districts", "student_demographic", "staff_info", "staff_roster", "emergency_contacts", "student_schedule",
    "course_info", "class_info", "extract_files",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.timestamp()
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal; else a short description of the difference."""
    cols, expected = duck_rows(con, sql)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} vs reference {cols}"
    got = spark_rows(df)
    if got == expected:
        return None
    extra = list((got - expected).elements())[:limit]
    missing = list((expected - got).elements())[:limit]
    return (f"rows differ: spark {sum(got.values())} vs reference {sum(expected.values())}\n"
            f"  only in spark: {extra}\n  only in reference: {missing}")
