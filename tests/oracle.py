"""Comparison of Spark query results with their reference SQL on DuckDB."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("trade_records", "trade_lines", "totals_lines")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_naive(v) for v in row) for row in rel.fetchall()]


def _naive(v):
    """Timestamps as naive UTC, the way Spark hands them to Python in a UTC process."""
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_rows: list[tuple], ref_rows: list[tuple]) -> list[str]:
    """Differences between two bags of rows (floats compared with a relative tolerance)."""
    problems = []
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row count {len(spark_rows)} != {len(ref_rows)}")
    key = lambda r: tuple(("" if x is None else str(_norm(x))) for x in r)
    a = sorted(spark_rows, key=key)
    b = sorted(ref_rows, key=key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra!r} != reference {rb!r}")
            if len(problems) > 5:
                break
    return problems
