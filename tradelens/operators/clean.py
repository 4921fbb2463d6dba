"""Cleaning of the typed trade table and the case-insensitive matches of the reports."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.schema import MEASURE_COLUMNS, STRING_COLUMNS, SUBTOTAL_CODE, TRADE_COLUMNS


def not_subtotal(comm_code: str = "comm_code") -> Column:
    """True unless the code is exactly ``TOTAL``; NULL and ``total`` are data."""
    return ~F.col(comm_code).eqNullSafe(F.lit(SUBTOTAL_CODE))


def clean_records(df: DataFrame) -> DataFrame:
    """Drop subtotal rows; empty strings become ``''`` and empty measures 0.0.

    Repeated rows stay repeated and NaN, Infinity and zero measures are kept.
    The subtotal filter is a plain predicate on ``comm_code`` so it reaches the
    Parquet scan as a pushed filter.
    """
    cleaned = [
        F.coalesce(F.col(c), F.lit("")).alias(c)
        if c in STRING_COLUMNS
        else F.coalesce(F.col(c), F.lit(0.0)).alias(c)
        if c in MEASURE_COLUMNS
        else F.col(c)
        for c in TRADE_COLUMNS
    ]
    return df.where(not_subtotal()).select(*cleaned)


# The one non-ASCII character that lower-cases to an ASCII letter (KELVIN SIGN -> k).
_KELVIN = "\u212a"


def matches_ignoring_case(column: str, text: str) -> Column:
    """``column`` equals ``text`` when both are lower-cased; no trimming."""
    return F.lower(F.col(column)) == F.lower(F.lit(text))


def prefilter_ignoring_case(raw: DataFrame, matches: dict[str, str]) -> DataFrame:
    """Keep raw rows that can match ``{column: text}`` ignoring case, as a scan filter.

    ``lower()`` cannot reach a Parquet scan, but a test of the first letter in
    either case can: row groups sorted by the column are skipped by their
    statistics. Apply it before cleaning, while the column is still a bare scan
    column; the report's own case-insensitive filter remains the definition.
    Texts that do not start with an ASCII character are left to that filter.
    """
    for column, text in matches.items():
        first = text[:1]
        if first and first.isascii():
            starts = {first.lower(), first.upper()} | ({_KELVIN} if first in "kK" else set())
            raw = raw.where(reduce(or_, (F.col(column).startswith(c) for c in sorted(starts))))
    return raw
