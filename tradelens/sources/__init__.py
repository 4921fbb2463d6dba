"""Readers: the typed trade table, landed trade files and saved weight totals."""
from tradelens.sources.tables import (
    read_table,
    read_totals_lines,
    read_trade_lines,
    read_trade_records,
)

__all__ = [
    "read_table",
    "read_totals_lines",
    "read_trade_lines",
    "read_trade_records",
]
