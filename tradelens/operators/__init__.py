"""DataFrame operators: cleaning, case-insensitive filters, grouped aggregates, arg-max."""

from tradelens.operators.aggregate import count_by, mean_by, sum_by
from tradelens.operators.clean import clean_records, matches_ignoring_case
from tradelens.operators.top import top_by

__all__ = [
    "clean_records",
    "count_by",
    "matches_ignoring_case",
    "mean_by",
    "sum_by",
    "top_by",
]
