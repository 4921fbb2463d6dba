"""Arg-max per group: the label of the largest measure.

The winner is the smallest ``(-measure, label)`` pair. Spark orders NaN above
every number, so a negated NaN loses to any real value and wins only when the
whole group is NaN; a negated Infinity wins over every finite value; and equal
measures fall back to the smallest label in binary (UTF-8 byte) order.

A struct buffer cannot live in Spark's hash aggregate, so the pick itself is a
sort-based aggregate. To keep the sort small, rows are first reduced with a
hash aggregate to the best measure per (group, label): the number of distinct
labels per group is bounded by the domain (commodities, countries), not by the
row count, so at scale the sort sees a tiny fraction of the rows. Both steps
aggregate partially before their shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.aggregate import exact_sum


def best_per_label(df: DataFrame, keys: Sequence[str], label: str, measure: str) -> DataFrame:
    """The largest measure per (keys, label), NaN only when all of them are NaN."""
    m = F.col(measure)
    finite_or_inf = F.max(F.when(~F.isnan(m), m))
    return df.groupBy(*keys, label).agg(
        F.coalesce(finite_or_inf, F.lit(float("nan"))).alias(measure)
    )


def top_by(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    measure: str,
    measure_alias: str | None = None,
    one_row_per_label: bool = False,
) -> DataFrame:
    """One row per group: ``keys``, the winning ``label`` and, if asked, its measure.

    Rows with a NULL measure or label do not compete. Pass
    ``one_row_per_label`` when the input already holds one row per (keys,
    label), such as a table of totals, to skip the reducing step.
    """
    competing = df.where(F.col(measure).isNotNull() & F.col(label).isNotNull())
    if not one_row_per_label:
        competing = best_per_label(competing, keys, label, measure)
    best = F.min(
        F.struct((-F.col(measure)).alias("neg"), F.col(label).alias("label"))
    ).alias("_best")
    ranked = competing.groupBy(*keys).agg(best)
    out = [*keys, F.col("_best.label").alias(label)]
    if measure_alias:
        out.append((-F.col("_best.neg")).alias(measure_alias))
    return ranked.select(*out)


def top_by_total(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    measure: str,
    total_alias: str,
    keep_total: bool = False,
) -> DataFrame:
    """Arg-max over per-label sums: sum ``measure`` per (keys, label), then pick.

    The sum is a hash aggregate with a partial step; the pick then runs on the
    much smaller table of totals.
    """
    totals = df.groupBy(*keys, label).agg(exact_sum(measure).alias(total_alias))
    return top_by(
        totals, keys, label, total_alias, total_alias if keep_total else None, one_row_per_label=True
    )
