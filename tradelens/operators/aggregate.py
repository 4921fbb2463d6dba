"""Grouped counts, sums and means.

Each is one ``groupBy`` so Spark plans a partial aggregate before the shuffle
and a final one after it: a hot key (one country can hold a large share of all
rows) is reduced to one row per map task before anything moves.

Sums and means are exact: every double is taken at the value of its shortest
decimal text (``5720.21`` is 5720.21, not the nearby binary fraction). Its first
ten decimals are added up as one decimal number and the digits after them as
another, and the two are only joined for the one final rounding. Results do not
depend on partitioning or on the order in which partial aggregates meet, and a
mean that lands exactly on half a cent rounds up.

A group holding NaN, Infinity, a value with digits past the 29th decimal, or a
total of more than 26 integer digits takes the plain double result instead (NaN
if any value is NaN, else Infinity for infinite values). Every buffer is
fixed-width, so the aggregates stay in Spark's hash aggregate with a partial
step, in batch and in streaming state alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A number's digits up to the tenth decimal, and with those up to the 29th. Only
# doubles below 10^8 have digits past the tenth decimal.
WHOLE_TYPE = T.DecimalType(38, 10)
DETAIL_TYPE = T.DecimalType(37, 29)
# The sums of both parts; the sizes leave room for adding them without a rounding.
TOTAL_TYPE = T.DecimalType(36, 10)
REST_TYPE = T.DecimalType(33, 29)
LAST_DECIMAL = Decimal("1e-10")


def split_decimals(value: Column) -> tuple[Column, Column]:
    """A double or its text as two decimals: up to the tenth decimal, and the rest (null if there is none)."""
    whole = value.try_cast(WHOLE_TYPE)
    detail = value.try_cast(DETAIL_TYPE)
    has_more = whole.cast("double") != value.try_cast("double")
    return whole, F.when(has_more, detail - whole.try_cast(T.DecimalType(18, 10)))


def _joined(total: Column, rest: Column) -> tuple[Column, Column, Column]:
    """The sum of both parts as (is negative, size up to the tenth decimal, the digits after it)."""
    rest = F.coalesce(rest, F.lit(Decimal(0))).cast(REST_TYPE)
    carried = F.floor(rest, F.lit(10)).cast(T.DecimalType(14, 10))
    down, left = total.try_cast(TOTAL_TYPE) + carried, rest - carried
    negative = down < 0
    borrowed = F.when(negative & (left > 0), F.lit(LAST_DECIMAL)).otherwise(F.lit(Decimal("0E-10")))
    size = F.when(negative, -down).otherwise(down) - borrowed
    return negative, size, F.when(negative & (left > 0), F.lit(LAST_DECIMAL) - left).otherwise(left)


def nearest_double(total: Column, rest: Column) -> Column:
    """The double nearest to the sum of two parts such as those of :func:`split_decimals`."""
    negative, size, left = _joined(total, rest)
    # A text may have any number of digits and is rounded once.
    digits = F.substring(left.cast(T.DecimalType(30, 29)).cast("string"), 13, 19)
    value = F.when(left > 0, F.concat(size.cast("string"), digits).cast("double")).otherwise(size.cast("double"))
    return F.when(negative, -value).otherwise(value)


def _exact_total(measure: str) -> tuple[Column, Column, Column]:
    """Aggregates: the sums of both parts, and whether only doubles can hold the sum."""
    value = F.col(measure)
    whole, rest = split_decimals(value)
    more = F.when(whole.cast("double") != value, F.coalesce(value.try_cast(DETAIL_TYPE).cast("double") != value, F.lit(True)))
    inexact = F.count(F.when(value.isNotNull() & (whole.isNull() | more), F.lit(1)))
    total = F.try_sum(whole).try_cast(TOTAL_TYPE)
    # The total is NULL when it overflows; then the double result stands.
    use_double = (inexact > 0) | (total.isNull() & (F.count(value) > 0))
    return total, F.sum(rest), use_double


def exact_sum(measure: str) -> Column:
    """Aggregate: the double nearest to the exact sum of ``measure``."""
    total, rest, use_double = _exact_total(measure)
    value = F.col(measure)
    return (
        F.when(F.count(value) == 0, F.lit(None).cast("double"))
        .when(use_double, F.sum(value))
        .otherwise(nearest_double(total, rest))
    )


def exact_mean(measure: str, decimals: int = 2) -> Column:
    """Aggregate: the mean of ``measure`` rounded half-up to ``decimals``, in one rounding.

    With u units to one (100 for cents), the mean in units is the whole part of
    (2 * u * total + n) / 2n. Digits past the tenth decimal can't lift a total
    over the next unit once they are carried.
    """
    total, rest, use_double = _exact_total(measure)
    value = F.col(measure)
    n, units = F.count(value), 10**decimals
    negative, size, _ = _joined(total, rest)
    doubled = size.try_cast(T.DecimalType(30, 10)) * F.lit(2 * units) + n
    mean = ((doubled - doubled % (2 * n)) / (2 * n)).cast("double") / units
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(use_double | doubled.isNull(), F.round(F.avg(value), decimals))
        .otherwise(F.when(negative, -mean).otherwise(mean) + 0.0)
    )


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "n") -> DataFrame:
    """64-bit row count per distinct key; repeated rows each count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def sum_by(df: DataFrame, keys: Sequence[str], measure: str, alias: str) -> DataFrame:
    """Exact sum of ``measure`` per key (see :func:`exact_sum`)."""
    return df.groupBy(*keys).agg(exact_sum(measure).alias(alias))


def mean_by(
    df: DataFrame, keys: Sequence[str], measure: str, alias: str, decimals: int = 2
) -> DataFrame:
    """Exact mean per key, rounded half-up to ``decimals`` (see :func:`exact_mean`)."""
    return df.groupBy(*keys).agg(exact_mean(measure, decimals).alias(alias))
