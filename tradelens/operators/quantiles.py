"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.session import staged


def group_quantiles(
    df: DataFrame, keys: Sequence[str], measure: str, quantiles: dict[str, tuple[int, int]]
) -> DataFrame:
    """Exact quantiles of ``measure`` per group: ``keys`` and one column for each quantile.

    ``quantiles`` names each by its fraction: ``{"median": (1, 2)}``. Between two
    sorted values they are interpolated linearly. ``measure`` holds numbers only.

    A group may hold a large share of all rows, so no task sees a whole one.
    Distinct values are counted and dealt in order to slices of bounded size;
    the slices' totals tell which ones hold the values around the quantiles,
    and only in those are values counted one by one.
    """
    keys = list(keys)
    counted = df.groupBy(*keys, F.col(measure).alias("_x")).agg(F.count(F.lit(1)).alias("_n"))
    dealt = staged(counted.repartitionByRange(*keys, "_x").withColumn("_slice", F.spark_partition_id()))

    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = dealt.groupBy(*keys, "_slice").agg(F.sum("_n").alias("_n")).select(
        *keys, "_slice", "_n", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("_rows"),
    )
    last = F.col("_rows") - 1
    below = {name: F.floor(last * part / whole) for name, (part, whole) in quantiles.items()}
    places = F.array(*(F.least(at + step, last) for at in below.values() for step in (0, 1)))
    held = F.filter(F.transform(places, lambda p: p - F.col("_before")), lambda p: (p >= 0) & (p < F.col("_n")))
    needed = slices.select(*keys, "_slice", "_before", "_rows", held.alias("_held")).where(F.size("_held") > 0)

    upto = F.sum("_n").over(Window.partitionBy(*keys, "_slice").orderBy("_x"))
    found = (
        dealt.join(needed, [*keys, "_slice"])
        .withColumn("_upto", upto)
        .where(F.exists("_held", lambda p: (p < F.col("_upto")) & (p >= F.col("_upto") - F.col("_n"))))
        .withColumns({"_first": F.col("_before") + F.col("_upto") - F.col("_n"), "_end": F.col("_before") + F.col("_upto")})
    )

    def value_at(place: Column) -> Column:
        return F.max(F.when((F.col("_first") <= place) & (place < F.col("_end")), F.col("_x")))

    def quantile(name: str) -> Column:
        part, whole = quantiles[name]
        lower, upper = value_at(below[name]), value_at(F.least(below[name] + 1, last))
        return lower + (upper - lower) * F.max((last * part % whole) / whole)

    return found.groupBy(*keys).agg(*(quantile(name).alias(name) for name in quantiles))
