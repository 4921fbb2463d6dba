"""Sums, means and number texts against exact fractions. All numbers are made up for the tests."""

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tradelens.operators import mean_by, sum_by
from tradelens.operators.top import top_by_total


def exact(x):
    return Fraction(Decimal(repr(x)))


def amounts(rng):
    """A group of doubles with few or many decimals, of one size or mixed."""
    scale = rng.choice([1e-12, 1e-6, 1.0, 1e3, 1e9, None])
    n = rng.choice([1, 2, 3, 8, 50])
    return [
        round(rng.uniform(-1, 3) * (scale or 10.0 ** rng.randrange(-8, 12)), rng.choice([0, 2, 5, 11, 16, 20])) for _ in range(n)
    ]


def test_sums_and_means_are_exact(spark):
    rng = random.Random(11)
    groups = {g: amounts(rng) for g in range(1500)}
    groups |= {
        1500: [3.7199999999999998, 0.28], 1501: [0.00400000000002, 0.00599999999998], 1502: [-3e-11] * 7, 1503: [2e-11, -2e-11],
        1504: [-5.0, 1e-15], 1505: [0.005], 1506: [-0.005], 1507: [1e8, 1e-20],
    }
    df = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs], "g int, x double").repartition(7)
    sums = {r.g: r.s for r in sum_by(df, ["g"], "x", "s").collect()}
    means = {r.g: r.m for r in mean_by(df, ["g"], "x", "m").collect()}
    for g, xs in groups.items():
        total = sum(map(exact, xs))
        assert sums[g] == float(total), xs
        cents = abs(total) * 100 / len(xs)
        want = int(cents + Fraction(1, 2)) / 100 * (-1 if total < 0 else 1)
        assert means[g] == want, xs


def test_tiny_huge_and_missing_values(spark):
    rows = [("tiny", 1e-40), ("tiny", 2e-40), ("huge", 1e300), ("huge", 1e300), ("nan", float("nan")), ("nan", 1.0), ("inf", float("inf")), ("none", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: str(r.s) for r in sum_by(df, ["g"], "x", "s").collect()}
    assert got == {"tiny": str(1e-40 + 2e-40), "huge": "2e+300", "nan": "nan", "inf": "inf", "none": "None"}


def test_equal_totals_tie(spark):
    rows = [("b", 4.0), ("c", 3.7199999999999998), ("c", 0.28), ("a", 3.9999999999999996)]
    df = spark.createDataFrame(rows, "label string, x double").withColumn("g", F.lit(1))
    best = top_by_total(df, ["g"], "label", "x", "total", keep_total=True).first()
    assert (best.label, best.total) == ("b", 4.0)
