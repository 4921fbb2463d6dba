"""Analyses across countries, years and restatements of the trade table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.operators import matches_ignoring_case
from tradelens.operators.aggregate import exact_sum
from tradelens.plans.jobs import write_by_year
from tradelens.plans.lines import DATA, parse_all, rejected_files, with_kind
from tradelens.schema import TRADE_COLUMNS
from tradelens.session import staged


def positive(measure: str) -> Column:
    """Above zero and finite; NaN counts as larger than infinity."""
    return (F.col(measure) > 0) & (F.col(measure) < float("inf"))


def comparative_advantage(clean: DataFrame) -> DataFrame:
    """Per year, country and commodity code: exports and revealed comparative advantage.

    ``rca`` is the commodity's share of the country's exports divided by its
    share of the world's. Countries are told apart in lower case. Rows are
    summed first, so the windows only see one row for each code and country.
    """
    exported = (
        clean.where(matches_ignoring_case("flow", "Export") & positive("trade_usd"))
        .groupBy("year", F.lower("country_or_area").alias("country"), "comm_code")
        .agg(exact_sum("trade_usd").alias("export_usd"))
    )
    world = exported.groupBy("year").agg(F.sum("export_usd").alias("_world"))
    of_country = F.sum("export_usd").over(Window.partitionBy("year", "country"))
    of_commodity = F.sum("export_usd").over(Window.partitionBy("year", "comm_code"))
    shares = exported.withColumns({"_country": of_country, "_commodity": of_commodity}).join(world, "year")
    rca = (F.col("export_usd") / F.col("_country")) / (F.col("_commodity") / F.col("_world"))
    return shares.select("year", "country", "comm_code", "export_usd", rca.alias("rca"))


def _fitness_of_year(rounds: int):
    def score(made: pd.DataFrame) -> pd.DataFrame:
        made = made.sort_values(["country", "comm_code"])
        country, countries = pd.factorize(made["country"])
        code, codes = pd.factorize(made["comm_code"])
        fitness, complexity = np.ones(len(countries)), np.ones(len(codes))
        for _ in range(rounds):
            fitter = np.bincount(country, weights=complexity[code])
            harder = 1 / np.bincount(code, weights=1 / fitness[country])
            fitness, complexity = fitter / fitter.mean(), harder / harder.mean()
        found = [
            pd.DataFrame({"kind": "country", "name": countries, "n": np.bincount(country), "score": fitness}),
            pd.DataFrame({"kind": "commodity", "name": codes, "n": np.bincount(code), "score": complexity}),
        ]
        return pd.concat(found).assign(year=made["year"].iloc[0])

    return score


def fitness_and_complexity(advantages: DataFrame, rounds: int = 20) -> DataFrame:
    """Fitness of countries and complexity of commodities, year by year.

    Takes the result of :func:`comparative_advantage`. A country makes what it
    has an advantage in. It is fit if it makes many complex commodities; a
    commodity is complex if few and only fit countries make it. Returns
    ``(year, kind, name, n, score)``, kind ``country`` or ``commodity``, n the
    number of its partners. A year's group holds at most one row for each
    country and code, however many trade rows there are.
    """
    made = advantages.where(F.col("rca") >= 1 - 1e-9).select("year", "country", "comm_code")
    return made.groupBy("year").applyInPandas(
        _fitness_of_year(rounds), "year int, kind string, name string, n long, score double"
    )


def trade_price_index(clean: DataFrame) -> DataFrame:
    """Price change against the year before, per country, flow and year.

    A price is value by weight of a commodity code. Laspeyres weighs prices by
    last year's amounts, Paasche by this year's, Fisher is their geometric
    mean. Only codes with a price in both years count.
    """
    keys = [F.lower("country_or_area").alias("country"), F.lower("flow").alias("flow"), "comm_code", "year"]
    prices = (
        clean.where(positive("trade_usd") & positive("weight_kg"))
        .groupBy(*keys)
        .agg(exact_sum("trade_usd").alias("v1"), exact_sum("weight_kg").alias("q1"))
    )
    years = Window.partitionBy("country", "flow", "comm_code").orderBy("year")
    before = F.lag(F.struct("year", "v1", "q1")).over(years)
    matched = prices.withColumn("before", before).where(F.col("before.year") == F.col("year") - 1)
    v0, q0, v1, q1 = F.col("before.v1"), F.col("before.q1"), F.col("v1"), F.col("q1")
    return (
        matched.groupBy("country", "flow", "year")
        .agg(
            F.count(F.lit(1)).alias("n_commodities"),
            (F.sum(v1 / q1 * q0) / F.sum(v0)).alias("laspeyres"),
            (F.sum(v1) / F.sum(v0 / q0 * q1)).alias("paasche"),
        )
        .withColumn("fisher", F.sqrt(F.col("laspeyres") * F.col("paasche")))
    )


def mark_restated(rows: DataFrame, **landed_before: Column) -> DataFrame:
    """``rows`` plus ``restated_by``, the latest revision file that replaces the row, or null.

    Rows carry the name and landing time of their file. A revision, a file
    whose name starts with ``revision_``, replaces the rows of earlier files
    with the same year, code, country and flow; the last two ignore case.
    Each further name adds a column like ``restated_by`` that only counts
    revisions which landed before the given time.
    """
    counted = {"restated_by": F.lit(True)} | {name: F.col("file_time") < time for name, time in landed_before.items()}
    landed = F.struct("file_time", "file_name")
    same = {"_country": F.lower("country_or_area"), "_flow": F.lower("flow")}
    keys = ["year", "comm_code", *same]
    rows = rows.withColumns(same)
    revisions = (
        rows.where(F.substring_index("file_name", "/", -1).startswith("revision_"))
        .groupBy(*keys)
        .agg(*(F.max(F.when(counts, landed)).alias(f"_{name}") for name, counts in counted.items()))
    )
    return (
        rows.join(revisions, keys, "left")
        .withColumns({name: F.when(F.col(f"_{name}") > landed, F.col(f"_{name}.file_name")) for name in counted})
        .drop(*(f"_{name}" for name in counted), *same)
    )


def write_current_table(spark: SparkSession, lines: DataFrame, output: str) -> dict[str, str]:
    """Write the trade table as it stands after all restatements; returns the paths.

    ``lines`` has file_name, line_no, value and file_time. ``current`` is
    partitioned by year, ``restated`` lists every replaced row with the
    revision that replaced it, ``rejected`` the files set aside for malformed
    lines, which neither add nor replace anything. A rerun replaces all three.
    """
    kinds = staged(parse_all(with_kind(lines)))
    rejected = rejected_files(kinds)
    rows = kinds.where(F.col("kind") == DATA).join(rejected.select("file_name"), "file_name", "left_anti")
    marked = staged(mark_restated(rows))  # read by both outputs
    paths = {name: f"{output}/{name}" for name in ("current", "restated", "rejected")}
    current = marked.where(F.col("restated_by").isNull()).select("file_name", "line_no", *TRADE_COLUMNS)
    write_by_year(current, paths["current"])
    restated = marked.where(F.col("restated_by").isNotNull()).select("file_name", "line_no", "restated_by")
    restated.write.mode("overwrite").parquet(paths["restated"])
    rejected.write.mode("overwrite").parquet(paths["rejected"])
    return paths
