"""Looking ahead: what countries could export next, and next year's trade values."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.operators.aggregate import exact_sum
from tradelens.plans.analyses import positive
from tradelens.session import staged

CODES_AT_ONCE = 1024
# How much a year counts against the year after it.
DECAYS = [0.5, 0.6, 0.7, 0.8, 0.9, 1.0]
LOG_RANGE = (-708.0, 709.0)  # logarithms whose powers are ordinary doubles


def _openings_of_year(found: pd.DataFrame) -> pd.DataFrame:
    makes_any = found.groupby("comm_code")["made"].transform("any")
    found = found[makes_any].sort_values(["country", "comm_code"])
    country, countries = pd.factorize(found["country"])
    code, codes = pd.factorize(found["comm_code"])
    makes, exports = np.zeros((2, len(countries), len(codes)))
    makes[country, code], exports[country, code] = found["made"], found["export_usd"]
    makers = makes.sum(axis=0)
    parts = []
    for start in range(0, len(codes), CODES_AT_ONCE):
        block = slice(start, start + CODES_AT_ONCE)
        proximity = makes.T @ makes[:, block] / np.maximum(makers[:, None], makers[block])
        np.fill_diagonal(proximity[block], 0)
        near = makes @ proximity
        row, column = np.nonzero((near > 0) & (makes[:, block] == 0))
        density = np.minimum(near[row, column] / proximity.sum(axis=0)[column], 1)
        column += start
        parts.append(
            pd.DataFrame({"country": countries[row], "comm_code": codes[column], "export_usd": exports[row, column], "density": density})
        )
    columns = ["year", "country", "comm_code", "export_usd", "density"]
    return pd.concat(parts).assign(year=found["year"].iloc[0])[columns] if parts else pd.DataFrame(columns=columns)


def export_opportunities(advantages: DataFrame) -> DataFrame:
    """Commodities that a country doesn't export competitively yet, but that go with those it does.

    Takes the result of ``analyses.comparative_advantage``. A country makes what
    it has an advantage in. Two commodities are as close as the share of
    countries making one that also make the other, the smaller of both shares.
    ``density`` is the part of a commodity's closeness to all others that falls
    on what the country makes. Returns year, country, comm_code, export_usd
    and density, where that is above zero. A year's group holds at most one row for
    each country and code, however many trade rows there are.
    """
    made = advantages.select("year", "country", "comm_code", "export_usd", (F.col("rca") >= 1 - 1e-9).alias("made"))
    return made.groupBy("year").applyInPandas(
        _openings_of_year, "year int, country string, comm_code string, export_usd double, density double"
    )


def _smoothed(history: Column, year: Column, decay: Column) -> Column:
    """The mean logarithm of the years before ``year``, recent ones weighing more; null if there are none."""
    past = F.filter(history, lambda h: h["year"] < year)
    newest = F.array_max(F.transform(past, lambda h: h["year"]))
    weighed = F.transform(past, lambda h: F.struct(F.pow(decay, newest - h["year"]).alias("w"), h["log"].alias("log")))
    total = F.aggregate(weighed, F.lit(0.0), lambda s, h: s + h["w"] * h["log"])
    return F.when(F.size(past) > 0, total / F.aggregate(weighed, F.lit(0.0), lambda s, h: s + h["w"]))


def forecast_trade_values(clean: DataFrame) -> DataFrame:
    """Each country's trade value per flow for the coming year, and for the latest one as a test.

    A forecast is a geometric mean of the earlier years in which a year counts
    less the older it is. How much less is chosen for each forecast year: by how
    well it would have forecast all years before that one. So a forecast
    depends on earlier years only. Countries and flows are told apart in lower
    case. Returns country, flow, year, actual_usd (null if there is no trade)
    and forecast_usd. Values that are zero or not finite don't count.
    """
    sums = (
        clean.where(positive("trade_usd"))
        .groupBy(F.lower("country_or_area").alias("country"), F.lower("flow").alias("flow"), "year")
        .agg(exact_sum("trade_usd").alias("usd"))
    )
    logs = F.greatest(F.least(F.ln("usd"), F.lit(LOG_RANGE[1])), F.lit(LOG_RANGE[0]))
    # One row for each series; its history has one entry for each year at most.
    series = staged(
        sums.groupBy("country", "flow").agg(F.sort_array(F.collect_list(F.struct("year", "usd", logs.alias("log")))).alias("history"))
    )
    latest = series.agg(F.max(F.element_at("history", -1)["year"])).first()[0]
    if latest is None:
        latest = 0  # no trade, so no series either
    targets = F.array(F.lit(latest), F.lit(latest + 1))

    decays = F.explode(F.array(*map(F.lit, DECAYS))).alias("decay")
    tested = series.select("history", F.explode("history").alias("h")).select("history", "h", decays)
    errors = tested.select("decay", F.col("h.year").alias("tested"), F.abs(_smoothed(F.col("history"), F.col("h.year"), F.col("decay")) - F.col("h.log")).alias("error"))
    chosen = (
        errors.select("decay", "error", "tested", F.explode(targets).alias("year"))
        .groupBy("year", "decay")
        .agg(F.coalesce(F.avg(F.when(F.col("tested") < F.col("year"), F.col("error"))), F.lit(0.0)).alias("error"))
        .groupBy("year")
        .agg(F.min_by("decay", F.struct("error", "decay")).alias("decay"))
    )
    actual = F.filter("history", lambda h: h["year"] == F.col("year"))
    return (
        series.withColumn("year", F.explode(targets))
        .join(chosen, "year")
        .select(
            "country", "flow", "year", F.get(actual, F.lit(0))["usd"].alias("actual_usd"),
            F.exp(_smoothed(F.col("history"), F.col("year"), F.col("decay"))).alias("forecast_usd"),
        )
        .where(F.col("forecast_usd").isNotNull())
    )
