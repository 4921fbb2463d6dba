"""The trade reports, each a function from the cleaned trade table to a DataFrame.

Every report takes rows as :func:`tradelens.operators.clean_records` leaves
them (or as ingest produces them, which is the same shape plus the source
position) and returns typed columns. Text layouts and output order belong to
the sinks in :mod:`tradelens.plans.export`.

Strings group exactly (case-sensitive, untrimmed) even where a filter ignores
case, and every aggregate is grouped, so no matching rows means no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators import count_by, matches_ignoring_case, mean_by, sum_by, top_by
from tradelens.operators.aggregate import exact_sum
from tradelens.operators.top import top_by_total
from tradelens.schema import TRADE_COLUMNS

DEFAULT_COUNTRY = "Brazil"
DEFAULT_FLOW = "Export"


# --- selections -------------------------------------------------------------


def country_flow_rows(
    clean: DataFrame, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW
) -> DataFrame:
    """Rows of one country and flow, both matched ignoring case, all ten columns."""
    return clean.where(
        matches_ignoring_case("country_or_area", country) & matches_ignoring_case("flow", flow)
    ).select(*TRADE_COLUMNS)


# --- counts -----------------------------------------------------------------


def country_transaction_count(clean: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Rows of one country (matched ignoring case), counted per exact spelling."""
    kept = clean.where(matches_ignoring_case("country_or_area", country))
    return count_by(kept, ["country_or_area"])


def transactions_per_country(clean: DataFrame) -> DataFrame:
    """Rows per exact country spelling."""
    return count_by(clean, ["country_or_area"])


def transactions_per_year(clean: DataFrame) -> DataFrame:
    """Rows per year."""
    return count_by(clean, ["year"])


def transactions_per_year_flow(clean: DataFrame) -> DataFrame:
    """Rows per year and exact flow spelling."""
    return count_by(clean, ["year", "flow"])


def transactions_per_country_year_flow(clean: DataFrame) -> DataFrame:
    """Rows per country, year and flow."""
    return count_by(clean, ["country_or_area", "year", "flow"])


# --- sums -------------------------------------------------------------------


def trade_value_per_country_year(clean: DataFrame) -> DataFrame:
    """Total trade value per country and year, all flows together."""
    return sum_by(clean, ["country_or_area", "year"], "trade_usd", "total_trade_usd")


def weight_per_commodity_flow(clean: DataFrame, year: int | None = None) -> DataFrame:
    """Total weight per commodity and flow, over all years or one year.

    This is the stage table of the top-commodity-per-flow report.
    """
    rows = clean if year is None else clean.where(F.col("year") == year)
    return sum_by(rows, ["commodity", "flow"], "weight_kg", "total_weight_kg")


def weight_per_commodity_flow_year(clean: DataFrame) -> DataFrame:
    """Total weight per commodity, flow and year."""
    return sum_by(clean, ["commodity", "flow", "year"], "weight_kg", "total_weight_kg")


def trade_balance_per_country_year(clean: DataFrame) -> DataFrame:
    """Exports, imports and their balance per country and year.

    Exports are the flows ``Export`` and ``Re-Export``, imports ``Import`` and
    ``Re-Import``, each matched ignoring case without trimming, like every
    other flow filter; rows of any other flow spelling count in neither. One
    grouped aggregate with conditional sums, so one shuffle.
    """
    flow = F.lower(F.col("flow"))
    exported = F.when(flow.isin("export", "re-export"), F.col("trade_usd"))
    imported = F.when(flow.isin("import", "re-import"), F.col("trade_usd"))
    signed = F.coalesce(exported, -imported)  # so the balance is exact and rounded once
    return clean.select(
        "country_or_area", "year", exported.alias("_export"), imported.alias("_import"), signed.alias("_signed")
    ).groupBy("country_or_area", "year").agg(
        F.coalesce(exact_sum("_export"), F.lit(0.0)).alias("export_usd"),
        F.coalesce(exact_sum("_import"), F.lit(0.0)).alias("import_usd"),
        F.coalesce(exact_sum("_signed"), F.lit(0.0)).alias("balance_usd"),
    )


# --- means ------------------------------------------------------------------


def avg_trade_per_year(clean: DataFrame) -> DataFrame:
    """Mean trade value per year, two decimals half-up."""
    return mean_by(clean, ["year"], "trade_usd", "avg_trade_usd")


def avg_trade_per_year_flow(clean: DataFrame) -> DataFrame:
    """Mean trade value per year and flow, two decimals half-up."""
    return mean_by(clean, ["year", "flow"], "trade_usd", "avg_trade_usd")


def avg_trade_by_unit_year_category(
    clean: DataFrame, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW
) -> DataFrame:
    """Mean trade value of one country's flow per unit, year and category."""
    kept = country_flow_rows(clean, country, flow)
    return mean_by(kept, ["quantity_name", "year", "category"], "trade_usd", "avg_trade_usd")


def avg_trade_by_country_flow_unit_year_category(clean: DataFrame) -> DataFrame:
    """The unit-year-category means for every country and flow at once."""
    return mean_by(
        clean,
        ["country_or_area", "flow", "quantity_name", "year", "category"],
        "trade_usd",
        "avg_trade_usd",
    )


# --- leaders ----------------------------------------------------------------


def top_commodity_per_flow(clean: DataFrame, year: int | None = None) -> DataFrame:
    """Per flow, the commodity with the largest total weight (one year or all)."""
    totals = weight_per_commodity_flow(clean, year)
    return top_by(totals, ["flow"], "commodity", "total_weight_kg", one_row_per_label=True)


def top_commodity_per_year_unit(clean: DataFrame) -> DataFrame:
    """Per year and unit, the commodity on the single row with the largest trade value."""
    return top_by(clean, ["year", "quantity_name"], "commodity", "trade_usd")


def top_trade_row_commodity_per_year(clean: DataFrame) -> DataFrame:
    """Per year, the commodity on the most valuable row and that row's value."""
    return top_by(clean, ["year"], "commodity", "trade_usd", "max_trade_usd")


def top_commodity_by_value_per_flow(clean: DataFrame) -> DataFrame:
    """Per flow, the commodity with the largest total trade value, and the total."""
    return top_by_total(
        clean, ["flow"], "commodity", "trade_usd", "total_trade_usd", keep_total=True
    )


def top_commodity_by_value_per_country_year(clean: DataFrame) -> DataFrame:
    """Per country and year, the commodity with the largest total trade value."""
    return top_by_total(
        clean,
        ["country_or_area", "year"],
        "commodity",
        "trade_usd",
        "total_trade_usd",
        keep_total=True,
    )


def top_country_by_value_per_year_flow(clean: DataFrame) -> DataFrame:
    """Per year and flow, the country spelling with the largest total trade value."""
    return top_by_total(
        clean,
        ["year", "flow"],
        "country_or_area",
        "trade_usd",
        "total_trade_usd",
        keep_total=True,
    )


def top_commodity_by_weight_per_year_flow(clean: DataFrame) -> DataFrame:
    """Per year and flow, the commodity with the largest total weight, and the total."""
    totals = weight_per_commodity_flow_year(clean)
    return top_by(
        totals, ["year", "flow"], "commodity", "total_weight_kg", "total_weight_kg",
        one_row_per_label=True,
    )
