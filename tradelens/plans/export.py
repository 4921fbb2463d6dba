"""Text layouts of the seven classic reports and the text sink.

Each report becomes one ``line`` column in the layout its consumers parse:
``key<TAB>value`` with no header or quoting. Lines are ordered by the report's
key in the sink only: counts and means keyed by year sort numerically, the
unit-year-category report by its three columns, and the others in binary
order of the line itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions import two_decimals_text
from tradelens.plans import reports

TAB = "\t"


def _text(c: str) -> Column:
    return F.col(c).cast("string")


@dataclass(frozen=True)
class TextReport:
    """A report, its line layout and the columns its lines are ordered by."""

    name: str
    compute: Callable[[DataFrame], DataFrame]
    line: Callable[[], Column]
    order: tuple[str, ...] = ("line",)

    def lines(self, clean: DataFrame) -> DataFrame:
        """Report lines with their ordering columns (``line`` first)."""
        result = self.compute(clean)
        extra = [c for c in self.order if c != "line"]
        return result.select(self.line().alias("line"), *extra)

    def write(self, clean: DataFrame, path: str) -> None:
        """Write the report's lines in their order as a text folder at ``path``, replacing it."""
        write_lines(self.lines(clean), path, self.order)


COUNTRY_COUNT = TextReport(
    "country_count",
    reports.country_transaction_count,
    lambda: F.concat(F.col("country_or_area"), F.lit(TAB), _text("n")),
)
YEAR_COUNT = TextReport(
    "year_count",
    reports.transactions_per_year,
    lambda: F.concat(_text("year"), F.lit(TAB), _text("n")),
    ("year",),
)
TOP_COMMODITY_FLOW = TextReport(
    "top_commodity_flow",
    reports.top_commodity_per_flow,
    lambda: F.concat(F.col("flow"), F.lit(TAB), F.col("commodity")),
)
AVG_TRADE_YEAR = TextReport(
    "avg_trade_year",
    reports.avg_trade_per_year,
    lambda: F.concat(_text("year"), F.lit(TAB), two_decimals_text(F.col("avg_trade_usd"))),
    ("year",),
)
AVG_TRADE_UNIT_YEAR_CATEGORY = TextReport(
    "avg_trade_unit_year_category",
    reports.avg_trade_by_unit_year_category,
    lambda: F.concat(
        F.lit("UnitTypeYearCategory{unitType='"),
        F.col("quantity_name"),
        F.lit("', year="),
        _text("year"),
        F.lit(", category='"),
        F.col("category"),
        F.lit("'}"),
        F.lit(TAB),
        two_decimals_text(F.col("avg_trade_usd")),
    ),
    ("quantity_name", "year", "category"),
)
TOP_COMMODITY_YEAR_UNIT = TextReport(
    "top_commodity_year_unit",
    reports.top_commodity_per_year_unit,
    lambda: F.concat(
        _text("year"), F.lit(" "), F.col("quantity_name"), F.lit(TAB), F.col("commodity")
    ),
)
YEAR_FLOW_COUNT = TextReport(
    "year_flow_count",
    reports.transactions_per_year_flow,
    lambda: F.concat(_text("year"), F.lit(" "), F.col("flow"), F.lit(TAB), _text("n")),
)

TEXT_REPORTS: dict[str, TextReport] = {
    r.name: r
    for r in (
        COUNTRY_COUNT,
        YEAR_COUNT,
        TOP_COMMODITY_FLOW,
        AVG_TRADE_YEAR,
        AVG_TRADE_UNIT_YEAR_CATEGORY,
        TOP_COMMODITY_YEAR_UNIT,
        YEAR_FLOW_COUNT,
    )
}


@dataclass(frozen=True)
class ReportParameters:
    """What a run reports on: one year or all, and the country and flow of the reports on one of them."""

    year: int | None = None
    country: str = reports.DEFAULT_COUNTRY
    flow: str = reports.DEFAULT_FLOW


PARAMETER_REPORTS = ("top_commodity_flow", "country_count", "avg_trade_unit_year_category")


def text_reports(p: ReportParameters = ReportParameters()) -> dict[str, TextReport]:
    """The seven reports, with those in ``PARAMETER_REPORTS`` computed for ``p``."""
    computed = (
        lambda clean: reports.top_commodity_per_flow(clean, p.year),
        lambda clean: reports.country_transaction_count(clean, p.country),
        lambda clean: reports.avg_trade_by_unit_year_category(clean, p.country, p.flow),
    )
    return TEXT_REPORTS | {n: replace(TEXT_REPORTS[n], compute=f) for n, f in zip(PARAMETER_REPORTS, computed)}


def write_lines(lines: DataFrame, path: str, order: Sequence[str] = ("line",)) -> None:
    """Write ``line`` as one text file under ``path``, ordered by ``order``, replacing it.

    Report outputs hold one line per group, so a single output task is cheap.
    """
    lines.repartition(1).sortWithinPartitions(*order).select("line").write.mode("overwrite").text(path)
