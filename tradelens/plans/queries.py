"""The named queries, each a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is a folder holding the Parquet tables ``trade_records``,
``trade_lines`` and ``totals_lines``. Queries over ``trade_records`` clean it
first (subtotals dropped, empty strings as ``''``, empty measures as 0.0);
queries over ``trade_lines`` ingest it file by file, setting aside files with a
malformed line; queries over ``totals_lines`` read saved weight-total shards.
Queries that write (stage folders, nightly outputs) do so below the session's
shared work folder and read their results back from storage.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import clean_records
from tradelens.operators.clean import prefilter_ignoring_case
from tradelens.plans import analyses, changes, completion, outlook, repairs, reports
from tradelens.plans.export import TEXT_REPORTS, ReportParameters
from tradelens.plans.jobs import read_nightly_reports, run_chosen_lines, run_nightly_lines, write_by_year
from tradelens.plans.lines import (
    classify_lines,
    ingest_lines,
    invalid_lines,
    landing_delay,
    validate_files,
)
from tradelens.plans.totals import (
    export_weight_totals as _export_totals,
    parse_totals_lines,
    read_weight_totals as _read_totals,
    top_commodity_from_totals as _top_from_totals,
)
from tradelens.schema import INGESTED_SCHEMA
from tradelens.session import new_work_dir
from tradelens.sources import read_totals_lines, read_trade_lines, read_trade_records


def _clean(spark: SparkSession, data_dir: str, matching: dict[str, str] | None = None) -> DataFrame:
    raw = read_trade_records(spark, data_dir)
    if matching:
        raw = prefilter_ignoring_case(raw, matching)
    return clean_records(raw)


BRAZIL = {"country_or_area": "Brazil"}
BRAZIL_EXPORTS = {"country_or_area": "Brazil", "flow": "Export"}


def _ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = ingest_lines(read_trade_lines(spark, data_dir).select("file_name", "line_no", "value"))
    return rows


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trade_lines(spark, data_dir).select("file_name", "line_no", "value")


# --- typed table --------------------------------------------------------------


def clean_trade_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned trade table."""
    return _clean(spark, data_dir)


def brazil_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brazil's export rows, country and flow matched ignoring case."""
    return reports.country_flow_rows(_clean(spark, data_dir, BRAZIL_EXPORTS), "Brazil", "Export")


def country_transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brazil's rows counted per spelling."""
    return reports.country_transaction_count(_clean(spark, data_dir, BRAZIL), "Brazil")


def transactions_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transactions_per_country(_clean(spark, data_dir))


def transactions_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transactions_per_year(_clean(spark, data_dir))


def transactions_per_year_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transactions_per_year_flow(_clean(spark, data_dir))


def transactions_per_country_year_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transactions_per_country_year_flow(_clean(spark, data_dir))


def trade_value_per_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trade_value_per_country_year(_clean(spark, data_dir))


def trade_balance_per_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports, imports and balance per country and year."""
    return reports.trade_balance_per_country_year(_clean(spark, data_dir))


def weight_per_commodity_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weight_per_commodity_flow(_clean(spark, data_dir))


def weight_per_commodity_flow_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weight_per_commodity_flow_year(_clean(spark, data_dir))


def avg_trade_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_trade_per_year(_clean(spark, data_dir))


def avg_trade_per_year_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_trade_per_year_flow(_clean(spark, data_dir))


def avg_trade_by_unit_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_trade_by_unit_year_category(
        _clean(spark, data_dir, BRAZIL_EXPORTS), "Brazil", "Export"
    )


def avg_trade_by_country_flow_unit_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_trade_by_country_flow_unit_year_category(_clean(spark, data_dir))


def top_commodity_per_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_commodity_per_flow(_clean(spark, data_dir))


def top_commodity_per_flow_2016(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_commodity_per_flow(_clean(spark, data_dir), year=2016)


def top_commodity_per_year_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_commodity_per_year_unit(_clean(spark, data_dir))


def top_trade_row_commodity_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_trade_row_commodity_per_year(_clean(spark, data_dir))


def top_commodity_by_value_per_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_commodity_by_value_per_flow(_clean(spark, data_dir))


def top_commodity_by_value_per_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_commodity_by_value_per_country_year(_clean(spark, data_dir))


def top_country_by_value_per_year_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_country_by_value_per_year_flow(_clean(spark, data_dir))


def top_commodity_by_weight_per_year_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_commodity_by_weight_per_year_flow(_clean(spark, data_dir))


# --- landed lines -------------------------------------------------------------


def classify_trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_lines(_lines(spark, data_dir))


def invalid_trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_lines(_lines(spark, data_dir))


def validate_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_files(_lines(spark, data_dir))


def rejected_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files set aside by ingest, with their invalid-line counts."""
    _, bad = ingest_lines(_lines(spark, data_dir))
    return bad


def landing_delay_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingested file: reported years, landing time and delay in years."""
    return landing_delay(read_trade_lines(spark, data_dir))


def ingest_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingested(spark, data_dir)


def repair_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of files that ingest sets aside, recovered in a fresh work folder and read back."""
    paths = repairs.write_repaired_files(spark, _lines(spark, data_dir), new_work_dir(spark, "repaired"))
    schema = repairs.RECOVERED_SCHEMA
    return spark.read.schema(schema).parquet(paths["recovered"]).select(*schema.fieldNames())


def harmonize_trade_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ingested table with one spelling for each name to a fresh work folder and read it back."""
    paths = completion.write_harmonized_table(spark, _ingested(spark, data_dir), new_work_dir(spark, "harmonized"))
    return spark.read.schema(INGESTED_SCHEMA).parquet(paths["table"]).select(*INGESTED_SCHEMA.fieldNames())


def estimate_missing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ingested table with left-out weights estimated to a fresh work folder and read it back."""
    rows, path = completion.estimate_weights(_lines(spark, data_dir)), new_work_dir(spark, "weights")
    write_by_year(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def publish_trade_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish what changed in the current trade table since 2018 to a fresh work folder and read it back."""
    since = datetime(2018, 1, 1, tzinfo=timezone.utc)
    path = changes.publish_changes(spark, read_trade_lines(spark, data_dir), new_work_dir(spark, "changes"), since)
    return spark.read.parquet(path)


def _report_lines(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    return TEXT_REPORTS[report].lines(_ingested(spark, data_dir)).select("line")


def country_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_lines(spark, data_dir, "country_count")


def year_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_lines(spark, data_dir, "year_count")


def top_commodity_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_lines(spark, data_dir, "top_commodity_flow")


def avg_trade_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_lines(spark, data_dir, "avg_trade_year")


def avg_trade_unit_year_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_lines(spark, data_dir, "avg_trade_unit_year_category")


def top_commodity_year_unit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_lines(spark, data_dir, "top_commodity_year_unit")


def year_flow_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_lines(spark, data_dir, "year_flow_count")


def nightly_trade_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job into a fresh work folder and read its report lines back."""
    outputs = run_nightly_lines(spark, _lines(spark, data_dir), new_work_dir(spark, "nightly"))
    return read_nightly_reports(spark, outputs)


def parameter_trade_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reports with parameters, run for Brazil's imports and for 2016."""
    chosen = ReportParameters(year=2016, country="BRAZIL", flow="Import")
    outputs = run_chosen_lines(spark, _lines(spark, data_dir), new_work_dir(spark, "chosen"), chosen)
    return read_nightly_reports(spark, outputs)


# --- weight totals ------------------------------------------------------------


def export_weight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stage lines to a fresh work folder and return them as stored."""
    path = new_work_dir(spark, "weight_totals")
    _export_totals(reports.weight_per_commodity_flow(_clean(spark, data_dir)), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_weight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_totals_lines(read_totals_lines(spark, data_dir))


def top_commodity_from_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top_from_totals(parse_totals_lines(read_totals_lines(spark, data_dir)))


def weight_totals_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the weight totals as text, read them back from storage, return them typed."""
    path = new_work_dir(spark, "weight_totals")
    _export_totals(reports.weight_per_commodity_flow(_clean(spark, data_dir)), path)
    totals, _ = _read_totals(spark, path)
    return totals.select("commodity", "flow", "total_weight_kg")


# --- analyses -----------------------------------------------------------------


def comparative_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each country exports more of than the world does, per year."""
    return analyses.comparative_advantage(_clean(spark, data_dir))


def country_export_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export fitness of every country and year; the commodities' complexities are saved beside it."""
    path = new_work_dir(spark, "fitness")
    scores = analyses.fitness_and_complexity(comparative_advantage(spark, data_dir))
    scores.write.partitionBy("kind").parquet(path)
    return (
        spark.read.parquet(path)
        .where(F.col("kind") == "country")
        .select("year", F.col("name").alias("country"), F.col("n").alias("n_commodities"), F.col("score").alias("fitness"))
    )


def trade_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price change per country, flow and year against the year before."""
    return analyses.trade_price_index(_clean(spark, data_dir))


def export_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each country could export next, per year."""
    return outlook.export_opportunities(comparative_advantage(spark, data_dir))


def forecast_trade_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's trade value per country and flow, and the latest year's as a test."""
    return outlook.forecast_trade_values(_clean(spark, data_dir))


def current_trade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trade table after all restatements to a fresh work folder and read it back."""
    paths = analyses.write_current_table(spark, read_trade_lines(spark, data_dir), new_work_dir(spark, "current"))
    return spark.read.schema(INGESTED_SCHEMA).parquet(paths["current"]).select(*INGESTED_SCHEMA.fieldNames())
