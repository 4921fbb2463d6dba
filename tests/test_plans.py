"""Physical plan shape: JVM-only expressions, one shuffle per report, pushed filters."""

import pytest

from tradelens.operators import clean_records
from tradelens.plans import reports
from tradelens.sources import read_trade_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return clean_records(read_trade_records(spark, f"{data_root}/sf0.001"))


ONE_SHUFFLE = [
    "country_transaction_count",
    "transactions_per_year",
    "transactions_per_year_flow",
    "avg_trade_per_year",
    "avg_trade_by_unit_year_category",
    "trade_value_per_country_year",
    "trade_balance_per_country_year",
]


@pytest.mark.parametrize("name", ONE_SHUFFLE)
def test_single_shuffle_and_no_python(spark, clean, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(reports, name)(clean))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [Not(EqualNullSafe(comm_code,TOTAL))" in plan or "EqualNullSafe(comm_code,TOTAL)" in plan
    assert "partial" in plan


@pytest.mark.parametrize("name", ["top_commodity_per_flow", "top_commodity_per_year_unit"])
def test_leaders_have_two_shuffles(spark, clean, name):
    # Totals (or the best row per label) first, by hash; then the pick over those.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(reports, name)(clean))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert plan.count("HashAggregate") == 2 and plan.count("SortAggregate") == 2, plan


def test_column_pruning_and_year_pushdown(spark, clean):
    plan = _plan(reports.top_commodity_per_flow(clean, year=2016))
    assert "ReadSchema: struct<year:int,comm_code:string,commodity:string,flow:string,weight_kg:double>" in plan
    assert "EqualTo(year,2016)" in plan
