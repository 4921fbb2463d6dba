"""Report-level edge cases on small made-up inputs."""

import os

from tests.golden import HEADER, lines_frame
from tradelens.functions.text import two_decimals_text
from tradelens.plans import reports
from tradelens.plans.export import TEXT_REPORTS
from tradelens.plans.lines import ingest_lines
from tradelens.plans.totals import export_weight_totals


def _rows(spark, lines):
    rows, _ = ingest_lines(lines_frame(spark, [HEADER] + lines))
    return rows


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_keys_with_equal_jvm_hash_codes_stay_apart(spark):
    # "Aa" and "BB" share a JVM string hash code; so do the (year, category) pairs below.
    rows = _rows(spark, [
        "A;2016;01;Aa;Export;1;10;u;1;c",
        "A;2016;01;BB;Export;1;20;u;1;c",
        "Brazil;2015;01;x;Export;10;1;u;1;ba",
        "Brazil;2016;01;x;Export;30;1;u;1;aa",
    ])
    totals = {(c, f): t for c, f, t in _bag(reports.weight_per_commodity_flow(rows))}
    assert totals[("Aa", "Export")] == 10.0 and totals[("BB", "Export")] == 20.0
    assert _bag(reports.avg_trade_by_unit_year_category(rows)) == [
        ("u", 2015, "ba", 10.0), ("u", 2016, "aa", 30.0)
    ]


def test_tab_in_commodity(spark, run_dir):
    rows = _rows(spark, ["A;2016;01;Te\ta;Export;1;99;u;1;c", "A;2016;01;Tea;Export;1;5;u;1;c"])
    assert _bag(reports.top_commodity_per_flow(rows)) == [("Export", "Te\ta")]
    rejected = export_weight_totals(reports.weight_per_commodity_flow(rows), os.path.join(run_dir, "stage"))
    assert [r.commodity for r in rejected.collect()] == ["Te\ta"]
    written = spark.read.text(os.path.join(run_dir, "stage")).collect()
    assert [r.value for r in written] == ["Tea\tExport\t5.0"]


def test_half_cent_mean_rounds_up(spark):
    rows = _rows(spark, [
        "Brazil;2016;01;x;Export;0.125;1;u;1;c",
        "Brazil;2017;01;x;Export;0.1;1;u;1;c",
        "Brazil;2017;01;x;Export;0.15;1;u;1;c",
    ])
    got = dict(_bag(reports.avg_trade_per_year(rows)))
    # Both means are exactly half a cent as written, so both round up.
    assert got == {2016: 0.13, 2017: 0.13}
    lines = sorted(r.line for r in TEXT_REPORTS["avg_trade_year"].lines(rows).collect())
    assert lines == ["2016\t0.13", "2017\t0.13"]


def test_no_matching_rows_give_no_rows(spark):
    rows = _rows(spark, ["Chile;2016;01;x;Import;1;2;u;3;c"])
    assert rows.count() == 1
    assert reports.country_transaction_count(rows).count() == 0
    assert reports.avg_trade_by_unit_year_category(rows).count() == 0


def test_two_decimals_text_special_values(spark):
    df = spark.createDataFrame([(1e7,), (float("nan"),), (float("inf"),), (0.005,)], "x double")
    assert [r[0] for r in df.select(two_decimals_text(df.x)).collect()] == [
        "10000000.00", "NaN", "Infinity", "0.01"
    ]


def test_mean_is_exact_where_double_arithmetic_falls_short(spark):
    # Made-up values: the mean is exactly 95367.585, but the double mean is 95367.58499999999.
    rows = _rows(spark, ["A;2016;01;x;Export;99428.65;1;u;1;c", "A;2016;01;y;Export;91306.52;1;u;1;c"])
    assert (99428.65 + 91306.52) / 2 < 95367.585
    for n in (1, 2):
        assert _bag(reports.avg_trade_per_year(rows.repartition(n))) == [(2016, 95367.59)]


def test_sums_keep_every_digit(spark):
    rows = _rows(spark, [
        "A;2016;01;low;Import;1;3e-11;u;1;c",
        "A;2016;01;high;Import;1;4e-11;u;1;c",
        "A;2016;01;x;Export;1;3.7199999999999998;u;1;c",
    ])
    got = {r.commodity: r.total_weight_kg for r in reports.weight_per_commodity_flow(rows).collect()}
    assert got == {"low": 3e-11, "high": 4e-11, "x": 3.7199999999999998}
    assert dict(_bag(reports.top_commodity_per_flow(rows)))["Import"] == "high"


def test_mean_is_rounded_once(spark):
    rows = _rows(spark, [
        "A;2016;01;x;Export;0.00499999999999;1;u;1;c",
        "A;2017;01;x;Export;0.005;1;u;1;c",
        "A;2018;01;x;Export;-0.005;1;u;1;c",
        "A;2019;01;x;Export;1e15;1;u;1;c",
    ])
    assert dict(_bag(reports.avg_trade_per_year(rows))) == {2016: 0.0, 2017: 0.01, 2018: -0.01, 2019: 1e15}


def test_balance_is_exact(spark):
    rows = _rows(spark, ["A;2016;01;x;Export;100.10;1;u;1;c", "A;2016;01;x;Import;100.00;1;u;1;c"])
    assert _bag(reports.trade_balance_per_country_year(rows)) == [("A", 2016, 100.1, 100.0, 0.1)]
