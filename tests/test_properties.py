"""Results ignore row order, partitioning and lines that carry no data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.golden import GOLDEN_LINES, HEADER, lines_frame
from tradelens.operators import clean_records, top_by
from tradelens.plans import reports
from tradelens.plans.lines import ingest_lines

REPORTS = [
    "country_transaction_count",
    "transactions_per_year",
    "transactions_per_year_flow",
    "avg_trade_per_year",
    "avg_trade_by_unit_year_category",
    "top_commodity_per_flow",
    "top_commodity_per_year_unit",
    "top_commodity_by_value_per_country_year",
    "weight_per_commodity_flow",
]


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return clean_records(spark.read.parquet(f"{data_root}/sf0.001/trade_records.parquet")).cache()


@pytest.mark.parametrize("name", REPORTS)
def test_partitioning_does_not_change_results(sample, name):
    report = getattr(reports, name)
    base = _bag(report(sample))
    for n in (1, 3, 17):
        assert _bag(report(sample.repartition(n))) == base


def test_noise_lines_change_nothing(spark):
    noisy = [HEADER, ""] + GOLDEN_LINES + ["", HEADER, "Z;2016;TOTAL;ALL;Export;1;2;u;3;c", ""]
    a, _ = ingest_lines(lines_frame(spark, GOLDEN_LINES))
    b, _ = ingest_lines(lines_frame(spark, noisy))
    for name in REPORTS:
        assert _bag(getattr(reports, name)(a)) == _bag(getattr(reports, name)(b)), name


def test_flow_counts_sum_to_year_counts(sample):
    per_flow = reports.transactions_per_year_flow(sample).groupBy("year").sum("n")
    assert _bag(per_flow) == _bag(reports.transactions_per_year(sample))


def test_country_counts_sum_to_all_rows(sample):
    total = reports.transactions_per_country(sample).groupBy().sum("n").collect()[0][0]
    assert total == sample.count()


def test_brazil_export_means_match_all_country_report(spark):
    rows, _ = ingest_lines(lines_frame(spark, GOLDEN_LINES))
    wide = reports.avg_trade_by_country_flow_unit_year_category(rows).where(
        "country_or_area = 'Brazil' AND flow = 'Export'"
    ).drop("country_or_area", "flow")
    assert _bag(wide) == _bag(reports.avg_trade_by_unit_year_category(rows.where("country_or_area = 'Brazil'")))


measure = st.one_of(
    st.sampled_from([0.0, 1.0, 2.0, float("nan"), float("inf")]),
    st.integers(0, 5).map(float),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.sampled_from(["a", "b", "B", "é", ""]), measure), min_size=1, max_size=30))
def test_top_by_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, label string, m double")
    got = dict((k, l) for k, l in top_by(df, ["k"], "label", "m").collect())

    def rank(r):
        value = r[2]
        # NaN loses to any number; larger values win; ties go to the smaller UTF-8 label.
        return (value != value, -value if value == value else 0.0, r[1].encode("utf-8"))

    want = {}
    for r in rows:
        if r[0] not in want or rank(r) < rank(want[r[0]]):
            want[r[0]] = r
    assert got == {k: r[1] for k, r in want.items()}


def test_sums_and_means_survive_decimal_overflow(spark):
    from tradelens.operators import mean_by, sum_by

    # Made-up values whose decimal total passes 38 digits but whose double total is fine.
    df = spark.createDataFrame([("a", 9e27), ("a", 9e27), ("b", 1.25), ("b", 1.0)], "k string, m double")
    assert dict(sum_by(df, ["k"], "m", "t").collect()) == {"a": 1.8e28, "b": 2.25}
    assert dict(mean_by(df, ["k"], "m", "avg").collect()) == {"a": 9e27, "b": 1.13}
