import math

import pytest

from tests.golden import HEADER, lines_frame
from tradelens.plans.lines import classify_lines, ingest_lines, validate_files

# Each line is made up for the test; the expected kind and parsed row follow the ingest rules.
KEPT = [
    ("A;2016;01;x;Export;;;u;;c", ("A", 2016, "01", "x", "Export", 0.0, 0.0, "u", 0.0, "c")),
    (";2016;;;;1;2;;3;c", ("", 2016, "", "", "", 1.0, 2.0, "", 3.0, "c")),
    ("A;2016;total;x;Export;1;2;u;3;c", ("A", 2016, "total", "x", "Export", 1.0, 2.0, "u", 3.0, "c")),
    ("A;2016;01;x;Export;1;2;u;3;c;extra", ("A", 2016, "01", "x", "Export", 1.0, 2.0, "u", 3.0, "c")),
    ("A;2016;01;x;Export;1;2;u;3;;extra", ("A", 2016, "01", "x", "Export", 1.0, 2.0, "u", 3.0, "")),
    ("A;+2016;01;x;Export;1e3; 1.5 ;u;-2d;c", ("A", 2016, "01", "x", "Export", 1000.0, 1.5, "u", -2.0, "c")),
    ("Brazil ;2016;01;x;Export;1;2;u;3;c", ("Brazil ", 2016, "01", "x", "Export", 1.0, 2.0, "u", 3.0, "c")),
    ("A;2016;01;x;Export;0x1p3;12f;u;.5;c", ("A", 2016, "01", "x", "Export", 8.0, 12.0, "u", 0.5, "c")),
]

INVALID = [
    "A;2016;01;x;Export;1;2;u;3;",
    "A;;01;x;Export;1;2;u;3;c",
    "A; 2016;01;x;Export;1;2;u;3;c",
    "A;2016;01;x;Export; ;2;u;3;c",
    "A;2016;01;x;Export;1,5;2;u;3;c",
    "A;2016;01;x;Export;inf;2;u;3;c",
    "A;2016;01;x;Export;1;2;u;bad;c",
    "A;2016;TOTAL;x;Export;bad;2;u;3;c",
    'A;2016;01;"x;y";Export;1;2;u;3;c',
    "   ",
    HEADER.upper(),
    "year;country_or_area;comm_code;commodity;flow;trade_usd;weight_kg;quantity_name;quantity;category",
    "A;99999999999;01;x;Export;1;2;u;3;c",
    "A;2016\r;01;x;Export;1;2;u;3;c",
]


def _kinds(spark, lines):
    return [r.kind for r in classify_lines(lines_frame(spark, lines)).orderBy("line_no").collect()]


@pytest.mark.parametrize("line,expected", KEPT)
def test_kept_lines(spark, line, expected):
    rows, bad = ingest_lines(lines_frame(spark, [HEADER, line]))
    assert bad.count() == 0
    got = [tuple(r)[2:] for r in rows.collect()]
    assert got == [expected]


@pytest.mark.parametrize("line", INVALID)
def test_invalid_lines(spark, line):
    assert _kinds(spark, [line]) == ["invalid"]
    rows, bad = ingest_lines(lines_frame(spark, [line, "A;2016;01;x;Export;1;2;u;3;c"]))
    assert rows.count() == 0
    assert [tuple(r) for r in bad.collect()] == [("incoming/2016/golden.csv", 1)]


def test_non_finite_measures_are_kept(spark):
    rows, _ = ingest_lines(lines_frame(spark, ["A;2016;01;x;Export;NaN;Infinity;u;-Infinity;c"]))
    (row,) = rows.collect()
    assert math.isnan(row.trade_usd) and row.weight_kg == math.inf and row.quantity == -math.inf


def test_kind_order(spark):
    lines = ["", HEADER, "A;2016;TOTAL;x;Export;1;2;u;3;c", "A;2016;01;x;Export;1;2;u;3;c", "x"]
    assert _kinds(spark, lines) == ["blank", "header", "subtotal", "data", "invalid"]


def test_validate_files_counts(spark):
    lines = [HEADER, "", "A;2016;TOTAL;x;Export;1;2;u;3;c", "A;2016;01;x;Export;1;2;u;3;c", "bad"]
    good = lines_frame(spark, lines[:-1], "good.csv")
    bad = lines_frame(spark, lines, "bad.csv")
    got = sorted(tuple(r) for r in validate_files(good.unionByName(bad)).collect())
    assert got == [("bad.csv", 5, 1, 1, 1, 1), ("good.csv", 4, 1, 1, 0, 0)]


def test_file_with_invalid_line_is_set_aside_whole(spark):
    good = lines_frame(spark, ["A;2016;01;x;Export;1;2;u;3;c"], "good.csv")
    bad = lines_frame(spark, ["A;2016;01;x;Export;1;2;u;3;c", "A;2016;01;x;Export;1,5;2;u;3;c"], "bad.csv")
    rows, rejected = ingest_lines(good.unionByName(bad))
    assert [r.file_name for r in rows.collect()] == ["good.csv"]
    assert [tuple(r) for r in rejected.collect()] == [("bad.csv", 1)]


def test_empty_input_gives_no_rows(spark):
    rows, _ = ingest_lines(lines_frame(spark, [HEADER]))
    assert rows.count() == 0


def test_case_insensitive_filter_reaches_the_scan(spark, data_root):
    from tradelens.operators.clean import prefilter_ignoring_case
    from tradelens.sources import read_trade_records

    raw = read_trade_records(spark, f"{data_root}/sf0.001")
    shapes = set()
    for country in ("Brazil", "Germany"):
        plan = prefilter_ignoring_case(raw, {"country_or_area": country})._jdf.queryExecution().executedPlan().toString()
        upper, lower = country[0], country[0].lower()
        pushed = f"Or(StringStartsWith(country_or_area,{upper}),StringStartsWith(country_or_area,{lower}))"
        assert pushed in plan, plan
        shapes.add(plan.count("StringStartsWith"))
    assert len(shapes) == 1


def test_long_malformed_number_is_classified_quickly(spark):
    import time

    # A made-up line whose trade value is 100,000 digits and a letter.
    start = time.time()
    assert _kinds(spark, ["A;2016;01;x;Export;" + "1" * 100_000 + "x;2;u;3;c"]) == ["invalid"]
    assert time.time() - start < 20
