"""Repaired files, harmonized names and estimated weights on small made-up inputs."""

import random
from collections import Counter, defaultdict
from statistics import median

import pytest

from tests.golden import HEADER, lines_frame
from tradelens.plans import completion, repairs
from tradelens.plans.lines import ingest_lines

GOOD = "Chile;2016;01;x;Export;1;2;u;3;c"


def recovered(spark, lines, run_dir):
    """Line number to fields of the repaired lines, and the numbers of those that are still invalid."""
    paths = repairs.write_repaired_files(spark, lines_frame(spark, lines), run_dir)
    rows = spark.read.schema(repairs.RECOVERED_SCHEMA).parquet(paths["recovered"]).where("repaired").collect()
    still = spark.read.parquet(paths["invalid"]).collect()
    assert all(lines[r.line_no - 1] == r.value for r in still)
    return {r.line_no: r for r in rows}, {r.line_no for r in still}


def test_lines_with_a_plain_meaning_are_repaired(spark, run_dir):
    # Damaged on purpose: each line with what it should read as, or None.
    cases = [
        ('Chile;2016;01;"Nuts; shelled";Export;1;2;u;3;c', {"commodity": "Nuts; shelled", "category": "c"}),
        ('"Chile";"2016";01;"a"b;c";Export;"1,5";2;u;3;c', {"country_or_area": "Chile", "commodity": 'a"b;c', "trade_usd": 1.5}),
        ('Chile; 2016 ;01;"x;Export;1;2;u;3;c', {"year": 2016, "commodity": '"x'}),
        ("Chile;2016;01;x;Export;1;2;u;3;", {"category": "", "quantity": 3.0}),
        (";2016;01;;Export;   ;2,25;u;;;;", {"country_or_area": "", "trade_usd": 0.0, "weight_kg": 2.25, "quantity": 0.0}),
        ("Chile;2016;01;x;Export;1,500;2;u;3;c", None),
        ("Chile;2016;01;x;Export;1,000,5;2;u;3;c", None),
        ("Chile;2016;01;x;Export;1;2;u;3", None),
        ("Chile;;01;x;Export;1;2;u;3;c", None),
        ("Chile;99999999999;01;x;Export;1;2;u;3;c", None),
        ("   ", None),
        (HEADER.upper(), None),
    ]
    rows, still = recovered(spark, [GOOD, *(line for line, _ in cases)], run_dir)
    for number, (line, want) in enumerate(cases, 2):
        assert (number in still) == (want is None), line
        assert want is None or want.items() <= rows[number].asDict().items(), line
    assert len(rows) + len(still) == len(cases)


def test_subtotals_and_headers_give_no_row_when_repaired(spark, run_dir):
    quoted_header = ";".join(f'"{name}"' for name in HEADER.split(";"))
    assert recovered(spark, ["Chile; 2016;TOTAL;x;Export;1;2;u;3;c", quoted_header], run_dir) == ({}, set())


def test_every_line_is_ingested_or_recovered_once(spark, run_dir):
    sound = lines_frame(spark, [HEADER, GOOD, GOOD], "a.csv")
    broken = lines_frame(spark, [GOOD, "broken", "Chile; 2016;01;x;Export;1;2;u;3;c", ""], "b.csv")
    lines = sound.unionByName(broken)
    for _ in range(2):  # a rerun replaces what the first run wrote
        paths = repairs.write_repaired_files(spark, lines, run_dir)
        got = spark.read.parquet(paths["recovered"]).collect()
        assert sorted((r.file_name, r.line_no, r.repaired) for r in got) == [("b.csv", 1, False), ("b.csv", 3, True)]
    ingested, _ = ingest_lines(lines)
    assert {r.file_name for r in ingested.collect()} == {"a.csv"}
    nothing = repairs.write_repaired_files(spark, sound, run_dir)
    assert spark.read.schema(repairs.RECOVERED_SCHEMA).parquet(nothing["recovered"]).isEmpty()


def test_names_get_their_usual_spelling_once_and_for_all(spark, run_dir):
    countries = ["Chile"] * 3 + ["CHILE", "chile\t", " Chile", "Peru ", "PERU", "", "  ", "Côte", "Cote"]
    lines = [GOOD.replace("Chile", c) for c in countries]
    rows, _ = ingest_lines(lines_frame(spark, lines))
    paths = completion.write_harmonized_table(spark, rows, f"{run_dir}/first")
    table = spark.read.parquet(paths["table"])
    got = {r.line_no: r.country_or_area for r in table.collect()}
    assert [got[n] for n in sorted(got)] == ["Chile"] * 6 + ["PERU"] * 2 + ["", "", "Côte", "Cote"]
    replaced = {(r.column, r.spelling): (r.usual, r.n_rows) for r in spark.read.parquet(paths["replaced"]).collect()}
    changed = {"CHILE": "Chile", "chile\t": "Chile", " Chile": "Chile", "Peru ": "PERU", "  ": ""}
    assert replaced == {("country_or_area", old): (new, 1) for old, new in changed.items()}
    again = completion.write_harmonized_table(spark, table, f"{run_dir}/second")
    assert spark.read.schema(completion.REPLACED_SCHEMA).parquet(again["replaced"]).isEmpty()
    assert sorted(spark.read.parquet(again["table"]).select(table.columns).collect()) == sorted(table.collect())


@pytest.mark.parametrize("scale", [1, 8])
def test_weights_follow_the_median_of_comparable_lines(spark, scale):
    """One code holds most rows; the weights don't depend on the currency, here a power of two."""
    rng = random.Random(4)
    rows = [
        (rng.choice(["big", "big", "big", "b", "c"]), rng.choice([2015, 2016]), rng.choice([0, 1, 2, 3, 7]), rng.choice(["", "0", "5", "6", "NaN"]))
        for _ in range(400)
    ] + [("late", 2015, 2, "8"), ("late", 2016, 3, ""), ("alone", 2016, 3, "")]
    lines = [f"Chile;{year};{code};x;Export;{usd * scale};{kg};u;1;c" for code, year, usd, kg in rows]
    ratios = defaultdict(list)
    for code, year, usd, kg in rows:
        if usd and kg in ("5", "6", "8"):
            ratios[code, year].append(float(kg) / usd)
            ratios[code].append(float(kg) / usd)
    got = {r.line_no: r for r in completion.estimate_weights(lines_frame(spark, lines)).collect()}
    assert len(got) == len(rows)
    for number, (code, year, usd, kg) in enumerate(rows, 1):
        row = got[number]
        if kg:
            assert row.basis == "reported" and repr(row.weight_kg) == repr(float(kg))
        elif not usd or code not in ratios:
            assert (row.basis, row.weight_kg) == ("none", None)
        else:
            basis, key = ("year", (code, year)) if (code, year) in ratios else ("all_years", code)
            assert row.basis == basis and row.weight_kg == pytest.approx(usd * median(ratios[key]))
    assert set(Counter(r.basis for r in got.values())) == {"reported", "none", "year", "all_years"}
