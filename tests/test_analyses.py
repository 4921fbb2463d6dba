"""Analyses on small made-up inputs."""

import pytest

from tradelens.plans.analyses import fitness_and_complexity, write_current_table


def test_fitness_follows_its_definition(spark):
    made = {"a": "xyz", "b": "xy", "c": "x"}
    rows = [(2016, c, k, 1.0) for c, codes in made.items() for k in codes] + [(2016, "c", "z", 0.9), (2017, "a", "x", 1.0)]
    found = fitness_and_complexity(spark.createDataFrame(rows, "year int, country string, comm_code string, rca double"))
    got = {(r.year, r.kind, r.name): (r.n, r.score) for r in found.collect()}
    fitness, complexity = dict.fromkeys(made, 1.0), dict.fromkeys("xyz", 1.0)
    for _ in range(20):
        fitter = {c: sum(complexity[k] for k in codes) for c, codes in made.items()}
        harder = {k: 1 / sum(1 / fitness[c] for c in made if k in made[c]) for k in "xyz"}
        fitness = {c: 3 * v / sum(fitter.values()) for c, v in fitter.items()}
        complexity = {k: 3 * v / sum(harder.values()) for k, v in harder.items()}
    for c, codes in made.items():
        assert got[2016, "country", c] == (len(codes), pytest.approx(fitness[c]))
    for k, v in complexity.items():
        assert got[2016, "commodity", k][1] == pytest.approx(v)
    assert got[2017, "country", "a"] == (1, 1.0)


def test_later_revisions_replace_rows_and_are_listed(spark, run_dir):
    def line(usd, country="Chile"):
        return f"{country};2016;01;x;Export;{usd};1;u;1;c"

    files = [
        ("in/plain.csv", 1, [line(1), line(1), line(2, "Peru")]),
        ("in/revision_1.csv", 2, [line(3, "CHILE")]),
        ("in/revision_2.csv", 2, [line(4), line(5)]),
        ("in/revision_3.csv", 3, [line(6, "Peru"), "broken"]),
        ("in/late.csv", 4, [line(7)]),
    ]
    rows = [(name, n, text, day) for name, day, lines in files for n, text in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string, day int")
    lines = lines.selectExpr("file_name", "line_no", "value", "timestamp_seconds(day * 86400) AS file_time")
    for _ in range(2):  # a rerun replaces what the first run wrote
        paths = write_current_table(spark, lines, run_dir)
        assert sorted(r.trade_usd for r in spark.read.parquet(paths["current"]).collect()) == [2, 4, 5, 7]
        restated = {(r.file_name, r.line_no): r.restated_by for r in spark.read.parquet(paths["restated"]).collect()}
        assert restated == dict.fromkeys([("in/plain.csv", 1), ("in/plain.csv", 2), ("in/revision_1.csv", 1)], "in/revision_2.csv")
        assert [r.file_name for r in spark.read.parquet(paths["rejected"]).collect()] == ["in/revision_3.csv"]
