"""Published changes, export opportunities and forecasts on small made-up inputs."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from tradelens.plans import changes, outlook
from tradelens.plans.analyses import write_current_table

DAY_0 = datetime(2016, 1, 1, tzinfo=timezone.utc)


def day(n):
    return DAY_0 + timedelta(days=n)


def landed(spark, files):
    """Lines of made-up files, given as (name, day of landing, [(country, value)])."""
    rows = [(name, n, f"{c};2016;01;x;Export;{usd};1;u;1;c", day(at)) for name, at, lines in files for n, (c, usd) in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, value string, file_time timestamp")


FILES = [
    ("in/a.csv", 1, [("Chile", 1), ("Chile", 1), ("Peru", 2)]),
    ("in/revision_b.csv", 3, [("CHILE", 3)]),
    ("in/c.csv", 4, [("Cuba", 4), ("Cuba", "bad")]),
    ("in/d.csv", 5, [("Peru", 5), ("Cuba", 6)]),
    ("in/revision_e.csv", 6, [("Chile", 7), ("Peru", 8)]),
]


def current(spark, lines, run_dir):
    path = write_current_table(spark, lines, run_dir)["current"]
    return {(r.file_name, r.line_no) for r in spark.read.parquet(path).collect()}


def applied(spark, table, path):
    for r in spark.read.parquet(path).collect():
        at = r.file_name, r.line_no
        assert (at in table) == (r.change == "removed")
        table = table ^ {at}
    return table


@pytest.mark.parametrize("stops", [[7], [2, 7], [3, 4, 7], [2, 5, 6, 7]])
def test_changes_applied_in_order_give_the_current_table(spark, run_dir, stops):
    lines, table = landed(spark, FILES), set()
    for stop in stops:
        path = changes.publish_changes(spark, lines, f"{run_dir}/changes", until=day(stop))
        table = applied(spark, table, path)
    assert table == current(spark, lines, f"{run_dir}/current") == {("in/d.csv", 2), ("in/revision_e.csv", 1), ("in/revision_e.csv", 2)}
    # Nothing has landed since.
    assert spark.read.parquet(changes.publish_changes(spark, lines, f"{run_dir}/changes")).isEmpty()


def test_a_repeated_run_publishes_nothing_twice(spark, run_dir, monkeypatch):
    lines = landed(spark, FILES)
    with monkeypatch.context() as broken:
        broken.setattr(changes, "table_changes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            changes.publish_changes(spark, lines, run_dir, day(3), day(7))
    first = changes.publish_changes(spark, lines, run_dir, day(3), day(7))
    assert changes.publish_changes(spark, lines, run_dir, day(3)) == first
    assert sorted((r.change, r.file_name, r.line_no) for r in spark.read.parquet(f"{run_dir}/changes_*").collect()) == [
        ("added", "in/d.csv", 2), ("added", "in/revision_e.csv", 1), ("added", "in/revision_e.csv", 2),
        ("removed", "in/a.csv", 1), ("removed", "in/a.csv", 2), ("removed", "in/a.csv", 3),
    ]
    with pytest.raises(ValueError):
        changes.publish_changes(spark, lines, run_dir, day(9), day(8))


def test_opportunities_do_not_depend_on_the_block_size(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(2016, f"c{c}", f"k{k}", 1.0 + c, rng.choice([0.2, 1.0, 3.0])) for c in range(9) for k in range(7) if rng.random() < 0.7]
    rows += [(2017, "c1", "k1", 1.0, 2.0), (2018, "c1", "k1", 1.0, 0.5)]
    makes = {c: {k for y, cc, k, _, rca in rows if y == 2016 and cc == c and rca >= 1} for c in {r[1] for r in rows}}
    made = set().union(*makes.values())
    exports = {(c, k): usd for y, c, k, usd, _ in rows if y == 2016}
    makers = {k: {c for c in makes if k in makes[c]} for k in made}
    near = {(a, b): len(makers[a] & makers[b]) / max(len(makers[a]), len(makers[b])) for a in made for b in made if a != b}
    want = {}
    for c in makes:
        for k in made - makes[c]:
            part = sum(near[k, b] for b in makes[c])
            if part:
                want[c, k] = (exports.get((c, k), 0.0), pytest.approx(part / sum(near[k, b] for b in made if b != k)))
    df = spark.createDataFrame(rows, "year int, country string, comm_code string, export_usd double, rca double")
    assert {(r.country, r.comm_code): (r.export_usd, r.density) for r in outlook.export_opportunities(df).collect()} == want
    import pandas as pd

    found = pd.DataFrame([r for r in rows if r[0] == 2016], columns=["year", "country", "comm_code", "export_usd", "rca"])
    found["made"] = found.pop("rca") >= 1
    monkeypatch.setattr(outlook, "CODES_AT_ONCE", 3)
    blocks = outlook._openings_of_year(found)
    assert {(r.country, r.comm_code): (r.export_usd, r.density) for r in blocks.itertuples()} == want


def test_forecasts_of_a_year_use_earlier_years_only(spark):
    rng = random.Random(6)
    rows = [(c, f, y, rng.lognormvariate(5, 1)) for c in ("Chile", "Peru", "Cuba") for f in ("Export", "Import") for y in range(2008, 2017)]
    rows += [("CHILE", "export", 2010, 3.0), ("New", "Export", 2016, 9.0), ("Old", "Export", 2009, 4.0), ("Odd", "Export", 2016, math.inf)]
    schema = "country_or_area string, flow string, year int, trade_usd double"

    def forecasts(rows):
        got = outlook.forecast_trade_values(spark.createDataFrame(rows, schema)).collect()
        return {(r.country, r.flow, r.year): (r.actual_usd, r.forecast_usd) for r in got}

    first = forecasts(rows)
    other = forecasts([(c, f, y, usd * 50 if y == 2016 else usd) for c, f, y, usd in rows])
    assert len(first) == 15 and all(math.isfinite(f) and f > 0 for _, f in first.values())
    assert ("new", "export", 2016) not in first and first["old", "export", 2016] == (None, pytest.approx(4.0))
    assert first["new", "export", 2017] == (None, pytest.approx(9.0))
    assert {k: f for k, (_, f) in first.items() if k[2] == 2016} == {k: f for k, (_, f) in other.items() if k[2] == 2016}
    assert first["chile", "export", 2016][0] == next(usd for c, f, y, usd in rows if (c, f, y) == ("Chile", "Export", 2016))
    assert forecasts(rows[:0]) == {}
