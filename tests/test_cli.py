import os

import pytest

from tests.golden import GOLDEN_LINES, write_file
from tradelens.plans import jobs


def test_usage_on_wrong_arguments(capsys):
    assert jobs.main(["year_count"]) == 2
    assert "year_count" in capsys.readouterr().err


def test_command_line_runs_a_report(spark, run_dir):
    src = os.path.join(run_dir, "in")
    write_file(os.path.join(src, "f.csv"), GOLDEN_LINES)
    out = os.path.join(run_dir, "out")
    assert jobs.main(["year_count", src, out]) == 0
    lines = [l for p in sorted(os.listdir(out)) if p.startswith("part-") for l in open(os.path.join(out, p)).read().splitlines()]
    assert lines == ["2015\t3", "2016\t6"]


def test_command_line_takes_a_year_and_a_country(spark, run_dir):
    src, out = os.path.join(run_dir, "in"), os.path.join(run_dir, "out")
    write_file(os.path.join(src, "f.csv"), GOLDEN_LINES)

    def lines():
        return sorted(r.value for r in spark.read.text(out).collect())

    assert jobs.main(["top_commodity_flow", src, out, "--year", "2015"]) == 0
    one_year = lines()
    assert jobs.main(["top_commodity_flow", src, out, "--year", "2015x"]) == 2
    assert lines() == one_year and one_year
    assert jobs.main(["top_commodity_flow", src, out]) == 0
    assert lines() != one_year
    assert jobs.main(["country_count", src, out, "--country", "CHILE"]) == 0
    assert [x.split("\t")[0] for x in lines()] == ["Chile"]


@pytest.mark.parametrize("call", [["year_count", "--year", "2016"], ["nightly", "--country", "Chile"], ["country_count", "--flow", "Import"]])
def test_unused_options_are_refused(run_dir, call):
    out = os.path.join(run_dir, "out")
    assert jobs.main([call[0], run_dir, out, *call[1:]]) == 2
    assert not os.path.exists(out)


def test_unknown_report_is_an_error(spark, run_dir):
    with pytest.raises(ValueError):
        jobs.run_report(spark, "no_such_report", run_dir, os.path.join(run_dir, "out"))


def test_stream_command_line_rejects_unknown_report():
    from tradelens.streaming.__main__ import main

    with pytest.raises(SystemExit):
        main(["report", "no_such_report", "t", "r", "c"])
