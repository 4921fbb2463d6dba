"""Batch jobs: landed trade files in, text reports out.

``run_report`` is one report over one input folder, with all-or-nothing
behaviour: any malformed line anywhere fails the run with exit
status 1 and no report; a rerun replaces the previous output; an output path
that overlaps the input is refused. The two-stage top-commodity-per-flow
report also saves its weight totals at ``<output>_intermediate`` and keeps
them.

``run_nightly`` ingests a folder once (files with malformed lines set aside
and listed), stores the typed table partitioned by year in the output folder,
and produces all seven reports from that stored table.

``run_ingest`` stores the typed table and the set-aside files without any
report, ``run_validation`` writes per-file line counts with the exit status
of a run over them, and ``run_top_from_totals`` runs the second stage of the
two-stage report alone, from a saved weight-totals folder.

Command line (``python -m tradelens.plans.jobs`` or ``spark-submit`` of this file)::

    jobs.py REPORT   INPUT OUTPUT [--year Y] [--country C] [--flow F]
    jobs.py nightly  INPUT OUTPUT_ROOT
    jobs.py ingest   INPUT OUTPUT_ROOT
    jobs.py validate INPUT OUTPUT
    jobs.py top_from_totals STAGE OUTPUT

A job refuses options that it has no use for.
"""

from __future__ import annotations

import argparse
import logging
import os
import re
import sys
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.plans import reports
from tradelens.plans.export import (
    PARAMETER_REPORTS,
    TAB,
    TEXT_REPORTS,
    ReportParameters,
    text_reports,
    write_lines,
)
from tradelens.plans.lines import (
    DATA,
    INVALID,
    fail_on_invalid,
    parse_all,
    staged,
    validate_files,
    with_kind,
)
from tradelens.plans.totals import (
    export_weight_totals,
    read_weight_totals,
    top_commodity_from_totals,
)
from tradelens.operators import top_by
from tradelens.schema import INGESTED_SCHEMA
from tradelens.session import work_root
from tradelens.sources import read_landed_lines
from tradelens.sources.landed import attach_line_numbers, read_tagged_lines

log = logging.getLogger(__name__)

INTERMEDIATE_SUFFIX = "_intermediate"


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` with scheme and host, up to its first wildcard.

    Whatever is missing comes from the session's default file system, so a bare
    path and the full address of the same folder compare equal.
    """
    default = spark._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(spark._jsc.hadoopConfiguration())
    scheme, host, rest = re.fullmatch(r"(?:([a-zA-Z][a-zA-Z0-9+.-]*):)?(?://([^/]*))?(.*)", path, re.DOTALL).groups()
    if scheme is None or scheme.lower() == default.getScheme():
        scheme, host = default.getScheme(), host or default.getAuthority()
    rest = re.split(r"[^/]*[*?{\[]", rest)[0]
    local = scheme.lower() == "file"
    return f"{scheme.lower()}://{host or ''}{os.path.realpath(rest) if local else os.path.normpath('/' + rest.lstrip('/'))}"


def paths_overlap(spark: SparkSession, a: str, b: str) -> bool:
    """True when one path is the other or lies inside it."""
    one, two = (full_address(spark, p).rstrip("/") + "/" for p in (a, b))
    return one.startswith(two) or two.startswith(one)


def _refuse_overlap(spark: SparkSession, input_path: str, outputs: list[str]) -> bool:
    for out in outputs:
        if paths_overlap(spark, input_path, out):
            log.error("output %s overlaps input %s; refusing to run", out, input_path)
            return True
    return False


def _top_flow_lines(totals: DataFrame) -> DataFrame:
    best = top_by(totals, ["flow"], "commodity", "total_weight_kg", one_row_per_label=True)
    return best.select(F.concat("flow", F.lit(TAB), "commodity").alias("line"))


def run_report(
    spark: SparkSession, report: str, input_path: str, output_path: str, parameters: ReportParameters = ReportParameters()
) -> int:
    """Run one report over the files below ``input_path``; returns the exit status.

    Output is written only once the whole report is known: a run that fails
    leaves what an earlier one wrote as it was.
    """
    if report not in TEXT_REPORTS:
        raise ValueError(f"unknown report {report!r}; choose from {sorted(TEXT_REPORTS)}")
    intermediate = output_path.rstrip("/") + INTERMEDIATE_SUFFIX
    outputs = [output_path] + ([intermediate] if report == "top_commodity_flow" else [])
    if _refuse_overlap(spark, input_path, outputs):
        return 1
    work_root(spark)  # for the checkpoints below
    layout = text_reports(parameters)[report]
    try:
        rows = fail_on_invalid(read_landed_lines(spark, input_path, with_line_numbers=False))
        if report == "top_commodity_flow":
            # The totals feed both the stage output and the report.
            totals = reports.weight_per_commodity_flow(rows, parameters.year).checkpoint()
            export_weight_totals(totals, intermediate)
            write_lines(_top_flow_lines(totals), output_path)
        else:
            write_lines(layout.lines(rows).checkpoint(), output_path, layout.order)
    except Exception as err:  # the run fails as a whole, whatever the cause
        log.error("report %s over %s failed: %s", report, input_path, _first_line(err))
        return 1
    return 0


def _first_line(err: Exception) -> str:
    text = str(err).strip()
    return text.splitlines()[0] if text else type(err).__name__


@dataclass(frozen=True)
class NightlyOutputs:
    """Where a nightly run put its outputs."""

    table: str
    reports: dict[str, str]
    weight_totals: str
    rejected_files: str
    invalid_lines: str


def nightly_layout(output_root: str, names: Iterable[str] = TEXT_REPORTS) -> NightlyOutputs:
    root = output_root.rstrip("/")
    return NightlyOutputs(
        table=f"{root}/trade_table",
        reports={name: f"{root}/reports/{name}" for name in names},
        weight_totals=f"{root}/reports/top_commodity_flow{INTERMEDIATE_SUFFIX}",
        rejected_files=f"{root}/rejected_files",
        invalid_lines=f"{root}/invalid_lines",
    )


def _store_ingested(spark: SparkSession, parsed: DataFrame, table: str, rejected: str, invalid: str) -> DataFrame:
    """Store parsed lines (file_name, line_no and the columns of ``parse_all``) as ingest outputs.

    ``invalid`` gets the invalid lines (file_name, line_no, value), ``rejected``
    the files that they set aside (file_name, n_invalid), ``table`` the rows of
    all other files, partitioned by year. Each output is replaced on a rerun.
    Returns the typed table as stored.
    """
    parsed.where(F.col("kind") == INVALID).select("file_name", "line_no", "value").write.mode(
        "overwrite"
    ).parquet(invalid)
    spark.read.parquet(invalid).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_invalid")
    ).write.mode("overwrite").parquet(rejected)
    bad = spark.read.parquet(rejected)
    rows = parsed.where(F.col("kind") == DATA).select(*INGESTED_SCHEMA.fieldNames())
    write_by_year(rows.join(bad.select("file_name"), "file_name", "left_anti"), table)
    return spark.read.schema(INGESTED_SCHEMA).parquet(table).select(*INGESTED_SCHEMA.fieldNames())


def write_by_year(rows: DataFrame, table: str) -> None:
    """Write ``rows`` partitioned by year, replacing ``table``.

    The rebalance gathers the rows of a year and splits large years, so files
    follow the data's size, not the number of tasks. Within a file, rows are
    ordered by country: country filters then skip most row groups.
    """
    rows.hint("rebalance", "year").sortWithinPartitions("year", "country_or_area").write.mode(
        "overwrite"
    ).partitionBy("year").parquet(table)


def ingest_lines_to_table(
    spark: SparkSession, lines: DataFrame, table: str, rejected: str, invalid: str
) -> DataFrame:
    """Ingest a lines frame (file_name, line_no, value); see :func:`_store_ingested` for the outputs."""
    return _store_ingested(spark, staged(parse_all(with_kind(lines))), table, rejected, invalid)


def ingest_folder_to_table(
    spark: SparkSession, root: str, table: str, rejected: str, invalid: str
) -> DataFrame:
    """Ingest the files below ``root``; see :func:`_store_ingested` for the outputs.

    The text is read once. Line numbers are worked out from the stored lines,
    which carry their position in the file block.
    """
    parsed = staged(parse_all(with_kind(read_tagged_lines(spark, root))))
    typed = [c for c in parsed.columns if not c.startswith("_")]
    return _store_ingested(spark, attach_line_numbers(parsed, root, keep=typed), table, rejected, invalid)


def run_ingest(spark: SparkSession, input_path: str, output_root: str) -> int:
    """Ingest the files below ``input_path`` into ``<output_root>/{trade_table,rejected_files,invalid_lines}``.

    Files with an invalid line are set aside and listed, not fatal; the
    status is 0 unless the output overlaps the input.
    """
    if _refuse_overlap(spark, input_path, [output_root]):
        return 1
    out = nightly_layout(output_root)
    ingest_folder_to_table(spark, input_path, out.table, out.rejected_files, out.invalid_lines)
    n_rejected = spark.read.parquet(out.rejected_files).count()
    if n_rejected:
        log.warning("%d file(s) held invalid lines and were set aside; see %s", n_rejected, out.rejected_files)
    return 0


def run_validation(spark: SparkSession, input_path: str, output_path: str) -> int:
    """Per-file line counts and status for the files below ``input_path``.

    Writes the validation table (file_name, n_lines, n_data, n_subtotal,
    n_invalid, status) as Parquet and returns 1 when any file holds an
    invalid line, the status a single run over all of them would give.
    """
    if _refuse_overlap(spark, input_path, [output_path]):
        return 1
    validate_files(read_landed_lines(spark, input_path, with_line_numbers=False)).write.mode(
        "overwrite"
    ).parquet(output_path)
    failing = spark.read.parquet(output_path).where(F.col("status") != 0).count()
    if failing:
        log.error("%d file(s) hold invalid lines; see %s", failing, output_path)
    return 1 if failing else 0


def run_top_from_totals(spark: SparkSession, stage_path: str, output_path: str) -> int:
    """Second stage alone: saved weight totals in, per-flow leader lines out.

    Each valid stage line competes on its own; lines that do not read as
    ``commodity<TAB>flow<TAB>total`` are set aside in ``<output>_invalid``
    (file_name, line_no, value) and counted in the log rather than failing
    the run. Returns 1 only when the output overlaps the stage folder or the
    stage cannot be read.
    """
    invalid_path = output_path.rstrip("/") + "_invalid"
    if _refuse_overlap(spark, stage_path, [output_path, invalid_path]):
        return 1
    try:
        totals, invalid = read_weight_totals(spark, stage_path)
        invalid.write.mode("overwrite").parquet(invalid_path)
        best = top_commodity_from_totals(totals)
        lines = best.select(F.concat("flow", F.lit(TAB), "commodity").alias("line"))
        write_lines(lines, output_path)
    except Exception as err:  # the run fails as a whole, whatever the cause
        log.error("second stage over %s failed: %s", stage_path, _first_line(err))
        return 1
    n_invalid = spark.read.parquet(invalid_path).count()
    if n_invalid:
        log.warning("%d stage line(s) could not be read; see %s", n_invalid, invalid_path)
    return 0


def run_nightly_lines(spark: SparkSession, lines: DataFrame, output_root: str) -> NightlyOutputs:
    """Nightly run over a lines frame (file_name, line_no, value)."""
    out = nightly_layout(output_root)
    ingest_lines_to_table(spark, lines, out.table, out.rejected_files, out.invalid_lines)
    write_nightly_reports(spark, out)
    return out


def run_chosen_lines(
    spark: SparkSession, lines: DataFrame, output_root: str, parameters: ReportParameters
) -> NightlyOutputs:
    """The reports that depend on a year, country or flow, over a lines frame, for the given values."""
    out = nightly_layout(output_root, PARAMETER_REPORTS)
    ingest_lines_to_table(spark, lines, out.table, out.rejected_files, out.invalid_lines)
    write_nightly_reports(spark, out, parameters)
    return out


def run_nightly_folder(spark: SparkSession, root: str, output_root: str) -> NightlyOutputs:
    """Nightly run over the files below ``root``."""
    out = nightly_layout(output_root)
    ingest_folder_to_table(spark, root, out.table, out.rejected_files, out.invalid_lines)
    write_nightly_reports(spark, out)
    return out


def write_nightly_reports(
    spark: SparkSession, out: NightlyOutputs, parameters: ReportParameters = ReportParameters()
) -> None:
    """The reports of ``out`` from the stored typed table.

    Ingest parsed the lines once and stored the typed table partitioned by
    year; every report reads that table back, so each costs a pruned
    columnar scan and its lineage starts at the stored table.
    """
    table = spark.read.schema(INGESTED_SCHEMA).parquet(out.table)
    layouts = text_reports(parameters)
    work_root(spark)  # for the checkpoint of the weight totals

    def produce(name: str) -> None:
        if name == "top_commodity_flow":
            totals = reports.weight_per_commodity_flow(table, parameters.year).checkpoint()
            export_weight_totals(totals, out.weight_totals)
            write_lines(_top_flow_lines(totals), out.reports[name])
        else:
            layouts[name].write(table, out.reports[name])

    # The reports are independent jobs over the stored table; submitting them
    # together lets the scheduler overlap their scans and small final stages.
    with ThreadPoolExecutor(max_workers=len(out.reports)) as pool:
        for done in [pool.submit(produce, name) for name in out.reports]:
            done.result()


def run_nightly(spark: SparkSession, input_path: str, output_root: str) -> int:
    """Nightly run over the files below ``input_path``; returns the exit status."""
    if _refuse_overlap(spark, input_path, [output_root]):
        return 1
    run_nightly_folder(spark, input_path, output_root)
    return 0


def read_nightly_reports(spark: SparkSession, outputs: NightlyOutputs) -> DataFrame:
    """All report lines of a nightly run, read back from storage: report, line."""
    parts = [
        spark.read.text(path).select(F.lit(name).alias("report"), F.col("value").alias("line"))
        for name, path in outputs.reports.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# The options that each report takes; all other jobs take none.
REPORT_OPTIONS = {
    "top_commodity_flow": {"year"},
    "country_count": {"country"},
    "avg_trade_unit_year_category": {"country", "flow"},
}


def main(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="jobs.py", description="Trade reports and ingest as batch jobs.")
    parser.add_argument("job", choices=[*TEXT_REPORTS, "nightly", "ingest", "validate", "top_from_totals"])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--year", type=int, help="only this year (top_commodity_flow); all years if not given")
    parser.add_argument("--country", help=f"for reports on one country, ignoring case ({reports.DEFAULT_COUNTRY})")
    parser.add_argument("--flow", help=f"for reports on one flow, ignoring case ({reports.DEFAULT_FLOW})")
    try:
        args = parser.parse_args(argv)
        options = {name: value for name in ("year", "country", "flow") if (value := getattr(args, name)) is not None}
        if unused := options.keys() - REPORT_OPTIONS.get(args.job, set()):
            parser.error(f"{args.job} has no use for {', '.join('--' + name for name in sorted(unused))}")
    except SystemExit as stop:
        return int(stop.code or 0)
    from tradelens.session import build_session

    spark = build_session(f"tradelens-{args.job}")
    jobs = {"nightly": run_nightly, "ingest": run_ingest, "validate": run_validation, "top_from_totals": run_top_from_totals}
    if args.job in jobs:
        return jobs[args.job](spark, args.input, args.output)
    return run_report(spark, args.job, args.input, args.output, ReportParameters(**options))


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
