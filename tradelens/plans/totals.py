"""The saved weight-totals stage table: export, read-back and second stage.

The two-stage top-commodity-per-flow report keeps its per-(commodity, flow)
weight totals as text lines ``commodity<TAB>flow<TAB>total`` with the total in
the JVM's shortest double text. A tab inside a commodity or flow would shift
the fields, so such groups are not written and are listed as rejected.
Reading splits on tabs, drops trailing empty fields and accepts a line when at
least three fields remain and the third is a JVM ``double``; other lines are
set aside with their file and line number.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import field, is_jvm_double, jvm_double_text, split_fields
from tradelens.operators import top_by
from tradelens.sources import read_landed_lines

log = logging.getLogger(__name__)

TAB = "\t"


def _has_tab() -> F.Column:
    return F.col("commodity").contains(TAB) | F.col("flow").contains(TAB)


def totals_to_lines(totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage lines of the tab-free groups, and the groups rejected for a tab."""
    lines = totals.where(~_has_tab()).select(
        F.concat(
            F.col("commodity"), F.lit(TAB), F.col("flow"), F.lit(TAB),
            jvm_double_text(F.col("total_weight_kg")),
        ).alias("line")
    )
    rejected = totals.where(_has_tab())
    return lines, rejected


def export_weight_totals(totals: DataFrame, path: str) -> DataFrame:
    """Write the stage lines as a text folder at ``path`` (replacing it).

    Returns the rejected groups; their count is logged with a clear message.
    """
    lines, rejected = totals_to_lines(totals)
    lines.write.mode("overwrite").text(path)
    n_rejected = rejected.count()
    if n_rejected:
        log.warning(
            "%d weight-total group(s) hold a tab in commodity or flow and were not "
            "written to %s; they cannot be read back as three fields",
            n_rejected,
            path,
        )
    return rejected


def classify_totals_lines(lines: DataFrame) -> DataFrame:
    """Totals lines with ``valid`` and the parsed columns (NULL when invalid)."""
    fields = split_fields(F.col("value"), TAB)
    total = field(F.col("_f"), 2)
    valid = (F.size("_f") >= 3) & F.coalesce(is_jvm_double(total), F.lit(False))
    return (
        lines.withColumn("_f", fields)
        .withColumn("valid", valid)
        .select(
            "file_name",
            "line_no",
            "value",
            "valid",
            field(F.col("_f"), 0).alias("commodity"),
            field(F.col("_f"), 1).alias("flow"),
            total.try_cast("double").alias("total_weight_kg"),
        )
    )


def parse_totals_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the valid lines: file_name, line_no, commodity, flow, total_weight_kg."""
    return classify_totals_lines(lines).where("valid").select(
        "file_name", "line_no", "commodity", "flow", "total_weight_kg"
    )


def invalid_totals_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not read as a total: file_name, line_no, value."""
    return classify_totals_lines(lines).where(~F.col("valid")).select(
        "file_name", "line_no", "value"
    )


def read_weight_totals(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a saved stage folder back: typed totals and the invalid lines."""
    lines = read_landed_lines(spark, path)
    return parse_totals_lines(lines), invalid_totals_lines(lines)


def top_commodity_from_totals(totals: DataFrame) -> DataFrame:
    """Per flow, the commodity of the line with the largest total; lines compete alone."""
    return top_by(totals, ["flow"], "commodity", "total_weight_kg")
