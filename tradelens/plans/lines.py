"""Classification, validation and ingest of raw trade lines.

A line is decided in this order:

``blank``     the empty string;
``header``    exactly the header line (case-sensitive, untrimmed);
``invalid``   after splitting on ``;`` and dropping trailing empty fields,
              fewer than ten fields remain, or the year is not a JVM ``int``,
              or trade value, weight or quantity is neither empty nor a JVM
              ``double``;
``subtotal``  otherwise, when ``comm_code`` is exactly ``TOTAL``;
``data``      every other line.

A file is ingested as a unit, as a separate run over it would be: one invalid
line sets the whole file aside. The per-file decision is a grouped aggregate
over file names (partial before the shuffle, so a huge file costs one row per
task), and the data lines meet the set-aside files in a left anti join.
Adaptive execution broadcasts the set-aside list when it is small and
otherwise runs a sort-merge join whose skewed partitions it splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions import field, parse_measure
from tradelens.functions.parsing import JVM_DOUBLE_BODY, JVM_INT_BODY
from tradelens.schema import HEADER, SUBTOTAL_CODE, TRADE_COLUMNS
from tradelens.session import staged

BLANK, HEADER_KIND, INVALID, SUBTOTAL, DATA = "blank", "header", "invalid", "subtotal", "data"

_ANY = "[^;]*"
_OPTIONAL_DOUBLE = "(?:" + JVM_DOUBLE_BODY + ")?"

# A well-formed trade line in one pattern: nine ';'-terminated fields with the
# year an integer and trade value, weight and quantity empty or doubles, then
# at least one more non-empty field (the category, or a later field when the
# category is empty), so that ten fields survive dropping trailing empties.
WELL_FORMED_LINE = (
    r"(?s)\A"
    + ";".join([_ANY, JVM_INT_BODY, _ANY, _ANY, _ANY, _OPTIONAL_DOUBLE, _OPTIONAL_DOUBLE, _ANY, _OPTIONAL_DOUBLE])
    + r";.*[^;].*\z"
)


def _part(value: Column, n: int) -> Column:
    """The ``n``-th (1-based) ``;`` field of a line with at least ``n`` fields.

    Two ``substring_index`` calls scan only up to the field.
    """
    return F.substring_index(F.substring_index(value, ";", n), ";", -1)


def line_kind(value: Column) -> Column:
    """The kind of a line, from its text alone.

    One regular expression checks the shape of the whole line; the year's
    32-bit range and the subtotal code are read from their fields once the
    shape is known to be right. The expression stays small enough for
    whole-stage code generation.
    """
    well_formed = value.rlike(WELL_FORMED_LINE) & _part(value, 2).try_cast("int").isNotNull()
    return (
        F.when(F.coalesce(value, F.lit("")) == "", F.lit(BLANK))
        .when(value == HEADER, F.lit(HEADER_KIND))
        .when(~well_formed, F.lit(INVALID))
        .when(_part(value, 3) == SUBTOTAL_CODE, F.lit(SUBTOTAL))
        .otherwise(F.lit(DATA))
    )


def with_kind(lines: DataFrame) -> DataFrame:
    """``lines`` plus their ``kind``."""
    return lines.withColumn("kind", line_kind(F.col("value")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """One row per line: file_name, line_no, kind."""
    return with_kind(lines).select("file_name", "line_no", "kind")


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Every malformed line: file_name, line_no and its text unchanged."""
    return with_kind(lines).where(F.col("kind") == INVALID).select("file_name", "line_no", "value")


def validate_files(lines: DataFrame) -> DataFrame:
    """Per file: line counts by kind and the exit status a run over it would give."""
    kinds = with_kind(lines)

    def n(kind: str) -> Column:
        return F.count(F.when(F.col("kind") == kind, F.lit(1)))

    per_file = kinds.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        n(DATA).alias("n_data"),
        n(SUBTOTAL).alias("n_subtotal"),
        n(INVALID).alias("n_invalid"),
    )
    return per_file.withColumn(
        "status", F.when(F.col("n_invalid") == 0, F.lit(0)).otherwise(F.lit(1)).cast("int")
    )


def parse_rows(kinds: DataFrame) -> DataFrame:
    """Typed rows of the ``data`` lines of an already classified frame."""
    position = [c for c in ("file_name", "line_no") if c in kinds.columns]
    # A data line has ten fields or more, so a plain split gives its fields.
    data = kinds.where(F.col("kind") == DATA).select(
        *position, F.split(F.col("value"), ";", -1).alias("_fields")
    )
    return data.select(*position, *typed_fields(F.col("_fields")))


def parse_all(kinds: DataFrame) -> DataFrame:
    """Every line of a classified frame with its typed fields, which are NULL unless its kind is ``data``.

    The text stays only where it is needed later, on invalid lines.
    """
    fields = F.when(F.col("kind") == DATA, F.split(F.col("value"), ";", -1))
    text = F.when(F.col("kind") == INVALID, F.col("value"))
    position = [c for c in kinds.columns if c != "value"]
    split = kinds.select(*position, text.alias("value"), fields.alias("_fields"))
    return split.select(*position, "value", *typed_fields(F.col("_fields")))


def typed_fields(f: Column) -> list[Column]:
    """The columns of the trade table from the fields of a data line."""
    return [
        field(f, 0).alias("country_or_area"),
        field(f, 1).try_cast("int").alias("year"),
        field(f, 2).alias("comm_code"),
        field(f, 3).alias("commodity"),
        field(f, 4).alias("flow"),
        parse_measure(field(f, 5)).alias("trade_usd"),
        parse_measure(field(f, 6)).alias("weight_kg"),
        field(f, 7).alias("quantity_name"),
        parse_measure(field(f, 8)).alias("quantity"),
        field(f, 9).alias("category"),
    ]


def rejected_files(kinds: DataFrame) -> DataFrame:
    """Files holding at least one invalid line, with their invalid-line count."""
    return (
        kinds.where(F.col("kind") == INVALID)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_invalid"))
    )


def sound_rows(kinds: DataFrame) -> DataFrame:
    """The ``data`` lines of every file without an invalid line."""
    bad = rejected_files(kinds).select("file_name")
    return kinds.where(F.col("kind") == DATA).join(bad, "file_name", "left_anti")


def ingest_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed, cleaned rows of every file without invalid lines, and the set-aside files.

    The rows carry file_name and line_no of their source line. Headers,
    blanks and subtotals are dropped, empty measures read as 0.0 and strings
    are kept exactly as written.
    """
    kinds = staged(parse_all(with_kind(lines)))
    bad = rejected_files(kinds)
    return sound_rows(kinds).select("file_name", "line_no", *TRADE_COLUMNS), bad


def fail_on_invalid(lines: DataFrame) -> DataFrame:
    """Typed rows of all data lines; the job fails at the first invalid line.

    This is how a single report run over a folder behaves: any malformed
    line anywhere aborts it, even one in a column no report reads. The check
    lives inside the ``kind`` value itself (an invalid line's kind is an
    error), so every later filter on ``kind`` has to evaluate it; a separate
    ``raise_error`` filter would be folded away when combined with them.
    """
    kinds = with_kind(lines)
    message = F.concat(
        F.lit("invalid trade line in "), F.col("file_name"), F.lit(": "), F.col("value")
    )
    checked = kinds.withColumn(
        "kind",
        F.when(F.col("kind") == INVALID, F.raise_error(message).cast("string")).otherwise(
            F.col("kind")
        ),
    )
    return parse_rows(checked)


def _utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.year(wall)


def landing_delay(lines: DataFrame) -> DataFrame:
    """Per ingested file: the years it reports, when it landed, and how late.

    ``lines`` are landed lines with their ``file_time``. Files with an invalid
    line or without data are left out. delay_years is the landing year (in UTC)
    minus the latest reported year, so a restatement landing in 2020 for 2014
    shows 6. One grouped aggregate over one scan.
    """
    kind, year = F.col("kind"), _part(F.col("value"), 2).try_cast("int")
    reported = F.when(kind == DATA, year)
    files = with_kind(lines).groupBy("file_name").agg(
        F.min(reported).alias("first_year"),
        F.max(reported).alias("last_year"),
        F.min("file_time").alias("file_time"),
        F.count(F.when(kind == INVALID, 1)).alias("n_invalid"),
    )
    return files.where((F.col("n_invalid") == 0) & F.col("last_year").isNotNull()).select(
        "file_name",
        "first_year",
        "last_year",
        "file_time",
        (_utc_year(F.col("file_time")) - F.col("last_year")).alias("delay_years"),
    )
