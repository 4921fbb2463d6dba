"""Recovery of landed trade files that ingest sets aside for malformed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.parsing import field, is_jvm_double, is_jvm_int
from tradelens.plans.jobs import write_by_year
from tradelens.plans.lines import DATA, HEADER_KIND, INVALID, SUBTOTAL, rejected_files, typed_fields, with_kind
from tradelens.schema import HEADER, INGESTED_SCHEMA, SUBTOTAL_CODE
from tradelens.session import staged

# A field with the ';' before it. One that starts with '"' runs to the next '"' at a field's end.
FIELD = r'(?s);(?:".*?"(?=;|\z)|[^;]*)'
YEAR, MEASURES = 1, (5, 6, 8)

RECOVERED_SCHEMA = T.StructType([*INGESTED_SCHEMA, T.StructField("repaired", T.BooleanType())])


def repaired_fields(value: Column) -> Column:
    """The fields of a malformed line, repaired where their meaning is plain.

    Quotes around a field go, and it may hold ``;``. Trailing empty fields
    count. Spaces around the year go, a measure of spaces is empty, and the only
    comma of a measure is a decimal point if one or two digits end the field after it.
    """

    def repaired(text: Column, index: Column) -> Column:
        quoted = text.startswith('"') & text.endswith('"') & (F.length(text) > 1)
        text = F.when(quoted, F.substring(text, F.lit(2), F.length(text) - 2)).otherwise(text)
        measure = F.regexp_replace(F.regexp_replace(text, r"\A +\z", ""), r"\A([^,]*),([0-9]{1,2})\z", "$1.$2")
        return F.when(index == YEAR, F.trim(text)).when(index.isin(*MEASURES), measure).otherwise(text)

    fields = F.regexp_extract_all(F.concat(F.lit(";"), value), F.lit(FIELD), F.lit(0))
    return F.transform(F.transform(fields, lambda f: F.substring(f, F.lit(2), F.length(f))), repaired)


def fields_kind(fields: Column) -> Column:
    """The kind of a line from its fields, by the rules for the text of a line."""
    numbers = is_jvm_int(field(fields, YEAR))
    for index in MEASURES:
        numbers = numbers & ((field(fields, index) == "") | is_jvm_double(field(fields, index)))
    return (
        F.when(fields == F.split(F.lit(HEADER), ";"), HEADER_KIND)
        .when((F.size(fields) < 10) | ~numbers, INVALID)
        .when(field(fields, 2) == SUBTOTAL_CODE, SUBTOTAL)
        .otherwise(DATA)
    )


def write_repaired_files(spark: SparkSession, lines: DataFrame, output: str) -> dict[str, str]:
    """Recover the rows of files that hold an invalid line; returns the paths.

    ``recovered`` has the data lines of these files, valid or ``repaired``, as
    ingest would give them, partitioned by year. ``invalid`` lists the lines
    that still make no sense (file_name, line_no, value). A rerun replaces both;
    the landed files are only read. Ingest takes all other files, so no line
    is in both tables.
    """
    broken = F.col("kind") == INVALID
    fields = F.when(broken, repaired_fields(F.col("value"))).when(F.col("kind") == DATA, F.split("value", ";", -1))
    parsed = staged(
        with_kind(lines)
        .select("file_name", "line_no", "kind", F.when(broken, F.col("value")).alias("value"), fields.alias("fields"))
        .withColumn("now", F.when(broken, fields_kind(F.col("fields"))).otherwise(F.col("kind")))
        .withColumn("fields", F.when(F.col("now") == DATA, F.col("fields")))
        .select("file_name", "line_no", "kind", "now", "value", *typed_fields(F.col("fields")))
    )
    paths = {name: f"{output}/{name}" for name in ("recovered", "invalid")}
    rows = parsed.where(F.col("now") == DATA).join(rejected_files(parsed).select("file_name"), "file_name", "left_semi")
    write_by_year(rows.select(*INGESTED_SCHEMA.fieldNames(), broken.alias("repaired")), paths["recovered"])
    still = parsed.where(F.col("now") == INVALID).select("file_name", "line_no", "value")
    still.write.mode("overwrite").parquet(paths["invalid"])
    return paths
