"""A trade table that reports can rely on: one spelling for each name, and no weight left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import top_by
from tradelens.operators.quantiles import group_quantiles
from tradelens.plans.analyses import positive
from tradelens.plans.jobs import write_by_year
from tradelens.plans.lines import DATA, parse_all, sound_rows, with_kind
from tradelens.schema import INGESTED_SCHEMA
from tradelens.session import staged

NAME_COLUMNS = ["country_or_area", "commodity", "flow", "quantity_name", "category"]
REPLACED_SCHEMA = "spelling string, usual string, n_rows long, column string"


def replaced_spellings(rows: DataFrame) -> DataFrame:
    """Every spelling that is not its name's usual one: ``(column, spelling, usual, n_rows)``.

    Two values of a column are the same name if they are equal without spaces
    and tabs at their ends and in lower case. The usual spelling is the one on
    most rows, the smallest of equally frequent ones, and has no such spaces.
    """
    values = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("spelling")) for c in NAME_COLUMNS))
    counted = rows.select(F.inline(values)).groupBy("column", "spelling").agg(F.count(F.lit(1)).alias("n_rows"))
    trimmed = F.trim("spelling", F.lit(" \t"))
    named = staged(counted.withColumns({"usual": trimmed, "name": F.lower(trimmed)}))
    totals = named.groupBy("column", "name", "usual").agg(F.sum("n_rows").alias("n"))
    usual = top_by(totals, ["column", "name"], "usual", "n", one_row_per_label=True)
    return (
        named.drop("usual").join(usual, ["column", "name"]).where(F.col("spelling") != F.col("usual"))
        .select("column", "spelling", "usual", "n_rows")
    )


def write_harmonized_table(spark: SparkSession, rows: DataFrame, output: str) -> dict[str, str]:
    """Write ingested rows with one spelling for each name; returns the paths.

    ``table`` is partitioned by year, ``replaced`` lists what
    :func:`replaced_spellings` found. A rerun replaces both. The list is stored
    first: Spark then knows its size, and moves the rows only if it is too large
    to be sent to them.
    """
    paths = {name: f"{output}/{name}" for name in ("table", "replaced")}
    replaced_spellings(rows).write.mode("overwrite").partitionBy("column").parquet(paths["replaced"])
    replaced = spark.read.schema(REPLACED_SCHEMA).parquet(paths["replaced"])
    for name in NAME_COLUMNS:
        usual = replaced.where(F.col("column") == name).select(F.col("spelling").alias(name), F.col("usual").alias("_usual"))
        rows = rows.join(usual, name, "left").withColumn(name, F.coalesce("_usual", name)).drop("_usual")
    write_by_year(rows.select(*INGESTED_SCHEMA.fieldNames()), paths["table"])
    return paths


def estimate_weights(lines: DataFrame) -> DataFrame:
    """The ingested rows of ``lines``, with weights that were left out estimated, and ``basis``.

    A weight is estimated from the row's value and the median weight per dollar
    of rows with the same commodity code: those of the same year (basis
    ``year``) or else of all years (``all_years``). Weights in the file stay
    (``reported``), also zero. Where there is nothing to go by, the weight is
    null (``none``).
    """
    missing = (F.col("kind") == DATA) & (F.split_part("value", F.lit(";"), F.lit(7)) == "")
    rows = sound_rows(staged(parse_all(with_kind(lines).withColumn("missing", missing))))
    donors = rows.where(positive("trade_usd") & positive("weight_kg")).select(
        "comm_code", "year", (F.col("weight_kg") / F.col("trade_usd")).alias("ratio")
    )
    # Stored, so that Spark knows how small the medians are before it joins them.
    of_year = staged(group_quantiles(donors, ["comm_code", "year"], "ratio", {"year_ratio": (1, 2)}))
    of_code = staged(group_quantiles(donors, ["comm_code"], "ratio", {"code_ratio": (1, 2)}))
    ratio = F.coalesce("year_ratio", "code_ratio")
    basis = (
        F.when(~F.col("missing"), "reported")
        .when(~positive("trade_usd") | ratio.isNull(), "none")
        .when(F.col("year_ratio").isNotNull(), "year")
        .otherwise("all_years")
    )
    estimate = F.when(F.col("basis") != "none", F.col("trade_usd") * ratio)
    return (
        rows.join(of_year, ["comm_code", "year"], "left")
        .join(of_code, "comm_code", "left")
        .withColumn("basis", basis)
        .withColumn("weight_kg", F.when(F.col("missing"), estimate).otherwise(F.col("weight_kg")))
        .select(*INGESTED_SCHEMA.fieldNames(), "basis")
    )
