"""Parquet tables of a trade data folder.

A data folder holds ``trade_records`` (typed rows, NULL for an empty field),
``trade_lines`` (raw lines of landed files with their file name and 1-based
line number) and ``totals_lines`` (lines of saved weight-total shards). Each
reader selects and types exactly the columns the reports use, so Catalyst can
prune the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.schema import TRADE_SCHEMA


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_trade_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed trade rows, ten columns in trade-line order."""
    df = read_table(spark, data_dir, "trade_records")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in TRADE_SCHEMA.fields])


def read_trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of landed trade files: file_name, line_no, value, file_time."""
    df = read_table(spark, data_dir, "trade_lines")
    return df.select(
        F.col("file_name").cast("string"),
        F.col("line_no").cast("bigint"),
        F.col("value").cast("string"),
        F.col("file_time"),
    )


def read_totals_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of saved weight-total shards: file_name, line_no, value."""
    df = read_table(spark, data_dir, "totals_lines")
    return df.select(
        F.col("file_name").cast("string"),
        F.col("line_no").cast("bigint"),
        F.col("value").cast("string"),
    )
