"""Schema of the trade table and of the derived line tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The header line of a landed trade file: the ten column names joined by ';'.
HEADER = (
    "country_or_area;year;comm_code;commodity;flow;"
    "trade_usd;weight_kg;quantity_name;quantity;category"
)

# Column order of a trade line and of the typed table.
TRADE_COLUMNS = [
    "country_or_area",
    "year",
    "comm_code",
    "commodity",
    "flow",
    "trade_usd",
    "weight_kg",
    "quantity_name",
    "quantity",
    "category",
]

STRING_COLUMNS = [
    "country_or_area",
    "comm_code",
    "commodity",
    "flow",
    "quantity_name",
    "category",
]

MEASURE_COLUMNS = ["trade_usd", "weight_kg", "quantity"]

# comm_code value that marks a subtotal row (compared case-sensitively).
SUBTOTAL_CODE = "TOTAL"

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("country_or_area", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("comm_code", T.StringType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("flow", T.StringType()),
        T.StructField("trade_usd", T.DoubleType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("quantity_name", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("category", T.StringType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# Typed table with the source position of each row, as produced by ingest.
INGESTED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(TRADE_SCHEMA.fields)
)

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("commodity", T.StringType()),
        T.StructField("flow", T.StringType()),
        T.StructField("total_weight_kg", T.DoubleType()),
    ]
)
