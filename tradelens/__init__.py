"""Spark-native analytics over international commodity trade declarations.

The package turns semicolon-separated trade files into a typed table and
computes the standard trade reports from it: row counts per country, year and
flow; mean trade values; weight and value totals; and the leading commodity,
country or row per group. Everything is expressed with DataFrame operators so
that Catalyst plans the scans, shuffles and partial aggregations.

Layout:

* ``functions`` -- column expressions: field splitting, JVM number grammar,
  text layouts of report lines.
* ``sources`` -- readers for the typed table, landed text files and saved
  weight totals.
* ``operators`` -- cleaning, filtering, grouped aggregates and arg-max.
* ``plans`` -- the reports, line classification and ingest, text export and
  the batch jobs that tie them together.
* ``streaming`` -- Structured Streaming versions of ingest and the reports.
"""

from tradelens.schema import HEADER, TRADE_COLUMNS, TRADE_SCHEMA

__all__ = ["HEADER", "TRADE_COLUMNS", "TRADE_SCHEMA"]
