"""Reference SQL for the named queries, runnable on DuckDB over the same tables.

Each constant states what one query returns in plain SQL over the Parquet
tables registered as views ``trade_records``, ``trade_lines`` and
``totals_lines``. The test suite runs them and compares with the Spark plans.
Two helpers keep them readable:

* ``HALF_UP(x)`` rounds the way the reports do: half-up on the shortest decimal
  text of the double, leaving NaN and Infinity alone;
* the line grammar of :mod:`tradelens.plans.lines` is spelled out once in
  ``LINES_CTE`` and reused by every query over landed lines.
"""

from __future__ import annotations


def HALF_UP(x: str) -> str:
    return (
        f"(CASE WHEN isnan({x}) OR isinf({x}) THEN {x} "
        f"ELSE CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) END)"
    )


def MEAN2(x: str) -> str:
    """Aggregate: exact mean of non-negative doubles as written, half-up to cents."""
    units = f"sum(CAST(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)) * 1000000000000 AS HUGEINT))"
    scale = "CAST(1000000000000 AS HUGEINT)"
    return (
        f"(CASE WHEN bool_or(isnan({x}) OR isinf({x})) THEN avg({x}) "
        f"ELSE CAST(({units} * 200 + count(*) * {scale}) // (2 * count(*) * {scale}) AS DOUBLE) / 100 END)"
    )


def TEXT2(x: str) -> str:
    """Two-decimal text of an already rounded double, NaN and Infinity as words."""
    return (
        f"(CASE WHEN isnan({x}) THEN 'NaN' WHEN isinf({x}) AND {x} > 0 THEN 'Infinity' "
        f"WHEN isinf({x}) THEN '-Infinity' ELSE printf('%.2f', {x}) END)"
    )


def EXACT_SUM(x: str) -> str:
    """Aggregate: the sum of doubles as written (decimal), rounded to a double once."""
    dec = f"TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 16))"
    return (
        f"(CASE WHEN bool_or(isnan({x}) OR isinf({x})) THEN sum({x}) "
        f"ELSE CAST(CAST(sum({dec}) AS VARCHAR) AS DOUBLE) END)"
    )


def JVM_TEXT(t: str) -> str:
    """The JVM's shortest double text: plain in [1e-3, 1e7), else d.dddE<exp>."""
    s = f"CAST(abs({t}) AS VARCHAR)"
    mantissa = f"split_part({s}, 'e', 1)"
    exp = f"(CASE WHEN contains({s}, 'e') THEN CAST(split_part({s}, 'e', 2) AS INTEGER) ELSE 0 END)"
    whole = f"split_part({mantissa}, '.', 1)"
    digits = f"({whole} || split_part({mantissa}, '.', 2))"
    leading = f"(length({digits}) - length(ltrim({digits}, '0')))"
    sci_exp = f"({exp} + length({whole}) - 1 - {leading})"
    sig = f"rtrim(ltrim({digits}, '0'), '0')"
    sci = (
        f"substr({sig}, 1, 1) || '.' || (CASE WHEN length({sig}) > 1 THEN substr({sig}, 2) ELSE '0' END)"
        f" || 'E' || CAST({sci_exp} AS VARCHAR)"
    )
    return (
        f"(CASE WHEN isnan({t}) THEN 'NaN' WHEN isinf({t}) AND {t} > 0 THEN 'Infinity' "
        f"WHEN isinf({t}) THEN '-Infinity' WHEN {t} = 0 THEN '0.0' "
        f"WHEN abs({t}) >= 0.001 AND abs({t}) < 10000000 THEN CAST({t} AS VARCHAR) "
        f"ELSE (CASE WHEN {t} < 0 THEN '-' ELSE '' END) || {sci} END)"
    )


def ARGMAX(keys: str, label: str, measure: str, source: str, extra: str = "") -> str:
    """One row per group of ``keys``: the label with the largest measure (NaN lowest)."""
    return f"""
SELECT {keys}, {label}{extra} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY {keys} ORDER BY isnan({measure}), {measure} DESC, {label}) AS _r
  FROM {source}) WHERE _r = 1"""


# The cleaned trade table: subtotals dropped, NULL strings '', NULL measures 0.0.
CLEAN_CTE = """
WITH tx AS (
  SELECT coalesce(country_or_area, '') AS country_or_area, year,
         coalesce(comm_code, '') AS comm_code, coalesce(commodity, '') AS commodity,
         coalesce(flow, '') AS flow, coalesce(trade_usd, 0.0) AS trade_usd,
         coalesce(weight_kg, 0.0) AS weight_kg, coalesce(quantity_name, '') AS quantity_name,
         coalesce(quantity, 0.0) AS quantity, coalesce(category, '') AS category
  FROM trade_records WHERE comm_code IS DISTINCT FROM 'TOTAL')"""

# The JVM double grammar (RE2 spelling of the pattern in tradelens.functions.parsing).
_DOUBLE_RE = (
    r"[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?"
    r"|\.[0-9]+([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?))[\x00-\x20]*"
)


def _num(x: str) -> str:
    return f"(CASE WHEN {x} = '' THEN 0.0 ELSE {_parse(x)} END)"


def _parse(x: str) -> str:
    """Cast JVM double text: strip characters up to U+0020 and a type suffix."""
    stripped = f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return f"CAST(regexp_replace({stripped}, '[dDfF]$', '') AS DOUBLE)"


def _ok(x: str) -> str:
    return f"({x} = '' OR regexp_full_match({x}, '{_DOUBLE_RE}'))"


# Landed lines with their kind and, for data lines, the typed row.
LINES_CTE = f"""
WITH split AS (
  SELECT file_name, line_no, value,
         string_split(regexp_replace(coalesce(value, ''), ';+$', ''), ';') AS f
  FROM trade_lines),
kinds AS (
  SELECT *, CASE
      WHEN coalesce(value, '') = '' THEN 'blank'
      WHEN value = 'country_or_area;year;comm_code;commodity;flow;trade_usd;weight_kg;quantity_name;quantity;category' THEN 'header'
      WHEN NOT (len(f) >= 10
                AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
                AND {_ok('f[6]')} AND {_ok('f[7]')} AND {_ok('f[9]')}) THEN 'invalid'
      WHEN f[3] = 'TOTAL' THEN 'subtotal'
      ELSE 'data' END AS kind
  FROM split),
bad AS (SELECT DISTINCT file_name FROM kinds WHERE kind = 'invalid'),
tx AS (
  SELECT file_name, line_no, f[1] AS country_or_area, CAST(f[2] AS INTEGER) AS year,
         f[3] AS comm_code, f[4] AS commodity, f[5] AS flow,
         {_num('f[6]')} AS trade_usd, {_num('f[7]')} AS weight_kg, f[8] AS quantity_name,
         {_num('f[9]')} AS quantity, f[10] AS category
  FROM kinds WHERE kind = 'data' AND file_name NOT IN (SELECT file_name FROM bad))"""

# --- typed table ----------------------------------------------------------------

CLEAN_TRADE_RECORDS_SQL = CLEAN_CTE + "\nSELECT * FROM tx"

BRAZIL_EXPORT_ROWS_SQL = CLEAN_CTE + """
SELECT * FROM tx WHERE lower(country_or_area) = 'brazil' AND lower(flow) = 'export'"""

COUNTRY_TRANSACTION_COUNT_SQL = CLEAN_CTE + """
SELECT country_or_area, count(*) AS n FROM tx
WHERE lower(country_or_area) = 'brazil' GROUP BY country_or_area"""

TRANSACTIONS_PER_COUNTRY_SQL = CLEAN_CTE + """
SELECT country_or_area, count(*) AS n FROM tx GROUP BY country_or_area"""

TRANSACTIONS_PER_YEAR_SQL = CLEAN_CTE + """
SELECT year, count(*) AS n FROM tx GROUP BY year"""

TRANSACTIONS_PER_YEAR_FLOW_SQL = CLEAN_CTE + """
SELECT year, flow, count(*) AS n FROM tx GROUP BY year, flow"""

TRANSACTIONS_PER_COUNTRY_YEAR_FLOW_SQL = CLEAN_CTE + """
SELECT country_or_area, year, flow, count(*) AS n FROM tx GROUP BY country_or_area, year, flow"""

TRADE_VALUE_PER_COUNTRY_YEAR_SQL = CLEAN_CTE + f"""
SELECT country_or_area, year, {EXACT_SUM('trade_usd')} AS total_trade_usd FROM tx
GROUP BY country_or_area, year"""

WEIGHT_PER_COMMODITY_FLOW_SQL = CLEAN_CTE + f"""
SELECT commodity, flow, {EXACT_SUM('weight_kg')} AS total_weight_kg FROM tx GROUP BY commodity, flow"""

WEIGHT_PER_COMMODITY_FLOW_YEAR_SQL = CLEAN_CTE + f"""
SELECT commodity, flow, year, {EXACT_SUM('weight_kg')} AS total_weight_kg FROM tx
GROUP BY commodity, flow, year"""

TRADE_BALANCE_PER_COUNTRY_YEAR_SQL = CLEAN_CTE + f"""
SELECT country_or_area, year, coalesce({EXACT_SUM('e')}, 0.0) AS export_usd, coalesce({EXACT_SUM('i')}, 0.0) AS import_usd,
  coalesce({EXACT_SUM('coalesce(e, -i)')}, 0.0) AS balance_usd
FROM (
  SELECT country_or_area, year,
    CASE WHEN lower(flow) IN ('export', 're-export') THEN trade_usd END AS e,
    CASE WHEN lower(flow) IN ('import', 're-import') THEN trade_usd END AS i
  FROM tx)
GROUP BY country_or_area, year"""

AVG_TRADE_PER_YEAR_SQL = CLEAN_CTE + f"""
SELECT year, {MEAN2('trade_usd')} AS avg_trade_usd FROM tx GROUP BY year"""

AVG_TRADE_PER_YEAR_FLOW_SQL = CLEAN_CTE + f"""
SELECT year, flow, {MEAN2('trade_usd')} AS avg_trade_usd FROM tx GROUP BY year, flow"""

AVG_TRADE_BY_UNIT_YEAR_CATEGORY_SQL = CLEAN_CTE + f"""
SELECT quantity_name, year, category, {MEAN2('trade_usd')} AS avg_trade_usd FROM tx
WHERE lower(country_or_area) = 'brazil' AND lower(flow) = 'export'
GROUP BY quantity_name, year, category"""

AVG_TRADE_BY_COUNTRY_FLOW_UNIT_YEAR_CATEGORY_SQL = CLEAN_CTE + f"""
SELECT country_or_area, flow, quantity_name, year, category,
       {MEAN2('trade_usd')} AS avg_trade_usd
FROM tx GROUP BY country_or_area, flow, quantity_name, year, category"""

_WEIGHT_TOTALS = f"(SELECT commodity, flow, {EXACT_SUM('weight_kg')} AS t FROM tx GROUP BY commodity, flow)"
_WEIGHT_TOTALS_2016 = (
    f"(SELECT commodity, flow, {EXACT_SUM('weight_kg')} AS t FROM tx WHERE year = 2016 GROUP BY commodity, flow)"
)

TOP_COMMODITY_PER_FLOW_SQL = CLEAN_CTE + ARGMAX("flow", "commodity", "t", _WEIGHT_TOTALS)

TOP_COMMODITY_PER_FLOW_2016_SQL = CLEAN_CTE + ARGMAX("flow", "commodity", "t", _WEIGHT_TOTALS_2016)

TOP_COMMODITY_PER_YEAR_UNIT_SQL = CLEAN_CTE + ARGMAX(
    "year, quantity_name", "commodity", "trade_usd", "tx"
)

TOP_TRADE_ROW_COMMODITY_PER_YEAR_SQL = CLEAN_CTE + ARGMAX(
    "year", "commodity", "trade_usd", "tx", ", trade_usd AS max_trade_usd"
)

TOP_COMMODITY_BY_VALUE_PER_FLOW_SQL = CLEAN_CTE + ARGMAX(
    "flow", "commodity", "t",
    f"(SELECT commodity, flow, {EXACT_SUM('trade_usd')} AS t FROM tx GROUP BY commodity, flow)",
    ", t AS total_trade_usd",
)

TOP_COMMODITY_BY_VALUE_PER_COUNTRY_YEAR_SQL = CLEAN_CTE + ARGMAX(
    "country_or_area, year", "commodity", "t",
    f"(SELECT country_or_area, year, commodity, {EXACT_SUM('trade_usd')} AS t FROM tx "
    "GROUP BY country_or_area, year, commodity)",
    ", t AS total_trade_usd",
)

TOP_COUNTRY_BY_VALUE_PER_YEAR_FLOW_SQL = CLEAN_CTE + ARGMAX(
    "year, flow", "country_or_area", "t",
    f"(SELECT year, flow, country_or_area, {EXACT_SUM('trade_usd')} AS t FROM tx "
    "GROUP BY year, flow, country_or_area)",
    ", t AS total_trade_usd",
)

TOP_COMMODITY_BY_WEIGHT_PER_YEAR_FLOW_SQL = CLEAN_CTE + ARGMAX(
    "year, flow", "commodity", "t",
    f"(SELECT year, flow, commodity, {EXACT_SUM('weight_kg')} AS t FROM tx GROUP BY year, flow, commodity)",
    ", t AS total_weight_kg",
)

# --- landed lines -----------------------------------------------------------------

CLASSIFY_TRADE_LINES_SQL = LINES_CTE + "\nSELECT file_name, line_no, kind FROM kinds"

INVALID_TRADE_LINES_SQL = LINES_CTE + """
SELECT file_name, line_no, value FROM kinds WHERE kind = 'invalid'"""

VALIDATE_TRADE_FILES_SQL = LINES_CTE + """
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE kind = 'data') AS n_data,
       count(*) FILTER (WHERE kind = 'subtotal') AS n_subtotal,
       count(*) FILTER (WHERE kind = 'invalid') AS n_invalid,
       CAST(CASE WHEN count(*) FILTER (WHERE kind = 'invalid') = 0 THEN 0 ELSE 1 END AS INTEGER) AS status
FROM kinds GROUP BY file_name"""

INGEST_TRADE_FILES_SQL = LINES_CTE + "\nSELECT * FROM tx"

LANDING_DELAY_PER_FILE_SQL = LINES_CTE + """
SELECT y.file_name, y.first_year, y.last_year, timezone('UTC', l.file_time) AS file_time,
       CAST(year(l.file_time) - y.last_year AS INTEGER) AS delay_years
FROM (SELECT file_name, min(year) AS first_year, max(year) AS last_year FROM tx GROUP BY file_name) y
JOIN (SELECT file_name, min(file_time) AS file_time FROM trade_lines GROUP BY file_name) l
  ON y.file_name = l.file_name"""

REJECTED_TRADE_FILES_SQL = LINES_CTE + """
SELECT file_name, count(*) AS n_invalid FROM kinds WHERE kind = 'invalid' GROUP BY file_name"""

_TAB = "chr(9)"

_JOB_LINES = {
    "country_count": f"""
SELECT country_or_area || {_TAB} || CAST(count(*) AS VARCHAR) AS line FROM tx
WHERE lower(country_or_area) = 'brazil' GROUP BY country_or_area""",
    "year_count": f"""
SELECT CAST(year AS VARCHAR) || {_TAB} || CAST(count(*) AS VARCHAR) AS line FROM tx GROUP BY year""",
    "top_commodity_flow": f"""
SELECT flow || {_TAB} || commodity AS line FROM ({ARGMAX("flow", "commodity", "t", _WEIGHT_TOTALS)})""",
    "avg_trade_year": f"""
SELECT CAST(year AS VARCHAR) || {_TAB} || {TEXT2(MEAN2('trade_usd'))} AS line
FROM tx GROUP BY year""",
    "avg_trade_unit_year_category": f"""
SELECT 'UnitTypeYearCategory{{unitType=''' || quantity_name || ''', year=' || CAST(year AS VARCHAR)
       || ', category=''' || category || '''}}' || {_TAB} || {TEXT2(MEAN2('trade_usd'))} AS line
FROM tx WHERE lower(country_or_area) = 'brazil' AND lower(flow) = 'export'
GROUP BY quantity_name, year, category""",
    "top_commodity_year_unit": f"""
SELECT CAST(year AS VARCHAR) || ' ' || quantity_name || {_TAB} || commodity AS line
FROM ({ARGMAX("year, quantity_name", "commodity", "trade_usd", "tx")})""",
    "year_flow_count": f"""
SELECT CAST(year AS VARCHAR) || ' ' || flow || {_TAB} || CAST(count(*) AS VARCHAR) AS line
FROM tx GROUP BY year, flow""",
}

COUNTRY_COUNT_JOB_SQL = LINES_CTE + _JOB_LINES["country_count"]
YEAR_COUNT_JOB_SQL = LINES_CTE + _JOB_LINES["year_count"]
TOP_COMMODITY_FLOW_JOB_SQL = LINES_CTE + _JOB_LINES["top_commodity_flow"]
AVG_TRADE_YEAR_JOB_SQL = LINES_CTE + _JOB_LINES["avg_trade_year"]
AVG_TRADE_UNIT_YEAR_CATEGORY_JOB_SQL = LINES_CTE + _JOB_LINES["avg_trade_unit_year_category"]
TOP_COMMODITY_YEAR_UNIT_JOB_SQL = LINES_CTE + _JOB_LINES["top_commodity_year_unit"]
YEAR_FLOW_COUNT_JOB_SQL = LINES_CTE + _JOB_LINES["year_flow_count"]

NIGHTLY_TRADE_REPORTS_SQL = LINES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, line FROM ({body})" for name, body in _JOB_LINES.items()
)

# --- weight totals ----------------------------------------------------------------

_TOTALS_CTE = f"""
WITH split AS (
  SELECT file_name, line_no, value,
         string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f
  FROM totals_lines),
valid AS (
  SELECT file_name, line_no, f[1] AS commodity, f[2] AS flow,
         {_parse('f[3]')} AS total_weight_kg
  FROM split WHERE len(f) >= 3 AND regexp_full_match(f[3], '{_DOUBLE_RE}'))"""

READ_WEIGHT_TOTALS_SQL = _TOTALS_CTE + "\nSELECT * FROM valid"

TOP_COMMODITY_FROM_TOTALS_SQL = _TOTALS_CTE + ARGMAX(
    "flow", "commodity", "total_weight_kg", "valid"
)

EXPORT_WEIGHT_TOTALS_SQL = CLEAN_CTE + f"""
SELECT commodity || chr(9) || flow || chr(9) || {JVM_TEXT('t')} AS line FROM (
  SELECT commodity, flow, {EXACT_SUM('weight_kg')} AS t FROM tx GROUP BY commodity, flow)
WHERE NOT contains(commodity, chr(9)) AND NOT contains(flow, chr(9))"""

WEIGHT_TOTALS_ROUND_TRIP_SQL = CLEAN_CTE + f"""
SELECT commodity, flow, {EXACT_SUM('weight_kg')} AS total_weight_kg FROM tx
WHERE NOT contains(commodity, {_TAB}) AND NOT contains(flow, {_TAB})
GROUP BY commodity, flow"""


# --- analyses ---------------------------------------------------------------------

COMPARATIVE_ADVANTAGE_SQL = CLEAN_CTE + """,
x AS (
  SELECT year, lower(country_or_area) AS country, comm_code, sum(trade_usd) AS export_usd FROM tx
  WHERE lower(flow) = 'export' AND trade_usd > 0 AND isfinite(trade_usd) GROUP BY ALL)
SELECT *, export_usd / sum(export_usd) OVER (PARTITION BY year, country)
  / (sum(export_usd) OVER (PARTITION BY year, comm_code) / sum(export_usd) OVER (PARTITION BY year)) AS rca
FROM x"""

TRADE_PRICE_INDEX_SQL = CLEAN_CTE + """,
x AS (
  SELECT lower(country_or_area) AS country, lower(flow) AS flow, year, comm_code,
         sum(weight_kg) AS q, sum(trade_usd) / sum(weight_kg) AS p FROM tx
  WHERE trade_usd > 0 AND isfinite(trade_usd) AND weight_kg > 0 AND isfinite(weight_kg) GROUP BY ALL),
i AS (
  SELECT b.country, b.flow, b.year, count(*) AS n_commodities,
         sum(b.p * a.q) / sum(a.p * a.q) AS laspeyres, sum(b.p * b.q) / sum(a.p * b.q) AS paasche
  FROM x a JOIN x b ON a.country = b.country AND a.flow = b.flow AND a.comm_code = b.comm_code AND b.year = a.year + 1
  GROUP BY ALL)
SELECT *, sqrt(laspeyres * paasche) AS fisher FROM i"""

CURRENT_TRADE_TABLE_SQL = LINES_CTE + """,
landed AS (SELECT file_name, min(file_time) AS t FROM trade_lines GROUP BY file_name),
revised AS (
  SELECT DISTINCT year, comm_code, lower(country_or_area) AS c, lower(flow) AS f, t, file_name
  FROM tx JOIN landed USING (file_name) WHERE regexp_matches(file_name, '(^|/)revision_[^/]*$'))
SELECT tx.* FROM tx JOIN landed l USING (file_name) WHERE NOT EXISTS (
  SELECT 1 FROM revised r
  WHERE r.year = tx.year AND r.comm_code = tx.comm_code AND r.c = lower(tx.country_or_area) AND r.f = lower(tx.flow)
    AND (r.t > l.t OR (r.t = l.t AND r.file_name > tx.file_name)))"""

EXPORT_OPPORTUNITIES_SQL = COMPARATIVE_ADVANTAGE_SQL.replace("\nSELECT *,", ",\na AS (SELECT *,", 1) + """),
m AS (SELECT year, country, comm_code FROM a WHERE rca >= 1 - 1e-9),
k AS (SELECT year, comm_code, count(*) AS n FROM m GROUP BY ALL),
p AS (
  SELECT b.year, b.comm_code, c.comm_code AS other, count(*) / greatest(any_value(kb.n), any_value(kc.n)) AS proximity
  FROM m b JOIN m c ON c.year = b.year AND c.country = b.country AND c.comm_code <> b.comm_code
  JOIN k kb ON kb.year = b.year AND kb.comm_code = b.comm_code
  JOIN k kc ON kc.year = c.year AND kc.comm_code = c.comm_code GROUP BY ALL),
w AS (SELECT year, comm_code, sum(proximity) AS whole FROM p GROUP BY ALL),
d AS (
  SELECT p.year, m.country, p.comm_code, sum(proximity) AS part
  FROM p JOIN m ON m.year = p.year AND m.comm_code = p.other GROUP BY ALL)
SELECT year, country, comm_code, coalesce(export_usd, 0.0) AS export_usd, part / whole AS density
FROM d JOIN w USING (year, comm_code) LEFT JOIN a USING (year, country, comm_code)
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.year = d.year AND m.country = d.country AND m.comm_code = d.comm_code)"""

# The current table of all files and of those that landed before 2018, by source line.
PUBLISH_TRADE_CHANGES_SQL = LINES_CTE + """,
landed AS (SELECT file_name, min(file_time) AS t FROM trade_lines GROUP BY file_name),
revised AS (
  SELECT DISTINCT year, comm_code, lower(country_or_area) AS c, lower(flow) AS f, t, file_name
  FROM tx JOIN landed USING (file_name) WHERE regexp_matches(file_name, '(^|/)revision_[^/]*$')),
r AS (
  SELECT tx.file_name, tx.line_no, any_value(l.t) < TIMESTAMPTZ '2018-01-01 00:00:00+00' AS early,
         count(r.t) AS n, count(CASE WHEN r.t < TIMESTAMPTZ '2018-01-01 00:00:00+00' THEN 1 END) AS n_early
  FROM tx JOIN landed l USING (file_name) LEFT JOIN revised r
    ON r.year = tx.year AND r.comm_code = tx.comm_code AND r.c = lower(tx.country_or_area) AND r.f = lower(tx.flow)
    AND (r.t > l.t OR (r.t = l.t AND r.file_name > tx.file_name))
  GROUP BY ALL)
SELECT CASE WHEN n = 0 THEN 'added' ELSE 'removed' END AS change, tx.*
FROM tx JOIN r USING (file_name, line_no) WHERE (n = 0) <> (early AND n_early = 0)"""

# --- repaired and completed tables --------------------------------------------------

_USUAL = {
    c: f"""(SELECT name, arg_min(spelling, (-n, spelling)) AS usual FROM (
    SELECT trim({c}, ' ' || chr(9)) AS spelling, lower(trim({c}, ' ' || chr(9))) AS name, count(*) AS n FROM tx GROUP BY ALL)
    GROUP BY name)"""
    for c in ("country_or_area", "commodity", "flow", "quantity_name", "category")
}

HARMONIZE_TRADE_NAMES_SQL = LINES_CTE + "\nSELECT tx.* REPLACE (" + ", ".join(
    f"u_{c}.usual AS {c}" for c in _USUAL
) + ") FROM tx" + "".join(
    f"\nJOIN {usual} u_{c} ON u_{c}.name = lower(trim(tx.{c}, ' ' || chr(9)))" for c, usual in _USUAL.items()
)

ESTIMATE_MISSING_WEIGHTS_SQL = LINES_CTE + """,
x AS (SELECT tx.*, f[7] = '' AS missing FROM tx JOIN kinds USING (file_name, line_no)),
d AS (
  SELECT comm_code, year, weight_kg / trade_usd AS ratio FROM x
  WHERE trade_usd > 0 AND isfinite(trade_usd) AND weight_kg > 0 AND isfinite(weight_kg)),
y AS (SELECT comm_code, year, median(ratio) AS of_year FROM d GROUP BY ALL),
c AS (SELECT comm_code, median(ratio) AS of_code FROM d GROUP BY ALL),
b AS (
  SELECT *, CASE WHEN NOT missing THEN 'reported'
                 WHEN NOT (trade_usd > 0 AND isfinite(trade_usd)) OR of_code IS NULL THEN 'none'
                 WHEN of_year IS NOT NULL THEN 'year' ELSE 'all_years' END AS basis
  FROM x LEFT JOIN y USING (comm_code, year) LEFT JOIN c USING (comm_code))
SELECT file_name, line_no, country_or_area, year, comm_code, commodity, flow, trade_usd,
       CASE basis WHEN 'reported' THEN weight_kg WHEN 'year' THEN trade_usd * of_year
                  WHEN 'all_years' THEN trade_usd * of_code END AS weight_kg,
       quantity_name, quantity, category, basis
FROM b"""

# --- checks of landed files --------------------------------------------------------

_WRITTEN = (
    "CASE WHEN f[6] = '' THEN 0 ELSE "
    r"TRY_CAST(regexp_replace(f[6], '^[\x00-\x20]+|[dDfF]?[\x00-\x20]*$', '', 'g') AS DECIMAL(38, 10)) END"
)

CHECK_TRADE_SUBTOTALS_SQL = LINES_CTE + f""",
x AS (
  SELECT file_name, line_no, kind, f[1] AS country_or_area, CAST(f[2] AS INTEGER) AS year, f[5] AS flow,
         {_num('f[6]')} AS usd, {_WRITTEN} AS written
  FROM kinds WHERE kind IN ('data', 'subtotal') AND file_name NOT IN (SELECT file_name FROM bad)),
d AS (
  SELECT file_name, year, lower(country_or_area) AS c, lower(flow) AS w, {EXACT_SUM('usd')} AS usd,
         CASE WHEN count(written) = count(*) THEN sum(written) END AS written
  FROM x WHERE kind = 'data' GROUP BY ALL)
SELECT x.file_name, line_no, country_or_area, x.year, flow, x.usd AS reported_usd, coalesce(d.usd, 0.0) AS detail_usd,
       CASE WHEN d.file_name IS NULL THEN x.usd
            ELSE coalesce(CAST(x.written - d.written AS DOUBLE), x.usd - d.usd) END AS difference_usd
FROM x LEFT JOIN d ON d.file_name = x.file_name AND d.year = x.year AND c = lower(country_or_area) AND w = lower(flow)
WHERE kind = 'subtotal'"""

UNIT_PRICE_OUTLIERS_SQL = LINES_CTE + """,
p AS (
  SELECT file_name, line_no, comm_code, quantity_name, trade_usd / quantity AS unit_price FROM tx
  WHERE trade_usd > 0 AND isfinite(trade_usd) AND quantity > 0 AND isfinite(quantity)),
q AS (
  SELECT comm_code, quantity_name, quantile_cont(ln(unit_price), 0.25) AS q1, quantile_cont(ln(unit_price), 0.75) AS q3
  FROM p GROUP BY ALL),
l AS (SELECT comm_code, quantity_name, exp(q1 - 1.5 * (q3 - q1)) AS low_limit, exp(q3 + 1.5 * (q3 - q1)) AS high_limit FROM q)
SELECT file_name, line_no, comm_code, quantity_name, unit_price, low_limit, high_limit
FROM p JOIN l USING (comm_code, quantity_name)
WHERE unit_price < low_limit * (1 - 1e-9) OR unit_price > high_limit * (1 + 1e-9)"""


# --- streams: the same definitions over the rows of ingested files --------------------


def _over_ingested(sql: str) -> str:
    return LINES_CTE + sql[len(CLEAN_CTE):]


STREAM_INGEST_TRADE_FILES_SQL = INGEST_TRADE_FILES_SQL
STREAM_TRANSACTIONS_PER_YEAR_FLOW_SQL = _over_ingested(TRANSACTIONS_PER_YEAR_FLOW_SQL)
STREAM_COUNTRY_TRANSACTION_COUNT_SQL = _over_ingested(COUNTRY_TRANSACTION_COUNT_SQL)
STREAM_AVG_TRADE_PER_YEAR_SQL = _over_ingested(AVG_TRADE_PER_YEAR_SQL)
STREAM_TOP_COMMODITY_PER_FLOW_SQL = _over_ingested(TOP_COMMODITY_PER_FLOW_SQL)
STREAM_AVG_TRADE_BY_UNIT_YEAR_CATEGORY_SQL = _over_ingested(AVG_TRADE_BY_UNIT_YEAR_CATEGORY_SQL)
STREAM_WEIGHT_PER_COMMODITY_FLOW_SQL = _over_ingested(WEIGHT_PER_COMMODITY_FLOW_SQL)


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every query that has one."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
