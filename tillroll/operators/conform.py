"""Data lines of the landing CSV files turned into the typed sales fact.

Data lines (line_no >= 1, non-empty after one trailing CR is removed) are joined
to their file's audited header to learn column positions, split into fields and
cast. Binding is by name, so files with reordered or extra columns land in the same
columns. The audit, one row per file, is worked out before the join is planned: while
its measured size is within the broadcast limit, lines are parsed where they are read.
Beyond it, lines and audit meet by path, and adaptive execution splits a file that
holds a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csv_text import filled, strip_cr, with_fields
from tillroll.functions.values import to_int, to_long, to_money, to_sale_date
from tillroll.operators.audit import (
    AUDITED_FILES_SQL,
    EMPTY,
    SQL_REQUIRED_LIST,
    SQL_TOKEN,
    HeaderAudit,
    audit_headers,
    sql_field,
    sql_integer,
    sql_unquote,
)
from tillroll.schema import CONFORMED_COLUMNS, FACT_COLUMNS, FACT_SCHEMA, REQUIRED_COLUMNS
from tillroll.sources.tables import LandingZone


def data_lines(zone: LandingZone) -> DataFrame:
    """path, line_no, text of every non-empty data line."""
    return (
        zone.lines.where(F.col("line_no") >= 1)
        .select("path", "line_no", strip_cr(F.col("line")).alias("text"))
        .where(F.col("text") != "")
    )


def _lines_with_layout(zone: LandingZone, files: DataFrame) -> DataFrame:
    layout = files.select(
        "path", "names", "extra_pos", *[f"pos_{c}" for c in REQUIRED_COLUMNS]
    )
    files.count()  # fills the audit's cache, so that the planner knows its size
    return with_fields(data_lines(zone).join(layout, "path"), "text")


def csv_scan(zone: LandingZone, audit: HeaderAudit | None = None) -> DataFrame:
    """One row per field position of each data line of each CSV file that has a
    header: path, line_no, position (0-based), column_name, value (NULL if empty
    or missing). No type is inferred."""
    audit = audit or audit_headers(zone)
    files = audit.files.where(F.col("verdict") != EMPTY)
    rows = _lines_with_layout(zone, files)
    return rows.select(
        "path",
        "line_no",
        "names",
        F.posexplode(
            F.transform("names", lambda _, i: F.try_element_at(F.col("fields"), i + 1))
        ).alias("position", "value"),
    ).select(
        "path",
        "line_no",
        F.col("position").cast("int").alias("position"),
        F.element_at("names", F.col("position") + 1).alias("column_name"),
        filled(F.col("value")).alias("value"),
    )


def _typed(rows: DataFrame) -> DataFrame:
    def field(name: str) -> F.Column:
        return filled(F.try_element_at(F.col("fields"), F.col(f"pos_{name}")))

    extras = F.transform("extra_pos", lambda i: filled(F.try_element_at(F.col("fields"), i)))
    return rows.select(
        "path",
        "line_no",
        to_long(field("customer_id")).alias("customer_id"),
        to_long(field("store_id")).alias("store_id"),
        field("product_name").alias("product_name"),
        to_sale_date(field("sales_date")).alias("sales_date"),
        to_long(field("sales_person_id")).alias("sales_person_id"),
        to_money(field("price")).alias("price"),
        to_int(field("quantity")).alias("quantity"),
        to_money(field("total_cost")).alias("total_cost"),
        F.when(F.size("extra_pos") > 0, F.concat_ws(", ", extras))
        .cast("string")
        .alias("additional_columns"),
    )


def conform_columns(zone: LandingZone, audit: HeaderAudit | None = None) -> DataFrame:
    """Every data line of every accepted file as a typed sale with its origin.

    Unparseable values become NULL and the row stays; total_cost is trusted.
    """
    audit = audit or audit_headers(zone)
    return _typed(_lines_with_layout(zone, audit.accepted)).select(*CONFORMED_COLUMNS)


def fold_extra_columns(zone: LandingZone, audit: HeaderAudit | None = None) -> DataFrame:
    """For files with extra columns: each data line's extra values joined by ', '."""
    audit = audit or audit_headers(zone)
    files = audit.accepted.where(F.size("extra_pos") > 0)
    return _typed(_lines_with_layout(zone, files)).select(
        "path", "line_no", "additional_columns"
    )


def union_files(conformed: DataFrame) -> DataFrame:
    """The sales fact: UNION ALL of every accepted file's rows, duplicates kept."""
    return conformed.select(*FACT_COLUMNS)


def empty_fact(zone: LandingZone, audit: HeaderAudit | None = None) -> DataFrame:
    """The typed fact over accepted header-only files: zero rows, nine columns.

    With no accepted file at all the same typed, empty result comes back.
    """
    audit = audit or audit_headers(zone)
    header_only = audit.accepted.join(
        data_lines(zone).select("path").distinct(), "path", "left_anti"
    ).select("path")
    typed = conform_columns(zone.restrict(header_only), audit)
    return union_files(typed).to(FACT_SCHEMA)


def distinct_rows(fact: DataFrame) -> DataFrame:
    """Whole-row de-duplication; NULLs compare equal."""
    return fact.distinct()


# Reference SQL (DuckDB dialect) for the conformed rows, written independently
# of the Spark plan: fields are tokenised with a regular expression instead of a
# CSV parser. Other reference queries extend this WITH-chain.
# It goes on from the accepted files: path, names, extra_pos.
PARSED_ROWS_SQL = f"""data_lines AS (
  SELECT path, line_no, regexp_replace(line, '\\r$', '') AS text
  FROM landing_lines WHERE line_no >= 1
), parsed AS (
  SELECT d.path, d.line_no, a.names, a.extra_pos,
         list_transform(regexp_extract_all(',' || d.text, '{SQL_TOKEN}', 1),
                        lambda t: nullif({sql_unquote('t')}, '')) AS fields
  FROM data_lines d JOIN accepted a USING (path) WHERE d.text <> ''
), conformed AS (
  SELECT path, line_no,
    {sql_integer(sql_field('customer_id'), 'BIGINT')} AS customer_id,
    {sql_integer(sql_field('store_id'), 'BIGINT')} AS store_id,
    {sql_field('product_name')} AS product_name,
    CASE WHEN regexp_matches({sql_field('sales_date')}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_cast(substr({sql_field('sales_date')}, 1, 10) AS DATE) END AS sales_date,
    {sql_integer(sql_field('sales_person_id'), 'BIGINT')} AS sales_person_id,
    try_cast({sql_field('price')} AS DECIMAL(18,2)) AS price,
    {sql_integer(sql_field('quantity'), 'INTEGER')} AS quantity,
    try_cast({sql_field('total_cost')} AS DECIMAL(18,2)) AS total_cost,
    CASE WHEN len(extra_pos) > 0 THEN
      array_to_string(list_filter(list_transform(extra_pos, lambda i: fields[i]),
                                  lambda x: x IS NOT NULL), ', ')
    END AS additional_columns
  FROM parsed
)"""

CONFORMED_ROWS_SQL = (
    AUDITED_FILES_SQL
    + f""", accepted AS (
  SELECT path, names,
         list_filter(range(1, len(names) + 1),
                     lambda i: NOT list_contains({SQL_REQUIRED_LIST}, names[i])) AS extra_pos
  FROM audited WHERE verdict = 'ok'
), """
    + PARSED_ROWS_SQL
)

CONFORM_COLUMNS_SQL = CONFORMED_ROWS_SQL + "\nSELECT * FROM conformed"

UNION_FILES_SQL = (
    CONFORMED_ROWS_SQL
    + """
SELECT customer_id, store_id, product_name, sales_date, sales_person_id, price, quantity,
       total_cost, additional_columns FROM conformed"""
)

DISTINCT_ROWS_SQL = (
    CONFORMED_ROWS_SQL
    + """
SELECT DISTINCT customer_id, store_id, product_name, sales_date, sales_person_id, price,
       quantity, total_cost, additional_columns FROM conformed"""
)

FOLD_EXTRA_COLUMNS_SQL = (
    CONFORMED_ROWS_SQL
    + """
SELECT c.path, c.line_no, c.additional_columns FROM conformed c
JOIN accepted a USING (path) WHERE len(a.extra_pos) > 0"""
)

CSV_SCAN_SQL = (
    AUDITED_FILES_SQL
    + f""", data_lines AS (
  SELECT path, line_no, regexp_replace(line, '\\r$', '') AS text
  FROM landing_lines WHERE line_no >= 1
), parsed AS (
  SELECT d.path, d.line_no, a.names,
         list_transform(regexp_extract_all(',' || d.text, '{SQL_TOKEN}', 1),
                        lambda t: nullif({sql_unquote('t')}, '')) AS fields
  FROM data_lines d JOIN audited a USING (path) WHERE d.text <> '' AND a.verdict <> 'empty'
)
SELECT path, line_no, CAST(pos - 1 AS INTEGER) AS position, names[pos] AS column_name,
       fields[pos] AS value
FROM parsed, range(1, len(names) + 1) r(pos)"""
)
