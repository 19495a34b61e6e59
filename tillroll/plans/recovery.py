"""Sales recovered from rejected files whose only fault is how their name or header is
written, so that the people who made them are paid.

The '.csv' ending and column names may be in any case, blanks around names don't count,
and columns without a name are left out. Everything else about a header must still hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.audit import AUDITED_FILES_SQL, SQL_REQUIRED_LIST, SQL_TOKEN, audit_headers, sql_unquote
from tillroll.operators.conform import PARSED_ROWS_SQL, conform_columns
from tillroll.operators.quarantine import rejected_objects, write_quarantine
from tillroll.session import materialize
from tillroll.sources.tables import LandingZone


def recover_files(spark: SparkSession, zone: LandingZone, fact: str, quarantine: str) -> DataFrame:
    """Append the sales of forgivable files to the sales fact in folder ``fact`` and write the
    objects that still fail to folder ``quarantine``; returns the recovered rows.

    Files that the fact holds already are not added again, so the job can be repeated."""
    rejected = materialize(spark, rejected_objects(zone), "rejected")
    audited = audit_headers(zone.restrict(rejected), forgiving=True)
    passed = audited.accepted.select("path")
    rows = materialize(spark, conform_columns(zone, audited), "recovered")
    # Written apart first: a table can't be read while it is added to.
    held = spark.read.parquet(fact).select("path").join(passed, "path", "left_semi").distinct()
    held = materialize(spark, held, "recovered-before")
    rows.join(held, "path", "left_anti").select(*rows.columns).write.mode("append").parquet(fact)
    write_quarantine(zone, rejected.join(passed, "path", "left_anti"), quarantine)
    audited.files.unpersist()
    return rows


# Reference SQL (DuckDB dialect).
REJECTED_FILE_RECOVERY_SQL = (
    AUDITED_FILES_SQL
    + f""", cleaned AS (
  SELECT f.path, list_transform(regexp_extract_all(',' || h.header, '{SQL_TOKEN}', 1),
                                lambda t: lower(trim(coalesce({sql_unquote('t')}, ''), ' '))) AS names
  FROM landing_files f JOIN header_lines h USING (path) LEFT JOIN audited a USING (path)
  WHERE ends_with(lower(f.path), '.csv') AND a.verdict IS DISTINCT FROM 'ok'
), accepted AS (
  SELECT path, names,
         list_filter(range(1, len(names) + 1),
                     lambda i: names[i] <> '' AND NOT list_contains({SQL_REQUIRED_LIST}, names[i])) AS extra_pos
  FROM cleaned
  WHERE list_has_all(names, {SQL_REQUIRED_LIST})
    AND len(list_distinct(list_filter(names, lambda x: x <> ''))) = len(list_filter(names, lambda x: x <> ''))
), """
    + PARSED_ROWS_SQL
    + "\nSELECT * FROM conformed"
)
