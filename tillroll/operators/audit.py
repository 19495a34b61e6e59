"""Header audit: each CSV file's header line against the required names.

Only line 0 of each file is read here. The per-file result is small (one row per
file) and is persisted, because the rest of the job joins data lines to it to
learn where each named column sits in that file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csv_text import strip_cr, with_fields
from tillroll.operators.files import csv_objects
from tillroll.schema import REQUIRED_COLUMNS
from tillroll.sources.tables import LandingZone

OK = "ok"
EMPTY = "empty"
BAD_HEADER = "bad_header"
MISSING_COLUMNS = "missing_columns"
NOT_CSV = "not_csv"


def _required() -> F.Column:
    return F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])


@dataclass(frozen=True)
class HeaderAudit:
    """Audited CSV files.

    ``files`` has one row per CSV object: path, modification_time, length, header
    (line 0 without its CR, NULL when the file has no lines), names, verdict,
    missing, extra, and for accepted files the 1-based position of every required
    column (``pos_<name>``) and of the extra columns (``extra_pos``).
    """

    files: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.files.where(F.col("verdict") == OK)


def header_lines(zone: LandingZone) -> DataFrame:
    """Line 0 of every file, without one trailing CR."""
    return zone.lines.where(F.col("line_no") == 0).select(
        "path", strip_cr(F.col("line")).alias("header")
    )


def audit_headers(zone: LandingZone, forgiving: bool = False) -> HeaderAudit:
    """Audit every CSV object's header.

    With ``forgiving``, the '.csv' ending and the names may be in any case, blanks around
    names don't count, and columns without a name are left out."""
    headers = header_lines(zone)
    csv = csv_objects(zone, forgiving).join(headers, "path", "left")

    required = _required()
    has_header = F.col("header").isNotNull()
    audited = with_fields(csv, "header", "names")
    n = F.col("names")
    if forgiving:
        audited = audited.withColumn("names", F.transform(n, lambda x: F.lower(F.trim(x))))
    named = F.filter(n, lambda x: x != "")
    taken, not_extra = (named, F.array_append(required, F.lit(""))) if forgiving else (n, required)
    blank_or_twice = F.size(F.array_distinct(named)) < F.size(taken)
    missing = F.when(~has_header, required).otherwise(
        F.filter(required, lambda r: ~F.array_contains(n, r))
    )
    extra = F.when(~has_header, F.array().cast("array<string>")).otherwise(
        F.filter(taken, lambda x: ~F.array_contains(required, x))
    )
    audited = (
        audited.withColumn("missing", missing)
        .withColumn("extra", extra)
        .withColumn(
            "verdict",
            F.when(~has_header, F.lit(EMPTY))
            .when(blank_or_twice, F.lit(BAD_HEADER))
            .when(F.size("missing") > 0, F.lit(MISSING_COLUMNS))
            .otherwise(F.lit(OK)),
        )
    )
    for c in REQUIRED_COLUMNS:
        audited = audited.withColumn(f"pos_{c}", F.array_position(n, c).cast("int"))
    audited = audited.withColumn(
        "extra_pos",
        F.filter(
            F.sequence(F.lit(1), F.greatest(F.size(n), F.lit(1))),
            lambda i: (i <= F.size(n)) & ~F.array_contains(not_extra, F.element_at(n, i)),
        ),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    return HeaderAudit(audited)


def schema_audit(zone: LandingZone) -> DataFrame:
    """Per CSV file: verdict ('ok', 'empty', 'bad_header', 'missing_columns'),
    the required names it lacks and the names it adds."""
    return audit_headers(zone).files.select("path", "verdict", "missing", "extra")


def header_variants(zone: LandingZone) -> DataFrame:
    """CSV files counted by exact header line, to plan one layout per header."""
    files = audit_headers(zone).files.where(F.col("header").isNotNull())
    return files.groupBy("header").agg(
        F.first("verdict").alias("verdict"), F.count("*").alias("n_files")
    )


# Reference SQL (DuckDB dialect) for the audit, written independently of the
# Spark plan: fields are tokenised with a regular expression instead of a CSV
# parser. The conform and downstream reference queries extend this WITH-chain.
SQL_TOKEN = r""",("(?:[^"]|"")*"|"(?:[^"]|"")*$|[^,]*)"""
SQL_REQUIRED_LIST = "[" + ", ".join(f"'{c}'" for c in REQUIRED_COLUMNS) + "]"


def sql_unquote(t: str) -> str:
    return (
        f"""CASE WHEN starts_with({t}, '"') THEN replace(CASE WHEN length({t}) >= 2 """
        f"""AND ends_with({t}, '"') THEN {t}[2:-2] ELSE {t}[2:] END, '""', '"') ELSE {t} END"""
    )


def sql_field(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def sql_integer(v: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, '\\s*[+-]?[0-9]+\\s*') THEN try_cast({v} AS {sql_type}) END"


AUDITED_FILES_SQL = f"""
WITH csv_files AS (
  SELECT path, modification_time, length FROM landing_files
  WHERE ends_with(regexp_extract(path, '[^/]*$'), '.csv')
), header_lines AS (
  SELECT path, regexp_replace(line, '\\r$', '') AS header FROM landing_lines WHERE line_no = 0
), named_files AS (
  SELECT f.path, f.modification_time, f.length, h.header,
         CASE WHEN h.header IS NOT NULL THEN
           list_transform(regexp_extract_all(',' || h.header, '{SQL_TOKEN}', 1),
                          lambda t: coalesce({sql_unquote('t')}, ''))
         END AS names
  FROM csv_files f LEFT JOIN header_lines h USING (path)
), audited AS (
  SELECT path, modification_time, length, header, names,
    CASE WHEN names IS NULL THEN {SQL_REQUIRED_LIST}
         ELSE list_filter({SQL_REQUIRED_LIST}, lambda r: NOT list_contains(names, r)) END AS missing,
    CASE WHEN names IS NULL THEN []::VARCHAR[]
         ELSE list_filter(names, lambda x: NOT list_contains({SQL_REQUIRED_LIST}, x)) END AS extra,
    CASE WHEN names IS NULL THEN 'empty'
         WHEN list_contains(names, '') OR len(list_distinct(names)) < len(names) THEN 'bad_header'
         WHEN len(list_filter({SQL_REQUIRED_LIST}, lambda r: NOT list_contains(names, r))) > 0
           THEN 'missing_columns'
         ELSE 'ok' END AS verdict
  FROM named_files
)"""

SCHEMA_AUDIT_SQL = AUDITED_FILES_SQL + "\nSELECT path, verdict, missing, extra FROM audited"
HEADER_VARIANTS_SQL = (
    AUDITED_FILES_SQL
    + """
SELECT header, any_value(verdict) AS verdict, count(*) AS n_files
FROM audited WHERE header IS NOT NULL GROUP BY header"""
)
