"""Sales loaded from a real folder of exported files, with an account of every file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.audit import audit_headers
from tillroll.operators.conform import CONFORMED_ROWS_SQL, conform_columns
from tillroll.operators.quarantine import file_verdicts
from tillroll.sinks.files import file_sink
from tillroll.sources.folder import landing_from_folder


def ingest_folder(spark: SparkSession, folder: str, fact: str) -> DataFrame:
    """Write the sales of all accepted files below ``folder`` to ``fact``, replacing what it
    held, and report what each file brought in.

    Returns path (below the folder), length, verdict, loaded_rows and loaded_amount for
    every file, empty and hidden ones included; rejected files load nothing."""
    zone = landing_from_folder(spark, folder)
    audited = audit_headers(zone)
    sales = file_sink(conform_columns(zone, audited), fact)
    loaded = sales.groupBy("path").agg(F.count("*").alias("n"), F.sum("total_cost").alias("amount"))
    amount = F.coalesce("amount", F.lit(0)).cast("decimal(28,2)")
    return file_verdicts(zone, audited).join(loaded, "path", "left").select(
        "path",
        "length",
        "verdict",
        F.coalesce("n", F.lit(0)).alias("loaded_rows"),
        amount.alias("loaded_amount"),
    )


# Reference SQL (DuckDB dialect), over the tables from which the folder was written.
LANDING_FOLDER_INGEST_SQL = (
    CONFORMED_ROWS_SQL
    + """, loaded AS (
  SELECT path, count(*) AS n, sum(total_cost) AS amount FROM conformed GROUP BY path
)
SELECT f.path, f.length, coalesce(a.verdict, 'not_csv') AS verdict, coalesce(l.n, 0) AS loaded_rows,
       CAST(coalesce(l.amount, 0) AS DECIMAL(28,2)) AS loaded_amount
FROM landing_files f LEFT JOIN audited a USING (path) LEFT JOIN loaded l USING (path)"""
)
