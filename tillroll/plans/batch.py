"""The sales batch job, composed from the operators, and its incremental parts.

Order of work, chosen so a run stopped at any point can be restarted with the
same run time and finish as if it had never stopped:

1. find the batch: landing CSV files not yet processed (files left taken by an
   unfinished run are resumed, not refused);
2. register the batch's new files as taken;
3. audit headers and quarantine rejected objects;
4. conform every accepted file, join the dimensions and checkpoint the result;
5. write the customer mart, the sales-team mart and its month/store
   partitioned copy, and publish run-stamped snapshots of both marts;
6. replace the incentive table in the database;
7. mark the batch processed, only after every write succeeded.

Each write replaces its own output, and the ledger steps ignore the run's own
earlier rows when deciding what to write, so a rerun rewrites the same rows.
Marts are recomputed over all accepted files because the landing zone keeps
earlier files and a month's sales can arrive in several batches.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.values import month_key
from tillroll.operators import audit as audit_ops
from tillroll.operators import conform, enrich, marts, metrics
from tillroll.operators.conform import CONFORMED_ROWS_SQL
from tillroll.operators.enrich import ENRICHED_ROWS_SQL
from tillroll.operators.files import csv_objects
from tillroll.operators.ledger import (
    LEDGER_STATE_ROWS_SQL,
    LedgerLog,
    batch_files,
    ledger_state,
    run_id_of,
)
from tillroll.operators.metrics import INCENTIVES_SQL
from tillroll.operators.quarantine import rejected_objects, write_quarantine
from tillroll.plans.claims import Claim
from tillroll.plans.loaded_sales import LoadedSales, load_files, publish_months
from tillroll.schema import SALES_TEAM_MART_SCHEMA, TAKEN
from tillroll.session import materialize
from tillroll.sinks import files as file_sinks
from tillroll.sinks import jdbc
from tillroll.sources.tables import Dimensions, LandingZone

INCENTIVE_TABLE = "sales_team_final"


@dataclass(frozen=True)
class Deployment:
    """Where one deployment of the job keeps its outputs and state."""

    root: str
    database: jdbc.Database
    incentive_table: str = INCENTIVE_TABLE

    @property
    def ledger_dir(self) -> str:
        return f"{self.root}/ledger"

    @property
    def loaded_sales(self) -> str:
        return f"{self.root}/loaded_sales"

    @property
    def marts(self) -> str:
        return f"{self.root}/marts"

    @property
    def customer_mart(self) -> str:
        return f"{self.root}/marts/customer_mart"

    @property
    def sales_team_mart(self) -> str:
        return f"{self.root}/marts/sales_team_mart"

    @property
    def sales_team_mart_by_month(self) -> str:
        return f"{self.root}/marts/sales_team_mart_by_month"

    @property
    def published(self) -> str:
        return f"{self.root}/published"

    def quarantine(self, run_id: int) -> str:
        return f"{self.root}/quarantine/run_id={run_id}"


def current_batch(zone: LandingZone, ledger: DataFrame) -> DataFrame:
    """The batch: landing CSV files whose current ledger state is not processed."""
    return batch_files(zone, ledger_state(ledger))


def incremental_ingest(zone: LandingZone, ledger: DataFrame) -> DataFrame:
    """Conformed rows of the batch's files only; processed files are not read."""
    batch = current_batch(zone, ledger).select("path")
    return conform.conform_columns(zone.restrict(batch))


def affected_months(zone: LandingZone, ledger: DataFrame) -> DataFrame:
    """Sales months touched by the batch's accepted files, with row counts."""
    rows = incremental_ingest(zone, ledger).where(F.col("sales_date").isNotNull())
    return rows.groupBy(month_key(F.col("sales_date")).alias("sales_month")).agg(
        F.count("*").alias("sale_rows")
    )


def batch_audit(zone: LandingZone, ledger: DataFrame, dims: Dimensions) -> DataFrame:
    """One row summarising a batch: files taken, resumed, accepted, rejected,
    rows loaded and rows kept by the star join."""
    batch = current_batch(zone, ledger)
    audited = audit_ops.audit_headers(zone)
    files = batch.join(audited.files.select("path", "verdict"), "path", "left")
    loaded = conform.conform_columns(zone.restrict(batch.select("path")), audited)
    kept = enrich.with_drop_reason(loaded, dims).where(F.col("reason").isNull())
    file_counts = files.agg(
        F.count("*").alias("batch_files"),
        F.count(F.when(F.col("current_status") == TAKEN, True)).alias("resumed_files"),
        F.count(F.when(F.col("verdict") == audit_ops.OK, True)).alias("accepted_files"),
        F.count(F.when(F.col("verdict") != audit_ops.OK, True)).alias("rejected_files"),
    )
    # Three one-row aggregates side by side, joined on a constant key.
    one = F.lit(0).alias("_one")
    loaded_count = loaded.agg(F.count("*").alias("loaded_rows")).select(one, "loaded_rows")
    kept_count = kept.agg(F.count("*").alias("enriched_rows")).select(one, "enriched_rows")
    return (
        file_counts.select(one, "*")
        .join(loaded_count, "_one")
        .join(kept_count, "_one")
        .drop("_one")
    )


def _enriched(zone: LandingZone, dims: Dimensions, audited: audit_ops.HeaderAudit) -> DataFrame:
    return enrich.star_enrich(conform.conform_columns(zone, audited), dims)


def run_sales_batch(
    spark: SparkSession,
    zone: LandingZone,
    dims: Dimensions,
    ledger_base: DataFrame,
    deployment: Deployment,
    run_time: dt.datetime,
    rate: Decimal = metrics.DEFAULT_INCENTIVE_RATE,
    on_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run (or resume) the batch job; returns the incentive rows it published.

    ``on_step`` is called with each step's name once that step's output is
    durable; an exception from any step leaves the batch's files taken ('A').
    """
    step = on_step or (lambda name: None)
    run_id = run_id_of(run_time)
    log = LedgerLog(ledger_base, deployment.ledger_dir)

    batch = current_batch(zone, log.rows(exclude_run=run_id)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    log.register(batch, run_id, run_time)
    step("register")

    audited = audit_ops.audit_headers(zone)
    # The batch's rejected CSV files, and all other objects that aren't sales files.
    batch_paths = batch.select("path", F.lit(True).alias("taken"))
    rejects = rejected_objects(zone, audited).join(batch_paths, "path", "left")
    rejects = rejects.where((F.col("verdict") == audit_ops.NOT_CSV) | F.col("taken")).drop("taken")
    write_quarantine(zone, rejects, deployment.quarantine(run_id))
    step("quarantine")

    enriched = materialize(spark, _enriched(zone, dims, audited), "enriched_sales")
    file_sinks.write_replacing(marts.customer_mart(enriched), deployment.customer_mart)
    step("customer_mart")
    file_sinks.write_replacing(marts.sales_team_mart(enriched), deployment.sales_team_mart)
    step("sales_team_mart")

    customer = spark.read.parquet(deployment.customer_mart)
    team = spark.read.schema(SALES_TEAM_MART_SCHEMA).parquet(deployment.sales_team_mart)
    file_sinks.write_partitions(team, deployment.sales_team_mart_by_month, ("sales_month", "store_id"))
    step("partitioned_mart")
    file_sinks.snapshot_publish(
        {"customer_mart": customer, "sales_team_mart": team}, deployment.published, run_id
    )
    step("snapshot")

    incentive_rows = metrics.sales_incentive(team, rate)
    jdbc.replace_rows(incentive_rows, deployment.database, deployment.incentive_table)
    step("incentive_table")

    log.complete(batch, run_id, run_time)
    step("complete")
    batch.unpersist()
    return metrics.sales_incentive(
        spark.read.schema(SALES_TEAM_MART_SCHEMA).parquet(deployment.sales_team_mart), rate
    )


def run_claimed_batch(
    spark: SparkSession,
    zone: LandingZone,
    dims: Dimensions,
    ledger_base: DataFrame,
    deployment: Deployment,
    run_time: dt.datetime,
    rate: Decimal = metrics.DEFAULT_INCENTIVE_RATE,
) -> DataFrame | None:
    """``run_sales_batch`` unless another run of the deployment is at work; then None, with
    nothing written."""
    claim = Claim(spark, deployment.database, f"batch-{zlib.crc32(deployment.root.encode()):08x}")
    with claim as held:
        if not held:
            return None
        return run_sales_batch(
            spark, zone, dims, ledger_base, deployment, run_time, rate, on_step=lambda _: claim.check()
        )


def refresh_months(
    spark: SparkSession,
    zone: LandingZone,
    dims: Dimensions,
    ledger: DataFrame,
    deployment: Deployment,
    run_time: dt.datetime,
    rate: Decimal = metrics.DEFAULT_INCENTIVE_RATE,
) -> DataFrame:
    """Load the batch and refresh the incentives of the months it touches, over all
    accepted files; only those months are rewritten in marts and incentive table.

    Only the batch's files are parsed. What processed files add to a month is kept from
    the runs that loaded them; a deployment that has kept nothing yet loads them first."""
    loaded = LoadedSales(spark, deployment.loaded_sales)
    batch = current_batch(zone, ledger).select("path")
    if loaded.is_empty():
        load_files(loaded, 0, zone, csv_objects(zone).join(batch, "path", "left_anti"), dims)
    months = load_files(loaded, run_id_of(run_time), zone, batch, dims)
    return publish_months(loaded, months, deployment.marts, deployment.database, deployment.incentive_table, rate)


def withdraw_files(
    loaded: LoadedSales, files: DataFrame, run_id: int, deployment: Deployment, rate: Decimal = metrics.DEFAULT_INCENTIVE_RATE
) -> None:
    """Take ``files`` (path), loaded by mistake, out of marts and incentives. The ledger keeps
    them as processed, so later runs leave them out."""
    months = loaded.withdraw(run_id, files)
    publish_months(loaded, months, deployment.marts, deployment.database, deployment.incentive_table, rate)


# Reference SQL (DuckDB dialect). The ledger CTEs are appended to the conformed
# rows' WITH-chain.
_BATCH_SCOPE_SQL = CONFORMED_ROWS_SQL + ", " + LEDGER_STATE_ROWS_SQL.lstrip().removeprefix("WITH ")

INCREMENTAL_INGEST_SQL = (
    _BATCH_SCOPE_SQL + "\nSELECT * FROM conformed WHERE path IN (SELECT path FROM batch)"
)

AFFECTED_MONTHS_SQL = (
    _BATCH_SCOPE_SQL
    + """
SELECT strftime(sales_date, '%Y-%m') AS sales_month, count(*) AS sale_rows FROM conformed
WHERE path IN (SELECT path FROM batch) AND sales_date IS NOT NULL GROUP BY 1"""
)

BATCH_AUDIT_SQL = (
    ENRICHED_ROWS_SQL
    + ", "
    + LEDGER_STATE_ROWS_SQL.lstrip().removeprefix("WITH ")
    + """
SELECT (SELECT count(*) FROM batch) AS batch_files,
       (SELECT count(*) FROM batch WHERE current_status = 'A') AS resumed_files,
       (SELECT count(*) FROM batch b JOIN audited a USING (path) WHERE a.verdict = 'ok')
         AS accepted_files,
       (SELECT count(*) FROM batch b JOIN audited a USING (path) WHERE a.verdict <> 'ok')
         AS rejected_files,
       (SELECT count(*) FROM conformed WHERE path IN (SELECT path FROM batch)) AS loaded_rows,
       (SELECT count(*) FROM orphans WHERE reason IS NULL AND path IN (SELECT path FROM batch))
         AS enriched_rows"""
)

LATE_SALES_MONTH_REFRESH_SQL = (
    INCENTIVES_SQL
    + ", "
    + LEDGER_STATE_ROWS_SQL.lstrip().removeprefix("WITH ")
    + """, months AS (
  SELECT DISTINCT strftime(sales_date, '%Y-%m') AS sales_month FROM conformed
  WHERE path IN (SELECT path FROM batch) AND sales_date IS NOT NULL
)
SELECT store_id, sales_person_id, full_name, sales_month, CAST(amount AS DOUBLE) AS total_sales,
       CAST(pay AS DOUBLE) AS incentive FROM paid
WHERE sales_month IN (SELECT sales_month FROM months)"""
)

EMPTY_FACT_SQL = (
    CONFORMED_ROWS_SQL
    + """
SELECT customer_id, store_id, product_name, sales_date, sales_person_id, price, quantity,
       total_cost, additional_columns FROM conformed
WHERE path IN (SELECT path FROM accepted WHERE path NOT IN (SELECT path FROM data_lines
                                                           WHERE text <> ''))"""
)

# Of two runs at once, one takes every file of the batch.
CONCURRENT_BATCH_RUNS_SQL = (
    LEDGER_STATE_ROWS_SQL
    + """
SELECT path AS file_location, 1::BIGINT AS runs,
       CASE WHEN path IN (SELECT file_location FROM file_ledger) THEN 0 ELSE 1 END::BIGINT AS registrations,
       'I' AS status
FROM batch"""
)
