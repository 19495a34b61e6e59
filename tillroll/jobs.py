"""Runnable jobs: each takes a session and the folder holding the input tables.

Each function reads the tables it needs (Parquet, one file per table, named
after the table), runs one stage of the sales job and returns its result as a
DataFrame. Jobs that write take their output locations from the session (see
``tillroll.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (
    approx,
    audit,
    conform,
    corrections,
    enrich,
    files,
    forecast,
    generate,
    hierarchy,
    insights,
    marts,
    metrics,
    payroll,
    products,
    protect,
    quality,
)
from tillroll.operators import ledger as ledger_ops
from tillroll.operators import quarantine as quarantine_ops
from tillroll.plans import batch as batch_plan
from tillroll.plans.loaded_sales import LoadedSales, load_files, publish_months
from tillroll.plans.recovery import recover_files
from tillroll.schema import INCENTIVE_SCHEMA
from tillroll.session import checkpoint_root, fresh_folder, materialize, run_time, warehouse_root
from tillroll.sinks import files as file_sinks
from tillroll.sinks import jdbc as jdbc_sinks
from tillroll.sources.tables import Dimensions, LandingZone, read_ledger


def _landing(spark: SparkSession, root: str) -> LandingZone:
    return LandingZone.from_tables(spark, root)


def _dims(spark: SparkSession, root: str) -> Dimensions:
    return Dimensions.from_tables(spark, root)


def conformed_sales(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_columns(_landing(spark, root))


def enriched_sales(spark: SparkSession, root: str) -> DataFrame:
    return enrich.star_enrich(conformed_sales(spark, root), _dims(spark, root))


def customer_mart_rows(spark: SparkSession, root: str) -> DataFrame:
    return marts.customer_mart(enriched_sales(spark, root))


def sales_team_mart_rows(spark: SparkSession, root: str) -> DataFrame:
    return marts.sales_team_mart(enriched_sales(spark, root))


# Landing zone and ingest


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    return files.file_manifest(_landing(spark, root))


def classify_files(spark: SparkSession, root: str) -> DataFrame:
    return files.classify_files(_landing(spark, root))


def schema_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.schema_audit(_landing(spark, root))


def header_variants(spark: SparkSession, root: str) -> DataFrame:
    return audit.header_variants(_landing(spark, root))


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    return conform.csv_scan(_landing(spark, root))


def fold_extra_columns(spark: SparkSession, root: str) -> DataFrame:
    return conform.fold_extra_columns(_landing(spark, root))


def conform_columns(spark: SparkSession, root: str) -> DataFrame:
    return conformed_sales(spark, root)


def union_files(spark: SparkSession, root: str) -> DataFrame:
    return conform.union_files(conformed_sales(spark, root))


def empty_fact(spark: SparkSession, root: str) -> DataFrame:
    return conform.empty_fact(_landing(spark, root))


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    return conform.distinct_rows(conform.union_files(conformed_sales(spark, root)))


# Star join


def resolve_columns(spark: SparkSession, root: str) -> DataFrame:
    return enrich.resolve_columns(_dims(spark, root).staff)


def join_customer(spark: SparkSession, root: str) -> DataFrame:
    return enrich.join_customer(conformed_sales(spark, root), _dims(spark, root))


def join_store(spark: SparkSession, root: str) -> DataFrame:
    dims = _dims(spark, root)
    return enrich.join_store(enrich.join_customer(conformed_sales(spark, root), dims), dims)


def join_sales_team(spark: SparkSession, root: str) -> DataFrame:
    return enrich.join_sales_team(conformed_sales(spark, root), _dims(spark, root))


def star_enrich(spark: SparkSession, root: str) -> DataFrame:
    return enriched_sales(spark, root)


def orphan_sales(spark: SparkSession, root: str) -> DataFrame:
    return enrich.orphan_sales(conformed_sales(spark, root), _dims(spark, root))


# Marts and metrics


def customer_mart(spark: SparkSession, root: str) -> DataFrame:
    """Publish the customer mart, replacing the previous one."""
    return file_sinks.file_sink(customer_mart_rows(spark, root), f"{warehouse_root(spark)}/customer_mart")


def sales_team_mart(spark: SparkSession, root: str) -> DataFrame:
    """Publish the sales-team mart and a copy by month and store, replacing the previous ones."""
    folder = f"{warehouse_root(spark)}/sales_team_mart"
    mart = file_sinks.file_sink(sales_team_mart_rows(spark, root), folder)
    file_sinks.write_partitions(mart, f"{folder}_by_month", ("sales_month", "store_id"))
    return mart


def customer_daily_total(spark: SparkSession, root: str) -> DataFrame:
    mart = materialize(spark, customer_mart_rows(spark, root), "customer_mart")
    return metrics.customer_daily_total(mart)


def customer_monthly_total(spark: SparkSession, root: str) -> DataFrame:
    return metrics.customer_monthly_total(customer_mart_rows(spark, root))


def window_customer_day(spark: SparkSession, root: str) -> DataFrame:
    mart = materialize(spark, customer_mart_rows(spark, root), "customer_mart")
    return metrics.window_customer_day(mart)


def window_salesperson_month(spark: SparkSession, root: str) -> DataFrame:
    mart = materialize(spark, sales_team_mart_rows(spark, root), "sales_team_mart")
    return metrics.window_salesperson_month(mart)


def salesperson_monthly_total(spark: SparkSession, root: str) -> DataFrame:
    return metrics.salesperson_monthly_total(sales_team_mart_rows(spark, root))


def rank_in_store_month(spark: SparkSession, root: str) -> DataFrame:
    return metrics.rank_in_store_month(sales_team_mart_rows(spark, root))


def sales_incentive_rows(spark: SparkSession, root: str) -> DataFrame:
    return metrics.sales_incentive(sales_team_mart_rows(spark, root))


def sales_incentive(spark: SparkSession, root: str) -> DataFrame:
    """Publish the incentives, replacing the database's previous table."""
    db = jdbc_sinks.Database.from_session(spark)
    return jdbc_sinks.jdbc_sink(sales_incentive_rows(spark, root), db, batch_plan.INCENTIVE_TABLE, "store_id")


def incentive_payroll_export(
    spark: SparkSession, root: str, folder: str | None = None, file_format: str = "csv", mode: str = "overwrite"
) -> DataFrame:
    """What each salesperson is owed per month, written for payroll to ``folder`` (a new one
    by default) and read back."""
    owed = payroll.payroll(sales_incentive_rows(spark, root), _dims(spark, root).staff)
    return file_sinks.file_sink(owed, folder or fresh_folder(spark, "payroll"), file_format, mode)


def monthly_winners(spark: SparkSession, root: str) -> DataFrame:
    return metrics.monthly_winners(sales_team_mart_rows(spark, root))


def incentive_payout_by_month(spark: SparkSession, root: str) -> DataFrame:
    return metrics.incentive_payout_by_month(sales_team_mart_rows(spark, root))


def salesperson_incentive_totals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.salesperson_incentive_totals(sales_team_mart_rows(spark, root))


def store_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return metrics.store_monthly_sales(sales_team_mart_rows(spark, root))


def customer_lifetime_spend(spark: SparkSession, root: str) -> DataFrame:
    return metrics.customer_lifetime_spend(customer_mart_rows(spark, root))


# Data-quality reports




def duplicate_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_sale_lines(_landing(spark, root))


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    return quality.redelivered_files(_landing(spark, root))


def price_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.price_total_mismatch(conformed_sales(spark, root))


def roster_mismatch_sales(spark: SparkSession, root: str) -> DataFrame:
    return quality.roster_mismatch_sales(conformed_sales(spark, root), _dims(spark, root))


def late_files(spark: SparkSession, root: str) -> DataFrame:
    zone = _landing(spark, root)
    a = audit.audit_headers(zone)
    return quality.late_files(zone, conform.conform_columns(zone, a), a)


def monthly_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.monthly_reconciliation(conformed_sales(spark, root), _dims(spark, root))



# Quarantine


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected objects with verdict and content, written to a new error-zone
    folder and read back."""
    zone, target = _landing(spark, root), fresh_folder(spark, "quarantine")
    quarantine_ops.write_quarantine(zone, quarantine_ops.rejected_objects(zone), target)
    return quarantine_ops.read_quarantine(spark, target)


def rejected_file_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Sales of rejected files that only have their name or header written differently,
    added to a new sales fact."""
    zone, fact = _landing(spark, root), fresh_folder(spark, "sales_fact")
    file_sinks.write_replacing(conform.conform_columns(zone), fact)
    return recover_files(spark, zone, fact, fresh_folder(spark, "quarantine"))


# File ledger and batch scope


def ledger_state(spark: SparkSession, root: str) -> DataFrame:
    return ledger_ops.ledger_state(read_ledger(spark, root))


def ledger_guard(spark: SparkSession, root: str) -> DataFrame:
    state = ledger_ops.ledger_state(read_ledger(spark, root))
    return ledger_ops.ledger_guard(_landing(spark, root), state)


def _deployment(spark: SparkSession) -> batch_plan.Deployment:
    """A new deployment folder for one invocation, with the session's database."""
    checkpoint_root(spark)
    return batch_plan.Deployment(fresh_folder(spark, "runs"), jdbc_sinks.Database.from_session(spark))


def _ledger_log(spark: SparkSession, root: str) -> ledger_ops.LedgerLog:
    """The given ledger with a new, empty log. It is kept in files and needs no database."""
    checkpoint_root(spark)
    return ledger_ops.LedgerLog(read_ledger(spark, root), f"{fresh_folder(spark, 'runs')}/ledger")


def ledger_register(spark: SparkSession, root: str) -> DataFrame:
    """Register the batch's new files as taken in a new ledger log."""
    t = run_time(spark)
    log = _ledger_log(spark, root)
    run_id = ledger_ops.run_id_of(t)
    batch = batch_plan.current_batch(_landing(spark, root), log.rows(exclude_run=run_id))
    rows = log.register(batch, run_id, t)
    return rows.select("file_location", "file_name", "status", "created_date", "updated_date")


def ledger_complete(spark: SparkSession, root: str) -> DataFrame:
    """Mark the batch processed in a new ledger log; return the batch files' ledger
    states afterwards."""
    t = run_time(spark)
    zone = _landing(spark, root)
    log = _ledger_log(spark, root)
    run_id = ledger_ops.run_id_of(t)
    batch = materialize(spark, batch_plan.current_batch(zone, log.rows(exclude_run=run_id)), "batch")
    log.register(batch, run_id, t)
    log.complete(batch, run_id, t)
    state = ledger_ops.ledger_state(log.rows())
    paths = batch.select(batch["path"].alias("file_location"))
    return state.join(paths, "file_location", "left_semi").select(
        "file_location", "file_name", "status", "updated_date"
    )


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    return batch_plan.incremental_ingest(_landing(spark, root), read_ledger(spark, root))


def affected_months(spark: SparkSession, root: str) -> DataFrame:
    return batch_plan.affected_months(_landing(spark, root), read_ledger(spark, root))


def batch_audit(spark: SparkSession, root: str) -> DataFrame:
    return batch_plan.batch_audit(_landing(spark, root), read_ledger(spark, root), _dims(spark, root))


def late_sales_month_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Incentives of the batch's months over all accepted files; only those months are
    rewritten in a new deployment's outputs."""
    return batch_plan.refresh_months(
        spark, _landing(spark, root), _dims(spark, root), read_ledger(spark, root), _deployment(spark), run_time(spark)
    )


def withdraw_files(spark: SparkSession, root: str) -> DataFrame:
    """Load all files, then take those out that repeat an earlier one; returns the whole
    incentive table afterwards."""
    zone, deployment = _landing(spark, root), _deployment(spark)
    loaded = LoadedSales(spark, deployment.loaded_sales)
    load_files(loaded, 0, zone, files.csv_objects(zone), _dims(spark, root))
    publish_months(loaded, None, deployment.marts, deployment.database, deployment.incentive_table)
    repeats = redelivered_files(spark, root).select("path")
    batch_plan.withdraw_files(loaded, repeats, ledger_ops.run_id_of(run_time(spark)), deployment)
    return jdbc_sinks.read_as(spark, deployment.database, deployment.incentive_table, INCENTIVE_SCHEMA)


def sales_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch job in a new deployment; returns the incentive rows."""
    return batch_plan.run_sales_batch(
        spark,
        _landing(spark, root),
        _dims(spark, root),
        read_ledger(spark, root),
        _deployment(spark),
        run_time(spark),
    )


# Sinks


def file_sink(spark: SparkSession, root: str) -> DataFrame:
    return file_sinks.file_sink(customer_mart_rows(spark, root), fresh_folder(spark, "file_sink"))


def partitioned_sink(spark: SparkSession, root: str) -> DataFrame:
    return file_sinks.partitioned_sink(
        sales_team_mart_rows(spark, root), fresh_folder(spark, "partitioned_sink")
    )


def jdbc_sink(spark: SparkSession, root: str) -> DataFrame:
    return sales_incentive(spark, root)


def snapshot_publish(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    enriched = materialize(spark, enriched_sales(spark, root), "enriched_sales")
    run_id = ledger_ops.run_id_of(run_time(spark))
    return file_sinks.snapshot_publish(
        {"customer_mart": marts.customer_mart(enriched), "sales_team_mart": marts.sales_team_mart(enriched)},
        fresh_folder(spark, "published"),
        run_id,
    )


# Estimates, hierarchy and forecast


def approx_customers_per_store_month(spark: SparkSession, root: str) -> DataFrame:
    enriched = materialize(spark, enriched_sales(spark, root), "enriched_sales")
    return approx.approx_customers_per_store_month(enriched)


def approx_sale_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_sale_amount_quantiles(enriched_sales(spark, root))


def manager_team_totals(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.manager_team_totals(sales_team_mart_rows(spark, root), _dims(spark, root).staff)


def monthly_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.monthly_sales_forecast(sales_team_mart_rows(spark, root))


# Synthetic sales


def generate_sales(spark: SparkSession, root: str) -> DataFrame:
    """Synthetic sales as many as the landing zone has lines
    (``tillroll.generate.rows`` overrides), seed ``tillroll.generate.seed``
    (default 42), written as CSV files to a new landing folder and returned."""
    dims = _dims(spark, root)
    n = spark.conf.get("tillroll.generate.rows", None)
    n = int(n) if n else _landing(spark, root).lines.count()
    seed = int(spark.conf.get("tillroll.generate.seed", "42"))
    sales = generate.generate_sales(n, seed, dims.shoppers, dims.stores, dims.roster, dims.products)
    folder = fresh_folder(spark, "generated")
    generate.write_landing_csv(sales, folder)
    return sales


# Personal-data protection; keys come from the session as hex strings.


def _key(spark: SparkSession, name: str) -> str:
    value = spark.conf.get(name, None)
    if not value:
        raise ValueError(f"set {name} to a 16-byte key in hex")
    return value


def encrypt_columns(spark: SparkSession, root: str) -> DataFrame:
    return protect.encrypt_columns(_dims(spark, root).shoppers, _key(spark, "tillroll.pii.key"))


def encrypted_customer_mart(spark: SparkSession, root: str) -> DataFrame:
    """The customer mart with personal columns encrypted, written as Parquet."""
    sealed = protect.encrypted_customer_mart(
        customer_mart_rows(spark, root), _key(spark, "tillroll.pii.key")
    )
    folder = fresh_folder(spark, "protected_customer_mart")
    sealed.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


# Further reports


def walk_in_share(spark: SparkSession, root: str) -> DataFrame:
    return insights.walk_in_share(enriched_sales(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return insights.customer_retention(customer_mart_rows(spark, root))


def seller_win_streaks(spark: SparkSession, root: str) -> DataFrame:
    return insights.seller_win_streaks(sales_team_mart_rows(spark, root))


def returns_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    return insights.returns_by_store_month(conformed_sales(spark, root), _dims(spark, root))


def store_seller_concentration(spark: SparkSession, root: str) -> DataFrame:
    return insights.store_seller_concentration(sales_team_mart_rows(spark, root))


def seller_tenure_performance(spark: SparkSession, root: str) -> DataFrame:
    return insights.seller_tenure_performance(sales_team_mart_rows(spark, root), _dims(spark, root).staff)


def product_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return products.product_monthly_sales(conformed_sales(spark, root), _dims(spark, root).products)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    found = products.baskets(conformed_sales(spark, root), _dims(spark, root).products)
    return products.products_bought_together(materialize(spark, found, "baskets"))


def incentive_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """What to pay or claim back because files were loaded after incentives were paid."""
    sales = materialize(spark, conformed_sales(spark, root), "conformed")
    return corrections.incentive_adjustments(sales, _dims(spark, root), ledger_state(spark, root))


def redelivery_payout_errors(spark: SparkSession, root: str) -> DataFrame:
    """Incentives that are wrong because re-sent files count twice."""
    sales = materialize(spark, conformed_sales(spark, root), "conformed")
    return corrections.redelivery_payout_errors(sales, _dims(spark, root), redelivered_files(spark, root))
