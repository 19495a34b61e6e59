"""The star join: every sale matched to its customer, store and salesperson.

All three joins are inner equi-joins, so a NULL or unknown key in any dimension
drops the sale. Store and sales-team tables are small in any deployment, so Spark
broadcasts them. The customer table grows with the business: beyond a number of rows,
sales and customers are shuffled and joined by hash. A merge join would sort the sales,
and the task that gets the walk-in customer would hold a large share of them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.conform import CONFORMED_ROWS_SQL
from tillroll.sources.tables import Dimensions

# Up to so many customers, Spark chooses how to join them.
FEW_CUSTOMERS = 50_000

STAR_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "customer_address",
    "pincode",
    "phone_number",
    "store_id",
    "store_address",
    "store_manager_name",
    "sales_person_id",
    "sales_person_first_name",
    "sales_person_last_name",
    "manager_id",
    "is_manager",
    "sales_person_address",
    "sales_person_pincode",
    "sales_date",
    "total_cost",
)


def customer_columns(shoppers: DataFrame) -> DataFrame:
    return shoppers.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "first_name",
        "last_name",
        F.col("address").alias("customer_address"),
        "pincode",
        "phone_number",
    )


def store_columns(stores: DataFrame) -> DataFrame:
    return stores.select(
        F.col("id").cast("bigint").alias("store_id"),
        F.col("address").alias("store_address"),
        "store_manager_name",
    )


def resolve_columns(staff: DataFrame) -> DataFrame:
    """The sales team with role-prefixed names that cannot clash after joining."""
    return staff.select(
        F.col("id").cast("bigint").alias("sales_person_id"),
        F.col("first_name").alias("sales_person_first_name"),
        F.col("last_name").alias("sales_person_last_name"),
        F.col("manager_id").cast("bigint").alias("manager_id"),
        "is_manager",
        F.col("address").alias("sales_person_address"),
        F.col("pincode").alias("sales_person_pincode"),
    )


def joinable(shoppers: DataFrame) -> DataFrame:
    """``shoppers`` for a join with sales that holds customers in memory, not sales."""
    return shoppers if shoppers.count() <= FEW_CUSTOMERS else shoppers.hint("shuffle_hash")


def _customers(dims: Dimensions) -> DataFrame:
    return customer_columns(joinable(dims.shoppers))


def _stores(dims: Dimensions) -> DataFrame:
    return store_columns(dims.stores)


def _team(dims: Dimensions) -> DataFrame:
    return resolve_columns(dims.staff)


def join_customer(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Sales with customer details; unknown or NULL customers are dropped."""
    kept = sales.select("customer_id", "store_id", "sales_date", "sales_person_id", "total_cost")
    return kept.join(_customers(dims), "customer_id")


def join_store(customer_sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Customer-joined sales with the store's address and manager name."""
    return customer_sales.join(_stores(dims), "store_id").select(
        "customer_id",
        "store_id",
        "sales_date",
        "sales_person_id",
        "total_cost",
        "first_name",
        "last_name",
        "customer_address",
        "pincode",
        "phone_number",
        "store_address",
        "store_manager_name",
    )


def join_sales_team(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Sales with salesperson details; roster membership plays no part."""
    kept = sales.select("store_id", "sales_person_id", "sales_date", "total_cost")
    return kept.join(_team(dims), "sales_person_id").select(
        "store_id",
        "sales_person_id",
        "sales_date",
        "total_cost",
        "sales_person_first_name",
        "sales_person_last_name",
        "manager_id",
        "is_manager",
        "sales_person_address",
        "sales_person_pincode",
    )


def star_enrich(sales: DataFrame, dims: Dimensions, carry: tuple[str, ...] = ()) -> DataFrame:
    """Sales that match a customer, a store and a salesperson, with their details and the
    columns ``carry`` of the sales.

    The possibly shuffled customer join runs first, while rows are narrow; names and
    addresses of stores and team are added where its result is.
    """
    kept = sales.select("customer_id", "store_id", "sales_person_id", "sales_date", "total_cost", *carry)
    joined = (
        kept.join(_customers(dims), "customer_id")
        .join(_stores(dims), "store_id")
        .join(_team(dims), "sales_person_id")
    )
    return joined.select(*STAR_COLUMNS, *carry)


def _flag_known(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    known = keys.select(F.col(key)).withColumn(flag, F.lit(True))
    return df.join(known, key, "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def with_drop_reason(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Each sale with ``reason``: the first dimension it fails, NULL if it joins.

    Dimension keys are unique, so a sale with NULL reason is exactly one
    star_enrich row.
    """
    shoppers = joinable(dims.shoppers).select(F.col("customer_id").cast("bigint"))
    flagged = _flag_known(sales, shoppers, "customer_id", "_cust")
    flagged = _flag_known(
        flagged, dims.stores.select(F.col("id").cast("bigint").alias("store_id")), "store_id", "_store"
    )
    flagged = _flag_known(
        flagged,
        dims.staff.select(F.col("id").cast("bigint").alias("sales_person_id")),
        "sales_person_id",
        "_person",
    )
    reason = (
        F.when(~F.col("_cust"), F.lit("customer"))
        .when(~F.col("_store"), F.lit("store"))
        .when(~F.col("_person"), F.lit("sales_person"))
    )
    return flagged.withColumn("reason", reason).drop("_cust", "_store", "_person")


def orphan_sales(conformed: DataFrame, dims: Dimensions) -> DataFrame:
    """Sales the star join drops, with the first dimension that fails."""
    return (
        with_drop_reason(conformed, dims)
        .where(F.col("reason").isNotNull())
        .select("path", "line_no", "reason", "total_cost")
    )


# Reference SQL (DuckDB dialect) for the star join and its parts.
ENRICHED_ROWS_SQL = (
    CONFORMED_ROWS_SQL
    + """, enriched AS (
  SELECT c.customer_id, s.first_name, s.last_name, s.address AS customer_address, s.pincode,
         s.phone_number, c.store_id, st.address AS store_address, st.store_manager_name,
         c.sales_person_id, t.first_name AS sales_person_first_name,
         t.last_name AS sales_person_last_name, t.manager_id, t.is_manager,
         t.address AS sales_person_address, t.pincode AS sales_person_pincode,
         c.sales_date, c.total_cost
  FROM conformed c
  JOIN shoppers s ON c.customer_id = s.customer_id
  JOIN stores st ON c.store_id = st.id
  JOIN sales_staff t ON c.sales_person_id = t.id
), orphans AS (
  SELECT c.*, CASE WHEN s.customer_id IS NULL THEN 'customer'
                   WHEN st.id IS NULL THEN 'store'
                   WHEN t.id IS NULL THEN 'sales_person' END AS reason
  FROM conformed c
  LEFT JOIN (SELECT DISTINCT customer_id FROM shoppers) s ON c.customer_id = s.customer_id
  LEFT JOIN (SELECT DISTINCT id FROM stores) st ON c.store_id = st.id
  LEFT JOIN (SELECT DISTINCT id FROM sales_staff) t ON c.sales_person_id = t.id
)"""
)

STAR_ENRICH_SQL = ENRICHED_ROWS_SQL + "\nSELECT * FROM enriched"

RESOLVE_COLUMNS_SQL = """
SELECT id AS sales_person_id, first_name AS sales_person_first_name,
       last_name AS sales_person_last_name, manager_id, is_manager,
       address AS sales_person_address, pincode AS sales_person_pincode
FROM sales_staff"""

JOIN_CUSTOMER_SQL = (
    CONFORMED_ROWS_SQL
    + """
SELECT c.customer_id, c.store_id, c.sales_date, c.sales_person_id, c.total_cost, s.first_name,
       s.last_name, s.address AS customer_address, s.pincode, s.phone_number
FROM conformed c JOIN shoppers s ON c.customer_id = s.customer_id"""
)

JOIN_STORE_SQL = (
    CONFORMED_ROWS_SQL
    + """
SELECT c.customer_id, c.store_id, c.sales_date, c.sales_person_id, c.total_cost, s.first_name,
       s.last_name, s.address AS customer_address, s.pincode, s.phone_number,
       st.address AS store_address, st.store_manager_name
FROM conformed c JOIN shoppers s ON c.customer_id = s.customer_id
JOIN stores st ON c.store_id = st.id"""
)

JOIN_SALES_TEAM_SQL = (
    CONFORMED_ROWS_SQL
    + """
SELECT c.store_id, c.sales_person_id, c.sales_date, c.total_cost,
       t.first_name AS sales_person_first_name, t.last_name AS sales_person_last_name,
       t.manager_id, t.is_manager, t.address AS sales_person_address,
       t.pincode AS sales_person_pincode
FROM conformed c JOIN sales_staff t ON c.sales_person_id = t.id"""
)

ORPHAN_SALES_SQL = (
    ENRICHED_ROWS_SQL
    + "\nSELECT path, line_no, reason, total_cost FROM orphans WHERE reason IS NOT NULL"
)
