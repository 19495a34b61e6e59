"""Totals, ranks and incentives computed over the marts.

Money is summed as exact decimals and converted to double only in the final
projection. Per-row group totals ("window" sums) are computed as an aggregate
joined back on the group key rather than a window: the aggregate combines on the
map side, so a hot group (the walk-in customer, the busiest store) never has to
fit in one task, and the join-back is split by adaptive skew handling.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.values import full_name, money_out, month_key
from tillroll.operators.marts import MARTS_SQL

# Share of a winner's monthly sales paid as incentive.
DEFAULT_INCENTIVE_RATE = Decimal("0.01")


def with_group_total(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """``df`` plus the sum of ``value`` over all rows sharing ``keys`` (NULL keys
    form their own group, as in a window partition). The sum stays decimal."""
    totals = df.groupBy(*keys).agg(F.sum(value).alias(out))
    left, right = df.alias("_row"), totals.alias("_grp")
    cond = None
    for k in keys:
        c = F.col(f"_row.{k}").eqNullSafe(F.col(f"_grp.{k}"))
        cond = c if cond is None else cond & c
    return left.join(right, cond, "inner").select("_row.*", F.col(f"_grp.{out}"))


def window_customer_day(customer_mart: DataFrame) -> DataFrame:
    """Each customer mart row with that customer's total for the same day."""
    rows = with_group_total(
        customer_mart.select("customer_id", "sales_date", "total_cost"),
        ["customer_id", "sales_date"],
        "total_cost",
        "day_total",
    )
    return rows.withColumn("day_total", money_out(F.col("day_total")))


def customer_daily_total(customer_mart: DataFrame) -> DataFrame:
    """Customer mart rows with the customer's day total as ``sum``, then
    identical rows kept once (so a day keeps one row per distinct amount).

    Identical rows are collapsed first, with their count, which combines on the
    map side however often a sale repeats; day totals are summed from those
    counted rows (amount x count) and joined back to them.
    """
    columns = customer_mart.columns
    counted = customer_mart.groupBy(*columns).agg(F.count("*").alias("_copies"))
    weighted = counted.withColumn("_weighted", F.col("total_cost") * F.col("_copies"))
    rows = with_group_total(weighted, ["customer_id", "sales_date"], "_weighted", "sum")
    return rows.select(*columns, money_out(F.col("sum")).alias("sum"))


def window_salesperson_month(sales_team_mart: DataFrame) -> DataFrame:
    """Each sales-team mart row with the seller's total in that store and month."""
    rows = with_group_total(
        sales_team_mart.select("store_id", "sales_person_id", "sales_month", "total_cost"),
        ["store_id", "sales_person_id", "sales_month"],
        "total_cost",
        "month_total",
    )
    return rows.withColumn("month_total", money_out(F.col("month_total")))


def customer_monthly_total(customer_mart: DataFrame) -> DataFrame:
    """Spend per customer and month; returns reduce it."""
    return (
        customer_mart.withColumn("sales_month", month_key(F.col("sales_date")))
        .groupBy("customer_id", "sales_month")
        .agg(money_out(F.sum("total_cost")).alias("total_spend"))
    )


def salesperson_totals(sales_team_mart: DataFrame) -> DataFrame:
    """store_id, sales_person_id, full_name, sales_month and the exact ``amount``."""
    named = sales_team_mart.withColumn(
        "full_name", full_name(F.col("sales_person_first_name"), F.col("sales_person_last_name"))
    )
    return named.groupBy("store_id", "sales_person_id", "full_name", "sales_month").agg(
        F.sum("total_cost").alias("amount")
    )


def salesperson_monthly_total(sales_team_mart: DataFrame) -> DataFrame:
    """Total sales per store, salesperson and month."""
    return salesperson_totals(sales_team_mart).select(
        "store_id",
        "sales_person_id",
        "full_name",
        "sales_month",
        money_out(F.col("amount")).alias("total_sales"),
    )


def ranked_totals(totals: DataFrame) -> DataFrame:
    """Totals with ``rank`` in their store and month, highest first, NULLs last.

    A store-month holds one row per seller, so each window partition is small
    however many sales the store makes.
    """
    w = Window.partitionBy("store_id", "sales_month").orderBy(F.col("amount").desc_nulls_last())
    return totals.withColumn("rank", F.rank().over(w).cast("bigint"))


def rank_in_store_month(sales_team_mart: DataFrame) -> DataFrame:
    ranked = ranked_totals(salesperson_totals(sales_team_mart))
    return ranked.select(
        "store_id",
        "sales_person_id",
        "full_name",
        "sales_month",
        money_out(F.col("amount")).alias("total_sales"),
        "rank",
    )


def incentives(ranked: DataFrame, rate: Decimal = DEFAULT_INCENTIVE_RATE) -> DataFrame:
    """Ranked totals plus the exact ``incentive_amount``: rate x total, rounded
    half-up to cents, for every rank-1 seller (ties all win), else 0."""
    pay = F.when(
        F.col("rank") == 1, F.round(F.col("amount") * F.lit(Decimal(rate)), 2)
    ).otherwise(F.lit(Decimal("0.00")))
    return ranked.withColumn("incentive_amount", pay)


def sales_incentive(
    sales_team_mart: DataFrame, rate: Decimal = DEFAULT_INCENTIVE_RATE
) -> DataFrame:
    """Every seller's monthly total per store and the incentive it earns."""
    paid = incentives(ranked_totals(salesperson_totals(sales_team_mart)), rate)
    return incentive_rows(paid)


def incentive_rows(paid: DataFrame) -> DataFrame:
    return paid.select(
        "store_id",
        "sales_person_id",
        "full_name",
        "sales_month",
        money_out(F.col("amount")).alias("total_sales"),
        money_out(F.col("incentive_amount")).alias("incentive"),
    )


def monthly_winners(
    sales_team_mart: DataFrame, rate: Decimal = DEFAULT_INCENTIVE_RATE
) -> DataFrame:
    """Each store-month's rank-1 sellers with their totals and incentives."""
    paid = incentives(ranked_totals(salesperson_totals(sales_team_mart)), rate)
    return paid.where(F.col("rank") == 1).select(
        "store_id",
        "sales_month",
        "sales_person_id",
        "full_name",
        money_out(F.col("amount")).alias("total_sales"),
        money_out(F.col("incentive_amount")).alias("incentive"),
    )


def incentive_payout_by_month(
    sales_team_mart: DataFrame, rate: Decimal = DEFAULT_INCENTIVE_RATE
) -> DataFrame:
    """Winners and total payout per month across all stores."""
    paid = incentives(ranked_totals(salesperson_totals(sales_team_mart)), rate)
    return paid.groupBy("sales_month").agg(
        F.count(F.when(F.col("rank") == 1, True)).alias("winners"),
        money_out(
            F.coalesce(
                F.sum(F.when(F.col("rank") == 1, F.col("incentive_amount"))),
                F.lit(Decimal("0.00")),
            )
        ).alias("payout"),
    )


def salesperson_incentive_totals(
    sales_team_mart: DataFrame, rate: Decimal = DEFAULT_INCENTIVE_RATE
) -> DataFrame:
    """Per salesperson and calendar year: sales, incentive earned and wins."""
    paid = incentives(ranked_totals(salesperson_totals(sales_team_mart)), rate)
    return (
        paid.withColumn("year", F.substring("sales_month", 1, 4).cast("int"))
        .groupBy("sales_person_id", "year")
        .agg(
            F.first("full_name", ignorenulls=True).alias("full_name"),
            money_out(F.sum("amount")).alias("total_sales"),
            money_out(F.sum("incentive_amount")).alias("incentive_total"),
            F.count(F.when(F.col("rank") == 1, True)).alias("wins"),
        )
    )


def store_monthly_sales(sales_team_mart: DataFrame) -> DataFrame:
    """Per store and month: sales total, sale rows and distinct active sellers."""
    return sales_team_mart.groupBy("store_id", "sales_month").agg(
        money_out(F.sum("total_cost")).alias("total_sales"),
        F.count("*").alias("sale_rows"),
        F.countDistinct("sales_person_id").alias("sellers"),
    )


def customer_lifetime_spend(customer_mart: DataFrame) -> DataFrame:
    """Per customer: total spend, purchases and first and last purchase dates."""
    return customer_mart.groupBy("customer_id").agg(
        money_out(F.sum("total_cost")).alias("total_spend"),
        F.count("*").alias("sale_rows"),
        F.min("sales_date").alias("first_sale_date"),
        F.max("sales_date").alias("last_sale_date"),
    )


# Reference SQL (DuckDB dialect). ``paid`` holds each seller's exact monthly
# total, rank and incentive; the reporting queries read it.
INCENTIVES_SQL = (
    MARTS_SQL
    + """, totals AS (
  SELECT store_id, sales_person_id,
         sales_person_first_name || ' ' || sales_person_last_name AS full_name,
         sales_month, sum(total_cost) AS amount
  FROM sales_team_mart GROUP BY ALL
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY store_id, sales_month
                         ORDER BY amount DESC NULLS LAST) AS rnk FROM totals
), paid AS (
  SELECT *, CASE WHEN rnk = 1 THEN round(amount * 0.01, 2) ELSE 0 END AS pay FROM ranked
)"""
)

SALES_INCENTIVE_SQL = (
    INCENTIVES_SQL
    + """
SELECT store_id, sales_person_id, full_name, sales_month, CAST(amount AS DOUBLE) AS total_sales,
       CAST(pay AS DOUBLE) AS incentive FROM paid"""
)

SALESPERSON_MONTHLY_TOTAL_SQL = (
    INCENTIVES_SQL
    + """
SELECT store_id, sales_person_id, full_name, sales_month, CAST(amount AS DOUBLE) AS total_sales
FROM totals"""
)

RANK_IN_STORE_MONTH_SQL = (
    INCENTIVES_SQL
    + """
SELECT store_id, sales_person_id, full_name, sales_month, CAST(amount AS DOUBLE) AS total_sales,
       CAST(rnk AS BIGINT) AS rank FROM ranked"""
)

MONTHLY_WINNERS_SQL = (
    INCENTIVES_SQL
    + """
SELECT store_id, sales_month, sales_person_id, full_name, CAST(amount AS DOUBLE) AS total_sales,
       CAST(pay AS DOUBLE) AS incentive FROM paid WHERE rnk = 1"""
)

INCENTIVE_PAYOUT_BY_MONTH_SQL = (
    INCENTIVES_SQL
    + """
SELECT sales_month, count(*) FILTER (WHERE rnk = 1) AS winners,
       CAST(coalesce(sum(pay) FILTER (WHERE rnk = 1), 0) AS DOUBLE) AS payout
FROM paid GROUP BY sales_month"""
)

SALESPERSON_INCENTIVE_TOTALS_SQL = (
    INCENTIVES_SQL
    + """
SELECT sales_person_id, CAST(substr(sales_month, 1, 4) AS INTEGER) AS year,
       any_value(full_name) AS full_name, CAST(sum(amount) AS DOUBLE) AS total_sales,
       CAST(sum(pay) AS DOUBLE) AS incentive_total, count(*) FILTER (WHERE rnk = 1) AS wins
FROM paid GROUP BY 1, 2"""
)

CUSTOMER_DAILY_TOTAL_SQL = (
    MARTS_SQL
    + """
SELECT DISTINCT *, CAST(sum(total_cost) OVER (PARTITION BY customer_id, sales_date) AS DOUBLE) AS sum
FROM customer_mart"""
)

WINDOW_CUSTOMER_DAY_SQL = (
    MARTS_SQL
    + """
SELECT customer_id, sales_date, total_cost,
       CAST(sum(total_cost) OVER (PARTITION BY customer_id, sales_date) AS DOUBLE) AS day_total
FROM customer_mart"""
)

WINDOW_SALESPERSON_MONTH_SQL = (
    MARTS_SQL
    + """
SELECT store_id, sales_person_id, sales_month, total_cost,
       CAST(sum(total_cost) OVER (PARTITION BY store_id, sales_person_id, sales_month) AS DOUBLE)
         AS month_total
FROM sales_team_mart"""
)

CUSTOMER_MONTHLY_TOTAL_SQL = (
    MARTS_SQL
    + """
SELECT customer_id, strftime(sales_date, '%Y-%m') AS sales_month,
       CAST(sum(total_cost) AS DOUBLE) AS total_spend
FROM customer_mart GROUP BY 1, 2"""
)

STORE_MONTHLY_SALES_SQL = (
    MARTS_SQL
    + """
SELECT store_id, sales_month, CAST(sum(total_cost) AS DOUBLE) AS total_sales,
       count(*) AS sale_rows, count(DISTINCT sales_person_id) AS sellers
FROM sales_team_mart GROUP BY 1, 2"""
)

CUSTOMER_LIFETIME_SPEND_SQL = (
    MARTS_SQL
    + """
SELECT customer_id, CAST(sum(total_cost) AS DOUBLE) AS total_spend, count(*) AS sale_rows,
       min(sales_date) AS first_sale_date, max(sales_date) AS last_sale_date
FROM customer_mart GROUP BY 1"""
)
