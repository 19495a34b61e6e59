"""Further reports on the marts for the people who run the incentive scheme.

* ``walk_in_share``: how much of each store-month's enriched sales went to the
  anonymous walk-in customer, whose purchases no customer-level report sees.
* ``seller_win_streaks``: each seller's longest run of consecutive months as a
  store's winner, to tell sustained performance from a single good month.
* ``store_seller_concentration``: the share of each store-month's sales made
  by its best seller, to see where one person carries a store.
* ``returns_by_store_month``: returned goods (negative quantities) per store and
  month, and how much of them reaches the marts and so lowers incentives.

* ``seller_tenure_performance``: each seller's month against the store's average, by
  months since joining, to see how long new sellers take to reach its level.

* ``customer_retention``: how many new customers of each month come back in later
  months, and what they spend.

All are aggregates whose groups are store-months, a seller's months in one store or a
customer's months, so no group grows with the number of sales.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.values import money_out, month_key
from tillroll.operators.enrich import ENRICHED_ROWS_SQL, with_drop_reason
from tillroll.operators.marts import MARTS_SQL
from tillroll.operators.metrics import (
    DEFAULT_INCENTIVE_RATE,
    INCENTIVES_SQL,
    incentives,
    ranked_totals,
    salesperson_totals,
)

# The customer id under which tills record sales to customers they do not know.
WALK_IN_CUSTOMER = 100000000000


def walk_in_share(enriched: DataFrame, walk_in: int = WALK_IN_CUSTOMER) -> DataFrame:
    """Per store and month: all sales, walk-in sales and the walk-in share of
    the amount (NULL when the month's amount is zero or unknown)."""
    rows = enriched.withColumn("sales_month", month_key(F.col("sales_date")))
    is_walk_in = F.col("customer_id") == walk_in
    zero = F.lit(Decimal("0.00"))
    totals = rows.groupBy("store_id", "sales_month").agg(
        F.count("*").alias("sale_rows"),
        F.count(F.when(is_walk_in, True)).alias("walk_in_rows"),
        F.coalesce(F.sum("total_cost"), zero).alias("_amount"),
        F.coalesce(F.sum(F.when(is_walk_in, F.col("total_cost"))), zero).alias("_walk_in"),
    )
    share = F.when(F.col("_amount") != 0, money_out(F.col("_walk_in")) / money_out(F.col("_amount")))
    return totals.select(
        "store_id",
        "sales_month",
        "sale_rows",
        "walk_in_rows",
        money_out(F.col("_amount")).alias("total_sales"),
        money_out(F.col("_walk_in")).alias("walk_in_sales"),
        F.round(share, 6).alias("walk_in_share"),
    )


def _month_index(month: F.Column) -> F.Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def seller_win_streaks(
    sales_team_mart: DataFrame, rate: Decimal = DEFAULT_INCENTIVE_RATE
) -> DataFrame:
    """Per store and seller with a win in a known month: wins, the longest run of
    consecutive winning months, and the first month of that run (the earliest
    if several runs are equally long)."""
    paid = incentives(ranked_totals(salesperson_totals(sales_team_mart)), rate)
    # Wins in an unknown month belong to no run.
    wins = paid.where((F.col("rank") == 1) & F.col("sales_month").isNotNull()).select(
        "store_id", "sales_person_id", "sales_month", _month_index(F.col("sales_month")).alias("m")
    )
    # Consecutive months share m - row_number(); each run becomes one group.
    order = Window.partitionBy("store_id", "sales_person_id").orderBy("m")
    runs = (
        wins.withColumn("_run", F.col("m") - F.row_number().over(order))
        .groupBy("store_id", "sales_person_id", "_run")
        .agg(F.count("*").alias("length"), F.min("sales_month").alias("start_month"))
    )
    best = runs.groupBy("store_id", "sales_person_id").agg(
        F.sum("length").alias("wins"),
        # Longest run first, then the earliest start: a min over (-length, start).
        F.min(F.struct((-F.col("length")).alias("_len"), "start_month")).alias("_best"),
    )
    return best.select(
        "store_id",
        "sales_person_id",
        F.col("wins").cast("bigint"),
        (-F.col("_best._len")).cast("bigint").alias("longest_streak"),
        F.col("_best.start_month").alias("streak_start"),
    )


def store_seller_concentration(sales_team_mart: DataFrame) -> DataFrame:
    """Per store and month: sellers, the best seller's total, the month's
    total and the best seller's share of it (NULL when the total is zero or
    unknown). Tied winners share the same top total."""
    totals = salesperson_totals(sales_team_mart)
    per_month = totals.groupBy("store_id", "sales_month").agg(
        F.count("*").alias("sellers"),
        F.max("amount").alias("_top"),
        F.sum("amount").alias("_all"),
    )
    share = F.when(F.col("_all") != 0, money_out(F.col("_top")) / money_out(F.col("_all")))
    return per_month.select(
        "store_id",
        "sales_month",
        "sellers",
        money_out(F.col("_top")).alias("top_seller_sales"),
        money_out(F.col("_all")).alias("total_sales"),
        F.round(share, 6).alias("top_seller_share"),
    )


def seller_tenure_performance(sales_team_mart: DataFrame, staff: DataFrame) -> DataFrame:
    """Each seller's monthly total in a store with the months since joining and its
    ``level``, the total as a share of the average of all who sold there that month."""
    joined = staff.select(F.col("id").cast("bigint").alias("sales_person_id"), month_key("joining_date").alias("_joined"))
    month = Window.partitionBy("store_id", "sales_month")
    average = money_out(F.sum("amount").over(month)) / F.nullif(F.count("amount").over(month), F.lit(0))
    rows = salesperson_totals(sales_team_mart).withColumn("store_average", average).join(joined, "sales_person_id", "left")
    total = money_out(F.col("amount"))
    return rows.select(
        "store_id",
        "sales_person_id",
        "sales_month",
        (_month_index(F.col("sales_month")) - _month_index(F.col("_joined"))).alias("tenure_months"),
        total.alias("total_sales"),
        "store_average",
        (total / F.nullif("store_average", F.lit(0.0))).alias("level"),
    )


def returns_by_store_month(conformed: DataFrame, dims) -> DataFrame:
    """Per store and month with a return (quantity below zero): return lines,
    their amount, and the lines and amount the star join keeps."""
    returns = with_drop_reason(conformed.where(F.col("quantity") < 0), dims).withColumn(
        "sales_month", month_key(F.col("sales_date"))
    )
    kept = F.col("reason").isNull()
    zero = F.lit(Decimal("0.00"))
    return returns.groupBy("store_id", "sales_month").agg(
        F.count("*").alias("return_rows"),
        money_out(F.coalesce(F.sum("total_cost"), zero)).alias("return_amount"),
        F.count(F.when(kept, True)).alias("credited_rows"),
        money_out(F.coalesce(F.sum(F.when(kept, F.col("total_cost"))), zero)).alias(
            "credited_amount"
        ),
    )


# Reference SQL (DuckDB dialect).
SELLER_TENURE_PERFORMANCE_SQL = (
    INCENTIVES_SQL
    + """, levels AS (
  SELECT *, CAST(sum(amount) OVER m AS DOUBLE) / nullif(count(amount) OVER m, 0) AS store_average
  FROM totals WINDOW m AS (PARTITION BY store_id, sales_month)
)
SELECT l.store_id, l.sales_person_id, l.sales_month,
       CAST(date_diff('month', date_trunc('month', s.joining_date),
                      CAST(l.sales_month || '-01' AS DATE)) AS INTEGER) AS tenure_months,
       CAST(amount AS DOUBLE) AS total_sales, store_average,
       CAST(amount AS DOUBLE) / nullif(store_average, 0) AS level
FROM levels l LEFT JOIN sales_staff s ON s.id = l.sales_person_id"""
)

STORE_SELLER_CONCENTRATION_SQL = (
    INCENTIVES_SQL
    + """
SELECT store_id, sales_month, count(*) AS sellers, CAST(max(amount) AS DOUBLE) AS top_seller_sales,
       CAST(sum(amount) AS DOUBLE) AS total_sales,
       CASE WHEN sum(amount) <> 0 THEN round(CAST(max(amount) AS DOUBLE) / CAST(sum(amount) AS DOUBLE), 6)
       END AS top_seller_share
FROM totals GROUP BY 1, 2"""
)

RETURNS_BY_STORE_MONTH_SQL = (
    ENRICHED_ROWS_SQL
    + """
SELECT store_id, strftime(sales_date, '%Y-%m') AS sales_month, count(*) AS return_rows,
       CAST(coalesce(sum(total_cost), 0) AS DOUBLE) AS return_amount,
       count(*) FILTER (WHERE reason IS NULL) AS credited_rows,
       CAST(coalesce(sum(total_cost) FILTER (WHERE reason IS NULL), 0) AS DOUBLE) AS credited_amount
FROM orphans WHERE quantity < 0 GROUP BY 1, 2"""
)


def customer_retention(customer_mart: DataFrame, walk_in: int = WALK_IN_CUSTOMER) -> DataFrame:
    """Per month in which customers first bought, and per month from then to the last one
    with sales: how many of them came back and what they spent. Months in which nobody did
    have a row too; the walk-in customer, who stands for many people, doesn't count."""
    rows = customer_mart.where(F.col("sales_date").isNotNull() & (F.col("customer_id") != walk_in))
    visits = rows.groupBy("customer_id", F.trunc("sales_date", "MM").alias("month")).agg(F.sum("total_cost").alias("spend"))
    first = F.min("month").over(Window.partitionBy("customer_id")).alias("first")
    active = visits.select("*", first).groupBy("first", "month").agg(
        F.count("*").alias("active_customers"), F.sum("spend").alias("spend")
    )
    cohorts = active.groupBy("first").agg(
        F.sum(F.when(F.col("month") == F.col("first"), F.col("active_customers"))).alias("customers"),
        F.max("month").alias("last"),
    )
    # One row per month, so a single task can find the last of all.
    last = F.max("last").over(Window.partitionBy(F.lit(0)))
    grid = cohorts.withColumn("last", last).select(
        "first", "customers", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")
    )
    came = F.coalesce("active_customers", F.lit(0))
    return grid.join(active, ["first", "month"], "left").select(
        month_key(F.col("first")).alias("first_month"),
        F.months_between("month", "first").cast("int").alias("months_later"),
        "customers",
        came.alias("active_customers"),
        (came / F.col("customers")).alias("retention"),
        money_out(F.coalesce("spend", F.lit(Decimal("0.00")))).alias("total_spend"),
    )


WALK_IN_SHARE_SQL = (
    MARTS_SQL
    + f"""
SELECT store_id, strftime(sales_date, '%Y-%m') AS sales_month, count(*) AS sale_rows,
       count(*) FILTER (WHERE customer_id = {WALK_IN_CUSTOMER}) AS walk_in_rows,
       CAST(coalesce(sum(total_cost), 0) AS DOUBLE) AS total_sales,
       CAST(coalesce(sum(total_cost) FILTER (WHERE customer_id = {WALK_IN_CUSTOMER}), 0) AS DOUBLE)
         AS walk_in_sales,
       CASE WHEN coalesce(sum(total_cost), 0) <> 0 THEN round(
         CAST(coalesce(sum(total_cost) FILTER (WHERE customer_id = {WALK_IN_CUSTOMER}), 0) AS DOUBLE)
         / CAST(sum(total_cost) AS DOUBLE), 6) END AS walk_in_share
FROM enriched GROUP BY 1, 2"""
)

SELLER_WIN_STREAKS_SQL = (
    INCENTIVES_SQL
    + """, wins AS (
  SELECT store_id, sales_person_id, sales_month,
         CAST(substr(sales_month, 1, 4) AS INTEGER) * 12 + CAST(substr(sales_month, 6, 2) AS INTEGER)
           AS m
  FROM paid WHERE rnk = 1 AND sales_month IS NOT NULL
), runs AS (
  SELECT store_id, sales_person_id, count(*) AS length, min(sales_month) AS start_month
  FROM (SELECT *, m - row_number() OVER (PARTITION BY store_id, sales_person_id ORDER BY m) AS grp
        FROM wins)
  GROUP BY store_id, sales_person_id, grp
)
SELECT store_id, sales_person_id, CAST(sum(length) AS BIGINT) AS wins,
       CAST(max(length) AS BIGINT) AS longest_streak,
       arg_min(start_month, struct_pack(neg := -length, s := start_month)) AS streak_start
FROM runs GROUP BY 1, 2"""
)

CUSTOMER_RETENTION_SQL = (
    MARTS_SQL
    + f""", visits AS (
  SELECT customer_id, CAST(date_trunc('month', sales_date) AS DATE) AS month, sum(total_cost) AS spend
  FROM customer_mart WHERE sales_date IS NOT NULL AND customer_id <> {WALK_IN_CUSTOMER} GROUP BY 1, 2
), firsts AS (
  SELECT customer_id, min(month) AS first FROM visits GROUP BY 1
), months AS (
  SELECT first, count(*) AS customers,
         unnest(generate_series(first, (SELECT max(month) FROM visits), INTERVAL 1 MONTH)) AS month
  FROM firsts GROUP BY first
)
SELECT strftime(m.first, '%Y-%m') AS first_month,
       CAST(date_diff('month', m.first, m.month) AS INTEGER) AS months_later, m.customers,
       count(v.customer_id) AS active_customers, count(v.customer_id) / m.customers AS retention,
       CAST(coalesce(sum(v.spend), 0) AS DOUBLE) AS total_spend
FROM months m LEFT JOIN (SELECT * FROM visits JOIN firsts USING (customer_id)) v
  ON v.first = m.first AND v.month = m.month
GROUP BY m.first, m.month, m.customers"""
)
