"""Incentives that have to be corrected after the event.

Both reports compute the incentives twice, by the same rules but from different files,
and list the sellers whose pay differs:

* ``incentive_adjustments``: files that were loaded late against what earlier runs paid;
* ``redelivery_payout_errors``: all files against those that aren't repeats of another.

The two results meet in one aggregate over a row for each seller, store and month, which
doesn't grow with the number of sales and treats NULL months as equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.enrich import star_enrich
from tillroll.operators.ledger import LEDGER_STATE_ROWS_SQL, PROCESSED
from tillroll.operators.marts import MARTS_SQL, sales_team_mart
from tillroll.operators.metrics import incentives, ranked_totals, salesperson_totals
from tillroll.operators.quality import REDELIVERED_FILES_SQL
from tillroll.sources.tables import Dimensions

_SELLER_MONTH = ("store_id", "sales_person_id", "full_name", "sales_month")


def _paid(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Exact incentives (decimal) that ``sales`` (conformed rows) earn."""
    totals = salesperson_totals(sales_team_mart(star_enrich(sales, dims)))
    return incentives(ranked_totals(totals)).select(
        *_SELLER_MONTH, F.coalesce("incentive_amount", F.lit(0)).cast("decimal(18,2)").alias("pay")
    )


def _side_by_side(first: DataFrame, second: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Both incentives of each seller, store and month; one that is missing counts as 0."""
    both = first.withColumn("side", F.lit(0)).union(second.withColumn("side", F.lit(1)))
    sums = [
        F.sum(F.when(F.col("side") == side, F.col("pay")).otherwise(0)).cast("decimal(18,2)").alias(name)
        for side, name in enumerate(names)
    ]
    return both.groupBy(*_SELLER_MONTH).agg(*sums)


def incentive_adjustments(conformed: DataFrame, dims: Dimensions, ledger_state: DataFrame) -> DataFrame:
    """What to pay on top (or claim back, if negative) in months that were paid before.

    ``conformed`` holds the sales of all files; those that ``ledger_state`` gives as
    processed were there when incentives were paid. Months without any payout are left
    to the next run."""
    done = ledger_state.where(F.col("status") == PROCESSED).select(F.col("file_location").alias("path"))
    paid = _paid(conformed.join(done, "path", "left_semi"), dims)
    months = paid.select(F.col("sales_month").alias("paid_month")).distinct()
    rows = _side_by_side(paid, _paid(conformed, dims), ("paid", "due")).where("paid <> due")
    rows = rows.join(months, F.col("sales_month").eqNullSafe(F.col("paid_month")), "left_semi")
    return rows.withColumn("adjustment", (F.col("due") - F.col("paid")).cast("decimal(18,2)"))


def redelivery_payout_errors(conformed: DataFrame, dims: Dimensions, redelivered: DataFrame) -> DataFrame:
    """Incentives that change when the files ``redelivered`` (path), which repeat an earlier
    one, are left out; ``overpaid`` is negative for sellers who would have earned more."""
    once = _paid(conformed.join(redelivered.select("path"), "path", "left_anti"), dims)
    rows = _side_by_side(_paid(conformed, dims), once, ("incentive", "incentive_once"))
    rows = rows.where("incentive <> incentive_once")
    return rows.withColumn("overpaid", (F.col("incentive") - F.col("incentive_once")).cast("decimal(18,2)"))


# Reference SQL (DuckDB dialect). ``subset`` names the paths whose sales are counted on
# one of the sides.
_BOTH_SIDES_SQL = """, sold AS (
  SELECT c.path, c.store_id, c.sales_person_id, t.first_name || ' ' || t.last_name AS full_name,
         strftime(c.sales_date, '%Y-%m') AS sales_month, c.total_cost
  FROM conformed c JOIN shoppers s ON c.customer_id = s.customer_id
  JOIN stores st ON c.store_id = st.id JOIN sales_staff t ON c.sales_person_id = t.id
), sides AS (
  SELECT 'all' AS side, * FROM sold
  UNION ALL SELECT 'subset', * FROM sold WHERE path IN (SELECT path FROM subset)
), side_totals AS (
  SELECT side, store_id, sales_person_id, full_name, sales_month, sum(total_cost) AS amount
  FROM sides GROUP BY ALL
), side_pay AS (
  SELECT *, CASE WHEN rank() OVER (PARTITION BY side, store_id, sales_month ORDER BY amount DESC NULLS LAST) = 1
                 THEN coalesce(round(amount * 0.01, 2), 0) ELSE 0 END AS pay
  FROM side_totals
), compared AS (
  SELECT store_id, sales_person_id, full_name, sales_month,
         CAST(coalesce(sum(pay) FILTER (WHERE side = 'all'), 0) AS DECIMAL(18,2)) AS pay_all,
         CAST(coalesce(sum(pay) FILTER (WHERE side = 'subset'), 0) AS DECIMAL(18,2)) AS pay_subset
  FROM side_pay GROUP BY ALL
)"""

INCENTIVE_ADJUSTMENTS_SQL = (
    MARTS_SQL
    + ", "
    + LEDGER_STATE_ROWS_SQL.lstrip().removeprefix("WITH ")
    + ", subset AS (SELECT file_location AS path FROM ledger_states WHERE status = 'I')"
    + _BOTH_SIDES_SQL
    + """
SELECT store_id, sales_person_id, full_name, sales_month, pay_subset AS paid, pay_all AS due,
       CAST(pay_all - pay_subset AS DECIMAL(18,2)) AS adjustment
FROM compared c
WHERE pay_all <> pay_subset AND EXISTS (
  SELECT 1 FROM side_pay p WHERE p.side = 'subset' AND p.sales_month IS NOT DISTINCT FROM c.sales_month)"""
)

WITHOUT_REDELIVERED_SQL = (
    MARTS_SQL
    + f""", redelivered AS ({REDELIVERED_FILES_SQL}
), subset AS (SELECT path FROM landing_files WHERE path NOT IN (SELECT path FROM redelivered))"""
    + _BOTH_SIDES_SQL
)

REDELIVERY_PAYOUT_ERRORS_SQL = (
    WITHOUT_REDELIVERED_SQL
    + """
SELECT store_id, sales_person_id, full_name, sales_month, pay_all AS incentive, pay_subset AS incentive_once,
       CAST(pay_all - pay_subset AS DECIMAL(18,2)) AS overpaid
FROM compared WHERE pay_all <> pay_subset"""
)
