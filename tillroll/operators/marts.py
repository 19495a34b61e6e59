"""The two published data marts, projections of the enriched sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.values import month_key
from tillroll.operators.enrich import ENRICHED_ROWS_SQL
from tillroll.schema import CUSTOMER_MART_COLUMNS, SALES_TEAM_MART_COLUMNS


def customer_mart(enriched: DataFrame) -> DataFrame:
    """One row per enriched sale: customer details, date and amount."""
    return enriched.select(*CUSTOMER_MART_COLUMNS)


def sales_team_mart(enriched: DataFrame) -> DataFrame:
    """One row per enriched sale: store, salesperson, manager, date, amount, month."""
    return enriched.withColumn("sales_month", month_key(F.col("sales_date"))).select(
        *SALES_TEAM_MART_COLUMNS
    )


# Reference SQL (DuckDB dialect) for the marts; the metric queries extend it.
MARTS_SQL = (
    ENRICHED_ROWS_SQL
    + """, customer_mart AS (
  SELECT customer_id, first_name, last_name, customer_address, pincode, phone_number,
         sales_date, total_cost FROM enriched
), sales_team_mart AS (
  SELECT store_id, sales_person_id, sales_person_first_name, sales_person_last_name,
         store_manager_name, manager_id, is_manager, sales_person_address,
         sales_person_pincode, sales_date, total_cost,
         strftime(sales_date, '%Y-%m') AS sales_month FROM enriched
)"""
)

CUSTOMER_MART_SQL = MARTS_SQL + "\nSELECT * FROM customer_mart"
SALES_TEAM_MART_SQL = MARTS_SQL + "\nSELECT * FROM sales_team_mart"
