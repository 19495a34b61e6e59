"""What payroll has to pay: incentives per person and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.metrics import INCENTIVES_SQL
from tillroll.schema import MONEY


def payroll(incentives: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per salesperson and month with an incentive other than 0: sales_person_id,
    full_name, address, pincode, sales_month and payout, the incentives of all stores added
    up to the cent. Sales without a date are a month of their own."""
    owed = incentives.where("incentive <> 0").groupBy("sales_person_id", "sales_month").agg(
        F.min("full_name").alias("full_name"), F.sum(F.col("incentive").cast(MONEY)).cast(MONEY).alias("payout")
    )
    people = staff.select(F.col("id").cast("bigint").alias("sales_person_id"), "address", "pincode")
    return owed.join(people, "sales_person_id").select(
        "sales_person_id", "full_name", "address", "pincode", "sales_month", "payout"
    )


# Reference SQL (DuckDB dialect).
INCENTIVE_PAYROLL_EXPORT_SQL = (
    INCENTIVES_SQL
    + """
SELECT p.sales_person_id, min(p.full_name) AS full_name, any_value(t.address) AS address,
       any_value(t.pincode) AS pincode, p.sales_month, CAST(sum(p.pay) AS DECIMAL(18,2)) AS payout
FROM paid p JOIN sales_staff t ON p.sales_person_id = t.id
WHERE p.pay <> 0 GROUP BY p.sales_person_id, p.sales_month"""
)
