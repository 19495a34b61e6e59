"""Monthly sales rolled up the management hierarchy, at any depth.

The reporting closure (every person paired with each manager above them, and
with themselves) is built by joining known chains end to end until no new pair
appears. That doubles their length each time, and repeated pairs are dropped, so
cycles terminate.
Sales are first reduced to one row per salesperson and month, so the closure
join multiplies only those totals, never individual sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.values import money_out
from tillroll.operators.marts import MARTS_SQL
from tillroll.session import materialize


def reporting_closure(staff: DataFrame) -> DataFrame:
    """(member, manager) for every manager whose chain reaches the member,
    plus (person, person)."""
    spark = staff.sparkSession
    person = F.col("id").cast("bigint").alias("member")
    own = staff.select(person, F.col("id").cast("bigint").alias("manager"))
    links = staff.where("manager_id is not null").select(person, F.col("manager_id").cast("bigint").alias("manager"))
    pairs = materialize(spark, own.union(links).distinct(), "reporting_pairs")
    known = pairs.count()
    while True:
        upper = pairs.select(F.col("member").alias("via"), F.col("manager").alias("up"))
        longer = pairs.join(upper, F.col("manager") == F.col("via")).select("member", F.col("up").alias("manager"))
        pairs = materialize(spark, pairs.union(longer).distinct(), "reporting_pairs")
        before, known = known, pairs.count()
        if known == before:
            return pairs


def manager_team_totals(sales_team_mart: DataFrame, staff: DataFrame) -> DataFrame:
    """Per manager (is_manager = 'Y') and month: sales and distinct sellers of
    their whole reporting tree."""
    per_seller = sales_team_mart.groupBy("sales_person_id", "sales_month").agg(
        F.sum("total_cost").alias("amount")
    )
    managers = staff.where(F.col("is_manager") == "Y").select(
        F.col("id").cast("bigint").alias("manager")
    )
    closure = reporting_closure(staff).join(managers, "manager", "left_semi")
    joined = per_seller.join(
        closure, per_seller["sales_person_id"] == closure["member"]
    )
    return joined.groupBy(F.col("manager").alias("manager_id"), "sales_month").agg(
        money_out(F.sum("amount")).alias("team_sales"),
        F.countDistinct("sales_person_id").alias("team_sellers"),
    )


# Reference SQL (DuckDB dialect): the closure as a recursive query; UNION drops
# repeated pairs, so a cycle in the manager links terminates.
MANAGER_TEAM_TOTALS_SQL = (
    MARTS_SQL.replace("WITH ", "WITH RECURSIVE ", 1)
    + """, closure(member, manager) AS (
  SELECT id, id FROM sales_staff
  UNION
  SELECT c.member, s.manager_id FROM closure c JOIN sales_staff s ON s.id = c.manager
  WHERE s.manager_id IS NOT NULL
)
SELECT c.manager AS manager_id, m.sales_month, CAST(sum(m.total_cost) AS DOUBLE) AS team_sales,
       count(DISTINCT m.sales_person_id) AS team_sellers
FROM sales_team_mart m JOIN closure c ON m.sales_person_id = c.member
WHERE c.manager IN (SELECT id FROM sales_staff WHERE is_manager = 'Y')
GROUP BY 1, 2"""
)
