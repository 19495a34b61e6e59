"""Sketch-based estimates per store and month.

Distinct customers come from a theta sketch. It is exact up to its size, 16,384
customers, and within about 1% beyond. Spark sorts the rows of a task that meets many
stores and months in memory, so sales are dealt to all shuffle partitions first.

Quantiles come from Spark's Greenwald-Khanna sketch (``percentile_approx``),
whose rank error is at most n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.values import month_key

# The distinct-count sketch keeps 2 ** 14 hashes.
DISTINCT_LOG_SIZE = 14
# Tasks among which the customers of one store and month are dealt, for stores that have
# a large part of all sales.
SHARES = 16
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def _by_store_month(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("sales_month", month_key(F.col("sales_date")))


def approx_customers_per_store_month(enriched: DataFrame) -> DataFrame:
    share = F.pmod(F.xxhash64("customer_id"), F.lit(SHARES)).alias("_share")
    sales = _by_store_month(enriched).select("store_id", "sales_month", "customer_id", share)
    # With a number given, adaptive execution doesn't merge the partitions again.
    partitions = int(enriched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sales = sales.repartition(partitions, "store_id", "sales_month", "_share")
    sketch = F.theta_sketch_agg("customer_id", DISTINCT_LOG_SIZE)
    return sales.groupBy("store_id", "sales_month").agg(
        F.theta_sketch_estimate(sketch).cast("double").alias("approx_customers")
    )


def approx_sale_amount_quantiles(enriched: DataFrame) -> DataFrame:
    rows = _by_store_month(enriched).where(F.col("total_cost").isNotNull())
    q = F.percentile_approx("total_cost", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("store_id", "sales_month").agg(q.alias("_q")).select(
        "store_id",
        "sales_month",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
    )
