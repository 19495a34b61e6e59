"""Next month's sales per store from its monthly history.

The forecast is an average of a store's months from its first sale to the newest sale of
all stores, in which each month counts DECAY times as much as the one after it. Months
without sales count as zero, so a store that has closed fades out, and no forecast is
negative. Everything is one aggregate per store, so the work grows with the number of
store-months, not sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.values import money_out

DECAY = 0.7


def _month_index(month: F.Column) -> F.Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def monthly_sales_forecast(sales_team_mart: DataFrame, decay: float = DECAY) -> DataFrame:
    """store_id, forecast_month (the same for all stores), forecast_sales and
    history_months, the number of months with sales."""
    monthly = (
        sales_team_mart.where(F.col("sales_month").isNotNull())
        .groupBy("store_id", "sales_month")
        .agg(F.sum("total_cost").alias("amount"))
        .where(F.col("amount").isNotNull())
        .select("store_id", _month_index(F.col("sales_month")).alias("x"), money_out(F.col("amount")).alias("y"))
    )
    # One row: the month that all stores are forecast for.
    target = monthly.agg((F.max("x") + 1).alias("next_x"))
    age = F.col("next_x") - 1 - F.col("x")
    stores = monthly.join(F.broadcast(target)).groupBy("store_id", "next_x").agg(
        F.count("*").alias("history_months"), F.min("x").alias("first_x"), F.sum(F.col("y") * F.pow(F.lit(decay), age)).alias("sum")
    )
    weights = (1 - F.pow(F.lit(decay), F.col("next_x") - F.col("first_x"))) / (1 - decay)
    x = F.col("next_x")
    month = F.format_string("%04d-%02d", F.floor(x / 12).cast("int"), (x % 12 + 1).cast("int"))
    return stores.select(
        "store_id",
        month.alias("forecast_month"),
        F.greatest(F.round(F.col("sum") / weights, 2), F.lit(0.0)).alias("forecast_sales"),
        F.col("history_months").cast("bigint"),
    )
