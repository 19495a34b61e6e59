"""A synthetic sales fact of any size, drawn from the dimension tables.

Row ``i`` of ``spark.range(n)`` draws each field from a hash of (seed, i, field
name), so the same n and seed give the same rows however the work is split.
Each draw is uniform over its domain: a customer, a store, one of that store's
rostered salespeople, a product (name and current price), a quantity from 1 to
20 and a day in the sales period. Cost is exactly price times quantity.

Dimension rows are numbered once (customers, a growing table, with a
distributed dense numbering; the fixed-size tables by row number) and the
draws are equi-joined to those numbers, so nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.numbering import dense_numbers
from tillroll.schema import MONEY, REQUIRED_COLUMNS

FIRST_DAY = dt.date(2023, 1, 1)
LAST_DAY = dt.date(2024, 12, 31)


def _draw(seed: int, field: str, size) -> F.Column:
    """A uniform draw in [0, size) for each row id; ``size`` is an int or a column."""
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(field)).cast("decimal(20,0)")
    bound = F.lit(size) if isinstance(size, int) else size
    return F.pmod(h, bound.cast("decimal(20,0)")).cast("bigint")


def generate_sales(
    n: int,
    seed: int,
    shoppers: DataFrame,
    stores: DataFrame,
    roster: DataFrame,
    products: DataFrame,
) -> DataFrame:
    spark = shoppers.sparkSession
    customers = dense_numbers(
        spark, shoppers.select(F.col("customer_id").cast("bigint")), "customer_id", "idx"
    )
    n_customers = customers.count()
    rostered = roster.select(F.col("store_id").cast("bigint"))
    store_ids = (
        stores.select(F.col("id").cast("bigint").alias("store_id"))
        .distinct()
        .join(rostered, "store_id", "left_semi")
    )
    store_idx = store_ids.withColumn("s_idx", F.row_number().over(Window.orderBy("store_id")) - 1)
    n_stores = store_idx.count()
    team = roster.select(
        F.col("store_id").cast("bigint"), F.col("sales_person_id").cast("bigint")
    ).distinct()
    team = team.join(store_ids, "store_id", "left_semi")
    per_store = Window.partitionBy("store_id").orderBy("sales_person_id")
    team = team.withColumn("p_idx", F.row_number().over(per_store) - 1).withColumn(
        "team_size", F.count("*").over(Window.partitionBy("store_id"))
    )
    sizes = team.select("store_id", "team_size").distinct()
    items = products.select(F.col("name").alias("product_name"), F.col("current_price").cast(MONEY).alias("price"))
    items = items.withColumn(
        "i_idx", F.row_number().over(Window.orderBy("product_name", "price")) - 1
    )
    n_items = items.count()
    days = (LAST_DAY - FIRST_DAY).days + 1

    draws = spark.range(n).select(
        "id",
        _draw(seed, "customer", n_customers).alias("idx"),
        _draw(seed, "store", n_stores).alias("s_idx"),
        _draw(seed, "product", n_items).alias("i_idx"),
        (_draw(seed, "quantity", 20) + 1).cast("int").alias("quantity"),
        F.date_add(F.lit(FIRST_DAY), _draw(seed, "day", days).cast("int")).alias("sales_date"),
    )
    rows = (
        draws.join(customers, "idx")
        .join(store_idx, "s_idx")
        .join(sizes, "store_id")
        .withColumn("p_idx", _draw(seed, "sales_person", F.col("team_size")))
        .join(team.drop("team_size"), ["store_id", "p_idx"])
        .join(items, "i_idx")
    )
    return rows.select(
        "customer_id",
        "store_id",
        "product_name",
        "sales_date",
        "sales_person_id",
        "price",
        "quantity",
        (F.col("price") * F.col("quantity")).cast(MONEY).alias("total_cost"),
    )


def write_landing_csv(sales: DataFrame, folder: str) -> None:
    """Write generated sales as CSV files with the required header."""
    (
        sales.select(*REQUIRED_COLUMNS)
        .write.mode("overwrite")
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(folder)
    )
