"""Sales by catalogue product, although tills spell product names in different ways.

A sale belongs to the product whose name is the same in lower case, without spaces at
either end and with every run of spaces as one. Accents and punctuation matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.values import money_out, month_key
from tillroll.operators.conform import CONFORMED_ROWS_SQL
from tillroll.operators.insights import WALK_IN_CUSTOMER


def plain_name(name: Column) -> Column:
    """``name`` as it is compared; NULL if it is blank."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(name), " +", " ")), F.lit(""))


def _catalogue(products: DataFrame) -> DataFrame:
    """Each name with its product: of several that share it, the one with the smallest id."""
    named = products.select(plain_name(F.col("name")).alias("plain_name"), F.struct("id", "name").alias("product"))
    return named.where("plain_name is not null").groupBy("plain_name").agg(F.min("product").alias("product"))


def product_monthly_sales(conformed: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, quantity and amount per product and month. Sales of no known product form
    one row per month without a product, so the rows add up to all sales."""
    by_name = conformed.groupBy(
        plain_name(F.col("product_name")).alias("plain_name"), month_key(F.col("sales_date")).alias("sales_month")
    ).agg(
        F.count("*").alias("sale_rows"), F.sum("quantity").alias("quantity"), F.sum("total_cost").alias("amount")
    )
    matched = by_name.join(_catalogue(products), "plain_name", "left")
    totals = matched.groupBy("product", "sales_month").agg(*[F.sum(c).alias(c) for c in ("sale_rows", "quantity", "amount")])
    return totals.select(
        F.col("product.id").alias("product_id"),
        F.col("product.name").alias("product_name"),
        "sales_month",
        "sale_rows",
        "quantity",
        money_out(F.col("amount")).alias("total_sales"),
    )


def baskets(conformed: DataFrame, products: DataFrame, walk_in: int = WALK_IN_CUSTOMER) -> DataFrame:
    """products: the sorted ids of the different products that a customer bought in one
    store on one day. The walk-in customer stands for many people and has no baskets."""
    bought = conformed.where(
        (F.col("quantity") > 0)
        & (F.col("customer_id") != walk_in)
        & F.col("store_id").isNotNull()
        & F.col("sales_date").isNotNull()
    ).withColumn("plain_name", plain_name(F.col("product_name")))
    matched = bought.join(_catalogue(products), "plain_name")
    return matched.groupBy("customer_id", "store_id", "sales_date").agg(
        F.array_sort(F.collect_set("product.id")).alias("products")
    )


def products_bought_together(found: DataFrame) -> DataFrame:
    """Pairs of products that share at least one of the baskets ``found``, which should be
    stored, as it is read several times. ``lift`` is how many times more often than chance
    they do. A basket holds each product once, so its pairs are bounded by the catalogue."""
    total = found.count()
    each = found.select(F.explode("products").alias("id")).groupBy("id").agg(F.count("*").alias("n"))
    first = found.select("products", F.posexplode("products").alias("at", "product_a"))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = first.select("product_a", F.explode(later).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
    for side in ("a", "b"):
        pairs = pairs.join(each.select(F.col("id").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    chance = F.col("n_a").cast("double") * F.col("n_b")
    return pairs.select(
        "product_a", "product_b", "baskets", (F.col("baskets").cast("double") * total / chance).alias("lift")
    )


# Reference SQL (DuckDB dialect).
_MATCHED_SQL = (
    CONFORMED_ROWS_SQL
    + """, catalogue AS (
  SELECT plain, min(id) AS id, arg_min(name, id) AS name
  FROM (SELECT id, name, trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') AS plain FROM products)
  WHERE plain <> '' GROUP BY plain
), matched AS (
  SELECT c.*, p.id AS product_id, p.name AS catalogue_name
  FROM conformed c
  LEFT JOIN catalogue p ON trim(regexp_replace(lower(c.product_name), ' +', ' ', 'g'), ' ') = p.plain
)"""
)

PRODUCT_MONTHLY_SALES_SQL = (
    _MATCHED_SQL
    + """
SELECT product_id, catalogue_name AS product_name, strftime(sales_date, '%Y-%m') AS sales_month,
       count(*) AS sale_rows, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(total_cost) AS DOUBLE) AS total_sales
FROM matched GROUP BY ALL"""
)

PRODUCTS_BOUGHT_TOGETHER_SQL = (
    _MATCHED_SQL
    + f""", bought AS (
  SELECT DISTINCT customer_id, store_id, sales_date, product_id FROM matched
  WHERE quantity > 0 AND customer_id <> {WALK_IN_CUSTOMER} AND store_id IS NOT NULL
    AND sales_date IS NOT NULL AND product_id IS NOT NULL
), each AS (
  SELECT product_id, count(*) AS n FROM bought GROUP BY 1
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
  FROM bought a JOIN bought b USING (customer_id, store_id, sales_date)
  WHERE a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, baskets,
       CAST(baskets AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT customer_id, store_id, sales_date FROM bought))
         / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN each x ON x.product_id = product_a JOIN each y ON y.product_id = product_b"""
)
