"""The sales generator, checked by its promises and by an exact round trip:
generated rows written as CSV files, read back as a landing folder, audited and
conformed, give the same multiset of sales."""

import tempfile

from pyspark.sql import functions as F

from tillroll.operators import audit, conform, generate
from tillroll.sources.folder import landing_from_folder
from tillroll.sources.tables import Dimensions


def test_generator_promises_and_round_trip(spark, data_dir):
    dims = Dimensions.from_tables(spark, f"{data_dir}/sf0.001")
    n = 3000
    sales = generate.generate_sales(n, 7, dims.shoppers, dims.stores, dims.roster, dims.products)
    rows = sales.persist()
    assert rows.count() == n
    assert rows.join(dims.shoppers, "customer_id", "left_anti").count() == 0
    assert rows.join(dims.roster.select("store_id", "sales_person_id"),
                     ["store_id", "sales_person_id"], "left_anti").count() == 0
    assert rows.where(~F.col("quantity").between(1, 20)).count() == 0
    assert rows.where(F.col("total_cost") != F.col("price") * F.col("quantity")).count() == 0
    assert rows.where(~F.col("sales_date").between("2023-01-01", "2024-12-31")).count() == 0
    items = dims.products.select(F.col("name").alias("product_name"), F.col("current_price").alias("price"))
    assert rows.join(items, ["product_name", "price"], "left_anti").count() == 0

    again = generate.generate_sales(n, 7, dims.shoppers.repartition(5), dims.stores, dims.roster, dims.products)
    assert again.exceptAll(rows).count() == 0

    folder = tempfile.mkdtemp(prefix="generated-")
    generate.write_landing_csv(rows, folder)
    zone = landing_from_folder(spark, folder)
    verdicts = {r.verdict for r in audit.schema_audit(zone).collect()}
    assert verdicts == {"ok"}
    back = conform.union_files(conform.conform_columns(zone)).drop("additional_columns")
    assert back.count() == n
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
