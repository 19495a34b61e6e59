"""The batch command over a real folder of files, made up for the test."""

import os
import tempfile

from tillroll import __main__ as command
from tillroll.sources.tables import Dimensions

HEADER = "customer_id,store_id,product_name,sales_date,sales_person_id,price,quantity,total_cost"


def test_run_over_a_folder(spark, data_dir, capsys):
    root = f"{data_dir}/sf0.001"
    dims = Dimensions.from_tables(spark, root)
    customer, store, person = (d.first()[0] for d in (dims.shoppers, dims.stores, dims.staff))
    landing, warehouse = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="warehouse-")
    os.makedirs(f"{landing}/2024/12")
    with open(f"{landing}/2024/12/a.csv", "w") as f:
        f.write(f"{HEADER}\n{customer},{store},rice,2024-12-05,{person},50,2,100\n")
    try:
        command.main(["run", "--tables", root, "--landing", landing, "--warehouse", warehouse, "--run-time", "2025-01-15T06:00:00"])
    finally:
        spark.conf.unset("tillroll.warehouse.dir")
        spark.conf.unset("tillroll.run.time")
    assert "published 1 incentive rows" in capsys.readouterr().out
    assert spark.read.parquet(f"{warehouse}/marts/customer_mart").count() == 1
