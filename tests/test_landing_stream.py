"""Files taken from a landing folder as they arrive. All files are made up for the test."""

import os
import tempfile
from tillroll.sources.tables import Dimensions
from tillroll.streaming.landing import StreamLayout, landing_stream_ingest, read_files, streaming_sales_incentive

HEADER = "customer_id,store_id,product_name,sales_date,sales_person_id,price,quantity,total_cost\n"


def _write(folder, path, text):
    os.makedirs(os.path.dirname(folder + path), exist_ok=True)
    with open(folder + path, "w", encoding="utf-8") as f:
        f.write(text)


def test_files_are_looked_up_in_few_tasks(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    layout = StreamLayout(tempfile.mkdtemp(prefix="stream-") + "/out")
    for n in range(60):
        _write(folder, f"/{n}.csv", HEADER + "1,2,rice,2024-01-05,3,50,2,100\n")
    tracker = spark.sparkContext.statusTracker()

    def stage():
        spark.sparkContext.setJobGroup("mark", "")
        spark.sparkContext.parallelize([1], 1).count()
        return max(s for job in tracker.getJobIdsForGroup("mark") for s in tracker.getJobInfo(job).stageIds)

    first = stage()
    assert landing_stream_ingest(spark, folder, layout).count() == 60
    stages = [tracker.getStageInfo(n) for n in range(first, stage())]
    assert max(s.numTasks for s in stages if s) < 60


def test_totals_are_kept_in_few_parts(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    layout = StreamLayout(tempfile.mkdtemp(prefix="stream-") + "/out")
    _write(folder, "/1.csv", HEADER + "1,2,rice,2024-01-05,3,50,2,100\n1,2,oil,2024-01-06,3,50,2,100\n")
    landing_stream_ingest(spark, folder, layout)
    person = "first_name string, last_name string, address string, pincode string"
    dims = Dimensions(
        shoppers=spark.createDataFrame([(1, "A", "B", "C", "1", "2")], f"customer_id long, {person}, phone_number string"),
        stores=spark.createDataFrame([(2, "D", "E")], "id long, address string, store_manager_name string"),
        staff=spark.createDataFrame([(3, "F", "G", "H", "1", None, "N")], f"id long, {person}, manager_id long, is_manager string"),
    )
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        paid = streaming_sales_incentive(spark, layout, dims).collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [(r.sales_month, r.total_sales, r.incentive) for r in paid] == [("2024-01", 200.0, 2.0)]
    parts = [n for n in os.listdir(f"{layout.totals_checkpoint}/state/0") if n.isdigit()]
    assert 0 < len(parts) < 40
