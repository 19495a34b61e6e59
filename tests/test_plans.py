"""Physical-plan checks: broadcast dimension joins, one CSV parse per line, no
Python evaluation on the data path, filters and column pruning at the scans,
and partition pruning on the month/store partitioned mart."""

import tempfile

from tillroll import jobs
from tillroll.operators import approx, enrich


def _plan(df) -> str:
    df.collect()  # let adaptive execution settle the final plan
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_join_broadcasts_and_parses_once(spark, data_dir):
    plan = _plan(jobs.sales_incentive_rows(spark, f"{data_dir}/sf0.001"))
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan
    # The parse only ever runs inside a generator, never copied into a filter,
    # a projection or a join key.
    parsing = [line for line in plan.split("\n") if "split(" in line]
    assert parsing and all("Generate explode(array(" in line for line in parsing)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_lines_stay_where_they_are_read(spark, data_dir):
    spark.catalog.clearCache()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Between the size of the audit and that of the lines.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "80k")
    try:
        plan = _plan(jobs.conform_columns(spark, f"{data_dir}/sf0.001")).split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    top = plan.split("InMemoryRelation")[0]
    assert "BroadcastHashJoin" in top and "BuildRight" in top and "SortMergeJoin" not in top
    assert "Exchange hashpartitioning" not in top


def test_scans_push_filters_and_prune_columns(spark, data_dir):
    df = jobs.conform_columns(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(line_no,1)" in plan
    assert "EqualTo(line_no,0)" in plan
    star = jobs.star_enrich(spark, f"{data_dir}/sf0.001")
    plan = star._jdf.queryExecution().executedPlan().toString()
    # Columns no output needs are never read: joining dates, long store reviews.
    for unused in ("customer_joining_date", "reviews", "store_opening_date", "joining_date"):
        assert unused not in plan


def test_sales_of_one_customer_are_not_sorted(spark, data_dir, monkeypatch):
    few = jobs.star_enrich(spark, f"{data_dir}/sf0.001")
    monkeypatch.setattr(enrich, "FEW_CUSTOMERS", 0)
    many = jobs.star_enrich(spark, f"{data_dir}/sf0.001")
    plan = _plan(many).split("Initial Plan")[0]
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan.split("InMemoryRelation")[0]
    assert many.count() > 0 and many.exceptAll(few).isEmpty() and few.exceptAll(many).isEmpty()
    orphans = _plan(jobs.orphan_sales(spark, f"{data_dir}/sf0.001")).split("Initial Plan")[0]
    assert "ShuffledHashJoin" in orphans


def test_customers_are_counted_in_all_partitions(spark):
    # One store has all sales, and one task reads them.
    sales = spark.range(6000, numPartitions=1).selectExpr(
        "1 AS store_id", "date'2024-01-01' AS sales_date", "id % 3000 AS customer_id"
    )
    counted = approx.approx_customers_per_store_month(sales)
    assert [r.approx_customers for r in counted.collect()] == [3000.0]
    plan = _plan(counted).split("Initial Plan")[0]
    assert 0 < plan.find("partial_theta_sketch_agg") < plan.find("REPARTITION_BY_NUM")
