"""Sketch estimates against exact brute force, the hierarchy rollup on a made-up
cyclic hierarchy, and the forecast on months kept aside."""

import math
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import approx, forecast, hierarchy


def test_distinct_customers_within_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    est = {(r.store_id, r.sales_month): r.approx_customers
           for r in jobs.approx_customers_per_store_month(spark, root).collect()}
    exact = (
        jobs.star_enrich(spark, root)
        .selectExpr("store_id", "date_format(sales_date, 'yyyy-MM') AS sales_month", "customer_id")
        .distinct().groupBy("store_id", "sales_month").count().collect()
    )
    assert len(exact) == len(est)
    for r in exact:
        got = est[(r.store_id, r.sales_month)]
        if r["count"] < 100:
            assert got == r["count"]
        assert abs(got - r["count"]) <= 0.05 * r["count"]


def test_quantiles_rank_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    q = {(r.store_id, r.sales_month): (r.p50, r.p90)
         for r in jobs.approx_sale_amount_quantiles(spark, root).collect()}
    groups = (
        jobs.star_enrich(spark, root).where("total_cost IS NOT NULL")
        .selectExpr("store_id", "date_format(sales_date, 'yyyy-MM') AS m", "total_cost")
        .groupBy("store_id", "m").agg({"total_cost": "collect_list"}).collect()
    )
    assert len(groups) == len(q)
    for g in groups:
        values = sorted(g[2])
        n = len(values)
        for estimate, level in zip(q[(g.store_id, g.m)], (0.5, 0.9)):
            target = math.ceil(level * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert ranks, "the estimate is an amount of the group"
            slack = 0 if n <= 100 else 0.01 * n
            assert min(abs(r - target) for r in ranks) <= slack


def test_hierarchy_with_cycle(spark):
    # A made-up hierarchy: 1 heads 2, 2 heads 3, and 4 and 5 manage each other.
    staff = spark.createDataFrame(
        [(1, None, "Y"), (2, 1, "Y"), (3, 2, "N"), (4, 5, "Y"), (5, 4, "Y")],
        "id bigint, manager_id bigint, is_manager string",
    )
    mart = spark.createDataFrame(
        [(3, "2024-01", Decimal("10.00")), (2, "2024-01", Decimal("5.00")),
         (4, "2024-01", Decimal("1.00")), (3, "2024-02", None)],
        "sales_person_id bigint, sales_month string, total_cost decimal(18,2)",
    )
    got = sorted(tuple(r) for r in hierarchy.manager_team_totals(mart, staff).collect())
    assert got == [
        (1, "2024-01", 15.0, 2), (1, "2024-02", None, 1),
        (2, "2024-01", 15.0, 2), (2, "2024-02", None, 1),
        (4, "2024-01", 1.0, 1), (5, "2024-01", 1.0, 1),
    ]


def test_forecast_of_hand_made_months(spark):
    rows = [(1, "2024-01", 100), (1, "2024-03", 50), (1, "2024-03", 50), (2, "2023-12", 80), (3, "2024-03", -9), (4, None, 5)]
    mart = spark.createDataFrame(rows, "store_id long, sales_month string, total_cost long")
    got = {r.store_id: tuple(r)[1:] for r in forecast.monthly_sales_forecast(mart, decay=0.5).collect()}
    # Store 1 has no sales in February, store 2 none since December.
    assert got == {
        1: ("2024-04", round((100 * 0.25 + 100) / 1.75, 2), 2),
        2: ("2024-04", round(80 * 0.125 / 1.875, 2), 1),
        3: ("2024-04", 0.0, 1),
    }


def test_forecast_beats_last_month_on_months_kept_aside(spark, data_dir):
    mart = jobs.sales_team_mart_rows(spark, f"{data_dir}/sf0.01").select("store_id", "sales_month", "total_cost").persist()
    sales = {(r.store_id, r.sales_month): float(r.s or 0) for r in mart.groupBy("store_id", "sales_month").agg(F.sum("total_cost").alias("s")).collect()}
    months = sorted({m for _, m in sales if m})
    ours = last = 0.0
    for before, month in zip(months[-5:], months[-4:]):
        for r in forecast.monthly_sales_forecast(mart.where(F.col("sales_month") <= before)).collect():
            assert r.forecast_month == month and r.forecast_sales >= 0
            truth = sales.get((r.store_id, month), 0.0)
            ours += abs(r.forecast_sales - truth)
            last += abs(sales.get((r.store_id, before), 0.0) - truth)
    print("mean errors", ours, last)
    assert ours < last


def test_a_deep_hierarchy_is_complete(spark):
    # A made-up chain in which everyone reports to the one before.
    staff = spark.createDataFrame(
        [(i, i - 1 if i else None, "Y") for i in range(70)], "id bigint, manager_id bigint, is_manager string"
    )
    mart = spark.createDataFrame(
        [(69, "2024-01", Decimal("3.00"))], "sales_person_id bigint, sales_month string, total_cost decimal(18,2)"
    )
    got = hierarchy.manager_team_totals(mart, staff).collect()
    assert {(r.manager_id, r.team_sales) for r in got} == {(i, 3.0) for i in range(70)}


def test_small_groups_are_exact_even_without_a_month(spark):
    rows = spark.range(99 * 50).selectExpr(
        "id div 99 AS store_id", "cast(null AS date) AS sales_date", "hash(id) AS customer_id"
    )
    got = approx.approx_customers_per_store_month(rows).collect()
    assert {r.approx_customers for r in got} == {99.0} and len(got) == 50
