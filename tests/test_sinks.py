"""Sink semantics: replacing writes leave one copy, rewriting some months
leaves the other partitions alone, snapshots keep earlier runs, and the month
refresh replaces only its months in the database table."""

import tempfile
from decimal import Decimal

from tillroll import jobs
from tillroll.session import run_time


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_publishing_twice_leaves_one_copy(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job, rows in (
        (jobs.customer_mart, jobs.customer_mart_rows),
        (jobs.sales_team_mart, jobs.sales_team_mart_rows),
        (jobs.sales_incentive, jobs.sales_incentive_rows),
    ):
        job(spark, root)
        assert job(spark, root).count() == rows(spark, root).count()
