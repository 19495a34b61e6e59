"""The payroll export in both formats and modes, and texts that CSV files tend to lose."""

import pytest

from tests.helpers import assert_same, duck
from tillroll import jobs
from tillroll.operators.payroll import INCENTIVE_PAYROLL_EXPORT_SQL


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_export(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(jobs.incentive_payroll_export(spark, root), duck(root), INCENTIVE_PAYROLL_EXPORT_SQL)
