"""A day's delivery that is taken back, with all that depended on it."""

import datetime

import pytest
from oracle import assert_same

from ordersmith.plans import withdrawal

DAY = datetime.date(2024, 6, 5)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_differences_match_reference(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(withdrawal.withdraw_landing_day_job(spark, folder), folder, withdrawal.WITHDRAW_LANDING_DAY_SQL)
