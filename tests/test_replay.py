"""Quarantined rows that leave it again once their parent is stored."""

import pytest
from oracle import assert_same

from ordersmith.plans import replay


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_released_rows_match_reference(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    assert assert_same(replay.replay_quarantine_job(spark, folder), folder, replay.REPLAY_QUARANTINE_SQL) > 0
