"""The lock that keeps two loads from writing one target at once."""

import threading
import time

import pytest

from ordersmith.plans.loading import record_load
from ordersmith.sources.tables import LockLost, TargetLock


def test_a_load_outlives_its_first_lease_while_another_waits(spark, tmp_path):
    target, order = str(tmp_path / "target"), []

    def second_writer():
        with TargetLock(spark, target, lease_seconds=1.5, poll_seconds=0.1):
            order.append("second")

    with TargetLock(spark, target, lease_seconds=1.5, poll_seconds=0.1) as first:
        other = threading.Thread(target=second_writer)
        other.start()
        time.sleep(4)
        first.check()
        order.append("first")
    other.join(20)
    assert order == ["first", "second"]


def test_an_expired_lock_is_taken_over_and_its_late_owner_leaves_it_alone(spark, tmp_path):
    target = str(tmp_path / "target")
    died = TargetLock(spark, target, lease_seconds=0.5)
    died.acquire()
    died.stopped.set()
    time.sleep(1)
    with TargetLock(spark, target, lease_seconds=30) as heir:
        with pytest.raises(LockLost):
            died.check()
        died.release()
        heir.check()


def test_loads_leave_a_record(spark, tmp_path):
    record_load(spark, str(tmp_path), "orders", 3, 1)
    assert tuple(spark.read.parquet(f"{tmp_path}/loads").first()) == ("orders", 3, 1, None)
