from __future__ import annotations

import threading
import time

import pytest

from comove.runtime import run_concurrently


def test_concurrent_steps_inherit_job_group_and_preserve_result_order(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def run_count_job(n_rows: int) -> tuple[int, str]:
        barrier.wait()
        return spark.range(n_rows).count(), sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: run_count_job(2), lambda: run_count_job(1)
        ) == [(2, "nightly"), (1, "nightly")]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert run_concurrently(spark) == []


def test_exception_is_raised_only_after_all_steps_finish(spark):
    finished = threading.Event()

    def run_slow_step() -> None:
        time.sleep(0.3)
        finished.set()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_step)
    assert finished.is_set()
