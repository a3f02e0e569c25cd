"""Shuffle metrics collected from Spark's built-in status listener."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class ShuffleMetrics(NamedTuple):
    written: int
    read: int


def measure_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run ``action`` and return the total number of shuffle records written and read by its jobs."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        sid
        for job_id in tracker.getJobIdsForGroup(group_id)
        for sid in tracker.getJobInfo(job_id).stageIds
    }
    stages = [store.lastStageAttempt(sid) for sid in stage_ids]
    return ShuffleMetrics(
        sum(s.shuffleWriteRecords() for s in stages),
        sum(s.shuffleReadRecords() for s in stages),
    )
