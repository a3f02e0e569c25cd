"""Tests that many small delivery files are listed and read with a bounded number of tasks."""

from __future__ import annotations

import pyarrow as pa
import pytest

from comove.plans.ingest import ingest_deliveries
from comove.streaming.feeds import watch_deliveries
from comove.streaming.runner import Schedule
from tests.support.arrivals import land_files
from tests.support.frames import collect_sorted_tuples

NUM_FILES = 640


@pytest.fixture
def inbox(tmp_path) -> str:
    files = [
        {
            "feed": "chem",
            "file_id": n,
            "file_name": "prices.csv",
            "csv_text": f"date,symbol,price\n2024-01-02,P{n},{n}",
        }
        for n in range(NUM_FILES)
    ]
    land_files(pa.Table.from_pylist(files), tmp_path / "inbox")
    return str(tmp_path / "inbox")


def test_streaming_ingest_limits_task_count_and_preserves_session_conf(
    spark, inbox, workspace
):
    original_conf = spark.conf.getAll
    tracker = spark.sparkContext.statusTracker()
    query = watch_deliveries(inbox, workspace, Schedule(interval="1 second"))
    try:
        assert (
            query.id in [active.id for active in spark.streams.active]
            and spark.conf.getAll == original_conf
        )
        query.processAllAvailable()
    finally:
        query.stop()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(query.runId)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        <= 12
    )
    assert collect_sorted_tuples(workspace.table("latest_prices").read(), "price") == [
        (n,) for n in range(NUM_FILES)
    ]


def test_batch_ingest_limits_task_count(inbox, workspace):
    prices_df = ingest_deliveries(inbox, workspace)
    assert len(prices_df.inputFiles()) <= 12
    assert collect_sorted_tuples(prices_df, "price") == [(n,) for n in range(NUM_FILES)]
