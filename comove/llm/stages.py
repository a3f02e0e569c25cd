"""Run pipeline stages in sequence, checkpointing each result so that an interrupted run can resume."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from comove.sources import folders

log = logging.getLogger(__name__)

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    docs: DataFrame,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Run each stage on the previous stage's Parquet checkpoint and return the final result.

    Stages already completed in ``checkpoint_dir`` are skipped. Each attempt writes to a unique path and is
    committed by recording it in the stage's marker, so nothing is overwritten. A checkpoint built from a
    different ``data_dir`` or different upstream stages raises ``ValueError``. Changes to the input tables
    themselves are not detected, so use a new ``checkpoint_dir`` if they change.
    """
    spark = docs.sparkSession
    lineage = [folders.qualify_path(spark, data_dir)]
    for name, stage in stages:
        marker = folders.read_marker(spark, _done_marker_path(checkpoint_dir, name))
        if marker is None:
            log.info("running the stage %s", name)
            result = stage(spark, docs, data_dir)
            attempt_id = uuid.uuid4().hex
            result.write.parquet(f"{checkpoint_dir}/{name}/{attempt_id}")
            marker = {
                "attempt": attempt_id,
                "origin": lineage,
                "schema": result.schema.jsonValue(),
            }
            folders.write_marker(spark, _done_marker_path(checkpoint_dir, name), marker)
        elif marker["origin"] != lineage:
            raise ValueError(
                f"the stage {name} in {checkpoint_dir} was made from {marker['origin']}, not from {lineage}"
            )
        docs = read_stage_result(spark, checkpoint_dir, name)
        lineage = [*lineage, name]
    return docs


def read_stage_result(spark: SparkSession, checkpoint_dir: str, name: str) -> DataFrame:
    """Read the checkpointed output of a stage completed by ``run_stages``."""
    marker = folders.read_marker(spark, _done_marker_path(checkpoint_dir, name))
    if marker is None:
        raise FileNotFoundError(
            f"the stage {name} has not finished in {checkpoint_dir}"
        )
    return spark.read.schema(StructType.fromJson(marker["schema"])).parquet(
        f"{checkpoint_dir}/{name}/{marker['attempt']}"
    )


def _done_marker_path(checkpoint_dir: str, name: str) -> str:
    return f"{checkpoint_dir}/{name}/_DONE"
