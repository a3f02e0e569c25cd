"""Helpers for creating file sources and starting streaming queries."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from comove.runtime import default_settings, is_local_mode
from comove.sources import folders
from comove.sources.workspace import Workspace

BatchHandler = Callable[[DataFrame, int], None]

_SPARK_DEFAULT_PARTITIONS = 200


@dataclass(frozen=True)
class Schedule:
    """Trigger settings for a job. By default it processes all available data and stops, and can be restarted later.

    With an ``interval`` such as ``10 minutes`` it keeps running. ``max_files`` limits the files per
    micro-batch; files are processed in order of modification time.
    """

    interval: str | None = None
    max_files: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream.option("recursiveFileLookup", True)
        return (
            reader.option("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else reader
        )

    def arrivals(self, spark: SparkSession, folder: str, schema: str) -> DataFrame:
        """Return a streaming DataFrame over the Parquet files in ``folder`` and its subfolders."""
        return self.source(spark, lambda reader: reader.schema(schema).parquet(folder))

    def source(
        self,
        spark: SparkSession,
        read_stream: Callable[[DataStreamReader], DataFrame],
        defaults: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Return the file stream created by ``read_stream``, applying ``defaults`` for configs the session has not set.

        File listing parallelism scales with the core count instead of using one task per file. A file source rereads
        these configs from the session that created it on every micro-batch, so it is created in a dedicated session.
        """
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                _num_stream_partitions(spark)
            )
        }
        source_session = spark.newSession()
        for key, value in {
            **listing_conf,
            **(defaults or {}),
            **spark.conf.getAll,
        }.items():
            if source_session.conf.get(key, None) != value:
                source_session.conf.set(key, value)
        view = f"arrivals_{uuid.uuid4().hex}"
        read_stream(self.reader(source_session)).createGlobalTempView(view)
        try:
            return spark.readStream.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
            )
        finally:
            spark.catalog.dropGlobalTempView(view)

    def start(
        self,
        stream: DataFrame,
        batch_handler: BatchHandler,
        workspace: Workspace,
        name: str,
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` with each micro-batch of new or updated rows and its id."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(batch_handler)
            .trigger(**trigger)
        )
        spark = stream.sparkSession
        with default_settings(
            spark, {"spark.sql.shuffle.partitions": str(_num_stream_partitions(spark))}
        ):
            return writer.option(
                "checkpointLocation", workspace.path(f"checkpoints/{name}")
            ).start()


def list_batch_files(workspace: Workspace, name: str, batch_id: int) -> DataFrame:
    """Return the ``path`` of every file in a micro-batch, read from the named stream's checkpoint."""
    log_path = workspace.path(f"checkpoints/{name}/sources/0/{batch_id}")
    log_path = (
        log_path if folders.exists(workspace.spark, log_path) else f"{log_path}.compact"
    )
    entries_df = workspace.spark.read.schema("path string, batchId bigint").json(
        log_path
    )
    return entries_df.filter(entries_df.batchId == batch_id).select("path")


def _num_stream_partitions(spark: SparkSession) -> int:
    """Return one partition per core, with Spark's default as the minimum on a cluster, which may scale up."""
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores if is_local_mode(spark) else max(num_cores, _SPARK_DEFAULT_PARTITIONS)
    )
