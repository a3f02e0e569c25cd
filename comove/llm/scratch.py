"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from comove.runtime import new_run_folder

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchDirectory:
    """A fresh folder under ``spark.checkpoint.dir`` for one ``with`` block, removed when the block ends.

    Whatever must outlive the block has to be checkpointed inside it.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = new_run_folder(spark, label)

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back. Spark cleans up the upstream shuffle files after the write."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        conf = self._spark.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
        conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
        try:
            df.write.parquet(path, compression="snappy")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)
        return self._spark.read.schema(df.schema).parquet(path)
