"""Spark runtime helpers: shared scratch storage, checkpointing, concurrent actions and size-checked broadcasts."""

from __future__ import annotations

import atexit
import math
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

BROADCAST_LIMIT_CONF_KEY = "spark.comove.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
# Size of a narrow row in a broadcast table, excluding its strings and arrays.
ROW_OVERHEAD_BYTES = 64

ROWS_PER_TASK_CONF_KEY = "spark.comove.panelRowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
# Beyond this many partitions, scheduling and shuffle blocks cost more than spilling in larger tasks.
_MAX_TASKS = 200_000

_AQE_ENABLED_CONF_KEY = "spark.sql.adaptive.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for the config keys that the session has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="comove-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder, for a run with no configured output folder."""
    return f"{get_shared_folder(spark)}/comove/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so that the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_partitioned(df: DataFrame) -> DataFrame:
    """Checkpoint like `materialize`, but preserve the partitioning so that later steps can avoid a shuffle.

    Adaptive plans do not report their partitioning, so ``df`` runs without AQE and should size its own shuffles.
    """
    # The checkpoint would lose the partitioning on a column that was last aliased to its own name.
    renamed_df = df.toDF(*(f"_{name}" for name in df.columns))
    conf = df.sparkSession.conf
    aqe_enabled = conf.get(_AQE_ENABLED_CONF_KEY)
    conf.set(_AQE_ENABLED_CONF_KEY, "false")
    try:
        return materialize(renamed_df).toDF(*df.columns)
    finally:
        conf.set(_AQE_ENABLED_CONF_KEY, aqe_enabled)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small stages do not leave executors idle, and return their results.

    Steps inherit the caller's job group and scheduler pool. If any fail, the first one's exception is
    raised only after all steps have finished, so a retry never overlaps an in-flight write.
    """
    get_shared_folder(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``size_bytes`` is within the limit, else a sort-merge join.

    Callers derive the size from exact row counts. Catalyst's own estimate is unreliable here
    because it ignores the rows that ``explode`` adds.
    """
    return (
        broadcast(df)
        if fits_broadcast(df.sparkSession, size_bytes)
        else df.hint("merge")
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    size_bytes: int,
    salt_by: str,
    num_salts: int,
) -> DataFrame:
    """Join ``df`` to a lookup table on low-cardinality ``join_keys`` shared by all ``salt_by`` values.

    The lookup table is broadcast if ``size_bytes`` allows. Otherwise ``salt_by`` is hashed into
    ``num_salts`` buckets and the lookup table is replicated for each bucket to avoid skew.
    """
    can_broadcast = fits_broadcast(df.sparkSession, size_bytes)
    if can_broadcast and join_keys:
        return df.join(broadcast(lookup_df), list(join_keys))
    num_salts = 1 if can_broadcast else num_salts
    salted_df = df.withColumn("salt", pmod(F.hash(salt_by), lit(num_salts)))
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_df.join(
        broadcast_if_small(replicated_df, size_bytes), [*join_keys, "salt"]
    ).drop("salt")


def estimate_num_partitions(
    spark: SparkSession, num_series: int, num_dates: int
) -> int:
    """Estimate the shuffle partition count for ``num_series`` series that each expand into ``num_dates`` rows.

    AQE sizes partitions by the shuffled data before it expands, so it would coalesce them too aggressively.
    """
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_CONF_KEY, str(DEFAULT_ROWS_PER_TASK))
    )
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_series * num_dates / rows_per_task),
    )
    return max(1, min(target_partitions, num_series, _MAX_TASKS))
