"""Consecutive row numbers without shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from comove.runtime import broadcast_if_small, materialize


def add_row_number_by_run(
    df: DataFrame, run_cols: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a one-based row number as ``output_col``, ordered by ``run_cols`` and then by physical row order.

    A run is a contiguous block of rows within one partition, such as a file split. Only one
    summary row per run is collected to the driver, which is as many rows as the stage has splits.
    """
    keys = [f"_run_{position}" for position in range(len(run_cols))]
    tagged = materialize(
        df.withColumns(
            {**dict(zip(keys, run_cols)), "_id": monotonically_increasing_id()}
        )
    )
    runs = (
        tagged.groupBy(keys)
        .agg(F.min("_id").alias("_first_id"), count("*").alias("_size"))
        .toArrow()
    )
    runs = runs.sort_by([(key, "ascending") for key in keys])
    starts = list(accumulate(runs["_size"].to_pylist(), initial=1))[:-1]
    offsets = df.sparkSession.createDataFrame(
        runs.append_column("_start", pa.array(starts, pa.int64()))
    )
    row_number = col("_start") + col("_id") - col("_first_id")
    return tagged.join(broadcast_if_small(offsets, runs.nbytes), keys).select(
        *df.columns, row_number.alias(output_col)
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a one-based row number as ``output_col``, with all rows sorted by ``order_by``."""
    return add_row_number_by_run(
        df.orderBy(*order_by), [spark_partition_id()], output_col
    )
