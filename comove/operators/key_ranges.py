"""Key range filters that prune a large table scan to the data a small batch can match."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, length, lit

from comove.runtime import materialize

_MAX_RANGES = 32


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a predicate that matches every ``key`` in the batch and can be pushed down to a Parquet scan.

    Keys with a common prefix form one range, and the prefix is shortened only until there are few enough
    ranges. A single old key therefore adds a narrow range instead of spanning the gap to the new keys.
    """
    ranges, key_type = (
        batch.select(key, key).toDF("low", "high"),
        batch.schema[key].dataType,
    )
    low, high = (col(bound).cast("string") for bound in ranges.columns)
    suffix_length = 4
    while True:
        by_prefix = ranges.groupBy(left(low, length(low) - suffix_length).alias("stem"))
        ranges = materialize(
            by_prefix.agg(F.min("low").alias("low"), F.max("high").alias("high"))
        )
        if (
            len(range_rows := ranges.select(low, high).take(_MAX_RANGES + 1))
            <= _MAX_RANGES
        ):
            predicates = (
                col(key).between(*(lit(bound).cast(key_type) for bound in bounds))
                for bounds in range_rows
            )
            return reduce(or_, predicates, lit(False))
        suffix_length += suffix_length // 4
