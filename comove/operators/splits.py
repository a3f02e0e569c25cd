"""Chronological train/test splits, batch schedules and feature scaling for each product."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    greatest,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    stddev_pop,
    struct,
    when,
    zip_with,
)

from comove.numerics.huber import CONSTANT_FEATURE_THRESHOLD
from comove.numerics.online import BATCH_ROWS, warmup_size
from comove.operators.features import FeatureSet
from comove.runtime import materialize_partitioned

# Percentage of rows used for training, oldest first. The rest form the test set.
TRAIN_PERCENT = 80


def train_size(num_rows: int) -> int:
    """Return the training set size for a model with ``num_rows`` rows."""
    return num_rows * TRAIN_PERCENT // 100


def with_train_test_split(df: DataFrame) -> DataFrame:
    """Add ``place`` (row number by date within each symbol), the symbol's ``train_rows`` count and ``is_test``."""
    date_window = Window.partitionBy("symbol").orderBy("date")
    total_rows = count("*").over(
        date_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    train_rows = floor(total_rows * TRAIN_PERCENT / 100)
    numbered_df = df.withColumns(
        {"place": row_number().over(date_window), "train_rows": train_rows}
    )
    return numbered_df.withColumn("is_test", col("place") > col("train_rows"))


def batch_schedule(df: DataFrame, batch_size: int = BATCH_ROWS) -> DataFrame:
    """Return each symbol's warm-up (batch 0) and update batches, with their date ranges and total and test row counts."""
    rows_after_warmup = greatest(col("place") - warmup_size(batch_size), lit(0))
    return (
        with_train_test_split(df)
        .groupBy(
            "symbol", ceil(rows_after_warmup / batch_size).cast("int").alias("batch_no")
        )
        .agg(
            count("*").alias("row_count"),
            count_if("is_test").alias("test_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def _safe_scale(stddev: Column) -> Column:
    return when(stddev < CONSTANT_FEATURE_THRESHOLD, 1.0).otherwise(stddev)


def scaling_stats(df: DataFrame) -> DataFrame:
    """Compute the training set's ``mean`` and ``scale`` per symbol and ``feature_no``.

    ``scale`` is the population standard deviation, or 1 for a near-constant feature.
    """
    return (
        with_train_test_split(df)
        .filter(~col("is_test"))
        .select("symbol", "date", posexplode("features").alias("position", "value"))
        .groupBy("symbol", (col("position") + 1).alias("feature_no"))
        .agg(
            count("*").alias("train_rows"),
            F.max("date").alias("trained_through"),
            avg("value").alias("mean"),
            _safe_scale(stddev_pop("value")).alias("scale"),
        )
    )


def standardize(dataset: DataFrame | FeatureSet) -> DataFrame:
    """Add ``is_test`` and the z-scores ``z``, fitting each symbol's scaler on its training rows to avoid data leakage.

    For a `FeatureSet`, the labelled rows are standardized and returned already ordered for writing.
    """
    is_feature_set = isinstance(dataset, FeatureSet)
    if is_feature_set:
        # Fitting and scaling both read the packed returns, so materialize them once, partitioned by symbol.
        dataset = replace(dataset, targets=materialize_partitioned(dataset.targets))
    labelled_df = dataset.labelled_rows() if is_feature_set else dataset
    sorted_stats = sort_array(collect_list(struct("feature_no", "mean", "scale")))
    scalers = (
        scaling_stats(labelled_df)
        .groupBy("symbol", "trained_through")
        .agg(sorted_stats["mean"].alias("mean"), sorted_stats["scale"].alias("scale"))
        .hint("shuffle_hash")
    )
    joined_df = (
        _join_scalers(dataset, scalers)
        if is_feature_set
        else dataset.join(scalers, "symbol")
    )
    centred = zip_with("features", "mean", lambda value, mean: value - mean)
    return joined_df.select(
        *labelled_df.columns,
        (col("date") > col("trained_through")).alias("is_test"),
        zip_with(centred, "scale", lambda value, scale: value / scale).alias("z"),
    )


def _join_scalers(features: FeatureSet, scalers: DataFrame) -> DataFrame:
    """Return the labelled rows joined to their symbol's scaler.

    Products with the same training dates have the same scaling statistics for the futures features, so they
    share most z-scores on a given date. Their rows are clustered together to improve compression.
    """
    features_with_scalers = replace(
        features, targets=features.targets.join(scalers, "symbol")
    )
    futures_stats = (
        F.slice(name, col("lags") + 1, size(name)) for name in ("mean", "scale")
    )
    return features_with_scalers.labelled_rows(alike=concat(*futures_stats))
