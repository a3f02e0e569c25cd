"""Pooled robust regression across all products, for products with little history of their own.

Training is distributed. Each solver step is one pass in which tasks compute partial sums of the
loss, gradient and Hessian. Only the totals, whose size depends only on the number of features,
are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comove.numerics import huber
from comove.numerics.arrays import as_matrix
from comove.operators.features import FeatureSet
from comove.operators.splits import train_size

_RESULT_SCHEMA = (
    "train_rows bigint, test_rows bigint, objective double, baseline_mae double, mae double, "
    "intercept double, coef array<double>, feature_mean array<double>, feature_scale array<double>"
)


def fit_pooled_model(features: FeatureSet) -> DataFrame:
    """Fit on the earliest 80% of dates and evaluate on the rest. Return one row, or none without training data."""
    labelled_df = features.materialized().labelled_rows()
    records = []
    dates = sorted(row.t for row in labelled_df.select("t").distinct().collect())
    if train_size(len(dates)):
        is_training = col("t") < dates[train_size(len(dates))]
        records.append(
            _fit_and_evaluate(
                labelled_df.where(is_training), labelled_df.where(~is_training)
            )
        )
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    return labelled_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _fit_and_evaluate(train_df: DataFrame, test_df: DataFrame) -> dict:
    # Shift the features by one row's values so that a constant feature has a variance of exactly 0.
    shift = np.array(train_df.first().features)
    totals = _sum_over_batches(
        train_df,
        lambda x, y: np.hstack([len(y), (x - shift).sum(0), ((x - shift) ** 2).sum(0)]),
    )
    shifted_mean, shifted_mean_sq = np.split(totals[1:] / totals[0], 2)
    mean = shift + shifted_mean
    scale = huber.scale_from_variance(
        np.maximum(shifted_mean_sq - shifted_mean * shifted_mean, 0.0)
    )

    def compute_loss_totals(weights: np.ndarray) -> np.ndarray:
        return _sum_over_batches(
            train_df, lambda x, y: huber.loss_totals((x - mean) / scale, y, weights)
        )

    weights, objective = huber.minimize(compute_loss_totals, len(shift))
    coef, intercept = weights[:-1], weights[-1]

    def compute_error_totals(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.array(
            [
                len(y),
                np.abs(y).sum(),
                np.abs((x - mean) / scale @ coef + intercept - y).sum(),
            ]
        )

    test_count, baseline_error, model_error = _sum_over_batches(
        test_df, compute_error_totals
    )
    return {
        "train_rows": int(totals[0]),
        "test_rows": int(test_count),
        "objective": objective,
        "baseline_mae": baseline_error / test_count,
        "mae": model_error / test_count,
        "intercept": intercept,
        "coef": coef,
        "feature_mean": mean,
        "feature_scale": scale,
    }


def _sum_over_batches(
    df: DataFrame, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the element-wise sum of ``batch_fn(x, y)`` over all Arrow batches of feature rows."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.atleast_1d(
            sum(
                (
                    batch_fn(as_matrix(b["features"]), b["y"].to_numpy())
                    for b in batches
                ),
                0.0,
            )
        )
        yield pa.record_batch({"position": np.arange(len(totals)), "total": totals})

    partial_sums = df.select("features", "y").mapInArrow(
        sum_partition, "position bigint, total double"
    )
    totals_df = partial_sums.groupBy("position").agg(F.sum("total").alias("total"))
    return totals_df.toArrow().sort_by("position")["total"].to_numpy()
