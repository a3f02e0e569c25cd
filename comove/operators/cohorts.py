"""Fit many models in NumPy without materializing their training rows in Spark.

A model's training rows combine its product's returns with the futures feature matrix, which all models
share. Each task receives one array per model and one copy of the matrix, then builds the rows locally for
one *cohort* (batch of models) at a time. The matrix is broadcast if small, and otherwise shuffled to each group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comove.numerics.arrays import as_matrix
from comove.operators.features import FeatureSet, feature_count
from comove.operators.prices import FUTURE
from comove.runtime import fits_broadcast, estimate_num_partitions

_MAX_COHORT_CELLS = 3_000_000

# Maps each lag count to the calendar indices with complete futures data and the matching feature matrix.
MarketFeatures = Mapping[int, tuple[np.ndarray, np.ndarray]]


class TrainingSet(NamedTuple):
    """One model's target metadata and labelled rows, ordered by calendar index ``t``."""

    target: dict[str, Any]
    t: np.ndarray
    x: np.ndarray
    y: np.ndarray

    def part(self, start: int | None = None, stop: int | None = None) -> TrainingSet:
        return TrainingSet(
            self.target, self.t[start:stop], self.x[start:stop], self.y[start:stop]
        )


FitFunction = Callable[[list[TrainingSet]], list[dict]]


def cohort_size(max_rows: int, n_features: int) -> int:
    """Return how many models to hold in memory at once, each with up to ``max_rows`` rows of ``n_features``."""
    return max(1, _MAX_COHORT_CELLS // (max_rows * n_features))


def fit_cohorts(
    features: FeatureSet,
    keys: list[str],
    fit_fn: FitFunction,
    result_schema: str,
    min_rows: int = 1,
) -> DataFrame:
    """Call ``fit_fn`` on lists of training sets with the same lag count and at least ``min_rows`` rows each.

    ``fit_fn`` must return one record matching ``result_schema`` per training set, or an empty record to skip it.
    """
    panel, targets = features.panel, features.targets
    first_t = panel.calendar.first
    n_dates = panel.calendar.length
    n_futures = panel.size(FUTURE).series
    schema = StructType(
        [*targets.select(keys).schema.toNullable(), *StructType.fromDDL(result_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_targets(
        target_table: pa.Table, market: MarketFeatures | None
    ) -> Iterator[pa.RecordBatch]:
        for lags, lag_group in _group_by_lags(target_table):
            if market is not None and lags not in market:
                continue
            for cohort in lag_group.to_batches(
                cohort_size(n_dates, feature_count(lags, n_futures))
            ):
                datasets = [
                    dataset
                    for dataset in _iter_training_sets(cohort, first_t, market)
                    if len(dataset.y) >= min_rows
                ]
                records = [
                    dataset.target | record
                    for dataset, record in zip(datasets, fit_fn(datasets))
                    if record
                ]
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    if features.market is None or fits_broadcast(panel.spark, features.market_bytes):
        market_broadcast = panel.spark.sparkContext.broadcast(
            features.market and _to_market_features(features.market.toArrow())
        )
        return targets.mapInArrow(
            lambda batches: (
                fitted
                for batch in batches
                for fitted in fit_targets(pa.table(batch), market_broadcast.value)
            ),
            schema,
        )

    n_groups = estimate_num_partitions(panel.spark, features.target_count, n_dates)
    grouped_targets = targets.withColumn(
        "group", pmod(F.hash(*keys), lit(n_groups))
    ).groupBy("lags", "group")
    # Alias "lags" below to disambiguate it from the same column in targets.
    group_ids = explode(sequence(lit(0), lit(n_groups - 1))).alias("group")
    replicated_market = features.market.select(
        col("lags").alias("lags"), "t", "market", group_ids
    ).groupBy("lags", "group")
    return grouped_targets.cogroup(replicated_market).applyInArrow(
        lambda target_table, market_table: pa.Table.from_batches(
            list(fit_targets(target_table, _to_market_features(market_table))),
            arrow_schema,
        ),
        schema,
    )


def _group_by_lags(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    for lags in table["lags"].unique().to_pylist():
        yield lags, table.filter(pc.equal(table["lags"], lags))


def _to_market_features(table: pa.Table) -> MarketFeatures:
    return {
        lags: (group["t"].to_numpy(), as_matrix(group["market"]))
        for lags, group in _group_by_lags(table.sort_by("t"))
    }


def _iter_training_sets(
    cohort: pa.RecordBatch, first_t: int, market: MarketFeatures | None
) -> Iterator[TrainingSet]:
    """Yield one training set per model, with the same rows as `FeatureSet.labelled_rows`."""
    for target, returns in zip(
        cohort.drop_columns("values").to_pylist(), as_matrix(cohort["values"])
    ):
        lags = target["lags"]
        horizon = target["steps"]
        lookback = target["reach"]
        t, market_matrix = (
            market[lags]
            if market
            else (
                first_t + np.arange(lookback, len(returns)),
                np.empty((len(returns), 0)),
            )
        )
        offsets = t[t - first_t + horizon < len(returns)] - first_t
        lagged_returns = returns[offsets[:, None] - np.arange(1, lookback + 1)]
        y = returns[offsets + horizon]
        valid_idx = np.flatnonzero(~np.isnan(lagged_returns).any(axis=1) & ~np.isnan(y))
        yield TrainingSet(
            target,
            t[valid_idx],
            np.hstack([lagged_returns[valid_idx, :lags], market_matrix[valid_idx]]),
            y[valid_idx],
        )
