"""Training one model per product or request, all in one job.

Gradient descent is sequential, so the parallelism is across models. A model has at most one
row per calendar date, however often its product was quoted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    struct,
    when,
    year,
)

from comove.numerics import huber, online
from comove.numerics.online import BATCH_ROWS, Model
from comove.operators.cohorts import TrainingSet, fit_cohorts
from comove.operators.features import (
    DEFAULT_LAGS,
    FeatureSet,
    feature_names,
    build_for_products,
    build_for_settings,
)
from comove.operators.models import error_metric_aggs, filter_valid
from comove.operators.panel import Panel
from comove.operators.prices import PRODUCT
from comove.operators.requests import STATUS_OK
from comove.operators.splits import train_size

SETTING_KEYS = ["symbol", "lags", "steps"]
REQUEST_SETTING_KEYS = [*SETTING_KEYS, "batch_rows"]

_WEIGHT_TYPES = {
    "feature_mean": "array<double>",
    "feature_var": "array<double>",
    "coef": "array<double>",
    "intercept": "double",
    "n_seen": "bigint",
    "n_updates": "bigint",
}
WEIGHT_NAMES = list(_WEIGHT_TYPES)
WEIGHT_FIELDS = ", ".join(f"{name} {kind}" for name, kind in _WEIGHT_TYPES.items())
_MODEL_FIELDS = WEIGHT_FIELDS + ", last_t bigint"
_HOLDOUT_FIELDS = "train_rows bigint, y array<double>, forecast array<double>"
# With fewer rows a new model would have none to be trained on and tested with.
_MIN_ROWS = 2


def model_to_record(model: Model) -> dict[str, Any]:
    """The stored fields of a model. A constant feature gets variance 0, so it keeps its scale of 1."""
    variance = np.where(
        np.sqrt(model.variance) < huber.CONSTANT_FEATURE_THRESHOLD, 0.0, model.variance
    )
    return {
        "feature_mean": model.mean.tolist(),
        "feature_var": variance.tolist(),
        "coef": model.coef.tolist(),
        "intercept": float(model.intercept),
        "n_seen": model.n_seen,
        "n_updates": model.n_updates,
    }


def model_from_record(record: Mapping[str, Any]) -> Model:
    arrays = (
        np.array(record[name]) for name in ("feature_mean", "feature_var", "coef")
    )
    return Model(*arrays, record["intercept"], record["n_seen"], record["n_updates"])


def train_models(features: FeatureSet, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """One online model per product with at least two rows, learned from all of them."""

    def fit(samples: list[TrainingSet]) -> list[dict]:
        return list(map(_build_trained_record, _learn(samples), samples))

    fitted = fit_cohorts(
        _with_batch_rows(features, batch_rows),
        SETTING_KEYS,
        fit,
        _MODEL_FIELDS,
        _MIN_ROWS,
    )
    return _with_model_metadata(fitted, features.panel)


def train_with_holdout(
    features: FeatureSet, batch_rows: int | Column = BATCH_ROWS
) -> DataFrame:
    """Like `train_models`, adding what `holdout_metrics` needs. ``batch_rows`` may be a column of the targets.

    The newest fifth of the rows is forecast by a second model that never saw them. Both models
    go through the same batches up to the split, so that stretch is learned only once.
    """

    def fit(samples: list[TrainingSet]) -> list[dict]:
        splits = [train_size(len(sample.y)) for sample in samples]
        shared = [
            online.rows_in_full_batches(n, sample.target["batch_rows"])
            for sample, n in zip(samples, splits)
        ]
        trunks = _learn([sample.part(stop=n) for sample, n in zip(samples, shared)])
        blind = _learn(list(map(TrainingSet.part, samples, shared, splits)), trunks)
        full = _learn(list(map(TrainingSet.part, samples, shared)), trunks)
        return [
            _build_trained_record(saved, sample) | _predict_holdout(test, sample)
            for sample, saved, test in zip(samples, full, blind)
        ]

    fields = f"{_MODEL_FIELDS}, {_HOLDOUT_FIELDS}"
    fitted = fit_cohorts(
        _with_batch_rows(features, batch_rows),
        REQUEST_SETTING_KEYS,
        fit,
        fields,
        _MIN_ROWS,
    )
    return _with_model_metadata(fitted, features.panel)


def holdout_metrics(trained: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """``train_rows``, ``test_rows``, ``r2`` and ``mae`` of the held-out forecasts."""
    outcomes = trained.select(*keys, "train_rows", inline(arrays_zip("y", "forecast")))
    measured = outcomes.groupBy(*keys, "train_rows").agg(
        count("*").alias("test_rows"), *error_metric_aggs()
    )
    return measured.drop("rmse", "baseline_mae")


def train_distinct_settings(validated: DataFrame, panel: Panel) -> DataFrame:
    """`train_with_holdout` once per distinct setting of the valid requests, however often it was asked for."""
    settings = filter_valid(validated).select(REQUEST_SETTING_KEYS).distinct()
    return train_with_holdout(
        build_for_settings(panel, settings, spread_by=REQUEST_SETTING_KEYS),
        col("batch_rows"),
    )


def build_request_results(validated: DataFrame, trained: DataFrame) -> DataFrame:
    """Every request with its final ``status`` and, if it was trained, its held-out metrics."""
    measured = validated.join(
        holdout_metrics(trained, REQUEST_SETTING_KEYS), REQUEST_SETTING_KEYS, "left"
    )
    starved = (col("status") == STATUS_OK) & col("train_rows").isNull()
    status = when(starved, "too_few_rows").otherwise(col("status"))
    return measured.select(
        "request_id",
        "symbol",
        status.alias("status"),
        "train_rows",
        "test_rows",
        "r2",
        "mae",
    )


def continue_training(
    checked: DataFrame,
    panel: Panel,
    lags: int = DEFAULT_LAGS,
    steps: int = 1,
    batch_rows: int = BATCH_ROWS,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """The models that have something to learn, after learning it, with ``resumed`` and ``new_rows``.

    A usable model keeps its own settings and learns the rows after its ``last_date``. A product
    without any model gets a fresh one with ``lags`` and ``steps``. Rejected models are left alone.
    """
    newcomers = panel.symbols(PRODUCT).join(checked, "symbol", "left_anti")
    models = filter_valid(checked).unionByName(
        newcomers.withColumns({"lags": lit(lags), "steps": lit(steps)}), True
    )
    if symbols is not None:
        models = models.filter(col("symbol").isin(list(symbols)))
    return train_on_new_rows(models, panel, batch_rows)


def train_on_new_rows(
    models: DataFrame, panel: Panel, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """`continue_training` for exactly these models. One that has settings but no weights starts afresh."""

    def unseen(sample: TrainingSet) -> TrainingSet:
        if sample.target["coef"] is None:
            return sample if len(sample.y) >= _MIN_ROWS else sample.part(stop=0)
        return sample.part(np.searchsorted(sample.t, sample.target["seen_t"], "right"))

    def fit(samples: list[TrainingSet]) -> list[dict]:
        samples = list(map(unseen, samples))
        saved = [
            None if sample.target["coef"] is None else model_from_record(sample.target)
            for sample in samples
        ]
        return [
            (
                _build_trained_record(model, rows)
                | {"resumed": start is not None, "new_rows": len(rows.y)}
                if len(rows.y)
                else {}
            )
            for rows, start, model in zip(samples, saved, _learn(samples, saved))
        ]

    calendar = panel.calendar
    seen_t = coalesce(
        calendar.frequency.floor(col("last_date").cast("timestamp_ntz")),
        lit(calendar.first - 1),
    )
    settings = models.select(*SETTING_KEYS, *WEIGHT_NAMES, seen_t.alias("seen_t"))
    features = _with_batch_rows(build_for_settings(panel, settings), batch_rows)
    return _with_model_metadata(
        fit_cohorts(
            features,
            SETTING_KEYS,
            fit,
            f"{_MODEL_FIELDS}, resumed boolean, new_rows bigint",
        ),
        panel,
    )


def train_warmup_models(features: FeatureSet) -> DataFrame:
    """Each product's first model, from repeated passes over its oldest rows only."""

    def fit(samples: list[TrainingSet]) -> list[dict]:
        oldest = [sample.part(stop=online.WARMUP_ROWS) for sample in samples]
        return list(map(_build_trained_record, online.warm_up(_rows(oldest)), oldest))

    return _with_model_metadata(
        fit_cohorts(features, SETTING_KEYS, fit, _MODEL_FIELDS), features.panel
    )


def train_converged_models(features: FeatureSet) -> DataFrame:
    """Each product's robust regression solved on all its rows, with its ``feature_scale`` and ``objective``."""

    def solve(sample: TrainingSet) -> dict:
        mean = sample.x.mean(axis=0)
        variance = sample.x.var(axis=0)
        scale = huber.scale_from_variance(variance)
        z = (sample.x - mean) / scale
        weights, objective = huber.minimize(
            lambda at: huber.loss_totals(z, sample.y, at), z.shape[1]
        )
        model = Model(
            mean, variance, weights[:-1], weights[-1], n_seen=len(z), n_updates=len(z)
        )
        return _build_trained_record(model, sample) | {
            "feature_scale": scale,
            "objective": objective,
        }

    fields = f"{_MODEL_FIELDS}, feature_scale array<double>, objective double"
    return _with_model_metadata(
        fit_cohorts(
            features, SETTING_KEYS, lambda samples: list(map(solve, samples)), fields
        ),
        features.panel,
    )


def walk_forward(features: FeatureSet, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """``(symbol, date, y, forecast)`` for each row after the warm-up, forecast before its batch was learned."""
    start = online.warmup_size(batch_rows)

    def fit(samples: list[TrainingSet]) -> list[dict]:
        models = online.warm_up(_rows([sample.part(stop=start) for sample in samples]))
        later = [sample.part(start) for sample in samples]
        forecasts = online.walk_forward(models, _rows(later), batch_rows)
        return [
            {"t": sample.t, "y": sample.y, "forecast": forecast}
            for sample, forecast in zip(later, forecasts)
        ]

    scored = fit_cohorts(
        features,
        SETTING_KEYS,
        fit,
        "t array<bigint>, y array<double>, forecast array<double>",
        start + 1,
    )
    rows = scored.select("symbol", inline(arrays_zip("t", "y", "forecast")))
    return rows.select(
        "symbol",
        features.panel.calendar.frequency.point(col("t")).alias("date"),
        "y",
        "forecast",
    )


def yearly_errors(scored: DataFrame) -> DataFrame:
    """Forecast errors per symbol and year."""
    by_year = scored.groupBy("symbol", year("date").alias("year"))
    return by_year.agg(count("*").alias("scored_rows"), *error_metric_aggs()).drop("r2")


def compare_lag_counts(
    panel: Panel, lag_counts: Sequence[int] = (2, 5, 10), batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Per product, the held-out error ``mae_<lags>`` of each lag count on the same dates, and the ``best_lags``.

    Ties at twelve decimals go to the fewest lags.
    """

    def fit(samples: list[TrainingSet]) -> list[dict]:
        blind = _learn(
            [sample.part(stop=train_size(len(sample.y))) for sample in samples]
        )
        return list(map(_predict_holdout, blind, samples))

    features = _with_batch_rows(build_for_products(panel, lag_counts), batch_rows)
    metrics = holdout_metrics(
        fit_cohorts(features, SETTING_KEYS, fit, _HOLDOUT_FIELDS, _MIN_ROWS),
        ["symbol", "lags"],
    )
    errors = [
        F.max(when(col("lags") == lags, col("mae"))).alias(f"mae_{lags}")
        for lags in lag_counts
    ]
    best = min_by("lags", struct(F.round("mae", 12), "lags")).alias("best_lags")
    return metrics.groupBy("symbol", "train_rows", "test_rows").agg(*errors, best)


def _with_batch_rows(features: FeatureSet, batch_rows: int | Column) -> FeatureSet:
    return replace(
        features, targets=features.targets.withColumn("batch_rows", lit(batch_rows))
    )


def _rows(samples: list[TrainingSet]) -> list[online.TrainingData]:
    return [(sample.x, sample.y) for sample in samples]


def _learn(
    samples: list[TrainingSet], models: list[Model | None] | None = None
) -> list[Model | None]:
    batch_rows = [sample.target["batch_rows"] for sample in samples]
    return online.train_all(models or [None] * len(samples), _rows(samples), batch_rows)


def _build_trained_record(model: Model, sample: TrainingSet) -> dict[str, Any]:
    return model_to_record(model) | {"last_t": int(sample.t[-1])}


def _predict_holdout(blind: Model, sample: TrainingSet) -> dict[str, Any]:
    split = train_size(len(sample.y))
    return {
        "train_rows": split,
        "y": sample.y[split:],
        "forecast": blind.predict(sample.x[split:]),
    }


def _with_model_metadata(models: DataFrame, panel: Panel) -> DataFrame:
    names = feature_names(col("symbol"), col("lags"), panel.futures)
    dated = models.withColumns(
        {
            "last_t": panel.calendar.frequency.point(col("last_t")),
            "feature_names": names,
        }
    )
    return dated.withColumnRenamed("last_t", "last_date")
