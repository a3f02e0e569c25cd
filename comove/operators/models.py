"""Version selection, validation and JVM-side scoring for saved models stored as rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    col,
    count,
    forall,
    lit,
    max_by,
    size,
    sqrt,
    struct,
    when,
    zip_with,
)

from comove.functions.statistics import is_finite, mean_absolute_error, r_squared
from comove.operators.features import (
    MIN_LAGS,
    FeatureSet,
    feature_count,
    feature_names,
    build_for_settings,
)
from comove.operators.panel import Panel
from comove.operators.requests import STATUS_OK, with_product_flag
from comove.operators.splits import with_train_test_split
from comove.runtime import materialize

MODEL_COLUMNS = [
    "symbol",
    "lags",
    "steps",
    "feature_names",
    "feature_mean",
    "feature_var",
    "coef",
    "intercept",
    "n_seen",
    "n_updates",
    "last_date",
]


def get_latest_models(saved_models: DataFrame) -> DataFrame:
    """Return the model with the highest ``model_id`` for each symbol, with the symbol's number of ``versions``."""
    latest_model = max_by(struct("model_id", *MODEL_COLUMNS), "model_id")
    per_symbol = saved_models.groupBy("symbol").agg(
        latest_model.alias("model"), count("*").alias("versions")
    )
    return per_symbol.select("model.*", "versions")


def validate_models(saved_models: DataFrame, panel: Panel) -> DataFrame:
    """Return the latest models, each with a ``status`` indicating whether it can be used on the panel.

    There is no fallback to an older version of a rejected model, since that would hide the problem.
    """
    return with_validation_status(get_latest_models(saved_models), panel)


def with_validation_status(models: DataFrame, panel: Panel) -> DataFrame:
    """Add a ``status`` column: ok, or the first reason the model fails validation against the panel."""
    lags = col("lags")
    num_features = size("feature_names")
    settings_valid = (
        (lags >= MIN_LAGS)
        & (col("steps") >= 1)
        & (col("n_seen") >= 1)
        & (col("n_updates") >= 0)
    )
    weights_valid = is_finite(col("intercept")) & (array_min("feature_var") >= 0)
    for weight_col in ("feature_mean", "feature_var", "coef"):
        weights_valid &= (size(weight_col) == num_features) & forall(
            weight_col, is_finite
        )
    status = (
        when(~col("is_product"), "unknown_symbol")
        .when(~settings_valid, "bad_settings")
        .when(
            num_features != feature_count(lags.cast("bigint"), len(panel.futures)),
            "feature_mismatch",
        )
        .when(
            col("feature_names") != feature_names(col("symbol"), lags, panel.futures),
            "feature_mismatch",
        )
        .when(~weights_valid, "bad_weights")
        .otherwise(STATUS_OK)
    )
    return materialize(
        with_product_flag(models, panel).withColumn("status", status).drop("is_product")
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the models or requests that passed validation."""
    return validated.filter(col("status") == STATUS_OK)


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the models or requests that failed validation."""
    return validated.filter(col("status") != STATUS_OK)


def _build_model_features(models: DataFrame, panel: Panel) -> FeatureSet:
    """Build features whose targets include their model's parameters, with feature scaling folded into ``slopes``."""
    slopes = zip_with(
        "coef",
        "feature_var",
        lambda coef, var: when(var > 0, coef / sqrt(var)).otherwise(coef),
    )
    passthrough_cols = [
        "symbol",
        "lags",
        "steps",
        "model_id",
        "last_date",
        "feature_mean",
        "intercept",
    ]
    return build_for_settings(
        panel, models.select(*passthrough_cols, slopes.alias("slopes"))
    )


def _forecast_expr() -> Column:
    centered = zip_with("features", "feature_mean", lambda value, mean: value - mean)
    terms = zip_with(centered, "slopes", lambda value, slope: value * slope)
    return aggregate(terms, col("intercept"), lambda acc, term: acc + term)


def score_rows(models: DataFrame, panel: Panel) -> DataFrame:
    """Compute each model's ``forecast`` for every date with complete features, without updating the model.

    ``y`` is the label, or null if not yet known, and ``unseen`` flags dates after the model's training period.
    """
    rows = _build_model_features(models, panel).rows()
    scored = rows.withColumns(
        {"forecast": _forecast_expr(), "unseen": col("date") > col("last_date")}
    )
    return scored.select(
        "symbol", "t", "date", "model_id", "steps", "y", "forecast", "unseen"
    )


def score_labeled_rows(models: DataFrame, panel: Panel) -> DataFrame:
    """Return the rows of `score_rows` that have a non-null label."""
    return score_rows(models, panel).filter(col("y").isNotNull()).drop("t", "steps")


def get_latest_forecasts(
    models: DataFrame, panel: Panel, require_label: bool = False, key: str = "symbol"
) -> DataFrame:
    """Return ``symbol`` or ``model_id``, ``as_of`` and ``predicted_next_return`` for each model's latest complete date."""
    rows = _build_model_features(models, panel).latest_rows(require_label)
    return rows.select(
        key, col("date").alias("as_of"), _forecast_expr().alias("predicted_next_return")
    )


def error_metric_aggs() -> list[Column]:
    """Return error metric aggregations over ``y`` and ``forecast``. The baseline forecasts a zero return."""
    y, forecast = col("y"), col("forecast")
    return [
        r_squared(y, forecast).alias("r2"),
        mean_absolute_error(y, forecast).alias("mae"),
        sqrt(avg((y - forecast) * (y - forecast))).alias("rmse"),
        mean_absolute_error(y, lit(0.0)).alias("baseline_mae"),
    ]


def evaluate_models(models: DataFrame, panel: Panel) -> DataFrame:
    """Compute each model's error metrics on the latest 20% of its rows, which may overlap its training data."""
    test_rows = with_train_test_split(score_labeled_rows(models, panel)).filter(
        "is_test"
    )
    by_model = test_rows.groupBy("symbol", "model_id", "train_rows")
    return by_model.agg(count("*").alias("test_rows"), *error_metric_aggs()).drop(
        "rmse"
    )
