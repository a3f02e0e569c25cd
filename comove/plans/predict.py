"""Batch inference jobs: forecasting, historical scoring and model evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp

from comove.operators.features import build_for_products
from comove.operators.models import (
    validate_models,
    evaluate_models,
    get_latest_forecasts,
    score_labeled_rows,
    filter_valid,
    with_validation_status,
)
from comove.operators.panel import Panel
from comove.operators.prices import PRODUCT
from comove.operators.training import train_models
from comove.sources.workspace import Workspace


def predict(
    panel: Panel,
    saved_models: DataFrame,
    workspace: Workspace,
    symbols: Sequence[str] | None = None,
    require_label: bool = False,
) -> DataFrame:
    """Forecast with each symbol's current model, optionally limited to ``symbols``, and write ``forecasts`` as JSON.

    A model that is incompatible with the panel produces no forecast; its ``status`` gives the reason.
    ``require_label`` forecasts from the latest labeled date, so the result can be checked.
    """
    validated = validate_models(_filter_models(saved_models, "symbol", symbols), panel)
    forecasts = get_latest_forecasts(filter_valid(validated), panel, require_label)
    results = validated.select("symbol", "model_id", "status").join(
        forecasts.hint("merge"), "symbol", "left"
    )
    return workspace.publish("forecasts", results, "json")


def predict_requests(
    panel: Panel,
    requested_models: DataFrame,
    workspace: Workspace,
    request_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Like `predict`, with each request's model, optionally limited to ``request_ids``; write ``request_forecasts``."""
    validated = with_validation_status(
        _filter_models(requested_models, "request_id", request_ids), panel
    )
    forecasts = get_latest_forecasts(filter_valid(validated), panel, key="model_id")
    models = validated.select(
        "request_id", "model_id", "symbol", "status", "lags", "steps", "n_seen"
    )
    results = models.join(forecasts.hint("merge"), "model_id", "left").drop("model_id")
    return workspace.publish("request_forecasts", results, "json")


def train_and_predict(panel: Panel, workspace: Workspace) -> DataFrame:
    """Train and save a model per product on all its rows, then forecast one step ahead with the saved models."""
    return workspace.publish(
        "forecasts", _retrain_and_forecast(panel, workspace), "json"
    )


def forecast_prices(panel: Panel, workspace: Workspace) -> DataFrame:
    """Like `train_and_predict`, but convert each predicted return to the next price and write ``price_forecasts``."""
    levels = panel.feed(PRODUCT).select(
        "symbol", col("date").alias("as_of"), col("level").alias("last_price")
    )
    forecasts = _retrain_and_forecast(panel, workspace).join(
        levels.hint("merge"), ["symbol", "as_of"]
    )
    price = col("last_price") * exp("predicted_next_return")
    columns = [
        "symbol",
        "n_seen",
        "as_of",
        "last_price",
        "predicted_next_return",
        price.alias("predicted_price"),
    ]
    return workspace.publish("price_forecasts", forecasts.select(columns), "json")


def score_historical_rows(
    panel: Panel, saved_models: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write each valid model's forecast and the actual return for every historical row to ``scores``."""
    return workspace.publish(
        "scores",
        score_labeled_rows(filter_valid(validate_models(saved_models, panel)), panel),
    )


def evaluate(panel: Panel, saved_models: DataFrame, workspace: Workspace) -> DataFrame:
    """Write each valid model's error metrics on the latest 20% of its rows to ``evaluation`` as JSON."""
    return workspace.publish(
        "evaluation",
        evaluate_models(filter_valid(validate_models(saved_models, panel)), panel),
        "json",
    )


def _filter_models(models: DataFrame, key: str, values: Sequence | None) -> DataFrame:
    if values is None:
        return models
    models = models.filter(col(key).isin(list(values)))
    if missing := set(values) - {
        row[key] for row in models.select(key).distinct().collect()
    }:
        raise ValueError(f"there is no saved model for {sorted(missing)}")
    return models


def _retrain_and_forecast(panel: Panel, workspace: Workspace) -> DataFrame:
    models = workspace.models.add(train_models(build_for_products(panel)))
    model_metadata = models.select(
        "symbol", "n_seen", col("last_date").alias("trained_through")
    )
    return model_metadata.join(
        get_latest_forecasts(models, panel).hint("merge"), "symbol"
    )
