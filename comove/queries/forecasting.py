"""Model training, evaluation and forecasting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from comove.operators import training
from comove.operators.features import build_for_products
from comove.operators.models import validate_models, get_latest_models, evaluate_models
from comove.plans import predict, train
from comove.plans.refresh import refresh
from comove.queries.panels import daily_panel, realized_panel
from comove.sources.tables import read_invoices, read_table
from comove.sources.workspace import Workspace


def check_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each symbol's latest saved model against the panel."""
    validated = validate_models(
        read_table(spark, data_dir, "saved_models"), daily_panel(spark, data_dir)
    )
    return validated.select("symbol", "model_id", "versions", "status")


def predict_next_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's next return from its latest saved model and the most recent prices."""
    workspace = Workspace.fresh(spark, "predict")
    panel = workspace.panel.save(daily_panel(spark, data_dir))
    return predict.predict(
        panel, read_table(spark, data_dir, "saved_models"), workspace
    )


def predict_last_known_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `predict_next_return`, but use the latest labeled date so the prediction can be verified."""
    models = read_table(spark, data_dir, "saved_models")
    return predict.predict(
        daily_panel(spark, data_dir),
        models,
        Workspace.fresh(spark, "predict"),
        require_label=True,
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all historical rows with the latest saved models and return predicted and actual returns."""
    models = read_table(spark, data_dir, "saved_models")
    return predict.score_historical_rows(
        daily_panel(spark, data_dir), models, Workspace.fresh(spark, "score")
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest saved models on the most recent 20% of their rows against a zero-return baseline."""
    models = read_table(spark, data_dir, "saved_models")
    return predict.evaluate(
        daily_panel(spark, data_dir), models, Workspace.fresh(spark, "evaluate")
    )


def train_product_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a next-day model per product from the stored panel, and return holdout metrics."""
    workspace = Workspace.fresh(spark, "train")
    return train.train_products(
        workspace.panel.save(daily_panel(spark, data_dir)), workspace
    )


def train_and_score_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train models and evaluate on the last 20% of their training rows; higher holdout error suggests overfitting."""
    workspace = Workspace.fresh(spark, "in-sample")
    panel = daily_panel(spark, data_dir)
    models = workspace.models.add(training.train_models(build_for_products(panel)))
    return workspace.publish(
        "evaluation", evaluate_models(models, panel).drop("model_id"), "json"
    )


def resume_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume training saved models on unseen rows, train missing models from scratch, and save the results."""
    workspace = Workspace.fresh(spark, "resume")
    workspace.models.adopt(read_table(spark, data_dir, "saved_models"))
    models = train.resume_training(daily_panel(spark, data_dir), workspace)
    return models.select(
        "symbol",
        "resumed",
        "new_rows",
        "n_seen",
        "n_updates",
        "last_date",
        "intercept",
        "coef",
    )


def update_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the saved models, replace incompatible ones, and forecast from the updated model store."""
    workspace = Workspace.fresh(spark, "update")
    panel = daily_panel(spark, data_dir)
    workspace.models.adopt(read_table(spark, data_dir, "saved_models"))
    results = train.update_models(panel, workspace)
    models = workspace.models.load()
    updated = results.join(get_latest_models(models), "symbol").join(
        predict.predict(panel, models, workspace), "symbol"
    )
    result_cols = ["r2", "mae", "as_of", "predicted_next_return"]
    return updated.select(
        "symbol", "prior_status", "new_rows", "n_seen", "last_date", *result_cols
    )


def train_requested_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save all requested models, and return each request's status and metrics."""
    requests = read_table(spark, data_dir, "train_requests")
    return train.train_requests(
        daily_panel(spark, data_dir), requests, Workspace.fresh(spark, "requests")
    )


def predict_requested_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save all requested models, then forecast at each request's horizon."""
    workspace = Workspace.fresh(spark, "request-forecasts")
    panel = daily_panel(spark, data_dir)
    results = train.train_requests(
        panel, read_table(spark, data_dir, "train_requests"), workspace
    )
    forecasts = predict.predict_requests(
        panel, workspace.table("requested_models").read(), workspace
    )
    requests = results.select("request_id", "symbol", "status")
    return requests.join(forecasts.drop("symbol", "status"), "request_id", "left")


def fit_warmup_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each product's initial model, running multiple epochs over its first 200 rows."""
    models = train.train_warmups(
        daily_panel(spark, data_dir), Workspace.fresh(spark, "warmup")
    )
    return models.select("symbol", "n_seen", "epochs", "intercept", "coef")


def fit_full_batch_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a robust regression per product, trained to convergence on all its rows."""
    models = train.train_to_convergence(
        daily_panel(spark, data_dir), Workspace.fresh(spark, "full-fit")
    )
    return models.select(
        "symbol", col("n_seen").alias("n"), "objective", "intercept", "coef"
    )


def train_pooled_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a single robust regression pooled across all products."""
    model = train.train_pooled(
        daily_panel(spark, data_dir), Workspace.fresh(spark, "pooled")
    )
    return model.select(
        "train_rows",
        "test_rows",
        "objective",
        "baseline_mae",
        "mae",
        "intercept",
        "coef",
    )


def train_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save new models from the raw feeds, then forecast next-day returns."""
    return predict.train_and_predict(
        daily_panel(spark, data_dir), Workspace.fresh(spark, "forecast")
    )


def forecast_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's realized price for each item using models trained on the monthly panel."""
    workspace = Workspace.fresh(spark, "monthly-forecast")
    return predict.forecast_prices(
        realized_panel(spark, data_dir, workspace), workspace
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of the online models and return errors by year."""
    return training.yearly_errors(
        training.walk_forward(build_for_products(daily_panel(spark, data_dir)))
    )


def select_lag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 2, 5 and 10 lags by holdout error to find the best lag count for each product."""
    return training.compare_lag_counts(daily_panel(spark, data_dir))


def refresh_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export, prepare, correlate and train stages in one job, and return a summary per product."""
    futures, history = (
        read_table(spark, data_dir, name)
        for name in ("futures_prices", "price_history")
    )
    summary = refresh(
        *read_invoices(spark, data_dir),
        futures,
        Workspace.fresh(spark, "refresh"),
        history,
    )
    return summary.drop("prior_status", "new_rows")
