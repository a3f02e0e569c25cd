"""Jobs that write feature tables and train models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from comove.numerics.online import BATCH_ROWS
from comove.operators import training
from comove.operators.features import (
    DEFAULT_LAGS,
    MIN_LAGS,
    FeatureSet,
    feature_names,
    build_for_products,
    build_for_settings,
)
from comove.operators.models import (
    MODEL_COLUMNS,
    validate_models,
    filter_rejected,
    filter_valid,
)
from comove.operators.panel import Panel
from comove.operators.pooled import fit_pooled_model
from comove.operators.prices import PRODUCT
from comove.operators.requests import (
    DEFAULT_HORIZON,
    STATUS_OK,
    horizon_steps,
    require_products,
    validate_requests,
)
from comove.runtime import default_settings, materialize
from comove.sources.versioned import VersionedTable
from comove.sources.workspace import Workspace

# Feature rows repeat long runs of values, which bit-packed dictionary encoding would hide from the compressor.
FEATURE_FILE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}
# The legacy format writes arrays of non-nullable elements as two-level lists, avoiding a group around every value.
FEATURE_WRITE_SETTINGS = {"spark.sql.parquet.writeLegacyFormat": "true"}


@dataclass(frozen=True)
class TrainingOptions:
    """Training configuration: ``symbols`` (default all), forecast horizon, lag count and batch size.

    ``horizon`` is a duration such as ``2D`` or a number of calendar rows. Use a row count for
    monthly calendars.
    """

    symbols: Sequence[str] | None = None
    horizon: str | int = DEFAULT_HORIZON
    lags: int = DEFAULT_LAGS
    batch_rows: int = BATCH_ROWS

    def __post_init__(self) -> None:
        if self.lags < MIN_LAGS:
            raise ValueError(f"lags must be at least {MIN_LAGS}, not {self.lags}")
        if self.batch_rows < 1:
            raise ValueError(f"batch_rows must be at least 1, not {self.batch_rows}")
        if isinstance(self.horizon, int) and self.horizon < 1:
            raise ValueError(f"horizon must be at least 1 row, not {self.horizon}")

    def steps_on(self, panel: Panel) -> int:
        """Return the horizon in panel rows. Raises `ValueError` for an unknown symbol or an invalid horizon."""
        if self.symbols is not None:
            require_products(panel, self.symbols)
        return (
            self.horizon
            if isinstance(self.horizon, int)
            else horizon_steps(panel, self.horizon)
        )

    def features_on(self, panel: Panel) -> FeatureSet:
        return build_for_products(panel, self.lags, self.steps_on(panel), self.symbols)


def train_products(
    panel: Panel,
    workspace: Workspace,
    options: TrainingOptions = TrainingOptions(),
    run_id: int | None = None,
) -> DataFrame:
    """Train a new model per product, add it to ``models``, and write and return the holdout ``metrics``."""
    trained = materialize(
        training.train_with_holdout(options.features_on(panel), options.batch_rows)
    )
    workspace.models.add(trained, run_id)
    return workspace.publish("metrics", training.holdout_metrics(trained), "json")


def resume_training(
    panel: Panel,
    workspace: Workspace,
    options: TrainingOptions = TrainingOptions(),
    run_id: int | None = None,
) -> DataFrame:
    """Incrementally train each saved model on new rows, and train a new model for products without one.

    Changed models are added as new versions. Models that are incompatible with the panel are listed
    in ``rejected_models`` and left unchanged. Returns every valid model's state, with ``resumed``
    and the number of ``new_rows`` it was trained on.
    """
    steps = options.steps_on(panel)
    saved_models = workspace.models.load(before=run_id)
    if options.symbols is not None:
        saved_models = saved_models.filter(col("symbol").isin(list(options.symbols)))
    validated = validate_models(saved_models, panel)
    workspace.publish(
        "rejected_models",
        filter_rejected(validated).select("symbol", "model_id", "status"),
        "json",
    )
    trained = training.continue_training(
        validated, panel, options.lags, steps, options.batch_rows, options.symbols
    )
    changed = materialize(trained)
    workspace.models.add(changed, run_id)
    unchanged = (
        filter_valid(validated)
        .join(changed, "symbol", "left_anti")
        .select(MODEL_COLUMNS)
    )
    return changed.unionByName(
        unchanged.withColumns({"resumed": lit(True), "new_rows": lit(0)})
    )


def update_models(
    panel: Panel,
    workspace: Workspace,
    options: TrainingOptions = TrainingOptions(),
    run_id: int | None = None,
) -> DataFrame:
    """Run routine training so that every trainable product has a valid model matching ``options``.

    Valid, matching models are trained incrementally. Others are retrained from scratch and listed in
    ``replaced_models``. Saved models have seen the test rows, so ``metrics`` come from separate holdout models.
    Returns the metrics with ``new_rows`` and ``prior_status``: ok, no_model, other_settings or the rejection reason.
    """
    trained = materialize(
        training.train_with_holdout(options.features_on(panel), options.batch_rows)
    )
    new_models = trained.select(*MODEL_COLUMNS, col("n_seen").alias("new_rows"))
    if workspace.models.table.commit(before=run_id) is None:
        prior_statuses = trained.select("symbol", lit("no_model").alias("prior_status"))
        changed = new_models
    else:
        validated = validate_models(workspace.models.load(before=run_id), panel)
        prior_statuses = materialize(_get_prior_statuses(validated, trained))
        replaced = prior_statuses.filter(
            ~col("prior_status").isin(STATUS_OK, "no_model")
        )
        workspace.table("replaced_models", "json").replace(replaced)
        resumable = prior_statuses.filter(col("prior_status") == STATUS_OK)
        resumed = training.train_on_new_rows(
            validated.join(resumable, "symbol", "semi"), panel, options.batch_rows
        )
        changed = materialize(
            new_models.join(resumable, "symbol", "anti").unionByName(
                resumed.select(new_models.columns)
            )
        )
    workspace.models.add(changed, run_id)
    metrics = workspace.publish("metrics", training.holdout_metrics(trained), "json")
    results = prior_statuses.select("symbol", "prior_status").join(
        changed.select("symbol", "new_rows"), "symbol", "left"
    )
    return metrics.join(results.fillna({"new_rows": 0}), "symbol")


def _get_prior_statuses(validated: DataFrame, trained: DataFrame) -> DataFrame:
    settings = struct("lags", "steps")
    mismatch_status = when(
        (col("status") == STATUS_OK) & (settings != col("wanted")), "other_settings"
    )
    joined = trained.select("symbol", settings.alias("wanted")).join(
        validated, "symbol", "left"
    )
    return joined.select(
        "symbol",
        "model_id",
        coalesce(mismatch_status, "status", lit("no_model")).alias("prior_status"),
    )


def train_requests(
    panel: Panel, requests: DataFrame, workspace: Workspace
) -> DataFrame:
    """Train a model per valid request into ``requested_models``; write and return all requests' ``request_metrics``."""
    validated = materialize(validate_requests(requests, panel))
    trained = materialize(training.train_distinct_settings(validated, panel))
    models = filter_valid(validated).join(
        trained.hint("merge"), training.REQUEST_SETTING_KEYS
    )
    model_id = col("request_id").alias("model_id")
    workspace.publish(
        "requested_models",
        models.select("request_id", "batch_rows", model_id, *MODEL_COLUMNS),
    )
    return workspace.publish(
        "request_metrics", training.build_request_results(validated, trained), "json"
    )


def train_warmups(
    panel: Panel, workspace: Workspace, lags: int = DEFAULT_LAGS, steps: int = 1
) -> DataFrame:
    """Add an initial model per product to ``models`` for `resume_training`, and return them with ``epochs``."""
    saved_models = workspace.models.add(
        training.train_warmup_models(build_for_products(panel, lags, steps))
    )
    return saved_models.withColumn(
        "epochs", (col("n_updates") / col("n_seen")).cast("int")
    )


def train_to_convergence(
    panel: Panel, workspace: Workspace, lags: int = DEFAULT_LAGS, steps: int = 1
) -> DataFrame:
    """Write ``converged_models``, the exact fits that online training approximates. They can be added to ``models``."""
    return workspace.publish(
        "converged_models",
        training.train_converged_models(build_for_products(panel, lags, steps)),
    )


def train_pooled(
    panel: Panel, workspace: Workspace, lags: int = DEFAULT_LAGS, steps: int = 1
) -> DataFrame:
    """Train one model on all products' rows and write it, with its scaler and metrics, to ``pooled_model``."""
    model = fit_pooled_model(build_for_products(panel, lags, steps))
    names = feature_names(lit("*"), lit(lags), panel.futures)
    settings = {"lags": lit(lags), "steps": lit(steps), "feature_names": names}
    return workspace.publish("pooled_model", model.withColumns(settings))


def write_features(
    panel: Panel, workspace: Workspace, lags: int = DEFAULT_LAGS, steps: int = 1
) -> DataFrame:
    """Write all labeled rows to ``features`` and each product's ordered feature names to ``feature_names``."""
    rows = (
        build_for_products(panel, lags, steps)
        .declared_complete()
        .labelled_rows(by_date=True)
    )
    names = feature_names(col("symbol"), lit(lags), panel.futures)
    workspace.publish(
        "feature_names", panel.symbols(PRODUCT).withColumn("feature_names", names)
    )
    table = VersionedTable(
        workspace.spark, workspace.path("features"), options=FEATURE_FILE_OPTIONS
    )
    with default_settings(workspace.spark, FEATURE_WRITE_SETTINGS):
        table.replace(rows.select("symbol", "date", "features", "y"))
    return table.read()


def requested_features(
    panel: Panel, requests: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the labeled rows of valid requests, and write invalid ones to ``rejected_requests`` with the reason."""
    validated = materialize(validate_requests(requests, panel))
    workspace.publish(
        "rejected_requests",
        filter_rejected(validated).select("request_id", "symbol", "status"),
        "json",
    )
    settings = filter_valid(validated).select("request_id", *training.SETTING_KEYS)
    rows = build_for_settings(panel, settings, spread_by=["request_id"]).labelled_rows(
        by_date=True
    )
    return rows.select("request_id", "symbol", "date", "features", "y")
