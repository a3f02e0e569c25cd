from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, size

from comove.operators import splits
from comove.operators.features import feature_names, build_for_products
from comove.operators.models import MODEL_COLUMNS, validate_models, get_latest_models
from comove.operators.training import train_models
from comove.plans.predict import predict
from comove.plans.refresh import StageError, refresh
from comove.plans.train import (
    TrainingOptions,
    requested_features,
    resume_training,
    train_products,
    train_requests,
    update_models,
)
from comove.sources.tables import read_invoices, read_table
from comove.sources.workspace import Workspace
from tests.support.frames import (
    assert_df_equal,
    day,
    create_df,
    create_returns_panel,
    collect_sorted_tuples,
)
from tests.support.stops import stop_before_commit


def create_lead_lag_panel(spark, num_days: int):
    """Create a panel where ``led`` closely tracks the future at a one-day lag and ``flat`` has zero returns."""
    future_returns, noise = np.random.default_rng(8).normal(0, 0.01, (2, 400))[
        :, :num_days
    ]
    return create_returns_panel(
        spark,
        {
            "led": [None, *(0.9 * future_returns[:-1] + 0.1 * noise[1:])],
            "flat": [0.0] * num_days,
        },
        {"F": future_returns},
    )


@pytest.fixture(scope="module")
def panel(spark):
    return create_lead_lag_panel(spark, 400)


def test_two_day_horizon_uses_return_two_rows_ahead_as_label(spark):
    panel = create_returns_panel(spark, {"X": range(6)}, {"F": range(10, 16)})
    labelled_df = (
        TrainingOptions(symbols=["X"], horizon="2D", lags=2)
        .features_on(panel)
        .labelled_rows()
    )
    assert collect_sorted_tuples(labelled_df, "date", "features", "y") == [
        (day("2024-01-03"), [1, 0, 12, 11, 10, 11.5, math.sqrt(0.5)], 4),
        (day("2024-01-04"), [2, 1, 13, 12, 11, 12.5, math.sqrt(0.5)], 5),
    ]
    names = labelled_df.select(
        feature_names(col("symbol"), col("lags"), panel.futures)
    ).first()[0]
    assert names == [
        "lag1_chem_X",
        "lag2_chem_X",
        "lag0_fut_F",
        "lag1_fut_F",
        "lag2_fut_F",
        "roll_mean_fut_F",
        "roll_std_fut_F",
    ]


def test_features_contain_only_product_lags_without_futures(spark):
    features_df = build_for_products(
        create_returns_panel(spark, {"X": [1, 2, None, 4, 5]}, {}), lags=2
    ).rows()
    assert collect_sorted_tuples(features_df, "features", "y") == [([2, 1], 4)]


def test_rolling_std_of_constant_returns_is_exactly_zero(spark):
    features_df = build_for_products(
        create_returns_panel(spark, {"X": range(4)}, {"F": [0.1] * 4}), lags=3
    ).rows()
    assert [
        features[-1] for (features,) in collect_sorted_tuples(features_df, "features")
    ] == [0]


def test_variance_of_constant_feature_is_exactly_zero(spark):
    panel = create_returns_panel(spark, {"X": [0.1] * 30}, {})
    assert collect_sorted_tuples(
        train_models(build_for_products(panel, lags=2)), "feature_var"
    ) == [([0, 0],)]


def test_batch_schedule_assigns_batch_sizes_and_holdout_counts(spark):
    df = spark.range(212).select(lit("A").alias("symbol"), col("id").alias("date"))
    assert collect_sorted_tuples(
        splits.batch_schedule(df), "batch_no", "row_count", "test_rows"
    ) == [(0, 200, 31), (1, 5, 5), (2, 5, 5), (3, 2, 2)]


def test_predicts_lagged_signal_on_holdout_and_from_saved_models(panel, workspace):
    metrics = {row.symbol: row for row in train_products(panel, workspace).collect()}
    assert metrics["led"].r2 > 0.9
    assert (metrics["flat"].r2, metrics["flat"].mae) == (1, 0)

    _, last_return = collect_sorted_tuples(panel.feed("fut"), "date", "ret")[-1]
    forecasts_df = predict(panel, workspace.models.load(), workspace)
    assert collect_sorted_tuples(forecasts_df, "symbol", "predicted_next_return") == [
        ("flat", 0),
        ("led", pytest.approx(0.9 * last_return, abs=0.003)),
    ]
    assert set(collect_sorted_tuples(forecasts_df, "as_of")) == {(day("2025-02-03"),)}
    labelled_forecasts_df = predict(
        panel, workspace.models.load(), workspace, ["led"], require_label=True
    )
    assert collect_sorted_tuples(labelled_forecasts_df, "symbol", "as_of") == [
        ("led", day("2025-02-02"))
    ]
    with pytest.raises(ValueError, match=r"no saved model for \['other'\]"):
        predict(panel, workspace.models.load(), workspace, ["led", "other"])


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"symbols": ["led", "LED"]}, r"unknown products \['LED'\].*'flat', 'led'"),
        ({"horizon": "36h"}, "not a whole multiple"),
        ({"horizon": "0D"}, "not a positive duration"),
        ({"horizon": "soon"}, "not a positive duration"),
        ({"horizon": 0}, "at least 1 row"),
        ({"lags": 1}, "lags must be at least 2"),
        ({"batch_rows": 0}, "batch_rows must be at least 1"),
    ],
)
def test_rejects_invalid_training_options(panel, workspace, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        train_products(panel, workspace, TrainingOptions(**options))


def test_single_date_panel_trains_no_models(spark, workspace):
    assert train_products(create_lead_lag_panel(spark, 1), workspace).count() == 0


@pytest.mark.parametrize("dates", [1, 3, 4])
def test_rejects_fractional_step_horizon_for_any_calendar_length(
    spark, workspace, dates
):
    with pytest.raises(ValueError, match="not a whole multiple"):
        train_products(
            create_lead_lag_panel(spark, dates),
            workspace,
            TrainingOptions(horizon="36h"),
        )


def test_update_models_retrains_when_futures_or_options_change(spark, workspace):
    p_ret, f_ret, g_ret = np.random.default_rng(3).normal(0, 0.01, (3, 60))
    base_panel, extended_panel = (
        create_returns_panel(spark, {"P": p_ret}, futures)
        for futures in ({"F": f_ret}, {"F": f_ret, "G": g_ret})
    )
    changed_options = TrainingOptions(lags=10, horizon="2D")
    runs = [
        (base_panel, TrainingOptions(), "no_model", (1, 5, 1)),
        (extended_panel, TrainingOptions(), "feature_mismatch", (2, 5, 1)),
        (extended_panel, changed_options, "other_settings", (3, 10, 2)),
        (extended_panel, changed_options, "ok", (3, 10, 2)),
    ]
    for panel, options, prior_status, expected_model in runs:
        (result,) = update_models(panel, workspace, options).collect()
        (model,) = get_latest_models(workspace.models.load()).collect()
        assert (result.prior_status, (model.model_id, model.lags, model.steps)) == (
            prior_status,
            expected_model,
        )
        assert result.train_rows + result.test_rows == model.n_seen
        assert (
            predict(panel, workspace.models.load(), workspace)
            .first()
            .predicted_next_return
            is not None
        )


def test_latest_rows_skips_trailing_nulls_with_and_without_futures(spark):
    products = {
        "ends": [1, 2, 3, 4, None, None, None],
        "full": range(7),
        "never": [1, None] * 3 + [1],
    }
    for futures in ({}, {"F": [1, 2, 3, 4, 5, 6, None]}):
        features = build_for_products(
            create_returns_panel(spark, products, futures), lags=2
        )
        for labelled, df in (
            (False, features.rows()),
            (True, features.labelled_rows()),
        ):
            latest_by_symbol = {
                row[0]: row
                for row in collect_sorted_tuples(df, "symbol", "date", "features")
            }
            assert collect_sorted_tuples(
                features.latest_rows(labelled), "symbol", "date", "features"
            ) == list(latest_by_symbol.values())


def test_training_resumed_after_failure_matches_single_run(spark, panel, workspace):
    assert collect_sorted_tuples(
        resume_training(create_lead_lag_panel(spark, 257), workspace),
        "symbol",
        "resumed",
        "n_seen",
    )[1] == ("led", False, 250)
    with stop_before_commit("models"):
        resume_training(panel, workspace)
    assert workspace.models.load().count() == 2

    assert set(
        collect_sorted_tuples(resume_training(panel, workspace), "resumed", "new_rows")
    ) == {(True, 143)}
    assert set(
        collect_sorted_tuples(resume_training(panel, workspace), "new_rows")
    ) == {(0,)}
    latest_df = get_latest_models(workspace.models.load())
    assert collect_sorted_tuples(latest_df, "versions") == [(2,), (2,)]
    single_run_df = train_models(build_for_products(panel, symbols=["led"]))
    assert_df_equal(
        latest_df.filter("symbol = 'led'").select(MODEL_COLUMNS),
        single_run_df.select(MODEL_COLUMNS),
    )


def test_invalid_models_are_rejected_and_not_updated(spark, workspace):
    cases = {
        "sound": ({}, "ok"),
        "no rows seen": ({"n_seen": 0}, "bad_settings"),
        "no steps": ({"steps": 0}, "bad_settings"),
        "absurd lags": ({"lags": 2**31 - 1}, "feature_mismatch"),
        "null name": ({"feature_names": [None, None]}, "feature_mismatch"),
        "short weights": ({"coef": [0.0]}, "bad_weights"),
        "null variances": ({"feature_var": [None, None]}, "bad_weights"),
        "negative variance": ({"feature_var": [1.0, -1e-9]}, "bad_weights"),
        "infinite mean": ({"feature_mean": [0.0, -math.inf]}, "bad_weights"),
        "undefined intercept": ({"intercept": math.nan}, "bad_weights"),
    }

    def build_model(symbol: str, overrides: dict) -> tuple:
        names = [f"lag1_chem_{symbol}", f"lag2_chem_{symbol}"]
        valid_model = (
            symbol,
            2,
            1,
            names,
            [0.0, 0.0],
            [1.0, 0.0],
            [0.0, 0.0],
            0.0,
            1,
            0,
            day("2023-12-31"),
        )
        return tuple((dict(zip(MODEL_COLUMNS, valid_model)) | overrides).values())

    panel = create_returns_panel(spark, {symbol: [0.1] * 6 for symbol in cases}, {})
    models_df = create_df(
        spark,
        "saved_models",
        [
            (i, *build_model(symbol, overrides))
            for i, (symbol, (overrides, _)) in enumerate(cases.items())
        ],
    )
    expected_statuses = {symbol: status for symbol, (_, status) in cases.items()}
    assert (
        dict(
            collect_sorted_tuples(validate_models(models_df, panel), "symbol", "status")
        )
        == expected_statuses
    )

    workspace.models.adopt(models_df)
    assert collect_sorted_tuples(resume_training(panel, workspace), "symbol") == [
        ("sound",)
    ]
    assert workspace.table("rejected_models").read().count() == len(cases) - 1
    assert workspace.models.load().count() == len(cases) + 1


def test_trains_one_model_per_valid_request_and_records_rejection_reasons(
    spark, panel, workspace
):
    requests_df = create_df(
        spark,
        "train_requests",
        [(1, "led", "2D", 3, 9), (2, "led", "48h", 3, 9), (3, "led", "1h", 3, 9)],
    )
    train_requests(panel, requests_df, workspace)
    models_df = (
        workspace.table("requested_models")
        .read()
        .withColumn("width", size("feature_names"))
    )
    assert collect_sorted_tuples(
        models_df, "request_id", "lags", "steps", "width", "n_seen"
    ) == [(1, 3, 2, 9, 394), (2, 3, 2, 9, 394)]
    requested_features(panel, requests_df, workspace)
    assert collect_sorted_tuples(workspace.table("rejected_requests").read()) == [
        (3, "led", "uneven_horizon")
    ]


def test_refresh_reports_failed_stage_and_retry_matches_clean_run(
    spark, odd_dir, workspace, tmp_path
):
    def run_refresh(target: Workspace):
        futures_df, history_df = (
            read_table(spark, odd_dir, name)
            for name in ("futures_prices", "price_history")
        )
        return refresh(*read_invoices(spark, odd_dir), futures_df, target, history_df)

    baseline = Workspace(spark, str(tmp_path / "undisturbed"))
    expected_df = run_refresh(baseline)
    with stop_before_commit("panel") as exc_info:
        run_refresh(workspace)
    assert (exc_info.type, exc_info.value.stage) == (StageError, "prepare")
    assert workspace.table("correlations/crosscorr").commit() is None
    with stop_before_commit("metrics") as exc_info:
        run_refresh(workspace)
    assert exc_info.value.stage == "train"

    assert_df_equal(run_refresh(workspace), expected_df)
    assert collect_sorted_tuples(
        workspace.history().table.read()
    ) == collect_sorted_tuples(baseline.history().table.read())
    assert_df_equal(
        workspace.models.load().drop("model_id"),
        baseline.models.load().drop("model_id"),
    )
