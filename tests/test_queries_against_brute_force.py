"""Compare queries that SQL cannot express with naive single-node implementations on the edge-case tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from comove.queries import (
    features_sql,
    feeds,
    feeds_sql,
    forecasting,
    forecasting_sql,
    linkage,
    linkage_sql,
)
from comove.queries import panels_sql, pricing, pricing_sql
from tests.support import brute_force
from tests.support.frames import assert_df_equal, run_sql

LOOSE_TOLERANCE = 1e-9


def get_all_feature_rows(
    data_dir: str, lags: int = 5, panel: str = panels_sql.DAILY_PANEL
) -> dict:
    """Return labelled and unlabelled feature rows, grouped by product."""
    settings_sql = f"SELECT DISTINCT symbol, {lags} AS lags, 1 AS steps FROM panel WHERE feed = 'chem'"
    return brute_force.group_samples(
        run_sql(data_dir, features_sql.feature_rows_sql(settings_sql, panel))
    )


def filter_labelled_rows(samples: dict, min_rows: int = 1) -> dict:
    label_masks = {key: ~np.isnan(y) for key, (_, _, y) in samples.items()}
    return {
        key: tuple(np.array(values)[label_masks[key]] for values in samples[key])
        for key in samples
        if label_masks[key].sum() >= min_rows
    }


def pairs(data_dir: str, column: str) -> dict:
    return brute_force.build_pair_arrays(
        run_sql(data_dir, panels_sql.DAILY_PANEL), column
    )


def min_granger_p_value(y: np.ndarray, x: np.ndarray) -> float | None:
    return min(
        (result["p_value"] for result in brute_force.granger(y, x)), default=None
    )


def test_validate_price_files(spark, odd_dir):
    expected = [
        {"file_id": file["file_id"], "file_name": file["file_name"]}
        | brute_force.parse_delivery(file["csv_text"])[0]
        for file in run_sql(odd_dir, "SELECT * FROM feed_files").to_pylist()
    ]
    assert_df_equal(feeds.validate_price_files(spark, odd_dir), expected)


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, odd_dir):
    prices_sql = f"""SELECT item, year(doc_date) AS year, list(price_per_gallon ORDER BY price_per_gallon) AS prices
                 FROM ({pricing_sql.PRICED_LINES}) WHERE price_per_gallon IS NOT NULL GROUP BY ALL"""
    expected = {
        (row["item"], row["year"]): row["prices"]
        for row in run_sql(odd_dir, prices_sql).to_pylist()
    }
    result = pricing.approx_price_quantiles(spark, odd_dir).collect()
    assert sorted((row.symbol, row.year) for row in result) == sorted(expected)
    for row in result:
        prices = expected[row.symbol, row.year]
        assert row.line_count == len(prices)
        for q, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            min_rank = math.floor((q - 0.01) * len(prices))
            max_rank = math.ceil((q + 0.01) * len(prices))
            assert estimate in prices[max(min_rank, 1) - 1 : max_rank]


def test_coverage_estimates_are_within_tolerance(spark, odd_dir):
    exact_counts_sql = f"""SELECT month_end, count(*) AS line_count, count(DISTINCT doc_no) AS invoices,
                       count(DISTINCT item) AS shipped_items,
                       count(DISTINCT item) FILTER (price_per_gallon IS NOT NULL) AS priced_items
                FROM ({pricing_sql.LINES_WITH_PRICES}) GROUP BY 1 ORDER BY 1"""
    result = (
        pricing.approx_monthly_coverage(spark, odd_dir).orderBy("month_end").collect()
    )
    for row, expected in zip(
        result, run_sql(odd_dir, exact_counts_sql).to_pylist(), strict=True
    ):
        assert (row.month_end, row.line_count) == (
            expected["month_end"],
            expected["line_count"],
        )
        for name in ("invoices", "shipped_items", "priced_items"):
            assert row[name] == pytest.approx(expected[name], rel=0.05, abs=2)


def test_approximate_base_step_is_near_the_median(spark, odd_dir):
    timestamps_sql = f"""SELECT feed, symbol, list(DISTINCT epoch_us(quoted_at)) AS times
                FROM ({feeds_sql.VALID_QUOTES}) GROUP BY ALL ORDER BY ALL"""
    result = feeds.approx_base_step(spark, odd_dir).orderBy("feed", "symbol").collect()
    for row, expected in zip(
        result, run_sql(odd_dir, timestamps_sql).to_pylist(), strict=True
    ):
        gaps = np.sort(np.diff(sorted(expected["times"]))) / 1e6
        assert (row.feed, row.symbol, row.gap_count) == (
            expected["feed"],
            expected["symbol"],
            len(gaps),
        )
        assert (
            gaps[max(int(0.49 * len(gaps)), 1) - 1]
            <= row.base_step_seconds
            <= gaps[int(0.51 * len(gaps))]
        )


def test_approximate_spearman_is_within_tolerance(spark, odd_dir):
    sort_keys = [("chem", "ascending"), ("future", "ascending")]
    result = linkage.approx_spearman(spark, odd_dir).toArrow().sort_by(sort_keys)
    expected = run_sql(odd_dir, linkage_sql.SPEARMAN_CORRELATIONS).sort_by(sort_keys)
    assert result.to_pylist() == [
        pytest.approx(row, abs=0.02) for row in expected.to_pylist()
    ]


def test_granger_tests(spark, odd_dir):
    results_by_pair = {
        pair: brute_force.granger(y, x)
        for pair, (y, x) in pairs(odd_dir, "ret").items()
    }
    expected = [
        {"chem": chem, "future": future} | result
        for (chem, future), lag_results in results_by_pair.items()
        for result in lag_results
    ]
    assert_df_equal(linkage.granger_tests(spark, odd_dir), expected, LOOSE_TOLERANCE)
    min_p_df = (
        pd.DataFrame(expected)
        .groupby(["chem", "future"], as_index=False)
        .agg(granger_min_p=("p_value", "min"))
    )
    assert_df_equal(
        linkage.granger_min_p(spark, odd_dir),
        min_p_df.to_dict("records"),
        LOOSE_TOLERANCE,
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [(linkage.cointegration_returns, "ret"), (linkage.cointegration_levels, "level")],
)
def test_cointegration(spark, odd_dir, query, column):
    expected = [
        {"chem": chem, "future": future} | brute_force.cointegration(y, x)
        for (chem, future), (y, x) in pairs(odd_dir, column).items()
    ]
    assert_df_equal(query(spark, odd_dir), expected, LOOSE_TOLERANCE)


def test_screening_preserves_p_values(spark, odd_dir):
    shortlist_sql = f"""SELECT chem,
                           row_number() OVER (PARTITION BY chem ORDER BY round(abs(corr), 9) DESC, future) AS rank,
                           future, best_lag, corr
                    FROM ({linkage_sql.BEST_LAGS}) QUALIFY rank <= 3"""
    returns = pairs(odd_dir, "ret")
    levels = pairs(odd_dir, "level")
    expected = run_sql(odd_dir, shortlist_sql).to_pylist()
    for row in expected:
        row["granger_min_p"] = min_granger_p_value(*returns[row["chem"], row["future"]])
        row["level_coint_p"] = brute_force.cointegration(
            *levels[row["chem"], row["future"]]
        ).get("p_value")
    assert_df_equal(
        linkage.screen_then_test_pairs(spark, odd_dir), expected, LOOSE_TOLERANCE
    )


def test_correlation_suite(spark, odd_dir):
    correlations_sql = f"""SELECT chem, future, p.n, p.corr AS pearson, s.corr AS spearman
               FROM ({linkage_sql.PEARSON_CORRELATIONS}) p
               JOIN ({linkage_sql.SPEARMAN_CORRELATIONS}) s USING (chem, future)"""
    returns = pairs(odd_dir, "ret")
    expected = run_sql(odd_dir, correlations_sql).to_pylist()
    for row in expected:
        row["granger_min_p"] = min_granger_p_value(*returns[row["chem"], row["future"]])
        if row["granger_min_p"] is not None:
            row["coint_p"] = brute_force.cointegration(
                *returns[row["chem"], row["future"]]
            ).get("p_value")
    assert_df_equal(
        linkage.correlation_suite(spark, odd_dir), expected, LOOSE_TOLERANCE
    )


def test_significant_links(spark, odd_dir):
    min_p_values = {
        pair: min_granger_p_value(*series)
        for pair, series in pairs(odd_dir, "ret").items()
    }
    ranked_pairs = sorted(
        (min(5 * p, 1.0), pair) for pair, p in min_p_values.items() if p is not None
    )
    q_bounds = [
        len(ranked_pairs) * p / rank for rank, (p, _) in enumerate(ranked_pairs, 1)
    ]
    expected = [
        {
            "chem": chem,
            "future": future,
            "pair_p": p,
            "q_value": (q := min(q_bounds[i:])),
            "significant": q <= 0.05,
        }
        for i, (p, (chem, future)) in enumerate(ranked_pairs)
    ]
    assert_df_equal(
        linkage.significant_links(spark, odd_dir), expected, LOOSE_TOLERANCE
    )


def test_warmup_models(spark, odd_dir):
    expected = []
    for symbol, (_, x, y) in filter_labelled_rows(
        get_all_feature_rows(odd_dir)
    ).items():
        model = brute_force.train(x[:200], y[:200])[0]
        n_seen = min(len(y), 200)
        expected.append(
            {
                "symbol": symbol,
                "n_seen": n_seen,
                "epochs": model.updates // n_seen,
                "intercept": model.b,
                "coef": model.w,
            }
        )
    assert_df_equal(
        forecasting.fit_warmup_models(spark, odd_dir), expected, LOOSE_TOLERANCE
    )


def test_product_models(spark, odd_dir):
    expected = [
        {"symbol": symbol} | brute_force.evaluate_holdout(x, y)
        for symbol, (_, x, y) in filter_labelled_rows(
            get_all_feature_rows(odd_dir), 2
        ).items()
    ]
    assert_df_equal(
        forecasting.train_product_models(spark, odd_dir), expected, LOOSE_TOLERANCE
    )


def test_in_sample_scores(spark, odd_dir):
    expected = []
    for symbol, (_, x, y) in filter_labelled_rows(
        get_all_feature_rows(odd_dir), 2
    ).items():
        metrics = brute_force.score_test_split(brute_force.train(x, y)[0], x, y)
        expected.append(
            {
                "symbol": symbol,
                "baseline_mae": np.abs(y[metrics["train_rows"] :]).mean(),
            }
            | metrics
        )
    assert_df_equal(
        forecasting.train_and_score_in_sample(spark, odd_dir), expected, LOOSE_TOLERANCE
    )


def test_requested_models(spark, odd_dir):
    samples = filter_labelled_rows(
        brute_force.group_samples(
            run_sql(odd_dir, features_sql.REQUESTED_FEATURE_ROWS), "request_id"
        ),
        2,
    )
    expected = []
    for request in run_sql(odd_dir, features_sql.VALIDATED_REQUESTS).to_pylist():
        record = {name: request[name] for name in ("request_id", "symbol", "status")}
        if request["request_id"] in samples:
            record |= brute_force.evaluate_holdout(
                *samples[request["request_id"]][1:], request["batch_rows"]
            )
        elif request["status"] == "ok":
            record["status"] = "too_few_rows"
        expected.append(record)
    assert_df_equal(
        forecasting.train_requested_models(spark, odd_dir), expected, LOOSE_TOLERANCE
    )


def test_resumed_training(spark, odd_dir):
    valid_models_sql = f"saved_models SEMI JOIN (FROM ({forecasting_sql.MODEL_CHECKS}) WHERE status = 'ok') USING (model_id)"
    model_features_sql = features_sql.feature_rows_sql(
        f"SELECT symbol, lags, steps, last_date FROM {valid_models_sql}"
    )
    new_samples = filter_labelled_rows(
        brute_force.group_samples(
            run_sql(
                odd_dir, f"SELECT * FROM ({model_features_sql}) WHERE date > last_date"
            )
        )
    )

    def build_model_state(symbol, model, prior_rows, new_rows, last_date):
        counts = {
            "resumed": prior_rows > 0,
            "new_rows": new_rows,
            "n_seen": prior_rows + new_rows,
            "n_updates": model.updates,
        }
        return {
            "symbol": symbol,
            "last_date": last_date,
            "intercept": model.b,
            "coef": model.w,
        } | counts

    expected = []
    for saved_model in run_sql(
        odd_dir, f"SELECT * FROM {valid_models_sql}"
    ).to_pylist():
        dates, x, y = new_samples.get(
            saved_model["symbol"], ([saved_model["last_date"]], [], [])
        )
        expected.append(
            build_model_state(
                saved_model["symbol"],
                brute_force.resume_training(saved_model, x, y),
                saved_model["n_seen"],
                len(y),
                dates[-1],
            )
        )
    saved_symbols = run_sql(odd_dir, "SELECT symbol FROM saved_models")[
        "symbol"
    ].to_pylist()
    for symbol, (dates, x, y) in filter_labelled_rows(
        get_all_feature_rows(odd_dir), 2
    ).items():
        if symbol not in saved_symbols:
            expected.append(
                build_model_state(
                    symbol, brute_force.train(x, y)[0], 0, len(y), dates[-1]
                )
            )
    assert_df_equal(
        forecasting.resume_model_training(spark, odd_dir), expected, LOOSE_TOLERANCE
    )


def test_forecasts_of_requested_models(spark, odd_dir):
    valid_requests_sql = f"SELECT request_id, symbol, lags, steps FROM ({features_sql.VALIDATED_REQUESTS}) WHERE status = 'ok'"
    samples = brute_force.group_samples(
        run_sql(odd_dir, features_sql.feature_rows_sql(valid_requests_sql)),
        "request_id",
    )
    labelled_samples = filter_labelled_rows(samples, 2)
    expected = []
    for request in run_sql(odd_dir, features_sql.VALIDATED_REQUESTS).to_pylist():
        record = {name: request[name] for name in ("request_id", "symbol", "status")}
        if (request_id := request["request_id"]) in labelled_samples:
            (_, x, y), (dates, features, _) = (
                labelled_samples[request_id],
                samples[request_id],
            )
            record |= {
                "lags": request["lags"],
                "steps": request["steps"],
                "n_seen": len(y),
                "as_of": dates[-1],
            }
            record["predicted_next_return"] = brute_force.train(
                x, y, request["batch_rows"]
            )[0].forecast(features[-1])
        elif request["status"] == "ok":
            record["status"] = "too_few_rows"
        expected.append(record)
    assert_df_equal(
        forecasting.predict_requested_returns(spark, odd_dir), expected, LOOSE_TOLERANCE
    )


def test_updated_model_store(spark, odd_dir):
    model_status_sql = f"FROM saved_models JOIN (SELECT model_id, status FROM ({forecasting_sql.MODEL_CHECKS})) USING (model_id)"
    models_by_symbol = {
        saved_model["symbol"]: saved_model
        for saved_model in run_sql(odd_dir, model_status_sql).to_pylist()
    }
    samples = get_all_feature_rows(odd_dir)
    expected = []
    for symbol, (dates, x, y) in filter_labelled_rows(samples, 2).items():
        saved_model = models_by_symbol.get(symbol, {"status": "no_model"})
        settings_differ = saved_model["status"] == "ok" and (
            saved_model["lags"],
            saved_model["steps"],
        ) != (5, 1)
        record = {
            "symbol": symbol,
            "prior_status": (
                "other_settings" if settings_differ else saved_model["status"]
            ),
        }
        if record["prior_status"] == "ok":
            new_mask = dates > saved_model["last_date"]
            model = brute_force.resume_training(saved_model, x[new_mask], y[new_mask])
            last_date = max(dates[-1], saved_model["last_date"])
            record |= {
                "new_rows": new_mask.sum(),
                "n_seen": saved_model["n_seen"] + new_mask.sum(),
                "last_date": last_date,
            }
        else:
            model = brute_force.train(x, y)[0]
            record |= {"new_rows": len(y), "n_seen": len(y), "last_date": dates[-1]}
        metrics = brute_force.evaluate_holdout(x, y)
        record |= {
            "r2": metrics["r2"],
            "mae": metrics["mae"],
            "as_of": samples[symbol][0][-1],
        }
        expected.append(
            record | {"predicted_next_return": model.forecast(samples[symbol][1][-1])}
        )
    assert_df_equal(
        forecasting.update_model_store(spark, odd_dir), expected, LOOSE_TOLERANCE
    )


def test_train_and_forecast(spark, odd_dir):
    samples = get_all_feature_rows(odd_dir)
    expected = []
    for symbol, (dates, x, y) in filter_labelled_rows(samples, 2).items():
        forecast = brute_force.train(x, y)[0].forecast(samples[symbol][1][-1])
        record = {
            "symbol": symbol,
            "n_seen": len(y),
            "trained_through": dates[-1],
            "as_of": samples[symbol][0][-1],
        }
        expected.append(record | {"predicted_next_return": forecast})
    assert_df_equal(
        forecasting.train_and_forecast(spark, odd_dir), expected, LOOSE_TOLERANCE
    )


def test_monthly_price_forecasts(spark, odd_dir):
    samples = get_all_feature_rows(odd_dir, panel=panels_sql.REALIZED_PANEL)
    expected = []
    levels = (
        run_sql(odd_dir, panels_sql.REALIZED_PANEL)
        .to_pandas()
        .set_index(["feed", "symbol", "date"])["level"]
    )
    for symbol, (_, x, y) in filter_labelled_rows(samples, 2).items():
        as_of = samples[symbol][0][-1]
        forecast = brute_force.train(x, y)[0].forecast(samples[symbol][1][-1])
        price = levels["chem", symbol, as_of]
        record = {
            "symbol": symbol,
            "n_seen": len(y),
            "as_of": as_of,
            "last_price": price,
        }
        expected.append(
            record
            | {
                "predicted_next_return": forecast,
                "predicted_price": price * math.exp(forecast),
            }
        )
    assert expected
    assert_df_equal(
        forecasting.forecast_monthly_prices(spark, odd_dir), expected, LOOSE_TOLERANCE
    )


def test_walk_forward_backtest(spark, odd_dir):
    expected = []
    for symbol, (dates, x, y) in filter_labelled_rows(
        get_all_feature_rows(odd_dir), 201
    ).items():
        scored_df = pd.DataFrame(
            {"y": y[200:], "error": brute_force.train(x, y)[1] - y[200:]}
        ).abs()
        for year, year_df in scored_df.groupby(
            np.array([date.year for date in dates[200:]])
        ):
            metrics = {
                "mae": year_df["error"].mean(),
                "rmse": math.sqrt((year_df["error"] ** 2).mean()),
                "baseline_mae": year_df["y"].mean(),
            }
            expected.append(
                {"symbol": symbol, "year": year, "scored_rows": len(year_df)} | metrics
            )
    assert_df_equal(
        forecasting.walk_forward_backtest(spark, odd_dir), expected, LOOSE_TOLERANCE
    )


def test_lag_count_selection(spark, odd_dir):
    samples_by_lags = {
        lags: filter_labelled_rows(get_all_feature_rows(odd_dir, lags))
        for lags in (2, 5, 10)
    }
    expected = []
    for symbol in set.intersection(*map(set, samples_by_lags.values())):
        common_dates = set.intersection(
            *(set(samples[symbol][0]) for samples in samples_by_lags.values())
        )
        if len(common_dates) < 2:
            continue
        record = {"symbol": symbol}
        for lags, samples in samples_by_lags.items():
            dates, x, y = samples[symbol]
            common_mask = [date in common_dates for date in dates]
            metrics = brute_force.evaluate_holdout(x[common_mask], y[common_mask])
            record |= {
                "train_rows": metrics["train_rows"],
                "test_rows": metrics["test_rows"],
                f"mae_{lags}": metrics["mae"],
            }
        expected.append(
            record
            | {
                "best_lags": min(
                    (round(record[f"mae_{lags}"], 12), lags) for lags in samples_by_lags
                )[1]
            }
        )
    assert_df_equal(
        forecasting.select_lag_count(spark, odd_dir), expected, LOOSE_TOLERANCE
    )


def assert_optimal(model, x: np.ndarray, y: np.ndarray) -> None:
    z = (x - x.mean(axis=0)) / brute_force.compute_scales(x.var(axis=0))
    assert model.objective == pytest.approx(
        brute_force.objective(z, y, np.array(model.coef), model.intercept),
        rel=LOOSE_TOLERANCE,
        abs=1e-18,
    )
    assert (
        model.objective <= brute_force.compute_min_objective(z, y) * (1 + 1e-6) + 1e-15
    )


def test_full_batch_models_reach_the_optimum(spark, odd_dir):
    samples = filter_labelled_rows(get_all_feature_rows(odd_dir))
    models = forecasting.fit_full_batch_models(spark, odd_dir).collect()
    assert sorted((model.symbol, model.n) for model in models) == sorted(
        (symbol, len(y)) for symbol, (_, _, y) in samples.items()
    )
    for model in models:
        assert_optimal(model, *samples[model.symbol][1:])


def test_pooled_model_reaches_the_optimum_on_training_split(spark, odd_dir):
    dates, x, y = (
        np.concatenate(arrays)
        for arrays in zip(*filter_labelled_rows(get_all_feature_rows(odd_dir)).values())
    )
    distinct_dates = sorted(set(dates))
    train_mask = dates < distinct_dates[len(distinct_dates) * 4 // 5]
    (model,) = forecasting.train_pooled_model(spark, odd_dir).collect()
    assert (model.train_rows, model.test_rows) == (
        train_mask.sum(),
        (~train_mask).sum(),
    )
    assert_optimal(model, x[train_mask], y[train_mask])
    z = (x[~train_mask] - x[train_mask].mean(axis=0)) / brute_force.compute_scales(
        x[train_mask].var(axis=0)
    )
    assert model.mae == pytest.approx(
        np.abs(z @ model.coef + model.intercept - y[~train_mask]).mean(),
        rel=LOOSE_TOLERANCE,
    )
    assert model.baseline_mae == pytest.approx(
        np.abs(y[~train_mask]).mean(), rel=LOOSE_TOLERANCE
    )


def test_refresh_all_stages(spark, odd_dir):
    history_sql = f"""SELECT *, false AS added FROM ({pricing_sql.STORED_PRICES})
                  UNION ALL
                  SELECT *, true FROM ({pricing_sql.MONTHLY_PRICES}) WHERE date > {pricing_sql.HISTORY_WATERMARK}"""

    def with_history_cte(sql: str) -> str:
        columns = "0 AS seq, date::VARCHAR AS date_text, symbol, price::DOUBLE AS price, date AS loaded_on"
        return f"WITH product_prices AS (SELECT {columns} FROM ({history_sql})) SELECT * FROM ({sql})"

    summary_sql = f"""
        SELECT symbol, count(*) AS history_rows, count(*) FILTER (added) AS added_rows,
               future AS best_future, corr AS best_corr
        FROM ({history_sql})
        JOIN (SELECT chem AS symbol, CASE WHEN corr IS NOT NULL THEN future END AS future, corr
              FROM ({with_history_cte(linkage_sql.PEARSON_CORRELATIONS)})
              QUALIFY row_number() OVER (PARTITION BY chem ORDER BY round(abs(corr), 9) DESC NULLS LAST, future) = 1
        ) USING (symbol) GROUP BY ALL"""
    samples = filter_labelled_rows(
        get_all_feature_rows(odd_dir, panel=with_history_cte(panels_sql.DAILY_PANEL)), 2
    )
    expected = [
        record
        | (
            brute_force.evaluate_holdout(*samples[record["symbol"]][1:])
            if record["symbol"] in samples
            else {}
        )
        for record in run_sql(odd_dir, summary_sql).to_pylist()
    ]
    assert_df_equal(
        forecasting.refresh_all_stages(spark, odd_dir), expected, LOOSE_TOLERANCE
    )
