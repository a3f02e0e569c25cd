from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comove.numerics import association, econometrics, huber, online
from comove.numerics.distributions import engle_granger_p_value, f_upper_tail
from tests.support import brute_force

many_examples = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
seeds = st.integers(0, 2**32)


def generate_edge_case_returns(rng: np.random.Generator, length: int) -> np.ndarray:
    """Generate random returns that may have drift, near-zero variance, mostly zeros or missing values."""
    values = rng.choice([0, 0, 0.01]) + rng.normal(
        0, rng.choice([0, 1e-5, 0.02, 0.02, 1]), length
    )
    values[rng.random(length) < rng.choice([0, 0, 0.95])] = 0
    values[rng.random(length) < rng.choice([0, 0.02, 0.8])] = np.nan
    return values


def compute_reference_correlation(pair_df: pd.DataFrame) -> float | None:
    return (
        np.corrcoef(pair_df.to_numpy().T)[0, 1]
        if len(pair_df) and pair_df.nunique().min() > 1
        else None
    )


@many_examples
@given(seeds, st.integers(1, 60))
def test_shifted_correlations_match_reference(seed, length):
    rng = np.random.default_rng(seed)
    y = generate_edge_case_returns(rng, length)
    x = generate_edge_case_returns(rng, length)
    for lag, actual in zip(
        range(-3, 4), association.shifted_correlations(y, x, 3), strict=True
    ):
        pair_df = pd.DataFrame({"y": y, "x": pd.Series(x).shift(-lag)}).dropna()
        assert actual == pytest.approx(
            {
                "lag": lag,
                "n": len(pair_df),
                "corr": compute_reference_correlation(pair_df),
            },
            abs=1e-12,
        )


@many_examples
@given(seeds, st.integers(1, 14))
def test_windowed_correlations_match_reference(seed, length):
    rng = np.random.default_rng(seed)
    pair_df = pd.DataFrame(
        {column: generate_edge_case_returns(rng, length) for column in "yx"}
    )
    windows = [
        pair_df.iloc[max(stop - 4, 0) : stop].dropna() for stop in range(1, length + 1)
    ]
    expected = np.array(
        [
            compute_reference_correlation(window) if len(window) == 4 else None
            for window in windows
        ],
        float,
    )
    (actual,) = association.windowed_correlations(
        pair_df["y"].to_numpy(), pair_df["x"].to_numpy(), 4
    )
    np.testing.assert_allclose(actual["corr"], expected, rtol=0, atol=1e-12)


@many_examples
@given(seeds, st.sampled_from([1, 2, 5, 30, 200, 3000]))
def test_bucketed_rank_correlation_is_within_tolerance(seed, length):
    rng = np.random.default_rng(seed)
    x = generate_edge_case_returns(rng, length)
    y = generate_edge_case_returns(rng, length) + rng.choice([0, 1]) * x
    ranks_df = pd.DataFrame({"y": y, "x": x}).dropna().round(12).rank()
    expected = {"n": len(ranks_df), "corr": compute_reference_correlation(ranks_df)}
    assert association.bucketed_rank_correlation(y, x, 0.02) == [
        pytest.approx(expected, abs=0.02)
    ]


@pytest.mark.parametrize("df", [1, 2, 17, 1000, 100_000])
@pytest.mark.parametrize("f_stat", [0.0, 1e-9, 0.3, 1.0, 4.0, 80.0, 600.0])
def test_f_tail_matches_its_closed_form_for_two_degrees_of_freedom(f_stat, df):
    assert f_upper_tail(f_stat, 2, df) == pytest.approx(
        math.exp(-df / 2 * math.log1p(2 * f_stat / df)), rel=1e-9, abs=0
    )


@pytest.mark.parametrize(
    ("critical_value", "p", "df"),
    [(161.448, 1, 1), (4.9646, 1, 10), (3.0984, 3, 20), (2.2899, 5, 120)],
)
def test_f_tail_matches_the_published_five_percent_critical_values(
    critical_value, p, df
):
    assert f_upper_tail(critical_value, p, df) == pytest.approx(0.05, abs=1e-5)


@pytest.mark.parametrize(
    ("stat", "p_value"),
    [(-19, 0), (-3.8964, 0.01), (-3.3361, 0.05), (-3.0445, 0.10), (1, 1)],
)
def test_cointegration_p_values_match_the_published_critical_values(stat, p_value):
    assert engle_granger_p_value(stat) == pytest.approx(p_value, abs=1e-4)


def test_granger_detects_unidirectional_causality():
    rng = np.random.default_rng(3)
    x = rng.normal(size=500)
    y = 0.8 * np.roll(x, 2) + rng.normal(size=500)
    assert [result["p_value"] < 1e-20 for result in econometrics.granger(y, x, 5)] == [
        False,
        True,
        True,
        True,
        True,
    ]
    assert min(result["p_value"] for result in econometrics.granger(x, y, 5)) > 0.01


def test_granger_skips_short_constant_or_collinear_series():
    y, x = np.random.default_rng(4).normal(size=(2, 100))
    assert len(econometrics.granger(y[:17], x[:17], 5)) == 5
    for invalid_pair in (
        (y[:16], x[:16]),
        (np.full(100, 0.01), x),
        (y, np.zeros(100)),
        (y, 3 * y),
        (np.roll(x, 4), x),
    ):
        assert econometrics.granger(*invalid_pair, 5) == []


def test_engle_granger_detects_cointegration_and_reports_failure_statuses():
    rng = np.random.default_rng(5)
    random_walk, independent_walk = rng.normal(size=(2, 400)).cumsum(axis=1)
    (coint_result,) = econometrics.engle_granger(
        2 * random_walk + rng.normal(size=400), random_walk
    )
    assert coint_result["p_value"] < 1e-6 and coint_result["beta"] == pytest.approx(
        2, abs=0.05
    )
    assert (
        econometrics.engle_granger(independent_walk, random_walk)[0]["p_value"] > 0.05
    )
    failure_cases = {
        "too_short": (independent_walk[:16], random_walk[:16]),
        "constant": (np.ones(400), random_walk),
        "collinear": (3 * random_walk + 1, random_walk),
        "degenerate": (independent_walk[:18], random_walk[:18]),
    }
    assert [
        econometrics.engle_granger(*pair)[0]["status"]
        for pair in failure_cases.values()
    ] == list(failure_cases)


def test_first_update_matches_manual_calculation():
    initial_model = online.Model(
        np.zeros(1), np.ones(1), np.zeros(1), 0.0, n_seen=10**15, n_updates=0
    )
    model = online.train(initial_model, np.array([[2.0]]), np.array([1.0]), 5)
    assert (model.coef[0], model.intercept, model.n_updates) == pytest.approx(
        (0.002, 0.001, 1)
    )


def test_vectorized_training_matches_per_model_training():
    rng = np.random.default_rng(9)
    xs = [rng.normal(size=(n_rows, 3)) for n_rows in (2, 150, 263, 330)]
    batch_sizes = [5, 1, 7, 250]
    datasets = [
        (x, x @ [slope, 0.0, 0.01]) for x, slope in zip(xs, (0.0, 0.5, 0.01, -0.3))
    ]
    for model, (x, y), batch_size in zip(
        online.train_all([None] * 4, datasets, batch_sizes), datasets, batch_sizes
    ):
        expected, _ = brute_force.train(x, y, batch_size)
        assert model.n_updates == expected.updates
        np.testing.assert_allclose(model.coef, expected.w, atol=1e-12)
        assert model.coef.tolist() == online.train(None, x, y, batch_size).coef.tolist()


def test_warm_up_continues_while_loss_decreases():
    x = np.random.default_rng(6).normal(size=(200, 3))
    y = x @ [1.0, -2.0, 0.5]
    (model,), (expected, _) = online.warm_up([(x, y)]), brute_force.train(x, y)
    assert model.n_updates == expected.updates > 50 * 200
    np.testing.assert_allclose(model.coef, expected.w, rtol=1e-10)


@many_examples
@given(
    seeds, st.sampled_from([1, 2, 7, 40, 300]), st.sampled_from([1e-7, 0.02, 0.5, 20])
)
def test_huber_fit_reaches_the_optimum_with_few_rows_and_heavy_tailed_labels(
    seed, n_rows, label_scale
):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, 12))[:, [*range(12), 0]] * (rng.random(13) < 0.9)
    z = (x - x.mean(axis=0)) / huber.scale_from_variance(x.var(axis=0))
    y = label_scale * rng.standard_t(2, n_rows)
    weights, objective = huber.minimize(lambda w: huber.loss_totals(z, y, w), 13)
    assert objective == pytest.approx(
        brute_force.objective(z, y, weights[:-1], weights[-1]), rel=1e-9, abs=1e-20
    )
    assert objective <= brute_force.compute_min_objective(z, y) * (1 + 1e-6) + 1e-15
