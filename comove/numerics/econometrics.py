"""Granger causality (Granger 1969) and cointegration (Engle and Granger 1987) for one pair.

Both tests compare nested least-squares fits, all of which can be read from the R factor of the QR
decomposition of ``[regressors, target]``. The squared entries of its last column are the sequential
sums of squares of the regressors, followed by the residual sum of squares. For a well-conditioned
matrix, the Cholesky decomposition of the Gram matrix gives the same factor at a fraction of the cost.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import as_strided

from comove.numerics.arrays import drop_nan_pairs
from comove.numerics.distributions import engle_granger_p_value, f_upper_tail

# The cointegration test needs more rows than this threshold, and treats a pair above this R-squared as collinear.
_SHORT_SERIES_THRESHOLD = 16
_COLLINEAR_R_SQUARED = 0.9999985

# A column is linearly dependent if its component orthogonal to earlier columns is below this fraction of its norm.
_LINEAR_DEPENDENCE_TOLERANCE = 1e-10
# The Gram matrix squares the condition number, so use it only if that fraction exceeds this for every column.
_CONDITIONING_THRESHOLD = 0.1


def granger(y: np.ndarray, x: np.ndarray, max_lag: int) -> list[dict]:
    """Run one F-test per lag of whether ``x`` Granger-causes ``y``. Return no results if any lag is untestable."""
    y, x = drop_nan_pairs(y, x)
    n = len(y)
    if n <= 3 * max_lag + 1:
        return []
    records = []
    for lag, ratio in enumerate(_gain_ratios(y, x, max_lag), 1):
        if math.isnan(ratio):
            y_lags = _build_lag_matrix(y, lag)
            x_lags = _build_lag_matrix(x, lag)
            factor = _triangular_factor(
                np.ones(n - lag), y_lags[:, 1:], x_lags[:, 1:], y_lags[:, 0]
            )
            if factor is None:
                return []
            sums_of_squares = factor[:, -1] ** 2
            ratio = float(sums_of_squares[1 + lag : -1].sum() / sums_of_squares[-1])
        dof = n - 3 * lag - 1
        f_stat = ratio * dof / lag
        records.append(
            {
                "lag": lag,
                "n": n,
                "df": dof,
                "f_stat": f_stat,
                "p_value": f_upper_tail(f_stat, lag, dof),
            }
        )
    return records


def engle_granger(y: np.ndarray, x: np.ndarray) -> list[dict]:
    """Regress ``y`` on ``x`` and test the residuals for a unit root. On failure, ``status`` gives the reason."""
    y, x = drop_nan_pairs(y, x)
    n = len(y)
    if n <= _SHORT_SERIES_THRESHOLD:
        return [{"n": n, "status": "too_short"}]
    if np.ptp(y) == 0 or np.ptp(x) == 0:
        return [{"n": n, "status": "constant"}]
    y, x = y - y.mean(), x - x.mean()
    beta = float(x @ y / (x @ x))
    residuals = y - beta * x
    if 1 - residuals @ residuals / (y @ y) > _COLLINEAR_R_SQUARED:
        return [{"n": n, "status": "collinear", "p_value": 0.0}]
    adf_result = _dickey_fuller(residuals)
    if adf_result is None:
        return [{"n": n, "status": "degenerate"}]
    k, stat = adf_result
    return [
        {
            "n": n,
            "status": "ok",
            "beta": beta,
            "k": k,
            "stat": stat,
            "p_value": engle_granger_p_value(stat),
        }
    ]


def _dickey_fuller(series: np.ndarray) -> tuple[int, float] | None:
    """Run the augmented Dickey-Fuller test and return the AIC-selected lag order and the t-statistic."""
    n = len(series)
    levels, diffs = series[:-1], np.diff(series)
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 1)
    lagged = _build_lag_matrix(diffs, max_lag)
    factor = _triangular_factor(levels[max_lag:], lagged[:, 1:], lagged[:, 0])
    if factor is None:
        return None
    rss = np.cumsum(factor[:0:-1, -1] ** 2)[::-1]
    k = int(np.argmin(len(lagged) * np.log(rss) + 2 * np.arange(max_lag + 1)))

    lagged = _build_lag_matrix(diffs, k)
    factor = _triangular_factor(lagged[:, 1:], levels[k:], lagged[:, 0])
    if factor is None:
        return None
    residual_std = abs(factor[-1, -1]) / math.sqrt(len(lagged) - k - 1)
    return k, float(np.sign(factor[k, k]) * factor[k, -1] / residual_std)


def _gain_ratios(y: np.ndarray, x: np.ndarray, max_lag: int) -> list[float]:
    """Return, per lag, the extra sum of squares from lagged ``x`` divided by the RSS, or NaN if ill-conditioned."""
    terms = np.zeros((2 * max_lag + 2, len(y)))
    terms[0], terms[-1] = 1.0, y
    for lag in range(1, max_lag + 1):
        terms[lag, lag:], terms[max_lag + lag, lag:] = y[:-lag], x[:-lag]
    head = terms[:, :max_lag]
    tail = terms[:, max_lag:]
    head_mask, gram_mask, padding = _granger_layout(max_lag)
    factors = _cholesky_factors(
        np.where(gram_mask, tail @ tail.T + (head * head_mask) @ head.T, padding)
    )
    sums_of_squares = factors[..., -1] ** 2
    return (
        sums_of_squares[:, 1 + max_lag : -1].sum(axis=1) / sums_of_squares[:, -1]
    ).tolist()


@cache
def _granger_layout(max_lag: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-lag masks of the initial observations and Gram entries in use, and identity padding for the rest."""
    lags = np.arange(1, max_lag + 1)
    term_lags = np.r_[0, lags, lags, 0]
    lag_orders = lags[:, None, None]
    return (
        np.arange(max_lag) >= lag_orders,
        np.maximum.outer(term_lags, term_lags) <= lag_orders,
        np.eye(len(term_lags)),
    )


def _build_lag_matrix(series: np.ndarray, max_lag: int) -> np.ndarray:
    """Return a read-only view whose columns are the series at lags 0 through ``max_lag``."""
    (stride,) = series.strides
    return as_strided(
        series[max_lag:],
        (len(series) - max_lag, max_lag + 1),
        (stride, -stride),
        writeable=False,
    )


def _triangular_factor(*columns: np.ndarray) -> np.ndarray | None:
    """Return the R factor of ``columns``, or None if the regressors are collinear or fit the last column exactly."""
    matrix = np.vstack([column.T for column in columns]).T
    if matrix.shape[0] < matrix.shape[1]:
        return None
    factor = _cholesky_factors(matrix.T @ matrix)
    if not math.isnan(factor[-1, -1]):
        return factor
    factor = np.linalg.qr(matrix, mode="r")
    is_independent = np.abs(
        np.diag(factor)
    ) > _LINEAR_DEPENDENCE_TOLERANCE * np.linalg.norm(factor, axis=0)
    return factor if is_independent.all() else None


def _cholesky_factors(gram_matrices: np.ndarray) -> np.ndarray:
    """Return the upper Cholesky factor of each Gram matrix, or NaN where it is too ill-conditioned to be accurate."""
    try:
        factors = np.linalg.cholesky(gram_matrices, upper=True)
    except np.linalg.LinAlgError:
        return np.full_like(gram_matrices, np.nan)
    diagonals = factors.diagonal(0, -2, -1)
    norms = np.sqrt(gram_matrices.diagonal(0, -2, -1))
    return np.where(
        (diagonals > _CONDITIONING_THRESHOLD * norms).all(axis=-1)[..., None, None],
        factors,
        np.nan,
    )
