"""Lagged, rolling and rank correlation of two aligned series, with NaN marking missing values."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

from comove.numerics.arrays import drop_nan_pairs

# Raw sums lose precision for near-constant series and are unreliable below this ratio of variance to mean square.
_MIN_RELATIVE_VARIATION = 0.01
_BUCKETS_PER_E_FOLD = 64


def correlation(y: np.ndarray, x: np.ndarray) -> float | None:
    """Return Pearson's r of two NaN-free series, or None if either is constant or has fewer than two values."""
    if len(y) < 2 or np.ptp(y) == 0 or np.ptp(x) == 0:
        return None
    y, x = y - y.mean(), x - x.mean()
    return _clip_correlation(y @ x / math.sqrt((y @ y) * (x @ x)))


def shifted_correlations(y: np.ndarray, x: np.ndarray, max_lag: int) -> list[dict]:
    """Correlate ``y[t]`` with ``x[t + lag]`` for every lag from ``-max_lag`` to ``max_lag``."""
    padding = np.full(max_lag, np.nan)
    x = np.concatenate([padding, x, padding])
    (has_y, y1, y2), (has_x, x1, x2) = _masked_powers(y), _masked_powers(x)
    products = [
        (has_x, has_y),
        (has_x, y1),
        (has_x, y2),
        (x1, has_y),
        (x2, has_y),
        (x1, y1),
    ]
    sums = zip(
        *(np.correlate(x_term, y_term, "valid").tolist() for x_term, y_term in products)
    )

    records = []
    for shift, (n, sy, syy, sx, sxx, sxy) in enumerate(sums):
        y_scaled_var = n * syy - sy * sy
        x_scaled_var = n * sxx - sx * sx
        if (
            y_scaled_var > _MIN_RELATIVE_VARIATION * n * syy
            and x_scaled_var > _MIN_RELATIVE_VARIATION * n * sxx
        ):
            corr = _clip_correlation(
                (n * sxy - sx * sy) / math.sqrt(y_scaled_var * x_scaled_var)
            )
        else:
            corr = correlation(*drop_nan_pairs(y, x[shift : shift + len(y)]))
        records.append({"lag": shift - max_lag, "n": int(n), "corr": corr})
    return records


def windowed_correlations(y: np.ndarray, x: np.ndarray, window: int) -> list[dict]:
    """Compute the rolling correlation over the trailing ``window`` observations, with NaN where undefined.

    Each window is summed independently, so rounding error from an outlier does not carry into later windows.
    """
    corr = np.full(len(y), np.nan)
    if len(y) >= window:
        sy, syy, sx, sxx, sxy = (
            np.convolve(terms, np.ones(window), "valid")
            for terms in (y, y * y, x, x * x, x * y)
        )
        y_scaled_var = window * syy - sy * sy
        x_scaled_var = window * sxx - sx * sx
        is_stable = (y_scaled_var > _MIN_RELATIVE_VARIATION * window * syy) & (
            x_scaled_var > _MIN_RELATIVE_VARIATION * window * sxx
        )
        corr_by_start = corr[window - 1 :]
        corr_by_start[is_stable] = (window * sxy - sx * sy)[is_stable] / np.sqrt(
            (y_scaled_var * x_scaled_var)[is_stable]
        )
        for start in np.flatnonzero(~is_stable & (syy > 0) & (sxx > 0)):
            corr_by_start[start] = correlation(
                y[start : start + window], x[start : start + window]
            )
    return [{"corr": np.clip(corr, -1.0, 1.0)}]


def rank_correlation(y_codes: np.ndarray, x_codes: np.ndarray) -> list[dict]:
    """Compute Spearman's correlation from ordinal codes: small non-negative integers preserving order and ties."""
    y, x = (codes.astype(np.intp) for codes in drop_nan_pairs(y_codes, x_codes))
    return [{"n": len(y), "corr": correlation(_mid_ranks(y), _mid_ranks(x))}]


def exact_ranks(returns: np.ndarray) -> np.ndarray:
    """Rank NaN-free returns, assigning the average rank to values that tie when rounded to twelve decimals."""
    return _rank_keys(np.rint(returns * 1e12, dtype=float).tobytes())


@lru_cache(maxsize=64)
def _rank_keys(keys: bytes) -> np.ndarray:
    """Rank packed float keys. Cached because consecutive pairs usually share a series and its dates."""
    ranks = _mid_ranks(np.unique(np.frombuffer(keys), return_inverse=True)[1])
    ranks.flags.writeable = False
    return ranks


def bucketed_rank_correlation(
    y: np.ndarray, x: np.ndarray, tolerance: float
) -> list[dict]:
    """Approximate Spearman's correlation of returns to within ``tolerance``.

    The correlation is the cosine similarity of two centred rank vectors, so its error is bounded by the
    sum of the angular errors that bucketing introduces in each vector.
    """
    y_ranks, x_ranks = (
        _bucketed_ranks(series, tolerance / 2) for series in drop_nan_pairs(y, x)
    )
    return [{"n": len(y_ranks), "corr": correlation(y_ranks, x_ranks)}]


def _bucketed_ranks(returns: np.ndarray, max_angle: float) -> np.ndarray:
    """Approximate ranks with logarithmic buckets, or use exact ranks if the angular error could exceed ``max_angle``."""
    keys = np.rint(returns * 1e12)
    buckets = (np.arcsinh(keys) * _BUCKETS_PER_E_FOLD).astype(np.intp)
    zero_bucket = -buckets.min(initial=0)
    codes = buckets + zero_bucket
    sizes = np.bincount(codes, minlength=zero_bucket + 1).astype(float)
    # A bucket of m values loses up to (m^3 - m) / 12 of rank variance. Zeros lose none, as they are exact ties.
    tie_corrections = sizes * sizes * sizes - sizes
    retained_variance = float(len(keys)) ** 3 - len(keys) - tie_corrections.sum()
    if (
        tie_corrections.sum() - tie_corrections[zero_bucket]
        > retained_variance * math.tan(max_angle) ** 2
    ):
        return exact_ranks(returns)
    return _mid_ranks(codes)


def _mid_ranks(codes: np.ndarray) -> np.ndarray:
    tie_counts = np.bincount(codes)
    return (np.cumsum(tie_counts) - (tie_counts - 1) / 2)[codes]


def _masked_powers(series: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the series raised to the powers 0, 1 and 2, with zeros for missing values."""
    is_valid = ~np.isnan(series)
    values = np.where(is_valid, series, 0.0)
    return is_valid.astype(float), values, values * values


def _clip_correlation(corr: float) -> float:
    return max(-1.0, min(1.0, float(corr)))
