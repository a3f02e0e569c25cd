"""Helpers for converting Arrow columns to NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists of doubles to a matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def drop_nan_pairs(y: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop the observations where either of two aligned series is NaN."""
    is_valid = ~(np.isnan(y) | np.isnan(x))
    return y[is_valid], x[is_valid]
