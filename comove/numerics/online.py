"""Stochastic gradient descent (SGD) on the Huber objective, with each model's rows in date order.

Rows are never shuffled, so training is deterministic: a single batch run, resuming from a
checkpoint and streaming all produce the same weights. Updates within a model are sequential,
so they are vectorized across models with the same feature count, one matrix row per model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from comove.numerics.huber import ALPHA, EPSILON, huber_loss, scale_from_variance

# The learning rate for update u is INITIAL_RATE / u ** RATE_EXPONENT.
INITIAL_RATE = 0.01
RATE_EXPONENT = 0.25

# Warm-up stops early once PATIENCE consecutive epochs fail to improve the best loss by TOLERANCE.
WARMUP_ROWS = 200
MAX_EPOCHS = 1000
TOLERANCE = 1e-3
PATIENCE = 5

BATCH_ROWS = 5

# The features and labels for one model.
TrainingData = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Model:
    """A scaler and a linear model on the scaled features."""

    mean: np.ndarray
    variance: np.ndarray
    coef: np.ndarray
    intercept: float
    n_seen: int
    n_updates: int

    def predict(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / scale_from_variance(
            self.variance
        ) @ self.coef + self.intercept


def warmup_size(batch_size: int) -> int:
    return max(WARMUP_ROWS, batch_size)


def rows_in_full_batches(rows: int, batch_size: int) -> int:
    """Return how many of a new model's first ``rows`` rows fall in a complete warm-up or a full batch."""
    rows_after_warmup = rows - warmup_size(batch_size)
    return 0 if rows_after_warmup < 0 else rows - rows_after_warmup % batch_size


def train(
    model: Model | None, x: np.ndarray, y: np.ndarray, batch_size: int
) -> Model | None:
    """Train a single model. See `train_all`."""
    return train_all([model], [(x, y)], [batch_size])[0]


def train_all(
    models: Sequence[Model | None],
    rows: Sequence[TrainingData],
    batch_sizes: Sequence[int],
) -> list[Model | None]:
    """Train each model on its rows, warming up any that are None. Models with no rows are returned unchanged."""
    models, rows = list(models), list(rows)
    warmup_sizes = {
        i: warmup_size(batch_sizes[i])
        for i, model in enumerate(models)
        if model is None and len(rows[i][1])
    }
    for (i, size), model in zip(
        warmup_sizes.items(),
        warm_up([(rows[i][0][:n], rows[i][1][:n]) for i, n in warmup_sizes.items()]),
    ):
        models[i], rows[i] = model, (rows[i][0][size:], rows[i][1][size:])
    pending = [i for i, (_, y) in enumerate(rows) if len(y)]
    for i, model in zip(
        pending,
        _partial_fit_batches(
            *([arg[i] for i in pending] for arg in (models, rows, batch_sizes))
        ),
    ):
        models[i] = model
    return models


def warm_up(rows: Sequence[TrainingData]) -> list[Model]:
    """Fit an initial model on each training set, running epochs until its loss stops improving."""
    if not rows:
        return []
    scalers = [(x.mean(axis=0), x.var(axis=0)) for x, _ in rows]
    sgd = _GradientDescentState(
        [
            ((x - mean) / scale_from_variance(variance), y)
            for (x, y), (mean, variance) in zip(rows, scalers)
        ]
    )
    counts, (epochs, stalled_epochs), best_loss = (
        sgd.counts,
        np.zeros((2, len(rows)), int),
        np.full(len(rows), np.inf),
    )
    while (is_training := (stalled_epochs < PATIENCE) & (epochs < MAX_EPOCHS)).any():
        loss = huber_loss(sgd.run(epochs * counts, is_training)).sum(axis=0) / counts
        stalled_epochs = np.where(
            is_training & (loss <= best_loss - TOLERANCE), 0, stalled_epochs + 1
        )
        best_loss = np.minimum(best_loss, loss)
        epochs = epochs + is_training
    fitted = zip(
        scalers,
        sgd.coef,
        sgd.intercept.tolist(),
        counts.tolist(),
        (epochs * counts).tolist(),
    )
    return [Model(*scaler, *rest) for scaler, *rest in fitted]


def walk_forward(
    models: Sequence[Model], rows: Sequence[TrainingData], batch_size: int
) -> list[np.ndarray]:
    """Return walk-forward forecasts for each model, predicting each batch before training on it."""
    if not models:
        return []
    sgd, scalers = _prepare_descent(models, rows, [batch_size] * len(models))
    n_updates = np.array([model.n_updates for model in models])
    coefs = []
    intercepts = []
    for start in range(0, sgd.counts.max(), batch_size):
        coefs.append(sgd.coef.copy())
        intercepts.append(sgd.intercept.copy())
        sgd.run(n_updates, rows=slice(start, start + batch_size))
    forecasts = []
    for (x, y), (means, variances), coef, intercept in zip(
        rows, scalers, np.stack(coefs, 1), np.stack(intercepts, 1)
    ):
        batch_idx = np.arange(len(y)) // batch_size
        x_scaled = (x - means[batch_idx]) / scale_from_variance(variances)[batch_idx]
        forecasts.append(
            np.einsum("ij,ij->i", x_scaled, coef[batch_idx]) + intercept[batch_idx]
        )
    return forecasts


def _partial_fit_batches(
    models: Sequence[Model], rows: Sequence[TrainingData], batch_sizes: Sequence[int]
) -> list[Model]:
    if not models:
        return []
    sgd, scalers = _prepare_descent(models, rows, batch_sizes)
    sgd.run(np.array([model.n_updates for model in models]))
    fitted = zip(models, scalers, sgd.coef, sgd.intercept.tolist(), sgd.counts.tolist())
    return [
        Model(
            means[-1],
            variances[-1],
            coef,
            intercept,
            model.n_seen + count,
            model.n_updates + count,
        )
        for model, (means, variances), coef, intercept, count in fitted
    ]


def _prepare_descent(
    models: Sequence[Model], rows: Sequence[TrainingData], batch_sizes: Sequence[int]
) -> tuple[_GradientDescentState, list[tuple[np.ndarray, np.ndarray]]]:
    """Update the scaler with each batch, then scale it. Return the SGD state and pre- and post-batch scaler statistics."""
    scaled_data, scalers = [], []
    for model, (x, y), batch_size in zip(models, rows, batch_sizes):
        batch_starts = np.arange(0, len(y), batch_size)
        scaler_idx = np.arange(len(y)) // batch_size + 1
        n_seen = model.n_seen + np.minimum(batch_starts + batch_size, len(y))[:, None]
        centred = x - model.mean
        mean_shifts = np.add.reduceat(centred, batch_starts).cumsum(axis=0) / n_seen
        sums_of_squares = model.variance * model.n_seen + np.add.reduceat(
            centred * centred, batch_starts
        ).cumsum(axis=0)
        means = np.vstack([model.mean, model.mean + mean_shifts])
        variances = np.vstack(
            [
                model.variance,
                np.maximum(sums_of_squares / n_seen - mean_shifts * mean_shifts, 0.0),
            ]
        )
        scalers.append((means, variances))
        scaled_data.append(
            ((x - means[scaler_idx]) / scale_from_variance(variances)[scaler_idx], y)
        )
    sgd = _GradientDescentState(scaled_data)
    sgd.coef[:], sgd.intercept[:] = [model.coef for model in models], [
        model.intercept for model in models
    ]
    return sgd, scalers


class _GradientDescentState:
    """The weights of several models and their scaled training data, zero-padded to the same length."""

    def __init__(self, scaled_data: Sequence[TrainingData]) -> None:
        self.counts = np.array([len(y) for _, y in scaled_data])
        self._y = np.zeros((self.counts.max(), len(scaled_data)))
        self._z = np.zeros((*self._y.shape, scaled_data[0][0].shape[1]))
        for model_idx, (x_scaled, y) in enumerate(scaled_data):
            self._z[: len(y), model_idx], self._y[: len(y), model_idx] = x_scaled, y
        self.coef = np.zeros(self._z.shape[1:])
        self.intercept = np.zeros(len(scaled_data))

    def run(
        self,
        n_updates: np.ndarray,
        is_training: np.ndarray | bool = True,
        rows: slice = slice(None),
    ) -> np.ndarray:
        """Apply one update per row to the models selected by ``is_training``. Return each row's pre-update error."""
        row_idx = np.arange(len(self._y))[rows, None]
        update_mask = (row_idx < self.counts) & is_training
        rates = update_mask * INITIAL_RATE / (n_updates + row_idx + 1) ** RATE_EXPONENT
        errors = np.empty(rates.shape)
        for error, x_scaled, y, rate, decay in zip(
            errors, self._z[rows], self._y[rows], rates, 1 - ALPHA * rates
        ):
            error[:] = np.einsum("ij,ij->i", x_scaled, self.coef) + self.intercept - y
            step = rate * np.minimum(np.maximum(error, -EPSILON), EPSILON)
            self.coef *= decay[:, None]
            self.coef -= step[:, None] * x_scaled
            self.intercept -= step
        return errors * update_mask
