"""The robust regression objective (Huber 1964) and its exact minimization."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# The loss is quadratic up to EPSILON and linear beyond it. ALPHA is the L2 regularization strength.
EPSILON = 0.1
ALPHA = 1e-4

# A feature whose standard deviation is below this is treated as constant.
CONSTANT_FEATURE_THRESHOLD = 1e-12

_RELATIVE_TOLERANCE = 1e-7
_ABSOLUTE_TOLERANCE = 1e-18
_MAX_STEPS = 500


def scale_from_variance(variance: np.ndarray) -> np.ndarray:
    """Return the scale used to standardize each feature: its standard deviation, or 1 if it is constant."""
    std = np.sqrt(variance)
    return np.where(std < CONSTANT_FEATURE_THRESHOLD, 1.0, std)


def huber_loss(errors: np.ndarray) -> np.ndarray:
    abs_errors = np.abs(errors)
    return np.where(
        abs_errors <= EPSILON,
        abs_errors * abs_errors / 2,
        EPSILON * (abs_errors - EPSILON / 2),
    )


def loss_totals(x_scaled: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the row count, loss, gradient and Hessian terms at ``weights`` (intercept last) as a flat vector.

    Every entry is a sum over rows, so results from separate batches can be added together.
    """
    design = np.column_stack([x_scaled, np.ones(len(x_scaled))])
    errors = design @ weights - y
    is_outlier = np.abs(errors) > EPSILON
    inliers = design[~is_outlier]
    outliers = (
        design[is_outlier] * np.sqrt(EPSILON / np.abs(errors[is_outlier]))[:, None]
    )
    gradient = np.clip(errors, -EPSILON, EPSILON) @ design
    hessian_terms = np.stack([inliers.T @ inliers, outliers.T @ outliers])
    return np.concatenate(
        [[len(x_scaled), huber_loss(errors).sum()], gradient, hessian_terms.ravel()]
    )


def minimize(
    compute_totals: Callable[[np.ndarray], np.ndarray], n_features: int
) -> tuple[np.ndarray, float]:
    """Minimize the mean loss plus L2 penalty and return the weights (intercept last) and objective value.

    Damped Newton steps need few calls to ``compute_totals``, each of which may be a full table
    scan. At full damping a step is reweighted least squares, which cannot overshoot.
    The penalty makes the objective strongly convex, so the gradient bounds the optimality gap.
    """
    n_weights = n_features + 1
    penalty = np.append(np.full(n_features, ALPHA), 0.0)

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        totals = compute_totals(weights)
        loss, gradient, hessian_terms = np.split(
            totals[1:] / totals[0], [1, 1 + n_weights]
        )
        objective = float(loss[0] + penalty @ weights**2 / 2)
        return (
            objective,
            gradient + penalty * weights,
            hessian_terms.reshape(2, n_weights, n_weights),
        )

    weights, damping = np.zeros(n_weights), 1.0
    objective, gradient, hessian_terms = evaluate(weights)
    for _ in range(_MAX_STEPS):
        if (
            gradient @ gradient / (2 * ALPHA)
            <= _RELATIVE_TOLERANCE * objective + _ABSOLUTE_TOLERANCE
        ):
            return weights, objective
        hessian = hessian_terms[0] + damping * hessian_terms[1] + np.diag(penalty)
        candidate = weights - np.linalg.solve(hessian, gradient)
        evaluation = evaluate(candidate)
        if evaluation[0] < objective or damping == 1.0:
            weights, (objective, gradient, hessian_terms), damping = (
                candidate,
                evaluation,
                max(damping / 10, 1e-9),
            )
        else:
            damping = min(damping * 10, 1.0)
    raise ArithmeticError(f"the robust fit did not converge in {_MAX_STEPS} steps")
