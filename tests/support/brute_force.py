"""Brute-force reference implementations of computations SQL cannot express. They share no code with the library."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def group_samples(feature_rows: pa.Table, key: str = "symbol") -> dict:
    """Group feature rows into ``{key: (dates, x, y)}``; ``y`` is NaN where the label is missing."""
    sorted_pdf = feature_rows.to_pandas().sort_values("date")
    return {
        name: (list(group["date"]), np.stack(group["features"]), group["y"].to_numpy())
        for name, group in sorted_pdf.groupby(key)
    }


def huber_loss(error: float) -> float:
    return error * error / 2 if abs(error) <= 0.1 else 0.1 * abs(error) - 0.005


def compute_scales(variance: np.ndarray) -> np.ndarray:
    return np.array(
        [math.sqrt(value) if math.sqrt(value) >= 1e-12 else 1.0 for value in variance]
    )


@dataclass
class OnlineRegressor:
    mean: np.ndarray
    variance: np.ndarray
    w: np.ndarray
    b: float = 0.0
    updates: int = 0

    def forecast(self, features: np.ndarray) -> float:
        return self.b + float(
            np.sum(self.w * (features - self.mean) / compute_scales(self.variance))
        )

    def update(self, features: np.ndarray, label: float) -> float:
        self.updates += 1
        learning_rate = 0.01 / self.updates**0.25
        error = self.forecast(features) - label
        gradient = float(np.clip(error, -0.1, 0.1))
        self.w = (1 - 0.0001 * learning_rate) * self.w - learning_rate * gradient * (
            features - self.mean
        ) / compute_scales(self.variance)
        self.b -= learning_rate * gradient
        return error


def train(
    x: np.ndarray, y: np.ndarray, batch_size: int = 5
) -> tuple[OnlineRegressor, list[float]]:
    """Return the final model and a forecast for each post-warm-up row, made before training on its batch."""
    warmup_size = max(200, batch_size)
    model = OnlineRegressor(
        x[:warmup_size].mean(axis=0), x[:warmup_size].var(axis=0), np.zeros(x.shape[1])
    )
    losses, no_improvement_count = [], 0
    while no_improvement_count < 5 and len(losses) < 1000:
        epoch_loss = np.mean(
            [
                huber_loss(model.update(row, label))
                for row, label in zip(x[:warmup_size], y[:warmup_size])
            ]
        )
        no_improvement_count = (
            0
            if all(epoch_loss <= previous_loss - 0.001 for previous_loss in losses)
            else no_improvement_count + 1
        )
        losses.append(epoch_loss)
    forecasts = []
    for start in range(warmup_size, len(y), batch_size):
        stop = start + batch_size
        forecasts += [model.forecast(row) for row in x[start:stop]]
        model.mean, model.variance = x[:stop].mean(axis=0), x[:stop].var(axis=0)
        for row, label in zip(x[start:stop], y[start:stop]):
            model.update(row, label)
    return model, forecasts


def resume_training(checkpoint: dict, x: np.ndarray, y: np.ndarray) -> OnlineRegressor:
    arrays = (
        np.array(checkpoint[name]) for name in ("feature_mean", "feature_var", "coef")
    )
    model = OnlineRegressor(*arrays, checkpoint["intercept"], checkpoint["n_updates"])
    for start in range(0, len(y), 5):
        batch = x[start : start + 5]
        n_seen = checkpoint["n_seen"] + start
        mean = (n_seen * model.mean + batch.sum(axis=0)) / (n_seen + len(batch))
        sum_of_squares = n_seen * (model.variance + (model.mean - mean) ** 2) + (
            (batch - mean) ** 2
        ).sum(axis=0)
        model.mean, model.variance = mean, sum_of_squares / (n_seen + len(batch))
        for row, label in zip(batch, y[start : start + 5]):
            model.update(row, label)
    return model


def evaluate_holdout(x: np.ndarray, y: np.ndarray, batch_size: int = 5) -> dict:
    train_size = len(y) * 4 // 5
    return score_test_split(train(x[:train_size], y[:train_size], batch_size)[0], x, y)


def score_test_split(model: OnlineRegressor, x: np.ndarray, y: np.ndarray) -> dict:
    train_size = len(y) * 4 // 5
    y_test = y[train_size:]
    errors = np.array([model.forecast(row) for row in x[train_size:]]) - y_test
    if len(y_test) < 2:
        r2 = None
    elif len(set(y_test)) == 1:
        r2 = float(not errors.any())
    else:
        r2 = 1 - np.sum(errors**2) / np.sum((y_test - y_test.mean()) ** 2)
    return {
        "train_rows": train_size,
        "test_rows": len(y_test),
        "r2": r2,
        "mae": np.abs(errors).mean(),
    }


def objective(
    z: np.ndarray, y: np.ndarray, coef: np.ndarray, intercept: float
) -> float:
    return np.mean(
        [huber_loss(error) for error in z @ coef + intercept - y]
    ) + 0.00005 * np.sum(np.square(coef))


def compute_min_objective(z: np.ndarray, y: np.ndarray) -> float:
    """Compute the minimum of the objective using iteratively reweighted least squares (IRLS)."""
    design = np.column_stack([z, np.ones(len(y))])
    ridge = np.sqrt(0.0001 * len(y)) * np.eye(design.shape[1])[:-1]
    coef = np.zeros(design.shape[1])
    for _ in range(150):
        sqrt_weights = np.sqrt(0.1 / np.maximum(np.abs(design @ coef - y), 0.1))
        coef = np.linalg.lstsq(
            np.vstack([design * sqrt_weights[:, None], ridge]),
            np.append(y * sqrt_weights, np.zeros(len(ridge))),
        )[0]
    return objective(z, y, coef[:-1], coef[-1])


def _least_squares(
    columns: list[np.ndarray], target: np.ndarray
) -> tuple[np.ndarray, float] | None:
    design = np.column_stack(columns)
    if np.linalg.matrix_rank(np.column_stack([design, target])) <= len(columns):
        return None
    coef = np.linalg.lstsq(design, target)[0]
    return coef, float(np.sum((target - design @ coef) ** 2))


def f_test_p_value(f_stat: float, df_num: int, df_denom: int) -> float:
    """Compute the F-test p-value by Gauss-Legendre quadrature of the beta density, with a sin^2 substitution."""
    nodes, weights = np.polynomial.legendre.leggauss(300)

    def integrate(upper: float) -> float:
        angle = (nodes + 1) * upper / 2
        return float(
            np.sum(
                weights
                * np.sin(angle) ** (df_denom - 1)
                * np.cos(angle) ** (df_num - 1)
            )
            * upper
        )

    return integrate(
        math.atan2(math.sqrt(df_denom), math.sqrt(df_num * f_stat))
    ) / integrate(math.pi / 2)


def granger(y: np.ndarray, x: np.ndarray) -> list[dict]:
    n, results = len(y), []
    if n <= 16:
        return []
    for lag in range(1, 6):
        restricted_columns = [
            np.ones(n - lag),
            *(y[lag - k : n - k] for k in range(1, lag + 1)),
        ]
        unrestricted_fit = _least_squares(
            restricted_columns + [x[lag - k : n - k] for k in range(1, lag + 1)],
            y[lag:],
        )
        if unrestricted_fit is None:
            return []
        df_resid = n - 3 * lag - 1
        f_stat = max(
            0.0,
            (_least_squares(restricted_columns, y[lag:])[1] - unrestricted_fit[1])
            / lag
            / (unrestricted_fit[1] / df_resid),
        )
        results.append(
            {
                "lag": lag,
                "n": n,
                "df": df_resid,
                "f_stat": f_stat,
                "p_value": f_test_p_value(f_stat, lag, df_resid),
            }
        )
    return results


def cointegration(y: np.ndarray, x: np.ndarray) -> dict:
    n = len(y)
    if n <= 16:
        return {"n": n, "status": "too_short"}
    if len(set(y)) == 1 or len(set(x)) == 1:
        return {"n": n, "status": "constant"}
    if np.corrcoef(x, y)[0, 1] ** 2 > 0.9999985:
        return {"n": n, "status": "collinear", "p_value": 0.0}
    beta, intercept = np.polyfit(x, y, 1)
    residuals = y - beta * x - intercept
    residual_diffs = np.diff(residuals)

    def build_regressors(k: int, offset: int) -> list[np.ndarray]:
        return [
            residuals[offset:-1],
            *(residual_diffs[offset - j : n - 1 - j] for j in range(1, k + 1)),
        ]

    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 1)
    fits = [
        _least_squares(build_regressors(k, max_lag), residual_diffs[max_lag:])
        for k in range(max_lag + 1)
    ]
    if any(fit is None for fit in fits):
        return {"n": n, "status": "degenerate"}
    k = min(
        range(max_lag + 1),
        key=lambda lags: (n - 1 - max_lag) * math.log(fits[lags][1]) + 2 * lags,
    )
    coef, ssr = _least_squares(build_regressors(k, k), residual_diffs[k:])
    adf_stat = coef[0] / math.sqrt(
        ssr
        / (n - 2 * k - 2)
        * np.sum(np.linalg.pinv(np.column_stack(build_regressors(k, k)))[0] ** 2)
    )
    z = np.polyval(
        (
            [0.039796, 1.5012, 2.92]
            if adf_stat <= -2.62
            else [-0.042377, -0.29198, 0.64695, 2.1945]
        ),
        adf_stat,
    )
    p_value = (
        0.0
        if adf_stat < -18.86
        else 1.0 if adf_stat > 0.92 else (1 + math.erf(z / math.sqrt(2))) / 2
    )
    return {
        "n": n,
        "status": "ok",
        "beta": beta,
        "k": k,
        "stat": adf_stat,
        "p_value": p_value,
    }


def build_pair_arrays(
    panel: pa.Table, column: str
) -> dict[tuple[str, str], tuple[np.ndarray, np.ndarray]]:
    """Return ``{(product, future): (y, x)}``, aligned on each pair's common dates."""
    wide_pdf = (
        panel.to_pandas()
        .pivot(index="date", columns=["feed", "symbol"], values=column)
        .sort_index()
    )
    return {
        (product, future): tuple(
            wide_pdf[[("chem", product), ("fut", future)]].dropna().to_numpy().T
        )
        for product in wide_pdf["chem"]
        for future in wide_pdf["fut"]
    }


def parse_delivery(text: str | None) -> tuple[dict, list[dict]]:
    """Parse a delivered CSV file and return its validation result and valid records."""
    lines = [
        line
        for line in re.split(r"\r?\n", (text or "").removeprefix("\N{BYTE ORDER MARK}"))
        if line
    ]
    if not lines:
        return {"status": "empty"}, []
    header, *records = csv.reader(lines)
    if missing := [name for name in ("date", "symbol", "price") if name not in header]:
        return {"status": "missing_columns", "missing": ",".join(missing)}, []
    valid_records = []
    for row_no, record in enumerate(records, 1):
        date, symbol, price = (
            (record + [""] * len(header))[header.index(name)]
            for name in ("date", "symbol", "price")
        )
        try:
            ts, price = dt.datetime.fromisoformat(date.strip(" ")).replace(
                tzinfo=None
            ), float(price)
        except ValueError:
            continue
        if symbol and math.isfinite(price):
            valid_records.append(
                {"row_no": row_no, "ts": ts, "symbol": symbol, "price": price}
            )
    return {
        "status": "ok",
        "data_rows": len(records),
        "kept_rows": len(valid_records),
    }, valid_records


def get_accepted_records(files: pa.Table) -> list[dict]:
    """Return the valid records from all files in arrival order."""
    return [
        {"file_id": file["file_id"], "feed": file["feed"]} | record
        for file in files.sort_by("file_id").to_pylist()
        for record in parse_delivery(file["csv_text"])[1]
    ]


def get_latest_records(files: pa.Table) -> list[dict]:
    latest = {
        (record["feed"], record["symbol"], record["ts"]): record
        for record in get_accepted_records(files)
    }
    return [
        {name: value for name, value in record.items() if name != "row_no"}
        for record in latest.values()
    ]


def train_streaming_models(feature_rows: pa.Table) -> list[dict]:
    """Return the expected streaming model state per symbol, trained on the warm-up and complete batches only."""
    states = []
    for symbol, (dates, x, y) in group_samples(feature_rows).items():
        n_seen = 0 if len(y) < 200 else 200 + 5 * ((len(y) - 200) // 5)
        state = {"symbol": symbol, "n_seen": n_seen, "pending_rows": len(y) - n_seen}
        if n_seen:
            model, _ = train(x[:n_seen], y[:n_seen])
            state |= {
                "last_date": dates[n_seen - 1],
                "intercept": model.b,
                "coef": model.w,
            }
        states.append(state)
    return states


def quote_returns(quotes: pa.Table) -> tuple[list[dict], list[dict]]:
    """Process quotes sequentially and return the accepted quotes (with log returns) and the late quotes."""
    accepted, late, latest_by_key = [], [], {}
    for quote in quotes.to_pylist():
        previous = latest_by_key.get((quote["feed"], quote["symbol"]))
        if previous and quote["quoted_at"] <= previous["quoted_at"]:
            late.append(quote)
            continue
        has_return = previous and min(previous["price"], quote["price"]) > 0
        accepted.append(
            quote
            | {
                "ret": (
                    math.log(quote["price"] / previous["price"]) if has_return else None
                )
            }
        )
        latest_by_key[quote["feed"], quote["symbol"]] = quote
    return accepted, late
