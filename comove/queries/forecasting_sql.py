"""DuckDB SQL equivalents of the queries in `comove.queries.forecasting` that use saved models without retraining."""

from __future__ import annotations

from comove.queries.features_sql import (
    FEATURE_NAMES,
    FUTURES_LIST,
    feature_rows_sql,
    train_test_split_sql,
)
from comove.queries.panels_sql import DAILY_PANEL

MODEL_CHECKS = f"""
WITH current AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS versions FROM saved_models
    QUALIFY model_id = max(model_id) OVER (PARTITION BY symbol)
)
SELECT symbol, model_id, versions,
       CASE WHEN symbol NOT IN (SELECT symbol FROM ({DAILY_PANEL}) WHERE feed = 'chem') THEN 'unknown_symbol'
            WHEN lags < 2 OR steps < 1 OR n_seen < 1 OR n_updates < 0 THEN 'bad_settings'
            WHEN lags > len(feature_names) THEN 'feature_mismatch'
            WHEN feature_names IS DISTINCT FROM ({FEATURE_NAMES}) THEN 'feature_mismatch'
            WHEN len(list_distinct([len(feature_names), len(feature_mean), len(feature_var), len(coef)])) > 1
              OR list_bool_or([v IS NULL OR NOT isfinite(v)
                               FOR v IN feature_mean || feature_var || coef || [intercept]])
              OR list_min(feature_var) < 0 THEN 'bad_weights'
            ELSE 'ok' END AS status
FROM current, ({FUTURES_LIST})
"""

_VALID_MODEL_SETTINGS = f"""
SELECT model_id, symbol, lags, steps FROM saved_models
WHERE model_id IN (SELECT model_id FROM ({MODEL_CHECKS}) WHERE status = 'ok')
"""

_FORECASTS = f"""
SELECT r.symbol, date, model_id, y,
       intercept + list_sum([term[4] * (term[1] - term[2]) / CASE WHEN term[3] > 0 THEN sqrt(term[3]) ELSE 1 END
                             FOR term IN list_zip(features, feature_mean, feature_var, coef)]) AS forecast,
       date > last_date AS unseen
FROM ({feature_rows_sql(_VALID_MODEL_SETTINGS)}) r JOIN saved_models USING (model_id)
"""

SCORED_HISTORY = f"SELECT * FROM ({_FORECASTS}) WHERE y IS NOT NULL"


def _latest_forecasts_sql(forecasts: str) -> str:
    return f"""
SELECT symbol, model_id, status, as_of, predicted_next_return
FROM ({MODEL_CHECKS})
LEFT JOIN (
    SELECT symbol, max(date) AS as_of, arg_max(forecast, date) AS predicted_next_return
    FROM ({forecasts}) GROUP BY symbol
) USING (symbol)
"""


NEXT_RETURNS = _latest_forecasts_sql(_FORECASTS)
LAST_KNOWN_RETURNS = _latest_forecasts_sql(SCORED_HISTORY)

MODEL_EVALUATION = f"""
SELECT symbol, model_id, train_rows, count(*) AS test_rows,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN min(y) = max(y) THEN bool_and(forecast = y)::DOUBLE
            ELSE 1 - sum((y - forecast) ^ 2) / (count(*) * var_pop(y)) END AS r2,
       avg(abs(y - forecast)) AS mae, avg(abs(y)) AS baseline_mae
FROM ({train_test_split_sql(SCORED_HISTORY)}) WHERE place > train_rows GROUP BY symbol, model_id, train_rows
"""
