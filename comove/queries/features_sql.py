"""DuckDB SQL equivalents of the queries in `comove.queries.features`."""

from __future__ import annotations

from comove.queries.panels_sql import DAILY_PANEL


def feature_rows_sql(settings: str, panel: str = DAILY_PANEL) -> str:
    """Build SQL adding ``date``, ``features`` and nullable ``y`` to ``settings``, which may query the ``panel`` CTE."""
    return f"""
WITH panel AS (SELECT *, dense_rank() OVER (ORDER BY date) AS t FROM ({panel})),
settings AS ({settings}),
lag_counts AS (SELECT DISTINCT lags FROM settings WHERE lags < (SELECT max(t) FROM panel)),
lagged AS (
    SELECT feed, symbol, lags, t, date,
           list_reverse(list(ret) OVER (PARTITION BY feed, symbol, lags ORDER BY t ROWS lags PRECEDING)) AS back
    FROM panel, lag_counts
),
market AS (
    SELECT lags, t,
           flatten(list(back || [list_avg(back[1:lags]), list_stddev_samp(back[1:lags])] ORDER BY symbol)) AS shared
    FROM lagged WHERE feed = 'fut' GROUP BY lags, t
)
SELECT s.*, p.date, p.back[2:] || coalesce(m.shared, []) AS features, ahead.ret AS y
FROM settings s
JOIN lagged p ON p.feed = 'chem' AND p.symbol = s.symbol AND p.lags = s.lags AND p.t > s.lags
LEFT JOIN market m ON m.lags = p.lags AND m.t = p.t
LEFT JOIN (SELECT * FROM panel WHERE feed = 'chem') ahead ON ahead.symbol = s.symbol AND ahead.t = p.t + s.steps
WHERE list_count(features) = len(features)
"""


FEATURE_ROWS = f"""
SELECT symbol, date, features, y
FROM ({feature_rows_sql("SELECT DISTINCT symbol, 5 AS lags, 1 AS steps FROM panel WHERE feed = 'chem'")})
WHERE y IS NOT NULL
"""

FUTURES_LIST = f"""
SELECT coalesce(list(DISTINCT symbol ORDER BY symbol), []) AS futures FROM ({DAILY_PANEL}) WHERE feed = 'fut'
"""

FEATURE_NAMES = """
['lag' || k || '_chem_' || symbol FOR k IN generate_series(1, lags)]
|| flatten([['lag' || k || '_fut_' || f FOR k IN generate_series(0, lags)]
            || ['roll_mean_fut_' || f, 'roll_std_fut_' || f]
            FOR f IN futures])
"""

VALIDATED_REQUESTS = rf"""
WITH daily AS ({DAILY_PANEL}),
base AS (
    SELECT median(gap) * 1440 AS step_minutes
    FROM (SELECT date - lag(date) OVER (ORDER BY date) AS gap FROM (SELECT DISTINCT date FROM daily))
),
parsed AS (
    SELECT request_id, symbol, coalesce(lags, 5) AS lags, coalesce(batch_rows, 5) AS batch_rows,
           symbol IN (SELECT symbol FROM daily WHERE feed = 'chem') AS is_product,
           regexp_extract(lower(replace(coalesce(horizon, '1D'), ' ', '')),
                          '^([+-]?\d{{1,6}})(w|d|h|min)$', ['amount', 'unit']) AS part,
           TRY_CAST(part['amount'] AS BIGINT)
               * CASE part['unit'] WHEN 'w' THEN 10080 WHEN 'd' THEN 1440 WHEN 'h' THEN 60 ELSE 1 END AS minutes
    FROM train_requests
)
SELECT request_id, symbol,
       CASE WHEN is_product IS NOT TRUE THEN 'unknown_symbol'
            WHEN coalesce(minutes, 0) <= 0 THEN 'bad_horizon'
            WHEN step_minutes IS NULL OR minutes % step_minutes <> 0 THEN 'uneven_horizon'
            WHEN lags < 2 THEN 'bad_lags'
            WHEN batch_rows < 1 THEN 'bad_batch'
            ELSE 'ok' END AS status,
       lags, batch_rows, CASE WHEN status = 'ok' THEN (minutes / step_minutes)::INTEGER END AS steps
FROM parsed, base
"""

REQUESTED_FEATURE_ROWS = f"""
SELECT request_id, symbol, date, features, y
FROM ({feature_rows_sql(f"SELECT request_id, symbol, lags, steps FROM ({VALIDATED_REQUESTS}) WHERE status = 'ok'")})
WHERE y IS NOT NULL
"""


def train_test_split_sql(query: str) -> str:
    return f"""
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS place,
       count(*) OVER (PARTITION BY symbol) * 4 // 5 AS train_rows
FROM ({query})
"""


SCALING_STATS = f"""
WITH cells AS (
    SELECT symbol, train_rows, generate_subscripts(features, 1) AS feature_no, unnest(features) AS cell
    FROM ({train_test_split_sql(FEATURE_ROWS)}) WHERE place <= train_rows
),
moments AS (
    SELECT symbol, feature_no, train_rows, avg(cell) AS mean, stddev_pop(cell) AS deviation FROM cells GROUP BY ALL
),
named AS (
    SELECT symbol, {FEATURE_NAMES} AS labels FROM (SELECT DISTINCT symbol, 5 AS lags FROM moments), ({FUTURES_LIST})
)
SELECT symbol, feature_no::INTEGER AS feature_no, labels[feature_no] AS feature_name, train_rows, mean,
       CASE WHEN deviation < 1e-12 THEN 1 ELSE deviation END AS scale
FROM moments JOIN named USING (symbol)
"""

STANDARDIZED_ROWS = f"""
WITH scalers AS (
    SELECT symbol, list(mean ORDER BY feature_no) AS means, list(scale ORDER BY feature_no) AS scales
    FROM ({SCALING_STATS}) GROUP BY symbol
)
SELECT symbol, date, place > train_rows AS is_test,
       [(cell[1] - cell[2]) / cell[3] FOR cell IN list_zip(features, means, scales)] AS z, y
FROM ({train_test_split_sql(FEATURE_ROWS)}) JOIN scalers USING (symbol)
"""

BATCH_SCHEDULE = f"""
SELECT symbol, (CASE WHEN place <= 200 THEN 0 ELSE 1 + (place - 201) // 5 END)::INTEGER AS batch_no,
       count(*) AS row_count, count(*) FILTER (place > train_rows) AS test_rows,
       min(date) AS first_date, max(date) AS last_date
FROM ({train_test_split_sql(FEATURE_ROWS)}) GROUP BY 1, 2
"""
