"""DuckDB SQL equivalents of the queries in `comove.queries.panels`."""

from __future__ import annotations

from comove.queries.feeds_sql import CLEAN_PRICES, VALID_QUOTES
from comove.queries.pricing_sql import MONTHLY_PRICES

_BUSINESS_DAY_FILTER = "isodow(date) <= 5"


def _log_returns_sql(levels: str, time: str = "date") -> str:
    return f"""
SELECT * EXCLUDE (log_level), log_level - lag(log_level) OVER (PARTITION BY feed, symbol ORDER BY {time}) AS ret
FROM (SELECT *, ln(CASE WHEN level > 0 THEN level END) AS log_level FROM ({levels}))
"""


def _daily_grid_sql(calendar_filter: str) -> str:
    return f"""
WITH prices AS ({CLEAN_PRICES}),
days AS (SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS date FROM prices),
grid AS (SELECT * FROM (SELECT DISTINCT feed, symbol FROM prices), days WHERE {calendar_filter})
"""


def _filled_panel_sql(
    calendar_filter: str, direction: str = "ASC", reach: str = "UNBOUNDED"
) -> str:
    return _log_returns_sql(f"""{_daily_grid_sql(calendar_filter)}
SELECT g.feed, g.symbol, g.date,
       last_value(p.price IGNORE NULLS) OVER (
           PARTITION BY g.feed, g.symbol ORDER BY g.date {direction} ROWS {reach} PRECEDING) AS level
FROM grid g LEFT JOIN prices p ON p.feed = g.feed AND p.symbol = g.symbol AND p.ts = g.date::TIMESTAMP
""")


DAILY_PANEL = _filled_panel_sql(_BUSINESS_DAY_FILTER)
BACKWARD_FILLED_PANEL = _filled_panel_sql(_BUSINESS_DAY_FILTER, direction="DESC")
UNFILLED_PANEL = _filled_panel_sql(_BUSINESS_DAY_FILTER, reach="0")
WEEKLY_PANEL = _filled_panel_sql("isodow(date) = 5")
MONTH_END_PANEL = _filled_panel_sql("date = last_day(date)")

ASOF_PANEL = _log_returns_sql(f"""{_daily_grid_sql(_BUSINESS_DAY_FILTER)}
SELECT g.feed, g.symbol, g.date, p.ts AS observed_at, p.price AS level
FROM grid g ASOF LEFT JOIN prices p ON p.feed = g.feed AND p.symbol = g.symbol AND g.date::TIMESTAMP >= p.ts
""")

HOURLY_PANEL = _log_returns_sql(
    f"""
WITH quotes AS (SELECT feed, symbol, quoted_at, arg_max(price, quote_id) AS price FROM ({VALID_QUOTES}) GROUP BY ALL),
hours AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(quoted_at)), max(quoted_at) + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR
    )) AS ts FROM quotes
),
grid AS (SELECT * FROM (SELECT DISTINCT feed, symbol FROM quotes), hours)
SELECT g.feed, g.symbol, g.ts, q.price AS level
FROM grid g ASOF LEFT JOIN quotes q ON q.feed = g.feed AND q.symbol = g.symbol AND g.ts >= q.quoted_at
""",
    time="ts",
)

REALIZED_PANEL = _log_returns_sql(f"""
WITH monthly AS (
    SELECT 'chem' AS feed, symbol, date, price::DOUBLE AS price FROM ({MONTHLY_PRICES})
    UNION ALL
    SELECT feed, symbol, last_day(ts), arg_max(price, ts) FROM ({CLEAN_PRICES}) WHERE feed = 'fut' GROUP BY ALL
),
months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))) AS date
    FROM monthly
),
grid AS (SELECT * FROM (SELECT DISTINCT feed, symbol FROM monthly), months)
SELECT g.feed, g.symbol, g.date, m.price AS level
FROM grid g ASOF LEFT JOIN monthly m ON m.feed = g.feed AND m.symbol = g.symbol AND g.date >= m.date
""")

PANEL_METADATA = f"""{_daily_grid_sql(_BUSINESS_DAY_FILTER)}
SELECT (SELECT coalesce(list(DISTINCT symbol ORDER BY symbol), []) FROM prices WHERE feed = 'chem') AS chem_symbols,
       (SELECT coalesce(list(DISTINCT symbol ORDER BY symbol), []) FROM prices WHERE feed = 'fut') AS fut_symbols,
       'B' AS freq, count(*) AS calendar_rows, min(date)::VARCHAR AS start_date, max(date)::VARCHAR AS end_date
FROM days WHERE {_BUSINESS_DAY_FILTER}
"""

PANEL_CHANGES = f"""
WITH updated AS ({DAILY_PANEL}),
stored AS (
    WITH product_prices AS (SELECT * FROM product_prices WHERE loaded_on < DATE '2018-12-01'),
         futures_prices AS (SELECT * FROM futures_prices WHERE loaded_on < DATE '2018-12-01')
    SELECT * FROM ({DAILY_PANEL})
)
SELECT feed, symbol, date, CASE WHEN s.date IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       s.level AS old_level, u.level, u.ret
FROM updated u LEFT JOIN stored s USING (feed, symbol, date)
QUALIFY s.date IS NULL
     OR bool_or(u.level IS DISTINCT FROM s.level) OVER (PARTITION BY feed, symbol ORDER BY date ROWS 1 PRECEDING)
"""

WIDE_COLUMN_PROFILE = f"""
WITH panel AS ({DAILY_PANEL}),
cells AS (
    SELECT 1 AS block, feed, symbol, 'lvl_' || feed || '_' || symbol AS column_name, date, level AS cell FROM panel
    UNION ALL
    SELECT 2, feed, symbol, feed || '_' || symbol, date, ret FROM panel
)
SELECT column_name, row_number() OVER (ORDER BY block, feed, symbol) AS column_no, count(cell) AS filled_cells,
       min(date) FILTER (cell IS NOT NULL) AS first_date, arg_min(cell, date) AS first_value, max(cell) AS max_value
FROM cells GROUP BY block, feed, symbol, column_name
"""

ROLLING_RETURN_STATS = f"""
SELECT feed, symbol, date,
       CASE WHEN list_count(recent) = 5 THEN list_avg(recent) END AS roll_mean,
       CASE WHEN list_count(recent) = 5 THEN list_stddev_samp(recent) END AS roll_std
FROM (
    SELECT *, list(ret) OVER (PARTITION BY feed, symbol ORDER BY date ROWS 4 PRECEDING) AS recent FROM ({DAILY_PANEL})
)
"""
