"""DuckDB SQL equivalents of the queries in `comove.queries.feeds`."""

from __future__ import annotations

_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)$"

CLEAN_PRICES = f"""
SELECT feed, symbol, ts, arg_max(price, seq) AS price, max(seq) AS seq, count(*) AS versions
FROM (
    SELECT *, TRY_CAST(regexp_replace(trim(date_text, ' '), '{_UTC_OFFSET_PATTERN}', '') AS TIMESTAMP) AS ts
    FROM (SELECT 'chem' AS feed, * FROM product_prices UNION ALL SELECT 'fut', * FROM futures_prices)
    WHERE regexp_full_match(trim(date_text, ' '), '{_ISO_TIMESTAMP_PATTERN}')
)
WHERE year(ts) >= 1 AND symbol <> '' AND isfinite(price)
GROUP BY feed, symbol, ts
"""

VALID_QUOTES = """
SELECT DISTINCT quote_id, feed, symbol, quoted_at, price FROM intraday_quotes
WHERE symbol <> '' AND quoted_at IS NOT NULL AND isfinite(price)
"""

BASE_STEPS = f"""
SELECT feed, symbol, count(*) AS n_times, median(gap) / 1e6 AS base_step_seconds, min(gap) = max(gap) AS regular
FROM (
    SELECT feed, symbol, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY feed, symbol ORDER BY ts) AS gap
    FROM ({CLEAN_PRICES})
)
GROUP BY feed, symbol
"""
