"""DuckDB SQL equivalents of the queries in `comove.queries.linkage`."""

from __future__ import annotations

from comove.queries import panels_sql


def correlation_sql(over: str = "") -> str:
    """Build an aggregate or window expression for Pearson's r of ``y`` and ``x``; null if either is constant."""
    denominator = f"sqrt(regr_sxx(y, x) {over} * regr_syy(y, x) {over})"
    has_variance = " AND ".join(
        f"min({a} + 0 * {b}) {over} < max({a} + 0 * {b}) {over}"
        for a, b in ("xy", "yx")
    )
    return f"CASE WHEN {has_variance} THEN regr_sxy(y, x) {over} / {denominator} END"


def pair_returns_sql(panel: str) -> str:
    return f"""
WITH panel AS ({panel})
SELECT p.symbol AS chem, f.symbol AS future, date, p.ret AS y, f.ret AS x
FROM panel p JOIN panel f USING (date) WHERE p.feed = 'chem' AND f.feed = 'fut'
"""


def _pearson_sql(panel: str) -> str:
    return f"SELECT chem, future, count(y + x) AS n, {correlation_sql()} AS corr FROM ({pair_returns_sql(panel)}) GROUP BY 1, 2"


def _lagged_correlation_sql(
    panel: str, time_col: str, min_lag: int, max_lag: int
) -> str:
    return f"""
WITH panel AS (SELECT *, dense_rank() OVER (ORDER BY {time_col}) AS t FROM ({panel})),
wanted AS (
    SELECT p.symbol AS chem, future, lag::INTEGER AS lag, p.t + lag AS t, p.ret AS y
    FROM panel p,
         (SELECT DISTINCT symbol AS future FROM panel WHERE feed = 'fut'),
         generate_series({min_lag}, {max_lag}) lags(lag)
    WHERE p.feed = 'chem'
)
SELECT chem, future, lag, count(y + x) AS n, {correlation_sql()} AS corr
FROM wanted LEFT JOIN (SELECT symbol AS future, t, ret AS x FROM panel WHERE feed = 'fut') USING (future, t)
GROUP BY chem, future, lag
"""


def _rolling_correlation_sql(pairs: str) -> str:
    return f"""
SELECT chem, future, date, CASE WHEN count(y + x) OVER recent = 60 THEN {correlation_sql("OVER recent")} END AS corr
FROM ({pairs}) WINDOW recent AS (PARTITION BY chem, future ORDER BY date ROWS 59 PRECEDING)
"""


DAILY_PAIRS = pair_returns_sql(panels_sql.DAILY_PANEL)
PEARSON_CORRELATIONS = _pearson_sql(panels_sql.DAILY_PANEL)
CROSS_CORRELATIONS = _lagged_correlation_sql(panels_sql.DAILY_PANEL, "date", -10, 10)
HOURLY_CROSS_CORRELATIONS = _lagged_correlation_sql(
    panels_sql.HOURLY_PANEL, "ts", -10, 10
)

REALIZED_CORRELATIONS = f"""
SELECT chem, future, -lag AS lead_months, n, corr FROM ({_lagged_correlation_sql(panels_sql.REALIZED_PANEL, "date", -3, 0)})
"""

SPEARMAN_CORRELATIONS = f"""
WITH rounded AS (SELECT chem, future, round(y + 0 * x, 12) AS a, round(x + 0 * y, 12) AS b FROM ({DAILY_PAIRS})),
ranked AS (
    SELECT chem, future,
           rank() OVER (PARTITION BY chem, future ORDER BY a NULLS LAST)
               + (count(*) OVER (PARTITION BY chem, future, a) - 1) / 2 + 0 * a AS y,
           rank() OVER (PARTITION BY chem, future ORDER BY b NULLS LAST)
               + (count(*) OVER (PARTITION BY chem, future, b) - 1) / 2 + 0 * b AS x
    FROM rounded
)
SELECT chem, future, count(y) AS n, {correlation_sql()} AS corr FROM ranked GROUP BY chem, future
"""

TOP_PAIRS = f"""
SELECT (row_number() OVER (ORDER BY round(abs(corr), 9) DESC, chem, future))::INTEGER AS rank, chem, future, n, corr
FROM ({PEARSON_CORRELATIONS}) WHERE corr IS NOT NULL QUALIFY rank <= 6
"""

ROLLING_CORRELATIONS = _rolling_correlation_sql(DAILY_PAIRS)
ROLLING_TOP_CORRELATIONS = _rolling_correlation_sql(
    f"SELECT * FROM ({DAILY_PAIRS}) SEMI JOIN ({TOP_PAIRS}) USING (chem, future)"
)

YEARLY_STABILITY = f"""
SELECT chem, future, year(date)::INTEGER AS year, count(*) AS windows, avg(corr) AS mean_corr,
       min(corr) AS min_corr, max(corr) AS max_corr, arg_max(corr, date) AS last_corr
FROM ({ROLLING_CORRELATIONS}) WHERE corr IS NOT NULL GROUP BY 1, 2, 3
"""

BEST_LAGS = f"""
SELECT chem, future, lag AS best_lag, n, corr,
       CASE WHEN lag < 0 THEN 'future' WHEN lag > 0 THEN 'product' ELSE 'neither' END AS leader
FROM ({CROSS_CORRELATIONS}) WHERE corr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY chem, future ORDER BY round(abs(corr), 9) DESC, abs(lag), lag) = 1
"""

FILL_SENSITIVITY = f"""
SELECT chem, future, f.corr AS corr_forward, b.corr AS corr_backward, a.corr AS corr_asof,
       u.corr AS corr_unfilled, u.n AS n_unfilled
FROM ({PEARSON_CORRELATIONS}) f
JOIN ({_pearson_sql(panels_sql.BACKWARD_FILLED_PANEL)}) b USING (chem, future)
JOIN ({_pearson_sql(panels_sql.ASOF_PANEL)}) a USING (chem, future)
JOIN ({_pearson_sql(panels_sql.UNFILLED_PANEL)}) u USING (chem, future)
"""

PEARSON_MATRIX_CELLS = f"""
SELECT 'chem_' || chem AS row_label, 'fut_' || future AS column_label,
       dense_rank() OVER (ORDER BY chem) AS row_no, dense_rank() OVER (ORDER BY future) AS column_no, corr
FROM ({PEARSON_CORRELATIONS}) QUALIFY corr IS NOT NULL
"""
