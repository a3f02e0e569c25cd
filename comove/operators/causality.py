"""Granger causality and cointegration tests, run as a single job over all pairs or a shortlist."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from comove.numerics.arrays import drop_nan_pairs
from comove.numerics.association import correlation, exact_ranks, shifted_correlations
from comove.numerics.econometrics import engle_granger, granger
from comove.operators.correlation import (
    MAX_LAG,
    best_lags,
    cross_correlations,
    shortlist_futures,
)
from comove.operators.discoveries import with_q_values
from comove.operators.pairs import PAIR_KEYS, map_pairs, collect_pair_series
from comove.operators.panel import Panel
from comove.runtime import materialize

# Granger causality is tested at lags 1 through GRANGER_LAGS.
GRANGER_LAGS = 5


def granger_by_lag(
    panel: Panel, pairs: DataFrame | None = None, max_lag: int = GRANGER_LAGS
) -> DataFrame:
    """Run an F-test per pair and lag of whether the future's past returns help predict the product's.

    Lags are counted over the dates where both returns are present. A pair is omitted if it is too
    short or if any of its fits is exact or singular, as with a constant series.
    """
    result_schema = "lag int, n bigint, df bigint, f_stat double, p_value double"
    return map_pairs(
        collect_pair_series(panel, "ret", pairs),
        partial(granger, max_lag=max_lag),
        result_schema,
    )


def min_p_values(test_results: DataFrame) -> DataFrame:
    """Return each pair's minimum p-value across lags, without multiple-testing correction."""
    return test_results.groupBy(PAIR_KEYS).agg(F.min("p_value").alias("granger_min_p"))


def cointegration(
    panel: Panel, on: str = "ret", pairs: DataFrame | None = None
) -> DataFrame:
    """Run the Engle-Granger test for each pair. ``on`` selects returns (``ret``) or prices (``level``).

    ``beta`` is the slope from regressing the product on the future, and ``k`` is the lag order selected
    by AIC. ``status`` is ``ok``, ``too_short``, ``constant``, ``collinear`` or ``degenerate``.
    """
    if on not in ("ret", "level"):
        raise ValueError(f"on must be 'ret' or 'level', not {on!r}")
    result_schema = (
        "n bigint, status string, beta double, k int, stat double, p_value double"
    )
    return map_pairs(
        collect_pair_series(panel, on, pairs), engle_granger, result_schema
    )


def significant_pairs(panel: Panel, false_discovery_rate: float = 0.05) -> DataFrame:
    """Flag significance per testable pair, with ``pair_p`` (Bonferroni over lags) and ``q_value`` (FDR over pairs)."""
    pair_p = least(GRANGER_LAGS * col("granger_min_p"), lit(1.0)).alias("pair_p")
    corrected = with_q_values(
        min_p_values(granger_by_lag(panel)).select(*PAIR_KEYS, pair_p), "pair_p"
    )
    return corrected.withColumn("significant", col("q_value") <= false_discovery_rate)


def pair_statistics(panel: Panel, max_lag: int = MAX_LAG) -> DataFrame:
    """Compute all return statistics for each pair in a single pass over the series arrays.

    The output has ``n``, ``pearson``, ``spearman``, ``lags`` (as in `cross_correlations`) and, for pairs
    that can be tested for causality, ``granger_min_p`` and ``coint_p``.
    """
    if max_lag < 0:
        raise ValueError(f"max_lag must not be negative, but is {max_lag}")

    def compute_statistics(y: np.ndarray, x: np.ndarray) -> list[dict]:
        overlap = drop_nan_pairs(y, x)
        record = {"n": len(overlap[0]), "lags": shifted_correlations(y, x, max_lag)}
        record |= {
            "pearson": correlation(*overlap),
            "spearman": correlation(*map(exact_ranks, overlap)),
        }
        if p_values := [result["p_value"] for result in granger(y, x, GRANGER_LAGS)]:
            record |= {
                "granger_min_p": min(p_values),
                "coint_p": engle_granger(y, x)[0].get("p_value"),
            }
        return [record]

    scalar_fields = "n bigint, pearson double, spearman double, granger_min_p double, coint_p double"
    return map_pairs(
        collect_pair_series(panel),
        compute_statistics,
        f"{scalar_fields}, lags array<struct<lag:int, n:bigint, corr:double>>",
    )


def screen_and_test(panel: Panel, per_product: int = 3) -> DataFrame:
    """Shortlist each product's futures by lead-lag correlation, then run the expensive tests only on those pairs."""
    shortlist = materialize(
        shortlist_futures(best_lags(cross_correlations(panel)), per_product)
    )
    granger_results = min_p_values(granger_by_lag(panel, shortlist))
    coint_results = cointegration(panel, "level", shortlist).select(
        *PAIR_KEYS, col("p_value").alias("level_coint_p")
    )
    joined = shortlist.join(granger_results.hint("merge"), PAIR_KEYS, "left").join(
        coint_results.hint("merge"), PAIR_KEYS, "left"
    )
    return joined.select(
        "chem", "rank", "future", "best_lag", "corr", "granger_min_p", "level_coint_p"
    )
