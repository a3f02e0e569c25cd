"""Pearson, Spearman and lagged cross-correlations between product returns and futures returns."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    regr_count,
    row_number,
    sort_array,
    struct,
    when,
)

from comove.functions.statistics import pearson, correlation_strength, ranking_key
from comove.numerics.association import (
    bucketed_rank_correlation,
    rank_correlation,
    shifted_correlations,
)
from comove.operators.pairs import (
    PAIR_KEYS,
    lagged_pair_returns,
    map_pairs,
    pair_returns,
    collect_pair_series,
)
from comove.operators.panel import Panel, build_exact_and_asof_panels, refill_panel

# The number of top pairs the suite tracks, and the maximum lead or lag it tests.
TOP_PAIRS = 6
MAX_LAG = 10


def correlate(paired_returns: DataFrame, keys: list[str]) -> DataFrame:
    """Return, per group, the count ``n`` of rows with non-null ``y`` and ``x``, and their Pearson ``corr``."""
    y, x = col("y"), col("x")
    return paired_returns.groupBy(keys).agg(
        regr_count(y, x).alias("n"), pearson(y, x).alias("corr")
    )


def pearson_pairs(panel: Panel) -> DataFrame:
    """Return each pair's Pearson correlation as ``(chem, future, n, corr)``, over dates where both have a return."""
    return correlate(pair_returns(panel), PAIR_KEYS)


def spearman_pairs(panel: Panel) -> DataFrame:
    """Return each pair's Spearman correlation, ranking within its common dates and averaging tied ranks.

    Sorting every pair twice would cost far more than the correlation. Instead, each series is
    dense-ranked once, and per-pair ranks are derived from a histogram of those dense ranks.
    """
    sort_key = ranking_key(col("ret"))
    dense_rank = when(
        sort_key.isNotNull(),
        F.dense_rank().over(Window.partitionBy("symbol").orderBy(sort_key)),
    )
    return map_pairs(
        collect_pair_series(panel, dense_rank),
        rank_correlation,
        "n bigint, corr double",
    )


def approximate_spearman_pairs(panel: Panel, tolerance: float = 0.02) -> DataFrame:
    """Approximate `spearman_pairs` to within ``tolerance``, bucketing returns to avoid a sort.

    Falls back to exact ranks for pairs whose buckets hold too many values to guarantee the tolerance.
    """
    estimate_correlation = partial(bucketed_rank_correlation, tolerance=tolerance)
    return map_pairs(
        collect_pair_series(panel), estimate_correlation, "n bigint, corr double"
    )


def cross_correlations(panel: Panel, max_lag: int = MAX_LAG) -> DataFrame:
    """``(chem, future, lag, n, corr)`` for every lag up to ``max_lag`` either way, each on its own overlap.

    The product's return meets the future's ``lag`` calendar rows later, so at negative lags the
    future leads. Each pair travels as two arrays rather than as a row per date and lag.
    """
    if max_lag < 0:
        raise ValueError(f"max_lag must not be negative, but is {max_lag}")
    correlate_lags = partial(shifted_correlations, max_lag=max_lag)
    return map_pairs(
        collect_pair_series(panel), correlate_lags, "lag int, n bigint, corr double"
    )


def lead_correlations(panel: Panel, max_lead: int) -> DataFrame:
    """Return ``(chem, future, lead, n, corr)`` with futures returns leading product returns by 0 to ``max_lead`` rows."""
    paired_returns = lagged_pair_returns(panel, range(-max_lead, 1))
    return correlate(
        paired_returns.withColumn("lead", -col("lag")), [*PAIR_KEYS, "lead"]
    )


def best_lags(correlations: DataFrame) -> DataFrame:
    """Return each pair's most strongly correlated lag and which series leads at that lag (``leader``).

    Ties are broken by the smallest absolute lag, then in favour of the future leading.
    """
    rank_window = Window.partitionBy(PAIR_KEYS).orderBy(
        correlation_strength(col("corr")).desc(), F.abs("lag"), "lag"
    )
    leader = (
        when(col("lag") < 0, "future")
        .when(col("lag") > 0, "product")
        .otherwise("neither")
    )
    return (
        correlations.filter(col("corr").isNotNull())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") == 1)
        .select(
            *PAIR_KEYS,
            col("lag").alias("best_lag"),
            "n",
            "corr",
            leader.alias("leader"),
        )
    )


def top_pairs(correlations: DataFrame, top_n: int = TOP_PAIRS) -> DataFrame:
    """Return the ``top_n`` most strongly correlated pairs, with a 1-based ``rank`` and the signed correlation."""
    strongest_pairs = (
        correlations.filter(col("corr").isNotNull())
        .select(
            (-correlation_strength(col("corr"))).alias("weakness"),
            *PAIR_KEYS,
            "n",
            "corr",
        )
        .orderBy("weakness", *PAIR_KEYS)
        .limit(top_n)
    )
    ranked = strongest_pairs.agg(
        sort_array(collect_list(struct("*"))).alias("pairs")
    ).select(posexplode("pairs"))
    return ranked.select(
        (col("pos") + 1).alias("rank"), "col.chem", "col.future", "col.n", "col.corr"
    )


def shortlist_futures(correlations: DataFrame, per_product: int = 3) -> DataFrame:
    """Return each product's most strongly correlated futures, with a 1-based ``rank``."""
    rank_window = Window.partitionBy("chem").orderBy(
        correlation_strength(col("corr")).desc(), "future"
    )
    ranked = correlations.filter(col("corr").isNotNull()).withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked.filter(col("rank") <= per_product)


def fill_sensitivity(prices: DataFrame, frequency: str = "B") -> DataFrame:
    """Compare each pair's correlation under forward fill, backward fill, as-of alignment and no fill."""
    ffill_panel, asof_panel = build_exact_and_asof_panels(prices, frequency)
    panels = {
        "forward": ffill_panel,
        "backward": refill_panel(ffill_panel, "bfill"),
        "asof": asof_panel,
        "unfilled": refill_panel(ffill_panel, "none"),
    }
    results = [
        pearson_pairs(panel).withColumn("method", lit(method))
        for method, panel in panels.items()
    ]
    pivot_keys = [*(("corr", method) for method in panels), ("n", "unfilled")]
    pivot_exprs = [
        F.max(when(col("method") == method, col(name))).alias(f"{name}_{method}")
        for name, method in pivot_keys
    ]
    return reduce(DataFrame.unionByName, results).groupBy(PAIR_KEYS).agg(*pivot_exprs)
