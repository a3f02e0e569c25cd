"""Jobs that compute the correlation suite for every product-future pair."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, inline, sort_array, struct

from comove.operators.causality import pair_statistics
from comove.operators.correlation import (
    MAX_LAG,
    TOP_PAIRS,
    cross_correlations,
    top_pairs,
)
from comove.operators.pairs import PAIR_KEYS
from comove.operators.panel import Panel
from comove.operators.rolling import CORRELATION_WINDOW, rolling_correlations
from comove.runtime import materialize, run_concurrently
from comove.sources.matrix_csv import write_matrices
from comove.sources.workspace import Workspace

# Maps each output matrix to its statistic column.
_MATRIX_STATISTICS = {
    "corr_pearson": "pearson",
    "corr_spearman": "spearman",
    "granger_minp": "granger_min_p",
    "cointegration_p": "coint_p",
}


class CorrelationSuite(NamedTuple):
    """The published tables of the correlation suite."""

    pairs: DataFrame
    top: DataFrame
    rolling: DataFrame
    cross: DataFrame


def write_suite(
    panel: Panel,
    workspace: Workspace,
    window: int = CORRELATION_WINDOW,
    max_lag: int = MAX_LAG,
    top_n: int = TOP_PAIRS,
) -> CorrelationSuite:
    """Write everything under ``correlations/``.

    That is a table of all pair statistics, a CSV matrix for each of them, the lead-lag table,
    a JSON summary of the strongest pairs and the rolling correlation of those pairs. The two
    test matrices show only the products and futures that could be tested.
    """
    statistics = materialize(pair_statistics(panel, max_lag))
    pairs = workspace.publish("correlations/pair_statistics", statistics.drop("lags"))
    paths = {
        statistic: workspace.path(f"correlations/{name}")
        for name, statistic in _MATRIX_STATISTICS.items()
    }

    def write_top_pairs() -> tuple[DataFrame, DataFrame]:
        selected_pairs = write_summary(
            pairs.withColumnRenamed("pearson", "corr"), workspace, top_n
        )
        rolling_corr = rolling_correlations(panel, window, selected_pairs)
        return selected_pairs, workspace.publish(
            "correlations/rolling_corr", rolling_corr, "csv"
        )

    (strongest_pairs, rolling), cross, _ = run_concurrently(
        workspace.spark,
        write_top_pairs,
        lambda: workspace.publish(
            "correlations/crosscorr",
            statistics.select(*PAIR_KEYS, inline("lags")),
            "csv",
        ),
        lambda: write_matrices(
            pairs, panel.futures, paths, sparse=("granger_min_p", "coint_p")
        ),
    )
    return CorrelationSuite(pairs, strongest_pairs, rolling, cross)


def write_summary(
    correlations: DataFrame, workspace: Workspace, top_n: int = TOP_PAIRS
) -> DataFrame:
    """Write the ``top_n`` strongest pairs in rank order as one JSON record, and return those pairs."""
    ranked_pairs = sort_array(collect_list(struct("*"))).alias("pearson_top_pairs")
    summary = workspace.publish(
        "correlations/corr_summary",
        top_pairs(correlations, top_n).agg(ranked_pairs),
        "json",
    )
    return summary.select(inline("pearson_top_pairs"))


def write_cross_correlations(
    panel: Panel, workspace: Workspace, max_lag: int = MAX_LAG
) -> DataFrame:
    """Write the correlation of every pair at every lead and lag as CSV."""
    return workspace.publish(
        "correlations/crosscorr", cross_correlations(panel, max_lag), "csv"
    )
