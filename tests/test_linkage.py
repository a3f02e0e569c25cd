from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, last_day, lit

from comove.operators import causality, correlation
from comove.operators.discoveries import with_q_values
from comove.operators.moments import (
    merge_moments,
    correlation_from_moments,
    compute_pair_moments,
)
from comove.operators.pairs import PAIR_KEYS, pair_returns
from comove.operators.rolling import rolling_correlations, rolling_stats
from comove.plans.correlate import write_suite
from comove.queries import linkage_sql
from comove.queries.panels import daily_panel
from comove.runtime import BROADCAST_LIMIT_CONF_KEY
from comove.sources.matrix_csv import read_matrix, write_matrices
from tests.support.frames import (
    assert_df_equal,
    create_df,
    create_returns_panel,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.session import settings


@pytest.fixture(scope="module")
def panel(spark, odd_dir):
    return daily_panel(spark, odd_dir)


def test_correlations_use_common_dates_and_average_tied_ranks(spark):
    panel = create_returns_panel(
        spark,
        {"P": [0, 0, 0, 2, -1, None, 1], "flat": [0.1] * 7},
        {"F": [1, 3, 2, 5, 0, 4, None]},
    )
    for corr_fn, expected in (
        (correlation.pearson_pairs, 0.925429),
        (correlation.spearman_pairs, 0.894427),
    ):
        assert collect_sorted_tuples(corr_fn(panel)) == [
            ("P", "F", 5, pytest.approx(expected, abs=1e-6)),
            ("flat", "F", 6, None),
        ]


def test_spearman_treats_returns_equal_to_twelve_decimals_as_ties(spark):
    panel = create_returns_panel(
        spark, {"apart": [0.1, 0.1 + 2e-12], "tied": [0.1, 0.1 + 2e-14]}, {"F": [1, 2]}
    )
    for corr_fn in (correlation.spearman_pairs, correlation.approximate_spearman_pairs):
        assert collect_sorted_tuples(corr_fn(panel), "chem", "corr") == [
            ("apart", 1),
            ("tied", None),
        ]


def test_cross_correlation_peaks_at_negative_lag_when_future_leads(spark):
    returns = [1, -2, 3, 0, -1, 4, -3, 2]
    cross_corr_df = correlation.cross_correlations(
        create_returns_panel(spark, {"P": [0, 0, *returns[:-2]]}, {"F": returns}),
        max_lag=2,
    )
    assert [
        corr for _, corr in collect_sorted_tuples(cross_corr_df, "lag", "corr")
    ] == pytest.approx([1, -0.773241, 0.24842, 0.464812, -0.912565], abs=1e-6)
    assert collect_sorted_tuples(
        correlation.best_lags(cross_corr_df), "best_lag", "leader"
    ) == [(-2, "future")]


def test_cross_correlation_includes_lags_beyond_series_length(spark):
    short_panel = create_returns_panel(spark, {"P": [1, 2, 4]}, {"F": [3, 1, 2]})
    cross_corr_df = correlation.cross_correlations(short_panel, max_lag=5)
    assert [n for _, n in collect_sorted_tuples(cross_corr_df, "lag", "n")] == [
        0,
        0,
        0,
        1,
        2,
        3,
        2,
        1,
        0,
        0,
        0,
    ]
    leads_df = cross_corr_df.filter("lag <= 0").select(
        *PAIR_KEYS, (-col("lag")).alias("lead"), "n", "corr"
    )
    assert_df_equal(correlation.lead_correlations(short_panel, max_lead=5), leads_df)


def test_rankings_ignore_noise_beyond_nine_decimals(spark):
    rows = [
        ("b", "F", 1, 0.5 + 1e-12),
        ("b", "F", -1, -0.5),
        ("b", "F", -2, 0.5),
        ("B", "F", 0, 0.5),
        ("a", "F", 0, None),
    ]
    correlations_df = create_df(
        spark, "chem string, future string, lag int, corr double", rows
    ).withColumn("n", lit(9))
    best_lags_df = correlation.best_lags(correlations_df)
    assert collect_sorted_tuples(best_lags_df, "chem", "best_lag", "leader") == [
        ("B", 0, "neither"),
        ("b", -1, "future"),
    ]
    assert collect_sorted_tuples(
        correlation.top_pairs(best_lags_df), "rank", "chem", "corr"
    ) == [(1, "B", 0.5), (2, "b", -0.5)]


def test_shortlist_keeps_top_three_futures_per_product(spark):
    rows = [
        ("P", future, corr)
        for future, corr in zip("ABCDE", [0.2, -0.9, None, 0.5, -0.2])
    ] + [("Q", "A", 0.0)]
    shortlist_df = correlation.shortlist_futures(
        create_df(spark, "chem string, future string, corr double", rows)
    )
    assert collect_sorted_tuples(shortlist_df, "chem", "rank", "future") == [
        ("P", 1, "B"),
        ("P", 2, "D"),
        ("P", 3, "A"),
        ("Q", 1, "A"),
    ]


def test_rolling_correlation_requires_full_window_and_nonzero_variance(spark):
    panel = create_returns_panel(
        spark, {"P": [1, 2, 4, 3, None, 5]}, {"F": [0.1, 0.1, 0.1, 1, 2, 3]}
    )
    rolling_corrs = [
        corr
        for _, corr in collect_sorted_tuples(
            rolling_correlations(panel, window=3), "date", "corr"
        )
    ]
    assert rolling_corrs == [None, None, None, pytest.approx(0, abs=1e-12), None, None]
    assert (
        collect_sorted_tuples(
            rolling_stats(panel, window=3).filter("symbol = 'F'"), "date", "roll_std"
        )[2][1]
        == 0
    )


def test_merged_moments_give_the_overall_correlation(panel, odd_dir):
    monthly_moments_df = compute_pair_moments(
        pair_returns(panel).withColumn("month", last_day("date")), [*PAIR_KEYS, "month"]
    )
    merged_df = merge_moments(monthly_moments_df, PAIR_KEYS).select(
        *PAIR_KEYS, "n", correlation_from_moments().alias("corr")
    )
    assert_df_equal(merged_df, run_sql(odd_dir, linkage_sql.PEARSON_CORRELATIONS))


def test_cointegration_is_unchanged_when_futures_exceed_broadcast_limit(spark, panel):
    broadcast_result = causality.cointegration(panel).toArrow()
    pairs_df = spark.createDataFrame(broadcast_result.select(PAIR_KEYS))
    with settings(spark, {BROADCAST_LIMIT_CONF_KEY: 1}):
        assert_df_equal(causality.cointegration(panel), broadcast_result)
        assert_df_equal(
            causality.cointegration(panel, pairs=pairs_df), broadcast_result
        )


def test_q_values_use_cumulative_minimum_across_chunks_and_ties(spark):
    p_values = [0.001, 0.02, 0.02, 0.02, 0.021, 0.022, 0.5, 0.9, 1.0]
    expected = [
        min(9 * p / rank for rank, p in enumerate(p_values, 1) if rank > i)
        for i in range(9)
    ]
    adjusted_df = with_q_values(
        create_df(spark, "p double", zip(p_values[::-1])), "p", stretch_rows=2
    )
    assert [q for _, q in collect_sorted_tuples(adjusted_df)] == pytest.approx(expected)


def test_sparse_matrix_drops_null_rows_and_columns_and_is_not_committed_when_empty(
    spark, workspace
):
    rows = [
        ("A", "F", None, None),
        ("A", "G", None, None),
        ("B", "F", None, None),
        ("B", "G", 0.5, None),
    ]
    paths = {name: workspace.path(name) for name in ("some", "none")}
    write_matrices(
        create_df(spark, "chem string, future string, some double, none double", rows),
        "FG",
        paths,
        list(paths),
    )
    (part_file,) = Path(workspace.table("some").current_folder()).glob("part-*")
    assert part_file.read_text() == "product,fut_G\nchem_B,0.5\n"
    assert workspace.table("none").commit() is None


def test_write_suite_produces_expected_files(spark, panel, odd_dir, workspace):
    suite = write_suite(panel, workspace)

    def read_output(name: str) -> str:
        folder = Path(workspace.table(f"correlations/{name}").current_folder())
        return "".join(
            part_file.read_text() for part_file in sorted(folder.glob("part-*"))
        )

    header, *rows = csv.reader(read_output("corr_spearman").splitlines(keepends=True))
    assert header == ["product", "fut_OIL", 'fut_gas.`2`, "wet" ', "fut_oil"]
    assert [row[0] for row in rows] == [
        f"chem_{symbol}" for (symbol,) in collect_sorted_tuples(panel.symbols("chem"))
    ]
    assert rows[0] == ["chem_0047", "", "", ""]
    for name, statistic in (
        ("granger_minp", "granger_min_p"),
        ("cointegration_p", "coint_p"),
    ):
        cells_df = read_matrix(spark, workspace.path(f"correlations/{name}"))
        assert collect_sorted_tuples(cells_df, "value") == collect_sorted_tuples(
            suite.pairs.select(statistic).dropna()
        )

    assert_df_equal(
        run_sql(odd_dir, linkage_sql.TOP_PAIRS),
        json.loads(read_output("corr_summary"))["pearson_top_pairs"],
    )
    assert_df_equal(
        suite.rolling, run_sql(odd_dir, linkage_sql.ROLLING_TOP_CORRELATIONS)
    )
    assert_df_equal(suite.cross, run_sql(odd_dir, linkage_sql.CROSS_CORRELATIONS))
    assert read_output("crosscorr").startswith("chem,future,lag,n,corr\n")
