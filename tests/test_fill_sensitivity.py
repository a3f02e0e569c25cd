"""Comparing fill methods requires only one price aggregation and one shuffle to group the product rows."""

from __future__ import annotations

import numpy as np
import pytest

from comove.operators.correlation import fill_sensitivity
from comove.operators.panel import (
    PANEL_COLUMNS,
    build_panel,
    build_exact_and_asof_panels,
    refill_panel,
)
from tests.support.frames import (
    create_df,
    create_tidy_prices_df,
    time,
    collect_sorted_tuples,
)
from tests.support.shuffles import measure_shuffle_rows

# Synthetic prices as (symbol, timestamp, price, seq). 6 and 7 January 2024 fall on a weekend.
EDGE_CASE_PRICES = [
    ("PLAIN", "2024-01-01", 1.0, 1),
    ("PLAIN", "2024-01-02", 2.0, 2),
    ("PLAIN", "2024-01-02", 2.0, 2),
    ("PLAIN", "2024-01-02", 3.0, 1),
    ("PLAIN", "2024-01-09", -1.0, 3),
    ("TIMED", "2024-01-02 09:30", 4.0, 9),
    ("TIMED", "2024-01-03", 5.0, 4),
    ("TIMED", "2024-01-06", 6.0, 5),
    ("TIMED", "2024-01-10 17:00", 7.0, 6),
    ("WEEKEND", "2024-01-06", 8.0, 7),
    ("WEEKEND", "2024-01-07", 9.0, 8),
    ("SAME_SEQ", "2024-01-04", 3.0, 10),
    ("SAME_SEQ", "2024-01-04", 2.0, 10),
    ("NULLS", "2024-01-02", 1.0, 11),
    ("NULLS", "2024-01-03", 2.0, None),
    ("NULLS", "2024-01-05", None, 12),
    ("NULLS", None, 3.0, 13),
    (None, "2024-01-03", 4.0, 14),
]


@pytest.mark.parametrize(
    "quotes",
    [EDGE_CASE_PRICES, EDGE_CASE_PRICES[9:11], []],
    ids=["odd", "no calendar date", "empty"],
)
def test_exact_and_asof_panels_match_separately_built_panels(spark, quotes):
    rows = [
        ("chem", symbol, ts and time(ts), price, seq)
        for symbol, ts, price, seq in quotes
    ]
    prices_df = create_df(
        spark,
        "feed string, symbol string, ts timestamp_ntz, price double, seq bigint",
        rows,
    ).coalesce(1)
    exact, asof = build_exact_and_asof_panels(prices_df)
    assert collect_sorted_tuples(asof.rows, *PANEL_COLUMNS) == collect_sorted_tuples(
        build_panel(prices_df, align="asof").rows, *PANEL_COLUMNS
    )
    expected = build_panel(prices_df)
    for fill in ("ffill", "bfill", "none"):
        assert collect_sorted_tuples(
            refill_panel(exact, fill).rows, *PANEL_COLUMNS
        ) == collect_sorted_tuples(refill_panel(expected, fill).rows, *PANEL_COLUMNS)


def test_shuffles_each_price_at_most_twice_across_all_fill_methods(spark):
    rng = np.random.default_rng(0)
    dates = np.busday_offset("2024-01-01", range(100))
    series_keys = [*(("chem", f"P{i}") for i in range(100)), ("fut", "F")]
    quotes = [
        (*key, str(date), rng.uniform(90, 110)) for key in series_keys for date in dates
    ]
    prices_df = create_tidy_prices_df(spark, quotes)
    metrics = measure_shuffle_rows(spark, lambda: fill_sensitivity(prices_df).collect())
    assert len(quotes) <= metrics.written <= metrics.read < 2.3 * len(quotes)
