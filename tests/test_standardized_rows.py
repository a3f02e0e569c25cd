"""Tests that products with the same training dates share the cost of the futures' z-scores."""

from __future__ import annotations

import numpy as np
import pytest

from comove.operators import splits
from comove.operators.features import build_for_products
from comove.operators.panel import build_panel
from comove.queries.features import standardize_features
from comove.runtime import BROADCAST_LIMIT_CONF_KEY, DEFAULT_BROADCAST_LIMIT
from tests.support.frames import (
    assert_df_equal,
    day,
    create_df,
    create_returns_panel,
    create_tidy_prices_df,
)
from tests.support.session import settings
from tests.support.shuffles import measure_shuffle_rows


def test_standardized_rows_compress_to_fraction_of_raw_z_score_size(spark, tmp_path):
    # Synthetic prices: each series is generated independently, and every other product starts 20 days late.
    rng = np.random.default_rng(0)
    dates = np.busday_offset("2024-01-01", range(700))
    start_offsets = {"product_prices": [0, 20] * 35, "futures_prices": [0] * 16}
    for table_name, offsets in start_offsets.items():
        quotes = [
            (str(date), f"S{i}")
            for i, offset in enumerate(offsets)
            for date in dates[offset:]
        ]
        feed_rows = [
            (seq, *quote, rng.uniform(90, 110), day("2027-01-01"))
            for seq, quote in enumerate(quotes)
        ]
        create_df(spark, table_name, feed_rows).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    standardize_features(spark, str(tmp_path)).write.parquet(str(tmp_path / "rows"))
    stored_df = spark.read.parquet(str(tmp_path / "rows"))
    expected_count = sum(
        len(dates) - offset - 7 for offset in start_offsets["product_prices"]
    )
    assert stored_df.count() == expected_count
    total_bytes = sum(
        file.stat().st_size for file in (tmp_path / "rows").glob("*.parquet")
    )
    assert total_bytes / expected_count < 8 * len(stored_df.first().z) / 4


@pytest.mark.parametrize(
    ("futures", "limit"),
    [(2, DEFAULT_BROADCAST_LIMIT), (2, 0), (0, DEFAULT_BROADCAST_LIMIT)],
)
def test_standardize_matches_for_feature_set_and_labelled_rows(spark, futures, limit):
    rng = np.random.default_rng(1)
    gaps_per_product = [()] * 40 + [
        range(5),
        range(5),
        [12],
        [13],
        range(22),
        range(23),
        range(30),
    ]
    product_returns = {
        f"P{i}": [None if t in gaps else rng.normal() for t in range(30)]
        for i, gaps in enumerate(gaps_per_product)
    }
    product_returns["FLAT"] = [0.0] * 30
    futures_returns = {f"F{i}": rng.normal(size=30).tolist() for i in range(futures)}
    with settings(spark, {BROADCAST_LIMIT_CONF_KEY: limit}):
        features = build_for_products(
            create_returns_panel(spark, product_returns, futures_returns)
        )
        assert_df_equal(
            splits.standardize(features),
            splits.standardize(features.labelled_rows()),
            0,
        )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_fitting_and_scaling_shuffle_products_once(spark, adaptive):
    rng = np.random.default_rng(2)
    product_returns = {f"P{i}": rng.normal(size=50).tolist() for i in range(100)}
    features = build_for_products(
        create_returns_panel(
            spark, product_returns, {"F": rng.normal(size=50).tolist()}
        )
    )
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        shuffle_rows = measure_shuffle_rows(
            spark, lambda: splits.standardize(features).collect()
        )
        assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive
    assert 100 * 50 <= shuffle_rows.written <= shuffle_rows.read < 1.2 * 100 * 50


@pytest.mark.parametrize("symbols", [[], ["A", "A", None]])
def test_standardize_handles_empty_input_duplicates_and_null_symbol(spark, symbols):
    series_keys = [*(("chem", symbol) for symbol in symbols), ("fut", "F")]
    quotes = [
        (*key, f"2024-01-0{i}", float(i))
        for key in series_keys
        for i in range(1, 9)
        if symbols
    ]
    features = build_for_products(
        build_panel(create_tidy_prices_df(spark, quotes), "D"), lags=2
    )
    standardized_df = splits.standardize(features)
    assert standardized_df.count() == 4 * ("A" in symbols)
    assert_df_equal(standardized_df, splits.standardize(features.labelled_rows()), 0)
