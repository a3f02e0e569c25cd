"""The feature table avoids the storage cost of per-product copies of futures features and of per-value nesting."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from comove.operators.features import build_for_products
from comove.operators.panel import build_panel
from comove.plans.train import write_features
from tests.support.frames import (
    assert_df_equal,
    create_returns_panel,
    create_tidy_prices_df,
)


def test_futures_features_add_little_storage_per_row(spark, workspace):
    rng = np.random.default_rng(0)
    products = {f"P{i}": rng.normal(size=200).tolist() for i in range(90)}
    panel = create_returns_panel(
        spark, products, {f"F{i}": rng.normal(size=200).tolist() for i in range(8)}
    )
    stored_df = write_features(panel, workspace)
    assert_df_equal(
        stored_df,
        build_for_products(panel).labelled_rows().select(stored_df.columns),
        0,
    )
    total_bytes = sum(
        file.stat().st_size
        for file in Path(workspace.path("features")).rglob("*.parquet")
    )
    assert total_bytes / stored_df.count() < 45


@pytest.mark.parametrize(
    "futures", [{}, {"F": [0.1, 0.1, 0.1, 0.4, None, 0.6, 0.7, 0.8, 0.9, 1.0]}]
)
def test_writes_two_level_parquet_lists_readable_by_pyarrow_and_duckdb(
    spark, workspace, futures
):
    panel = create_returns_panel(
        spark,
        {"A": range(10), "GAP": [1, None, *range(8)], "NONE": [None] * 10},
        futures,
    )
    stored_df = write_features(panel, workspace, lags=2)
    expected_df = (
        build_for_products(panel, lags=2).labelled_rows().select(stored_df.columns)
    )
    assert_df_equal(stored_df, expected_df, 0)
    files = [str(file) for file in Path(workspace.path("features")).rglob("*.parquet")]
    assert {pq.ParquetFile(file).schema.column(2).path for file in files} == {
        "features.array"
    }
    assert_df_equal(pq.read_table(files, partitioning=None), expected_df, 0)
    assert_df_equal(
        pa.table(duckdb.read_parquet(files, hive_partitioning=False)), expected_df, 0
    )
    assert spark.conf.get("spark.sql.parquet.writeLegacyFormat") == "false"


@pytest.mark.parametrize("symbols", [[], ["A", "A", None]])
def test_features_round_trip_with_empty_input_duplicates_and_null_symbol(
    spark, workspace, symbols
):
    series_keys = [*(("chem", symbol) for symbol in symbols), ("fut", "F")]
    quotes = [
        (*key, f"2024-01-0{i}", float(i))
        for key in series_keys
        for i in range(1, 9)
        if symbols
    ]
    panel = build_panel(create_tidy_prices_df(spark, quotes), "D")
    stored_df = write_features(panel, workspace, lags=2)
    assert stored_df.count() == 4 * len(set(symbols))
    assert_df_equal(
        stored_df,
        build_for_products(panel, lags=2).labelled_rows().select(stored_df.columns),
        0,
    )
