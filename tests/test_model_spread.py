"""Check that each Python worker receives a bounded number of products, regardless of the model source."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from comove.operators.features import build_for_settings
from comove.runtime import ROWS_PER_TASK_CONF_KEY
from tests.support.frames import create_df, create_returns_panel, collect_sorted_tuples
from tests.support.session import settings


def test_partition_size_stays_bounded_for_models_selected_by_join(spark):
    products = {f"P{i}": [0.1] * 10 for i in range(120)}
    panel = create_returns_panel(spark, products, {})
    models_df = create_df(
        spark,
        "symbol string, lags int, steps int",
        [(symbol, 2, 1) for symbol in products],
    )
    selected_df = models_df.join(panel.symbols("chem").hint("merge"), "symbol", "semi")
    with settings(spark, {ROWS_PER_TASK_CONF_KEY: 200}):
        partition_rows = collect_sorted_tuples(
            build_for_settings(panel, selected_df).targets.select(
                spark_partition_id(), "values"
            )
        )
    assert (
        len(partition_rows) == 120
        and max(map(partition_rows.count, partition_rows)) <= 40
    )
