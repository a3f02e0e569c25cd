"""Scalability tests for predicate pushdown, shuffles and broadcasts."""

from __future__ import annotations

import re
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from comove.functions.calendars import parse_frequency
from comove.functions.money import MONEY_TYPE
from comove.operators import correlation, prices, pricing, rolling, training
from comove.operators.features import build_for_products
from comove.operators.key_ranges import build_key_range_filter
from comove.operators.numbering import add_global_row_number
from comove.operators.pairs import collect_pair_series
from comove.operators.panel import build_panel, align_to_calendar
from comove.queries.panels import daily_panel
from comove.runtime import (
    BROADCAST_LIMIT_CONF_KEY,
    ROWS_PER_TASK_CONF_KEY,
    get_shared_folder,
)
from comove.sources.tables import read_feeds, read_invoices
from tests.support.frames import (
    assert_df_equal,
    day,
    create_returns_panel,
    collect_sorted_tuples,
)
from tests.support.odd_tables import BUSINESS_DAYS
from tests.support.session import settings

PANEL_QUERIES = {
    "pearson": correlation.pearson_pairs,
    "spearman": correlation.spearman_pairs,
    "lead and lag": correlation.cross_correlations,
    "training": lambda panel: training.train_models(build_for_products(panel)),
}


@pytest.fixture(scope="module")
def panel(spark, odd_dir):
    return daily_panel(spark, odd_dir)


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_incremental_export_pushes_down_filters_and_prunes_columns(
    spark, odd_dir, plan
):
    plan_text = plan(
        pricing.monthly_prices(*read_invoices(spark, odd_dir), after=day("2018-06-30"))
    )
    for pushed_filter in (
        "GreaterThan(doc_date,2018-06-30)",
        "EqualTo(doc_type,3)",
        "GreaterThan(qty,0",
    ):
        assert pushed_filter in plan_text
    assert "line_note" not in plan_text and "partial_sum" in plan_text


@pytest.mark.parametrize("name", PANEL_QUERIES)
def test_products_are_shuffled_only_before_gap_filling(panel, plan, name):
    plan_text = plan(PANEL_QUERIES[name](panel))
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython|SortMergeJoin",
        plan_text,
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text)
    assert shuffle_inputs and not any(
        re.search(r"\b(ret|y|values|features)#", columns) for columns in shuffle_inputs
    )


@pytest.mark.parametrize("name", PANEL_QUERIES)
def test_results_are_unchanged_when_futures_exceed_broadcast_limit(
    spark, panel, plan, name
):
    expected = PANEL_QUERIES[name](panel).toArrow()
    with settings(spark, {BROADCAST_LIMIT_CONF_KEY: 1000}):
        shuffled_df = PANEL_QUERIES[name](panel)
        assert "Broadcast" not in plan(shuffled_df)
        assert_df_equal(shuffled_df, expected)


def count_scanned_rows(df: DataFrame) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_pairs_with_few_futures_span_many_partitions_without_broadcast(spark):
    panel = create_returns_panel(
        spark, {f"P{i}": [0.1, 0.2] for i in range(200)}, {"F": [1, 2], "G": [2, 1]}
    )
    with settings(
        spark,
        {
            BROADCAST_LIMIT_CONF_KEY: 1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        partition_sizes = [
            count
            for (count,) in collect_sorted_tuples(
                collect_pair_series(panel).groupBy(spark_partition_id()).count(),
                "count",
            )
        ]
    assert (
        sum(partition_sizes) == 400
        and len(partition_sizes) >= 5
        and max(partition_sizes) < 200
    )


def test_feed_is_scanned_once_when_panel_is_reused(spark, odd_dir):
    products_df, futures_df = read_feeds(spark, odd_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    panel = build_panel(
        prices.from_feeds(
            products_df.mapInArrow(count_rows, products_df.schema), futures_df
        )
    )
    assert rolling.rolling_correlations(
        panel, pairs=correlation.top_pairs(correlation.pearson_pairs(panel))
    ).count()
    assert rows_read.value == products_df.count()


def test_prediction_rows_do_not_explode_over_all_dates(panel, plan):
    features = build_for_products(panel).materialized()
    assert "explode(sequence" in plan(
        features.rows()
    ) and "explode(sequence" not in plan(features.latest_rows())


def test_large_csv_file_is_split_into_multiple_partitions(spark, workspace):
    table = workspace.table("quoted", "csv")
    table.replace(
        spark.range(3000, numPartitions=1).withColumn("symbol", lit('a, "b"'))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        assert table.read().rdd.getNumPartitions() > 3
        assert collect_sorted_tuples(table.read()) == [
            (i, 'a, "b"') for i in range(3000)
        ]


@pytest.mark.parametrize("key", ["id", "format_string('INV%07d', id)"])
def test_key_range_filter_prunes_scan_for_small_batch_with_one_old_key(
    spark, workspace, key
):
    stored_df = workspace.publish(
        "keys", spark.range(400_000, numPartitions=20).selectExpr(f"{key} AS key")
    )
    batch_df = (
        spark.range(400_000)
        .filter("id = 12345 OR id >= 399900")
        .selectExpr(f"{key} AS key")
    )
    filtered_df = stored_df.filter(build_key_range_filter(batch_df, "key"))
    assert filtered_df.count() == 101 and count_scanned_rows(filtered_df) <= 40_000
    assert stored_df.filter(build_key_range_filter(stored_df, "key")).count() == 400_000


def test_panel_update_scans_only_latest_date(panel, workspace):
    workspace.panel.save(panel, updatable=True)
    assert (
        count_scanned_rows(workspace.panel.table.read().filter("newest"))
        == panel.extent.series_count
    )


def test_partition_count_scales_with_gap_filled_feed_size(spark, panel):
    with settings(spark, {ROWS_PER_TASK_CONF_KEY: len(BUSINESS_DAYS)}):
        assert [
            panel.feed(feed).rdd.getNumPartitions() for feed in ("chem", "fut")
        ] == [9, 3]


@pytest.mark.parametrize("align", ["exact", "asof"])
def test_high_frequency_series_is_downsampled_before_windowing(spark, align):
    grid = parse_frequency("h")
    ticks_df = spark.range(100_000, numPartitions=4).select(
        lit("fut").alias("feed"),
        lit("HOT").alias("symbol"),
        parse_frequency("s").point(col("id")).alias("ts"),
        col("id").cast("double").alias("price"),
        col("id").alias("seq"),
    )
    aligned_df = align_to_calendar(ticks_df, grid, align)
    assert aligned_df.count() == 29
    assert collect_sorted_tuples(aligned_df.filter("t < 28"), "price") == [
        (3600 * hour,) for hour in range(28)
    ]


def test_skewed_invoice_join_key_is_split_across_tasks(spark, plan):
    is_hot_key = col("id") % 3 == 0
    key_columns = {"doc_type": lit(3), "doc_no": col("id").cast("string")}
    headers_df = (
        spark.range(60_000)
        .withColumns(key_columns | {"doc_date": lit(day("2024-01-02"))})
        .drop("id")
    )
    line_columns = {
        "item": lit("A"),
        "uom": lit("PAIL5"),
        "qty": lit(Decimal(1)),
        "ext_price": col("id").cast(MONEY_TYPE),
    }
    lines_df = spark.range(60_000, numPartitions=12).withColumns(
        key_columns | line_columns
    )
    lines_df = lines_df.withColumn(
        "doc_no", when(is_hot_key, "0").otherwise(col("doc_no"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        monthly_df = pricing.monthly_prices(headers_df, lines_df)
        assert [row.price for row in monthly_df.collect()] == [Decimal("5999.9")]
    assert "skew=true" in plan(monthly_df)


def test_global_row_numbers_follow_sort_order_across_partitions(spark):
    df = spark.range(5000, numPartitions=5).select(
        (col("id") * 7 % 5000).alias("value")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_global_row_number(df, ["value"], "place")
        assert numbered_df.rdd.getNumPartitions() > 1
        assert collect_sorted_tuples(numbered_df) == [
            (value, value + 1) for value in range(5000)
        ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
