"""A hot key holding half of all rows must be spread across tasks, even without AQE skew join handling."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, spark_partition_id

from comove.llm import joins
from comove.llm.components import label_connected_components
from comove.llm.embeddings import find_near_duplicate_vectors
from comove.llm.jaccard import cluster_near_duplicates
from comove.llm.mixing import allocate_copies
from comove.runtime import BROADCAST_LIMIT_CONF_KEY
from tests.support.frames import collect_sorted_tuples
from tests.support.session import settings

NUM_ROWS = 8000


@pytest.fixture(autouse=True)
def no_help_from_spark(spark):
    options = {
        "spark.sql.adaptive.skewJoin.enabled": False,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        BROADCAST_LIMIT_CONF_KEY: 0,
    }
    with settings(spark, options):
        yield


def assert_no_partition_skew(df: DataFrame, predicate: str) -> None:
    partition_counts = [
        count
        for _, count in df.groupBy(spark_partition_id())
        .agg(count_if(expr(predicate)))
        .collect()
    ]
    assert sum(partition_counts) == NUM_ROWS // 2
    assert max(partition_counts) < NUM_ROWS // 6


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_including_unsalted_hot_keys(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "_BUSY_KEYS", 2)
    skewed_df = spark.range(NUM_ROWS).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 16, 1)) AS key", "'own' AS _salt"
    )
    counts_df = skewed_df.groupBy("key").count().filter("key IS DISTINCT FROM 3")
    joined_df = joins.salted_join(
        skewed_df, counts_df, ["key"], joins.SkewSpec("count", "id"), how
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(counts_df, "key", how)
    )
    assert_no_partition_skew(joined_df, "key = 0")


def test_duplicate_texts_do_not_cause_skew(spark):
    docs = spark.range(NUM_ROWS).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'the same', concat('text ', id)) AS text"
    )
    assert_no_partition_skew(cluster_near_duplicates(docs), "component_id = 0")


def test_duplicate_and_null_vectors_do_not_cause_skew(spark):
    vectors = spark.range(NUM_ROWS).selectExpr(
        "id AS vec_id", "if(id % 2 = 0, array(1D), NULL) AS embedding", "1 AS label"
    )
    result_df = find_near_duplicate_vectors(vectors)
    assert_no_partition_skew(result_df, f"n_links = {NUM_ROWS // 2 - 1}")
    assert_no_partition_skew(result_df, "n_links = 0 AND kept")


def test_large_component_does_not_cause_skew(spark):
    nodes = spark.range(NUM_ROWS).selectExpr("id AS node", "id AS rank", "0 AS digest")
    edges = spark.range(2, NUM_ROWS, 2).selectExpr("id AS node", "id - 2 AS root")
    assert_no_partition_skew(
        label_connected_components(nodes, edges), "component_id = 0"
    )


def test_large_source_does_not_cause_skew_when_sources_exceed_broadcast_limit(spark):
    sized_docs = spark.range(NUM_ROWS).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'web', string(id)) AS source", "10 AS size"
    )
    assert_no_partition_skew(
        allocate_copies(sized_docs, (1,)), f"source_size = {10 * NUM_ROWS // 2}"
    )
