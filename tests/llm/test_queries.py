from __future__ import annotations

import hashlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from comove.llm import queries, queries_sql
from tests.llm.corpora import split_words
from tests.support.frames import assert_df_equal, collect_sorted_tuples


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP_SQL),
        (queries.jaccard_classes, queries_sql.JACCARD_CLUSTERS_SQL),
    ],
    ids=["substrings", "jaccard"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{sample_dir}/documents.parquet'"
        )
        assert_df_equal(query(spark, sample_dir), pa.table(connection.sql(sql)))


def test_token_queries_cover_all_documents(spark, sample_dir, texts, library):
    token_ids = {
        doc_id: np.array(library.encode(text).ids, "<u4")
        for doc_id, text in texts.items()
    }
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, sample_dir)) == [
        (
            doc_id,
            len(token_ids[doc_id]),
            hashlib.sha256(token_ids[doc_id]).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts.items()
    ]
    packed_token_count = (
        queries.packed_sequences(spark, sample_dir).groupBy().sum("n_tokens").first()[0]
    )
    assert packed_token_count == sum(
        len(doc_token_ids) + 1 for doc_token_ids in token_ids.values()
    )
    word_counts = collect_sorted_tuples(
        queries.token_counts(spark, sample_dir), "doc_id", "n_words"
    )
    assert word_counts == [
        (doc_id, len(split_words(text))) for doc_id, text in texts.items()
    ]


def test_quality_predictions_match_held_out_labels(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    predictions = queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    labelled_predictions = collect_sorted_tuples(
        predictions.join(labels, "doc_id"), "kept", "good"
    )
    assert {label for _, label in labelled_predictions} == {True, False}
    assert (
        np.mean([prediction == label for prediction, label in labelled_predictions])
        > 0.98
    )
