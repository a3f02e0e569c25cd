from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comove.llm import components, jaccard
from comove.llm.jaccard import (
    SimilarityOptions,
    drop_near_duplicates,
    overlap_counts,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    in_order,
    reference_jaccard_clusters,
    generate_prose,
    shingles,
)
from tests.support import session
from tests.support.frames import create_df, collect_sorted_tuples


@pytest.fixture
def rows(rng):
    original = generate_prose(rng, 120)
    passage = generate_prose(rng, 60)
    long_text = generate_prose(rng, 20_000)
    texts = (
        [original] * 5
        + [original.upper()]
        + [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(70)]
    )
    texts += [f"{passage} {generate_prose(rng, rng.randrange(25))}" for _ in range(30)]
    texts.append(generate_prose(rng, 100))
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        "Two Words",
        "two  words",
        "É b",
        "é b",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    doc_rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    null_id_text = generate_prose(rng, 90)
    return [
        *doc_rows,
        doc_rows[7],
        (doc_rows[8][0], long_text),
        (None, original),
        (None, null_id_text),
        (None, null_id_text + " x"),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "count_links"), [(4, 85, False), (5, 80, True), (1, 30, True)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, rows, width, percent, count_links
):
    similarity = SimilarityOptions(width, percent / 100, tile_rows=16)
    result = in_order(
        cluster_near_duplicates(documents(spark, rows), similarity, count_links)
    )
    link_counts, cluster_ids = map(
        list, zip(*reference_jaccard_clusters(rows, width, percent))
    )
    assert [row["n_shingles"] for row in result] == [
        len(shingles(text, width)) for _, text in rows
    ]
    assert [row["component_id"] for row in result] == cluster_ids
    assert not count_links or [row["n_links"] for row in result] == link_counts


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    at_threshold = [(2, make_text("a", 20)), (1, make_text("a", 17))]
    below_threshold = [(3, make_text("b", 20)), (4, make_text("b", 16))]
    rows = [
        *at_threshold,
        *below_threshold,
        (5, None),
        (6, None),
        (7, "again"),
        (7, "again"),
        (8, "again"),
        (None, "alone"),
    ]
    deduplicated = in_order(
        drop_near_duplicates(documents(spark, rows), SimilarityOptions(1, 0.85))
    )
    assert [(row["doc_id"], row["text"]) for row in deduplicated] == [
        *rows[1:7],
        rows[-1],
    ]


def test_near_duplicate_cluster_avoids_all_pairs_comparison(spark, rng, monkeypatch):
    tile_row_counts = []
    original_multiply = jaccard._multiply

    def multiply_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_multiply(tiles, *args)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    original = generate_prose(rng, 200)
    rows = list(
        enumerate(
            [*(apply_random_edits(rng, original, 3) for _ in range(1200)), original]
        )
    )
    result = cluster_near_duplicates(
        documents(spark, rows), SimilarityOptions(4, 0.85, tile_rows=16)
    )
    assert set(collect_sorted_tuples(result, "component_id")) == {(0,)}
    assert sum(tile_row_counts) < 3 * len(rows)


def test_empty_table(spark):
    assert (
        in_order(cluster_near_duplicates(documents(spark, []), count_links=True)) == []
    )


SETS_STRATEGY = st.lists(st.frozensets(st.integers(-6, 12)), max_size=14)


@given(SETS_STRATEGY, SETS_STRATEGY)
@settings(deadline=None)
def test_overlap_counts_equal_intersection_sizes(left, right):
    arrays = (
        pa.chunked_array([[list(members) for members in side]], pa.list_(pa.int64()))
        for side in (left, right)
    )
    assert overlap_counts(*arrays).tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]


def test_labels_components_of_long_chain_spanning_multiple_tasks(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(components, "_EDGES_PER_POOL", 4)
    chain = rng.sample(range(60), 60)
    edges = create_df(
        spark, "node long, root long", [*zip(chain, chain[1:]), (61, 62), (62, 61)]
    )
    nodes = spark.range(63).selectExpr("id AS node", "100 - id AS rank", "0 AS digest")
    with session.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        labelled = collect_sorted_tuples(
            components.label_connected_components(nodes, edges),
            "node",
            "component_id",
            "leads",
        )
    assert [component for _, component, _ in labelled] == [41] * 60 + [40, 38, 38]
    assert [node for node, _, is_representative in labelled if is_representative] == [
        59,
        60,
        62,
    ]
