from __future__ import annotations

import math

import numpy as np
import pytest

from comove.llm.embeddings import IndexOptions, find_near_duplicate_vectors
from comove.llm.quantiser import Quantiser
from tests.llm.corpora import (
    in_order,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support.frames import create_df


def run_vector_dedup(spark, rows, **options):
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    vectors_df = create_df(
        spark,
        "place int, vec_id long, embedding array<double>, label string",
        indexed_rows,
    )
    return in_order(
        find_near_duplicate_vectors(
            with_conflicting_columns(vectors_df), options=IndexOptions(**options)
        )
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_with_similarity(
    generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = generator.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("lists", [None, 8])
def test_full_probing_matches_brute_force_with_skew_and_edge_cases(spark, lists):
    generator = np.random.default_rng(1)
    base_vectors = l2_normalize(generator.normal(size=(80, 10)))
    cluster = make_vectors_with_similarity(
        generator, np.tile(base_vectors[0], (90, 1)), 0.99
    )
    vectors = np.concatenate(
        [
            base_vectors,
            *(
                make_vectors_with_similarity(generator, base_vectors, cosine)
                for cosine in (0.9801, 0.9799)
            ),
            cluster,
        ]
    )
    rows = [
        (int(i), vector, "a")
        for i, vector in zip(generator.permutation(len(vectors)), vectors.tolist())
    ]
    sample = rows[1][1]
    invalid_vectors = [
        None,
        [],
        [0.0] * 10,
        [None, *sample[1:]],
        [math.nan, *sample[1:]],
        [-math.inf, *sample[1:]],
    ]
    rescaled_vectors = [
        [value * scale for value in sample] for scale in (1e-300, 1e300, -1)
    ]
    mixed_dim_vectors = [
        [1.0],
        [2.0],
        [*sample, 0.0],
        [*sample, 0.01],
        [0.0] * 20 + [1.0],
        [0.0] * 20 + [3.0],
    ]
    rows += [
        (1000 + i, vector, "a")
        for i, vector in enumerate(
            2 * invalid_vectors + rescaled_vectors + mixed_dim_vectors
        )
    ]
    rows += [
        rows[1],
        rows[1],
        (2000, sample, "b"),
        (2001, sample, None),
        (2002, sample, None),
        (None, sample, "a"),
    ]

    valid_mask = [
        label is not None and vector not in invalid_vectors for _, vector, label in rows
    ]
    points = [
        l2_normalize(np.array(row[1]) / np.abs(row[1]).max()) if is_valid else None
        for row, is_valid in zip(rows, valid_mask)
    ]

    def is_similar(i: int, j: int) -> bool:
        is_comparable = valid_mask[i] and valid_mask[j] and rows[i][2] == rows[j][2]
        return (
            is_comparable
            and len(points[i]) == len(points[j])
            and points[i] @ points[j] >= 0.98
        )

    result = run_vector_dedup(
        spark,
        rows,
        probe_deviations=math.inf,
        tile_rows=16,
        sample_rows=128,
        lists=lists,
    )
    assert [
        (row["n_links"], row["component_id"]) for row in result
    ] == reference_connected_components([row[0] for row in rows], is_similar)
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in result)


def test_default_probing_has_high_recall_just_above_threshold(spark):
    generator = np.random.default_rng(2)
    vectors = l2_normalize(generator.normal(size=(2000, 64)))
    vectors = np.concatenate(
        [vectors, make_vectors_with_similarity(generator, vectors, 0.9805)]
    )
    expected = (vectors @ vectors.T >= 0.98).sum(axis=1) - 1
    actual = np.array(
        [
            row["n_links"]
            for row in run_vector_dedup(
                spark, [(i, v, "a") for i, v in enumerate(vectors.tolist())]
            )
        ]
    )
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() > 0.99


def test_empty_table(spark):
    assert run_vector_dedup(spark, []) == []


def test_table_distances_are_within_quantisation_error():
    points = l2_normalize(np.random.default_rng(3).normal(size=(1500, 32))).astype(
        np.float32
    )
    quantiser = Quantiser.fit(points[:1000], lists=8)
    list_ids, codes, errors = quantiser.encode(points)
    in_list = list_ids == 3
    exact_distances = np.linalg.norm(points[:50, None] - points[in_list], axis=2)
    assert (
        np.abs(
            quantiser.table_distances(points[:50], 3, codes[in_list]) - exact_distances
        )
        <= errors[in_list] + 1e-3
    ).all()
    assert errors.mean() < 0.4


def test_recall_stays_high_with_more_lists_than_training_samples():
    generator = np.random.default_rng(4)
    points = l2_normalize(generator.normal(size=(3000, 32)))
    points, neighbours = (
        vectors.astype(np.float32)
        for vectors in (points, make_vectors_with_similarity(generator, points, 0.98))
    )
    quantiser = Quantiser.fit(points[:512], lists=1024)
    list_ids, codes, errors = quantiser.encode(neighbours)
    assert len(np.unique(list_ids)) > 512

    def compute_recall(margin: float) -> float:
        row_indices, probed_lists = quantiser.probes(points, margin)
        return (probed_lists == list_ids[row_indices]).sum() / len(points)

    assert compute_recall(0.2) == 1
    assert compute_recall(0.2 * 3 / math.sqrt(32)) > 0.99
    reconstruction_distances = [
        quantiser.table_distances(neighbours[[i]], list_ids[i], codes[[i]]).item()
        for i in range(50)
    ]
    assert reconstruction_distances == pytest.approx(errors[:50], abs=1e-3)
