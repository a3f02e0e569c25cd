from __future__ import annotations

from collections import Counter

import pytest

from comove.llm.mixing import allocate_copies, mix_sources, with_word_counts
from comove.runtime import BROADCAST_LIMIT_CONF_KEY
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support.frames import create_df
from tests.support.session import settings


def create_sized_docs_df(spark, rows):
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    return with_conflicting_columns(
        create_df(
            spark, "place int, doc_id long, source string, size long", indexed_rows
        )
    )


def compute_redistributed_targets(sizes: Counter, weights: dict, budget: float) -> dict:
    capped = set()
    while True:
        budget_per_weight = (budget - sum(2 * sizes[name] for name in capped)) / sum(
            weights[name] for name in sizes.keys() - capped
        )
        targets = {
            name: (
                2 * sizes[name] if name in capped else budget_per_weight * weights[name]
            )
            for name in sizes
        }
        if not (
            over_cap := {name for name in sizes if targets[name] > 2 * sizes[name]}
        ):
            return targets
        capped |= over_cap


def test_sources_reach_targets_regardless_of_partitioning(spark, rng):
    counts = {"": 40, "B": 300, "a": 3000, "b": 500, "\uffff": 5, "🙂": 700, None: 200}
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, name, int(rng.lognormvariate(4, 1)))
        for doc_id, name in enumerate(sources)
    ]
    rows += [
        rows[400],
        rows[400],
        (None, "a", 7),
        (None, "a", 7),
        (9000, "a", None),
        (9001, "empty", 0),
    ]
    result = in_order(
        allocate_copies(
            create_sized_docs_df(spark, rows), (3, 1, 2), total=1.5, max_copies=2
        )
    )

    sizes = Counter()
    allocated_sizes = Counter()
    max_doc_sizes = Counter()
    for row in result:
        name, size = row["source"], row["size"] or 0
        assert row["copies"] in (0, 1, 2) and row["taken"] == row["copies"] * size
        sizes[name] += size
        allocated_sizes[name] += row["taken"]
        max_doc_sizes[name] = max(max_doc_sizes[name], size)
    weights = dict(zip([*sorted(sizes.keys() - {None}), None], (3, 1, 2) * 3))
    targets = compute_redistributed_targets(sizes, weights, 1.5 * sizes.total())
    assert {row["source"]: row["target"] for row in result} == pytest.approx(targets)
    assert {row["source"]: row["source_size"] for row in result} == dict(sizes)
    assert all(
        abs(allocated_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2
        for name in sizes
    )

    with settings(
        spark,
        {
            BROADCAST_LIMIT_CONF_KEY: 0,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        assert (
            in_order(
                allocate_copies(
                    create_sized_docs_df(spark, rows).repartition(5), (3, 1, 2), 1.5, 2
                )
            )
            == result
        )


def test_inclusion_probability_depends_on_size_and_plan_has_no_python_udfs(spark):
    rows = [(doc_id, "only", 10 if doc_id % 2 else 90) for doc_id in range(20_000)]
    allocated_df = allocate_copies(create_sized_docs_df(spark, rows), (1,), total=0.5)
    sampled_counts = Counter(
        row["size"] for row in in_order(allocated_df) if row["copies"]
    )
    scores = {size: size / (size + 50) for size in (10, 90)}
    for size, score in scores.items():
        inclusion_probability = 0.5 + 0.25 * (
            score - 0.1 * scores[10] - 0.9 * scores[90]
        )
        assert sampled_counts[size] / 10_000 == pytest.approx(
            inclusion_probability, abs=0.02
        )
    plan = allocated_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))


def test_mix_sources_upsamples_rows_by_named_weights(spark, rng):
    texts = [*EDGE_CASE_TEXTS, generate_prose(rng, 50_000)]
    docs = documents(spark, enumerate(texts * 2)).selectExpr(
        "*", f"if(place < {len(texts)}, NULL, 'other') AS source"
    )
    assert [row["size"] for row in in_order(with_word_counts(docs))] == [
        len(split_words(text)) for text in texts * 2
    ]
    mixed_df = mix_sources(docs, {None: 1, "absent": 5}, total=9, max_copies=3)
    assert mixed_df.columns == docs.columns
    assert [row["text"] for row in in_order(mixed_df)] == [
        text for text in texts for _ in range(3)
    ]


def test_empty_table(spark):
    assert in_order(allocate_copies(create_sized_docs_df(spark, []), (1, 2))) == []
