from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from comove.llm.stages import run_stages, read_stage_result
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    reference_jaccard_clusters,
    generate_prose,
    reference_substring_dedup,
    split_words,
)


def run_pipeline_stages(
    spark, rows, data_dir: Path
) -> tuple[list[list[dict]], list[dict]]:
    """Run the pipeline and return the documents from each intermediate stage, plus the final result."""
    source_expr = "element_at(array('web', 'books', NULL), place % 3 + 1) AS source"
    docs = documents(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", source_expr, "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    stage_dfs = [
        read_stage_result(spark, str(data_dir / "out"), name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs.dtypes for stage_df in stage_dfs)
    return list(map(in_order, stage_dfs)), result.toArrow().to_pylist()


def pairs(rows: list[dict]) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in rows]


def test_each_stage_consumes_previous_stage_output(spark, rng, library, tmp_path):
    passage = generate_prose(rng, 72)
    clean_texts = [generate_prose(rng, rng.randrange(80, 300)) for _ in range(90)] + [
        generate_prose(rng, 8000)
    ]
    clean_texts += [f"{generate_prose(rng, 100)}\n{passage}" for _ in range(6)] + [
        passage,
        clean_texts[0],
        clean_texts[1] + " Once more.",
    ]
    rows = [
        *enumerate(clean_texts),
        (2, clean_texts[2]),
        (None, generate_prose(rng, 90)),
    ]
    low_quality_rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(" | ".join(split_words(text)) for text in clean_texts[:5]),
            ],
            1000,
        )
    )
    (filtered, deduplicated, trimmed, mixed), encoded = run_pipeline_stages(
        spark, rows + low_quality_rows, tmp_path
    )

    assert pairs(filtered) == rows
    clusters = reference_jaccard_clusters(rows, 5, 80)
    assert Counter(pairs(deduplicated)) == Counter(
        {row for row, (_, cluster_id) in zip(rows, clusters) if row[0] == cluster_id}
    )
    assert [split_words(row["text"]) for row in trimmed] == [
        words for words in reference_substring_dedup(pairs(deduplicated), 50) if words
    ]
    assert len(trimmed) == len(deduplicated) - 1 and all(
        row["n_chars"] == len(row["text"]) for row in trimmed
    )
    assert all(row in trimmed for row in mixed)
    word_counts = [
        sum(len(split_words(row["text"])) for row in stage_rows)
        for stage_rows in (trimmed, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=4300)
    decoded = (
        (row["doc_id"], library.decode(np.frombuffer(row["token_ids"], "<u4")))
        for row in encoded
    )
    assert Counter(decoded) == Counter(pairs(mixed))


def test_empty_table(spark, tmp_path, capsys):
    assert run_pipeline_stages(spark, [], tmp_path) == ([[], [], [], []], [])
    corpus_pipeline.main(["--tables", str(tmp_path), "--output", str(tmp_path / "out")])
    assert capsys.readouterr().out.splitlines() == [
        f"{name}: 0 rows" for name, _ in corpus_pipeline.STAGES
    ]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    calls = []

    def run(data_dir: str, **expressions: str) -> list[int]:
        def make_stage(expression: str):
            return lambda spark, docs, data_dir: calls.append(
                expression
            ) or docs.selectExpr(f"{expression} AS id")

        stages = [
            (name, make_stage(expression)) for name, expression in expressions.items()
        ]
        return sorted(
            row.id
            for row in run_stages(
                spark.range(3), stages, data_dir, str(tmp_path)
            ).collect()
        )

    with pytest.raises(Exception, match="stopped"):
        run("tables", first="id + 1", second="if(id = 3, raise_error('stopped'), id)")
    with pytest.raises(FileNotFoundError):
        read_stage_result(spark, str(tmp_path), "second")

    calls.clear()
    assert run("tables", first="id + 1", second="10 * id") == [10, 20, 30]
    assert calls == ["10 * id"]
    with pytest.raises(ValueError, match="was made from"):
        run("other tables", first="id + 1", second="10 * id")
    with pytest.raises(ValueError, match="was made from"):
        run("tables", second="10 * id")
