from __future__ import annotations

import pytest

from comove.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    in_order,
    generate_prose,
    reference_substring_dedup,
    split_words,
)
from tests.support.session import settings


def assert_matches_brute_force(spark, rows, window, **options):
    result = in_order(
        remove_repeated_passages(documents(spark, rows), window, **options)
    )
    assert [split_words(row["text"]) for row in result] == reference_substring_dedup(
        rows, window
    )
    for (_, text), row in zip(rows, result, strict=True):
        removed_positions = {
            pos for span in row["removed"] for pos in range(span["start"], span["stop"])
        }
        assert [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ] == split_words(row["text"])
        assert (row["n_words"], row["n_removed"]) == (
            len(split_words(text)),
            len(removed_positions),
        )
        assert removed_positions or row["text"] == text
    return result


@pytest.mark.parametrize("crowd", [3, 10_000])
def test_shared_passages_duplicates_and_edge_cases_match_brute_force(spark, rng, crowd):
    passage = generate_prose(rng, 70)
    original = generate_prose(rng, 300)
    long_text = generate_prose(rng, 30_000)
    texts = [
        f"{generate_prose(rng, rng.randrange(60))} {passage}\n{generate_prose(rng, rng.randrange(60))}"
        for _ in range(40)
    ]
    texts += (
        [original] * 15
        + [apply_random_edits(rng, original, 3) for _ in range(10)]
        + [original.upper()]
    )
    texts += [
        long_text,
        " ".join(split_words(long_text)[-400:]),
        "la " * 900,
        "la\n" * 60,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{generate_prose(rng, 3)} {'tick tock ' * rng.randrange(20, 200)}"
        for _ in range(12)
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    null_id_text = generate_prose(rng, 80)
    rows += [
        rows[0],
        rows[45],
        (None, original),
        (None, null_id_text),
        (None, null_id_text),
        (rows[1][0], apply_random_edits(rng, passage, 1)),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        assert_matches_brute_force(spark, rows, 50, crowd=crowd)


@pytest.mark.parametrize("window", [1, 6])
def test_small_vocabulary_with_all_minimisers_shared_matches_brute_force(
    spark, rng, window
):
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(25))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(spark, rows, window, crowd=12)


def test_preserves_whitespace_and_matches_shorter_than_window(spark):
    rows = [
        (1, "a b c d"),
        (2, "x  y\na b\tc d\n\nz"),
        (3, "a b c e"),
        (4, "p q r s p q r s"),
    ]
    result = assert_matches_brute_force(spark, rows, 4)
    assert [row["text"] for row in result] == [
        "a b c d",
        "x  y\nz",
        "a b c e",
        "p q r s p q r s",
    ]


def test_empty_table(spark):
    assert in_order(remove_repeated_passages(documents(spark, []))) == []
