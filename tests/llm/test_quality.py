from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from comove.llm import quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    generate_prose,
    split_words,
)


def compute_reference_metrics(text: str) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    letter_pattern = re.compile(r"[A-Za-z]|[^\x00-\x7f]")
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + k
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_closed_lines": sum(split_words(line)[-1][-1] in '.!?"' for line in lines),
        "n_sentences": sum(word[-1] in '.!?"' for word in words),
        "n_letterless_words": sum(not letter_pattern.search(word) for word in words),
        "top_word_count": max(Counter(words).values(), default=0),
        "n_non_letters": len(letter_pattern.sub("", "".join(words))),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
    }


def test_metrics_and_base_rule_on_edge_cases(spark, rng):
    texts = [
        "".join(rng.choices(["a ", "B", "é.", "\n", "\r\n", " ", "#", "7"], k=size))
        for size in range(300)
    ]
    unique_words = [f"w{n}" for n in range(50)]
    half_repeated = unique_words[:15] * 2 + unique_words[20:]
    texts += [
        " ".join(words)
        for words in (unique_words, unique_words[1:], half_repeated, half_repeated[:-1])
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, generate_prose(rng, 60_000)]),
        (3, texts[3]),
        (None, "a a a a"),
    ]
    result = in_order(quality.score_quality(quality.measure(documents(spark, rows))))
    for (_, text), row in zip(rows, result, strict=True):
        assert {
            name: row[name] for name in quality.QUALITY_METRICS
        } == compute_reference_metrics(text or "")
        assert row["kept"] == (not row["base_failed"] and row["quality"] >= 0.5)
    assert [row["base_failed"] for row in result[300:304]] == [False, True, False, True]


@pytest.mark.parametrize("junk_each", [0, 2, 40])
def test_filter_drops_spam_and_keeps_prose_even_if_one_rule_fails(
    spark, rng, junk_each
):
    clean_texts = [generate_prose(rng, rng.randrange(60, 400)) for _ in range(200)]
    clean_texts.append(generate_prose(rng, 200).replace("\n", " ") + " and so on")
    # Synthetic spam documents.
    spam_texts = [
        separator.join(split_words(generate_prose(rng, 100)))
        for separator in (" | ", "$$$ ")
        for _ in range(junk_each)
    ]
    spam_texts += [
        " ".join(str(rng.randrange(10**5)) for _ in range(100))
        for _ in range(min(junk_each, 2))
    ]
    docs = documents(spark, enumerate(clean_texts + spam_texts))
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert [row["text"] for row in in_order(filtered_df)] == clean_texts


def test_label_model_recovers_accuracies_without_labels():
    generator = np.random.default_rng(4)
    sensitivity = np.array([0.99, 0.95, 0.9, 0.85, 0.97, 0.7])
    specificity = np.array([0.75, 0.7, 0.6, 0.7, 0.4, 0.5])
    is_good = generator.random((200_000, 1)) < 0.7
    is_correct = generator.random((len(is_good), 6)) < np.where(
        is_good, sensitivity, specificity
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        generator.random(is_correct.shape) < 0.8
    )
    model = quality.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(
        np.hstack(model), np.hstack([0.7, sensitivity, specificity]), atol=0.015
    )


def test_empty_table(spark):
    assert in_order(quality.score_quality(quality.measure(documents(spark, [])))) == []
