"""Document quality scoring with weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule is a labeling function that votes positive, votes negative or abstains. Spark counts documents per
vote pattern, and expectation-maximisation estimates each rule's accuracy from those counts. The score is the
posterior probability that the document is good. No labels are needed, and no rule acts as a hard filter.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    count_if,
    exp,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from comove.llm.arrays import (
    count_per_segment,
    segment_ids,
    pack_binary,
    make_struct_array,
)
from comove.llm.batches import configure_arrow_batch_size
from comove.llm.columns import unused_column_prefix, select_with_results
from comove.llm.words import WordSpans

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_closed_lines",
    "n_sentences",
    "n_letterless_words",
    "top_word_count",
    "n_non_letters",
    "n_capitals",
    "n_digits",
)
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


class QualityRule(NamedTuple):
    """Labeling function on a ratio of two metrics: positive within ``good``, negative outside ``tolerable``."""

    measure: str
    per: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return 1 (positive), -1 (negative) or 0 (abstain). Abstains when the ratio is undefined."""
        ratio = try_divide(self.measure, self.per)
        return (
            when(ratio.between(*self.good), 1)
            .when(~ratio.between(*self.tolerable), -1)
            .otherwise(0)
        )


# Typical ranges for prose in space-delimited languages.
PROSE_RULES = (
    QualityRule("word_chars", "n_words", good=(4, 7), tolerable=(3, 10)),
    QualityRule("n_symbols", "n_words", good=(0, 0.01), tolerable=(0, 0.1)),
    QualityRule("n_repeat_words", "n_words", good=(0, 0.1), tolerable=(0, 0.4)),
    QualityRule("n_sentences", "n_words", good=(0.03, 0.25), tolerable=(0.005, 0.5)),
    QualityRule("n_letterless_words", "n_words", good=(0, 0.05), tolerable=(0, 0.2)),
    QualityRule("top_word_count", "n_words", good=(0, 0.12), tolerable=(0, 0.2)),
    QualityRule("n_dup_lines", "n_lines", good=(0, 0.05), tolerable=(0, 0.3)),
    QualityRule("n_closed_lines", "n_lines", good=(0.9, 1), tolerable=(0.2, 1)),
    QualityRule("n_non_letters", "word_chars", good=(0, 0.1), tolerable=(0, 0.2)),
    QualityRule("n_capitals", "word_chars", good=(0, 0.1), tolerable=(0, 0.3)),
    QualityRule("n_digits", "word_chars", good=(0, 0.05), tolerable=(0, 0.2)),
)

# Twelve rules give at most 3**12 vote patterns, which bounds the rows collected to the driver.
_MAX_RULES = 12
# Priors and their pseudo-count in documents: most documents are good, a good one
# passes nearly every rule, and a bad one fails only a few of them.
_PRIOR_DOCUMENTS = 10
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.3
# Bound the accuracy on bad documents so that one common type of low-quality text cannot mask rarer types.
_BAD_DOC_ACCURACY_RANGE = (0.2, 0.8)
_MAX_GOOD_DOC_ACCURACY = 0.999


class LabelModel(NamedTuple):
    """The fraction of good documents, and each rule's accuracy on good and on bad documents."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of being good and each rule's log-likelihood ratios for votes -1, 0 and 1."""
        negative_llr = np.log((1 - self.on_good) / self.on_bad)
        positive_llr = np.log(self.on_good / (1 - self.on_bad))
        prior = math.log(self.good_share / (1 - self.good_share))
        return prior, np.column_stack(
            [negative_llr, np.zeros(len(negative_llr)), positive_llr]
        )


def measure(docs: DataFrame) -> DataFrame:
    """Add ``QUALITY_METRICS`` columns for each full text, without a shuffle. All are 0 for null or empty text.

    Lines are split on ``\\n`` and counted only if they contain a word. ``n_dup_lines`` counts duplicates of an
    earlier line, and ``n_repeat_words`` counts words covered by a trigram that repeats within the text.
    ``n_sentences`` and ``n_closed_lines`` count the words and lines, respectively, that end in terminal
    punctuation. Characters are code points, and all non-ASCII characters count as letters.
    """
    configure_arrow_batch_size(docs.sparkSession)
    metrics = arrow_udf(
        _compute_text_metrics, ", ".join(f"{name} long" for name in QUALITY_METRICS)
    )("text")
    return select_with_results(
        docs, docs, **{name: metrics[name] for name in QUALITY_METRICS}
    )


def score_quality(
    metrics_df: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``quality`` (the posterior probability) to the output of ``measure``.

    Documents matching ``BASE_FAILURE_CONDITION``, including null and empty ones, are always rejected. The model
    is fitted on the remaining rows, duplicates included, and those scoring at least ``threshold`` are kept.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"there must be 1 to {_MAX_RULES} rules")
    base_failed = expr(BASE_FAILURE_CONDITION)
    votes = [rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules)]
    pattern_counts = metrics_df.groupBy(votes).agg(count_if(~base_failed)).collect()
    patterns = np.array(sorted(pattern_counts), np.int64).reshape(-1, len(rules) + 1)
    prior, vote_weights = fit_label_model(patterns[:, :-1], patterns[:, -1]).evidence()

    log_odds = sum(
        (
            lit(weights)[rule.vote() + 1]
            for rule, weights in zip(rules, vote_weights.tolist())
        ),
        lit(prior),
    )
    quality = 1 / (1 + exp(-log_odds))
    is_kept = ~base_failed & (quality >= threshold)
    return select_with_results(
        metrics_df, metrics_df, base_failed=base_failed, kept=is_kept, quality=quality
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = PROSE_RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``score_quality``, unchanged. Text is scanned twice but never persisted or shuffled."""
    row_col = unused_column_prefix(docs)
    scored_df = score_quality(
        measure(docs.select("text", struct("*").alias(row_col))), rules, threshold
    )
    return scored_df.where("kept").select(f"{row_col}.*")


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iterations: int = 200
) -> LabelModel:
    """Fit the model by expectation-maximisation. Each row of ``votes`` is a vote pattern, weighted by ``counts``."""

    def smoothed_rate(
        successes: np.ndarray, trials: np.ndarray, prior_mean: float
    ) -> np.ndarray:
        return (successes + _PRIOR_DOCUMENTS * prior_mean) / (trials + _PRIOR_DOCUMENTS)

    rule_ids = np.arange(votes.shape[1])
    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        np.full(len(rule_ids), _PRIOR_ON_GOOD),
        np.full(len(rule_ids), _PRIOR_ON_BAD),
    )
    for _ in range(max_iterations):
        prior, vote_weights = model.evidence()
        good_counts = counts / (
            1 + np.exp(-prior - vote_weights[rule_ids, votes + 1].sum(axis=1))
        )
        bad_counts = counts - good_counts
        accuracy_on_bad = np.clip(
            smoothed_rate(
                bad_counts @ (votes < 0), bad_counts @ (votes != 0), _PRIOR_ON_BAD
            ),
            *_BAD_DOC_ACCURACY_RANGE,
        )
        # Clip so that a rule is at worst uninformative and its votes are never inverted.
        accuracy_on_good = np.clip(
            smoothed_rate(
                good_counts @ (votes > 0), good_counts @ (votes != 0), _PRIOR_ON_GOOD
            ),
            1 - accuracy_on_bad,
            _MAX_GOOD_DOC_ACCURACY,
        )
        previous_model = model
        model = LabelModel(
            float(smoothed_rate(good_counts.sum(), counts.sum(), _PRIOR_GOOD_SHARE)),
            accuracy_on_good,
            accuracy_on_bad,
        )
        if np.allclose(np.hstack(previous_model), np.hstack(model), rtol=0, atol=1e-10):
            break
    return model


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_SYMBOL, _SENTENCE_END = _build_byte_mask("#*$%&|<>"), _build_byte_mask('.!?"')
_NON_LETTER = (np.arange(256) < 0x80) & ~_build_byte_mask(
    string.ascii_letters + string.whitespace
)


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    words = WordSpans(texts)
    metrics = (
        _compute_character_metrics(words)
        | _compute_repetition_metrics(words)
        | _compute_line_metrics(words)
    )
    return make_struct_array(
        n_words=words.counts, **{name: metrics[name] for name in QUALITY_METRICS[1:]}
    )


def _compute_character_metrics(words: WordSpans) -> dict[str, np.ndarray]:
    data, offsets = words.data, words.bounds
    non_letter_positions = np.flatnonzero(_NON_LETTER[data])
    non_letters = data[non_letter_positions]
    non_letter_offsets = np.searchsorted(non_letter_positions, offsets)
    non_letters_per_word = np.bincount(
        np.searchsorted(words.ends, non_letter_positions, "right"),
        minlength=len(words.ends),
    )
    return {
        "word_chars": np.diff(offsets)
        - count_per_segment(~words.in_word | (data & 0xC0 == 0x80), offsets),
        "n_symbols": count_per_segment(_SYMBOL[non_letters], non_letter_offsets),
        "n_sentences": count_per_segment(
            _SENTENCE_END[data[words.ends - 1]], words.first
        ),
        "n_letterless_words": count_per_segment(
            non_letters_per_word == words.ends - words.starts, words.first
        ),
        "n_non_letters": np.diff(non_letter_offsets),
        "n_capitals": count_per_segment(
            (data >= ord("A")) & (data <= ord("Z")), offsets
        ),
        "n_digits": count_per_segment(
            (non_letters >= ord("0")) & (non_letters <= ord("9")), non_letter_offsets
        ),
    }


def _compute_repetition_metrics(words: WordSpans) -> dict[str, np.ndarray]:
    """Compute word and trigram repetition. Unigram, bigram and trigram ids are scoped to a single document."""
    word_ids, vocabulary = words.numbered()
    doc_indices = segment_ids(words.counts)
    unigram_ids, _ = pd.factorize(doc_indices * len(vocabulary) + word_ids)
    top_word_count = np.zeros(len(words.counts), np.int64)
    occurrences = np.bincount(unigram_ids)[unigram_ids]
    np.maximum.at(top_word_count, doc_indices, occurrences)

    starts, _ = words.windows(3)
    is_repeated = occurrences > 1
    starts = starts[
        is_repeated[starts] & is_repeated[starts + 1] & is_repeated[starts + 2]
    ]
    bigram_ids, _ = pd.factorize(
        unigram_ids[starts] * len(vocabulary) + word_ids[starts + 1]
    )
    trigram_ids, _ = pd.factorize(bigram_ids * len(vocabulary) + word_ids[starts + 2])
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return {
        "top_word_count": top_word_count,
        "n_repeat_words": count_per_segment(in_repeated_trigram, words.first),
    }


def _compute_line_metrics(words: WordSpans) -> dict[str, np.ndarray]:
    lines_by_doc = pc.split_pattern(pack_binary(words.data, words.bounds), b"\n")
    lines = lines_by_doc.flatten()
    doc_indices = pc.list_parent_indices(lines_by_doc).to_numpy()
    line_ends = np.cumsum(pc.binary_length(lines).to_numpy() + 1) - doc_indices - 1
    cumulative_words = np.searchsorted(words.starts, line_ends)
    has_words = np.diff(cumulative_words, prepend=0) > 0

    doc_indices = doc_indices[has_words]
    last_word = cumulative_words[has_words] - 1
    line_ids = lines.dictionary_encode().indices.to_numpy()[has_words]
    line_offsets = np.searchsorted(doc_indices, np.arange(len(words.bounds)))
    return {
        "n_lines": np.diff(line_offsets),
        "n_dup_lines": count_per_segment(
            pd.Index(doc_indices * len(lines) + line_ids).duplicated(), line_offsets
        ),
        "n_closed_lines": count_per_segment(
            _SENTENCE_END[words.data[words.ends[last_word] - 1]], line_offsets
        ),
    }
