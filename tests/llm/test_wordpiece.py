from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from comove.llm.queries import WORD_PIECE_FILE, get_tokenizer_path
from comove.llm.wordpiece import WordPieceAutomaton, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    generate_prose,
    split_words,
)


def count_greedy_tokens(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    count, offset = 0, 0
    while offset < len(word):
        length = max(
            (
                len(p)
                for p in (continuation_pieces if offset else initial_pieces)
                if word.startswith(p, offset)
            ),
            default=0,
        )
        if not length:
            return 0
        count, offset = count + 1, offset + length
    return count


WORDPIECE_SETS = st.sets(st.text("abéè", min_size=1, max_size=4), max_size=25)


@given(
    WORDPIECE_SETS,
    WORDPIECE_SETS,
    st.booleans(),
    st.lists(st.text("abéè", min_size=1, max_size=12), max_size=12),
)
@settings(deadline=None, max_examples=300)
def test_token_counts_equal_greedy_longest_match(
    initial_pieces, continuation_pieces, include_alphabet, words
):
    if include_alphabet:
        initial_pieces, continuation_pieces = initial_pieces | set(
            "abéè"
        ), continuation_pieces | set("abéè")
    expected = [
        count_greedy_tokens(word, initial_pieces, continuation_pieces) for word in words
    ]
    for repeats in (1, 70):
        counts = WordPieceAutomaton(initial_pieces, continuation_pieces).count_pieces(
            pa.array(words * repeats, pa.string())
        )
        assert counts.tolist() == expected * repeats


def test_document_token_counts_match_tokenizers_library(spark, rng, tmp_path):
    pieces = [
        "[UNK]",
        *"bdklmnpx",
        "bade",
        "one",
        *(f"##{piece}" for piece in [*"abdeiklmnoux.é", "kilo", "akil"]),
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces) + "\n", encoding="utf-8")
    model = WordPiece(
        {piece: n for n, piece in enumerate(pieces)},
        unk_token="[UNK]",
        max_input_chars_per_word=1000,
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS[:-1], generate_prose(rng, 40_000)]),
        (3, "one"),
        (None, "bade"),
    ]
    automaton = WordPieceAutomaton.from_file(str(tmp_path / "vocab.txt"))
    *result, long_word_row = in_order(
        count_tokens(documents(spark, [*rows, (0, EDGE_CASE_TEXTS[-1])]), automaton)
    )
    for (_, text), row in zip(rows, result, strict=True):
        token_ids = [
            token.id for word in split_words(text) for token in model.tokenize(word)
        ]
        assert (row["n_words"], row["n_tokens"], row["n_unknown"]) == (
            len(split_words(text)),
            len(token_ids),
            token_ids.count(0),
        )
    assert long_word_row["n_tokens"] == len(EDGE_CASE_TEXTS[-1])
    assert in_order(count_tokens(documents(spark, []), automaton)) == []


def test_supports_sentencepiece_vocabulary():
    automaton = WordPieceAutomaton.from_file(get_tokenizer_path(WORD_PIECE_FILE))
    assert automaton.count_pieces(
        pa.array(["the", "theing", "\U0010fffd"])
    ).tolist() == [1, 2, 0]
