from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from comove.llm import bpe
from comove.llm.merges import MergeTable, compute_lookahead_bytes
from comove.llm.queries import get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, in_order, generate_prose

FRAGMENTS = [
    *"'stremvld \n\t\u00a0\u3000\x85\x1c1٣!é日🙂S",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@given(st.lists(TEXT_STRATEGY, max_size=5), st.sampled_from([7, 50, 10_000]))
@settings(deadline=None, max_examples=300)
def test_encode_matches_reference_tokenizer_for_any_chunk_size(
    merge_table, library, texts, chunk_bytes
):
    encoded = bpe.encode_texts(
        pa.array(texts, pa.string()), merge_table, chunk_bytes
    ).to_pylist()
    assert list(map(ids_of, encoded)) == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("alphabet", ["a", "etaoinshr", "=-", "0123456789", "日本語"])
def test_stream_encoder_handles_long_word_with_bounded_state(
    merge_table, library, rng, alphabet
):
    word = "".join(rng.choices(alphabet, k=30_000))
    chunks = np.array_split(np.frombuffer(word.encode(), np.uint8), 40)
    encoder = bpe.StreamEncoder(merge_table)
    token_ids = []
    for chunk_number, chunk in enumerate(chunks, 1):
        token_ids += encoder.feed(
            chunk, np.zeros(0, int), final=chunk_number == len(chunks)
        ).tolist()
        assert (
            len(encoder.pending)
            < merge_table.lookahead + merge_table.lengths.max()
            < 10_000
        )
    assert token_ids == library.encode(word).ids


def test_lookahead_covers_merge_chain_where_last_byte_determines_first_token():
    letters = [bytes([byte]) for byte in b"abcdefgh"]
    merges = list(zip(letters, letters[1:]))[::-1]
    table = MergeTable(
        [*(bytes([byte]) for byte in range(256)), *map(b"".join, merges)], merges, {}
    )
    assert table.lookahead == 7
    encoded = bpe.encode_texts(
        pa.array(["abcdefgh", "abcdefg"]), table, chunk_bytes=1
    ).to_pylist()
    assert [
        b" ".join(table.tokens.take(ids_of(ids)).to_pylist()) for ids in encoded
    ] == [b"ab cd ef gh", b"a bc de fg"]


@given(
    st.lists(st.integers(90, 260) | st.integers(0, 50_300), max_size=30),
    st.integers(1, 5),
)
@settings(deadline=None, max_examples=300)
def test_decode_matches_reference_tokenizer(merge_table, library, ids, chunk_ids):
    packed = pa.array([np.array(ids, "<u4").tobytes()] * 2 + [None])
    expected = library.decode(ids, skip_special_tokens=False)
    assert bpe.decode_ids(packed, merge_table, chunk_ids).to_pylist() == [
        expected,
        expected,
        "",
    ]


def test_encode_decode_round_trip(spark, rng, merge_table, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(rng, 60_000), "a<|endoftext|> b"]),
        (3, "one"),
        (None, "it's"),
    ]
    result = in_order(
        bpe.decode(bpe.encode(documents(spark, rows), merge_table), merge_table)
    )
    for (_, text), row in zip(rows, result, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (ids_of(row["token_ids"]), row["n_tokens"], row["decoded"]) == (
            ids,
            len(ids),
            text or "",
        )
    assert in_order(bpe.round_trip(documents(spark, rows), merge_table)) == result
    assert (
        in_order(bpe.decode(bpe.encode(documents(spark, []), merge_table), merge_table))
        == []
    )


def test_replaces_invalid_utf8_bytes(spark, merge_table):
    # The text is intentionally invalid UTF-8.
    docs = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert (
        bpe.decode(bpe.encode(docs, merge_table), merge_table).first().decoded
        == "a\ufffdb"
    )


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        MergeTable.from_file(get_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="before making it"):
        compute_lookahead_bytes([(b"ab", b"c"), (b"a", b"b")])
