"""Streaming byte-level BPE encoding and decoding that match the output of the ``tokenizers`` library.

The encoder processes each batch of texts in fixed-size chunks. It emits a token as soon as the token is
stable, and between chunks buffers at most the merge list's lookahead plus one token. Its working memory
is therefore independent of text and word length. Token ids are stored as binary values of
little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import codecs
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, octet_length

from comove.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    make_struct_array,
    unpack_binary,
)
from comove.llm.batches import BATCH_BYTES, configure_arrow_batch_size
from comove.llm.columns import text_or_empty, select_with_results
from comove.llm.merges import TOKEN_ID_DTYPE, MergeTable
from comove.llm.pieces import PreTokenizer


def encode(docs: DataFrame, table: MergeTable) -> DataFrame:
    """Tokenize each full text, adding ``token_ids`` and ``n_tokens``. Requires no shuffle.

    Special tokens are not added, but any that appear literally in the text are mapped to their ids. Null and
    empty texts produce no tokens. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    configure_arrow_batch_size(docs.sparkSession)
    ids = arrow_udf(lambda texts: encode_texts(texts, table), "binary")(
        valid_utf8_text()
    )
    return select_with_results(docs, docs, token_ids=ids, n_tokens=_token_count(ids))


def decode(encoded: DataFrame, table: MergeTable) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens. Requires no shuffle.

    Null or empty ids decode to an empty string. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    configure_arrow_batch_size(encoded.sparkSession)
    return encoded.withColumn(
        "decoded", arrow_udf(lambda ids: decode_ids(ids, table), "string")("token_ids")
    )


def round_trip(docs: DataFrame, table: MergeTable) -> DataFrame:
    """Encode and decode in one pass. Chaining ``encode`` and ``decode`` makes Spark encode every text twice."""
    configure_arrow_batch_size(docs.sparkSession)

    @arrow_udf("ids binary, decoded string")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, table)
        return make_struct_array(ids=ids, decoded=decode_ids(ids, table))

    result = encode_and_decode(valid_utf8_text())
    return select_with_results(
        docs,
        docs,
        token_ids=result.ids,
        n_tokens=_token_count(result.ids),
        decoded=result.decoded,
    )


def valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _token_count(ids: Column) -> Column:
    return (octet_length(ids) / 4).cast("long")


class StreamEncoder:
    """Incremental BPE encoder. Its only state is ``pending``, the current piece's bytes not yet emitted as tokens."""

    def __init__(self, table: MergeTable) -> None:
        self._table = table
        self.pending = np.zeros(0, np.uint8)

    def feed(
        self, chunk: np.ndarray, piece_starts: np.ndarray, final: bool
    ) -> np.ndarray:
        """Encode a chunk of bytes and return the ids of the stable tokens.

        A token is stable once its piece has ended or it is followed by at least ``lookahead`` bytes.
        """
        data = np.concatenate([self.pending, chunk])
        offsets = np.concatenate([[0], piece_starts + len(self.pending), [len(data)]])
        pieces = pack_binary(data, offsets).dictionary_encode()
        ids, id_offsets = unpack_binary(
            self._table.merge(pieces.dictionary).take(pieces.indices), TOKEN_ID_DTYPE
        )

        tail_offsets = offsets[-2] + lengths_to_offsets(
            self._table.lengths[ids[id_offsets[-2] :]]
        )
        n_stable = np.searchsorted(
            tail_offsets[1:],
            len(data) - (0 if final else self._table.lookahead),
            "right",
        )
        self.pending = data[tail_offsets[n_stable] :].copy()
        return ids[: id_offsets[-2] + n_stable]


class StreamDecoder:
    """Incremental BPE decoder. Its only state is an incomplete UTF-8 sequence buffered until the next token."""

    def __init__(self, table: MergeTable) -> None:
        self._tokens = table.tokens
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray, final: bool) -> str:
        data, _ = flatten_bytes(self._tokens.take(ids[ids < len(self._tokens)]))
        return self._utf8.decode(data.tobytes(), final)


def encode_texts(
    texts: pa.Array, table: MergeTable, chunk_bytes: int = BATCH_BYTES
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    special_starts, special_ends, special_ids = _find_special_tokens(
        data, offsets, table
    )
    splits = np.sort(np.concatenate([offsets, special_starts, special_ends]))
    pre_tokenizer = PreTokenizer()
    encoder = StreamEncoder(table)
    id_chunks, tokens_before, encoded_bytes = (
        [np.zeros(0, TOKEN_ID_DTYPE)],
        np.zeros(len(splits), np.int64),
        0,
    )
    for low, high in pairwise([*range(0, len(data), chunk_bytes), len(data)]):
        id_chunks.append(
            encoder.feed(
                data[low:high],
                pre_tokenizer.starts(data, splits, low, high),
                high == len(data),
            )
        )
        tokens_before += np.searchsorted(
            np.cumsum(table.lengths[id_chunks[-1]]), splits - encoded_bytes, "right"
        )
        encoded_bytes = high - len(encoder.pending)

    # Each special token was encoded as a separate text. Replace the resulting tokens with its single id.
    ids = np.concatenate(id_chunks)
    id_offsets, starts, ends = (
        tokens_before[np.searchsorted(splits, x)]
        for x in (offsets, special_starts, special_ends)
    )
    ids[starts] = special_ids
    drop_indices = concat_ranges(starts + 1, ends - starts - 1)
    return pack_binary(
        np.delete(ids, drop_indices),
        id_offsets - np.searchsorted(drop_indices, id_offsets),
    )


def decode_ids(
    packed_ids: pa.Array, table: MergeTable, ids_per_chunk: int = 65_536
) -> pa.Array:
    ids, offsets = unpack_binary(packed_ids, TOKEN_ID_DTYPE)
    decoder = StreamDecoder(table)

    def decode_row(start: int, end: int) -> bytes:
        chunks = pairwise([*range(start, end, ids_per_chunk), end])
        return "".join(
            decoder.feed(ids[low:high], high == end) for low, high in chunks
        ).encode()

    return pa.array(
        [decode_row(start, end) for start, end in pairwise(offsets.tolist())],
        pa.binary(),
    ).view(pa.string())


def _find_special_tokens(
    data: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> np.ndarray:
    """Return the starts, ends and ids of the special tokens in each text, using leftmost-longest matching."""
    matches = []
    if table.specials:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(table.specials, key=len, reverse=True)))
        )
        buffer = memoryview(data)
        for start, end in pairwise(offsets.tolist()):
            matches += [
                (*match.span(), table.specials[match[0]])
                for match in pattern.finditer(buffer, start, end)
            ]
    return np.array(matches, np.int64).reshape(-1, 3).T
