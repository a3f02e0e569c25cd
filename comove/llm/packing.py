"""Pack token ids into fixed-length training sequences using best-fit decreasing (Ding et al., 2024).

A document is split only if it exceeds the sequence length. Segments are assigned, longest first, to the
sequence with the smallest remaining capacity that fits them. Each task packs its own documents in bounded
pools, which avoids a shuffle. Pools are large enough to keep padding negligible.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from comove.llm.arrays import (
    lists,
    lengths_to_offsets,
    segment_ids,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from comove.llm.batches import coalesce_batches, configure_arrow_batch_size
from comove.llm.bpe import valid_utf8_text, encode_texts
from comove.llm.merges import TOKEN_ID_DTYPE, MergeTable

_SEQUENCE_SCHEMA = (
    "n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)


class SequenceLayout(NamedTuple):
    """Sequence length and vocabulary size. ``end_id`` is both the end-of-document and the padding token."""

    length: int
    vocabulary_size: int
    end_id: int

    @property
    def dtype(self) -> str:
        """Storage dtype for token ids and positions: little-endian uint16 if they fit, otherwise uint32."""
        return "<u2" if max(self.length, self.vocabulary_size) <= 2**16 else "<u4"

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode an Arrow ``input_ids`` or ``position_ids`` column into a matrix with one row per sequence."""
        return unpack_binary(column, self.dtype)[0].reshape(-1, self.length)


def pack_sequences(
    docs: DataFrame,
    layout: SequenceLayout,
    merge_table: MergeTable | None = None,
    pool_tokens: int = 2_000_000,
) -> DataFrame:
    """Pack documents into one row per sequence, using ``token_ids`` or tokenizing the text with ``merge_table``.

    ``input_ids`` and ``position_ids`` are rows of the id and position matrices; positions restart at each
    segment and are 0 in the padding after ``n_tokens``. ``cu_seqlens`` holds 0 and each segment's end offset.
    ``doc_ids`` and ``doc_offsets`` give each segment's source ``doc_id`` and token offset, so every document
    can be reconstructed. ``sequence_id`` is unique but not consecutive.

    A null or empty document produces only the end token. Null and duplicate document ids are packed and listed
    unchanged. Segments of equal length keep their input order. An out-of-vocabulary token id raises an error.
    """
    if layout.length < 1 or not 0 <= layout.end_id < layout.vocabulary_size:
        raise ValueError(
            "sequences need a length, and end_id must be in the vocabulary"
        )
    configure_arrow_batch_size(docs.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if merge_table is not None:
            batches = (
                batch.set_column(
                    1, "content", encode_texts(batch["content"], merge_table)
                )
                for batch in batches
            )
        return (
            _pack_batch(pool, layout)
            for pool in coalesce_batches(batches, 4 * pool_tokens)
        )

    content = col("token_ids") if merge_table is None else valid_utf8_text()
    packed_df = docs.select(
        col("doc_id").cast("long"), content.alias("content")
    ).mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    return packed_df.select(monotonically_increasing_id().alias("sequence_id"), "*")


def write_sequences(
    docs: DataFrame,
    layout: SequenceLayout,
    path: str,
    merge_table: MergeTable | None = None,
) -> DataFrame:
    """Write packed sequences to a new Parquet directory and read them back. Row groups fit in a loader's memory."""
    packed_df = pack_sequences(docs, layout, merge_table)
    packed_df.write.options(
        **{"parquet.block.size": 2**25, "parquet.enable.dictionary": False}
    ).parquet(path)
    return docs.sparkSession.read.schema(packed_df.schema).parquet(path)


class _CapacitySegmentTree:
    """Range-maximum segment tree that indexes sequences by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def put(self, sequence_id: int, remaining: int) -> None:
        self._sequences[remaining].append(sequence_id)
        self._refresh(remaining)

    def take_tightest(self, required: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``required`` tokens. Return its id and remaining capacity, or None."""
        if self._largest[1] < required:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < required)
        remaining = node - self._leaves
        sequence_id = self._sequences[remaining].pop()
        self._refresh(remaining)
        return sequence_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        max_remaining = remaining if self._sequences[remaining] else 0
        while node and self._largest[node] != max_remaining:
            self._largest[node] = max_remaining
            node, max_remaining = node // 2, max(max_remaining, self._largest[node ^ 1])


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the sequence id assigned to each segment. Sequences are numbered in creation order."""
    tree = _CapacitySegmentTree(capacity)
    num_sequences = 0
    assignments = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for segment_idx, length in zip(order.tolist(), lengths[order].tolist()):
        sequence_id, remaining = tree.take_tightest(length) or (num_sequences, capacity)
        num_sequences = max(num_sequences, sequence_id + 1)
        tree.put(sequence_id, remaining - length)
        assignments[segment_idx] = sequence_id
    return assignments


def _pack_batch(pool: pa.Table, layout: SequenceLayout) -> pa.RecordBatch:
    token_ids, token_offsets = unpack_binary(pool["content"], TOKEN_ID_DTYPE)
    if token_ids.max(initial=0) >= layout.vocabulary_size:
        raise ValueError(f"token id {token_ids.max()} is outside the vocabulary")
    token_ids = np.insert(
        token_ids.astype(layout.dtype), token_offsets[1:], layout.end_id
    )
    doc_lengths = np.diff(token_offsets) + 1

    segments_per_doc = -(-doc_lengths // layout.length)
    doc_indices, doc_offsets = (
        segment_ids(segments_per_doc),
        concat_ranges(0, segments_per_doc) * layout.length,
    )
    lengths = np.minimum(doc_lengths[doc_indices] - doc_offsets, layout.length)
    sequence_ids = best_fit_decreasing(lengths, layout.length)
    order = np.argsort(sequence_ids, kind="stable")
    doc_indices, doc_offsets, lengths, sequence_ids = (
        column[order] for column in (doc_indices, doc_offsets, lengths, sequence_ids)
    )

    first_segment = lengths_to_offsets(np.bincount(sequence_ids))
    cumulative_lengths = lengths_to_offsets(lengths)
    segment_starts = (
        cumulative_lengths[:-1] - cumulative_lengths[first_segment[sequence_ids]]
    )
    num_sequences = len(first_segment) - 1
    input_ids, position_ids = np.zeros((2, num_sequences * layout.length), layout.dtype)
    input_ids[:] = layout.end_id
    output_indices = concat_ranges(
        sequence_ids * layout.length + segment_starts, lengths
    )
    input_ids[output_indices] = token_ids[
        concat_ranges(
            lengths_to_offsets(doc_lengths)[doc_indices] + doc_offsets, lengths
        )
    ]
    position_ids[output_indices] = concat_ranges(0, lengths)

    row_indices = np.arange(num_sequences + 1)
    cu_seqlens = np.insert(segment_starts + lengths, first_segment[:-1], 0).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "n_tokens": np.diff(cumulative_lengths[first_segment]).astype(np.int32),
            "input_ids": pack_binary(input_ids, row_indices * layout.length),
            "position_ids": pack_binary(position_ids, row_indices * layout.length),
            "cu_seqlens": lists(cu_seqlens, first_segment + row_indices),
            "doc_ids": lists(
                pool["doc_id"].take(doc_indices).combine_chunks(), first_segment
            ),
            "doc_offsets": lists(doc_offsets, first_segment),
        }
    )
