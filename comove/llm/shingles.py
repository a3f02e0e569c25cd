"""Build the text-by-shingle incidence matrix, pruned to the entries that can contribute to a similar pair.

The matrix is partitioned into row and column blocks. Each row block sends its per-shingle document
frequencies to each column block in one packed message, and receives global counts for the shared shingles.
This limits skew: a shingle present in every text adds one entry per row block to its column block, not one per text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from comove.llm.arrays import (
    key_change_mask,
    count_per_segment,
    lists,
    lengths_to_offsets,
    segment_ids,
    pack_binary,
    concat_ranges,
    find_runs,
    unpack_binary,
)
from comove.llm.batches import BATCH_BYTES
from comove.llm.words import WordSpans, ngram_hashes

_TEXT_BYTES_PER_COLUMN_BLOCK = 12 * 1024 * 1024
_MESSAGE_SCHEMA = "row_block long, column_block long, tags binary, counts binary"
_UINT32_DTYPE = "<u4"


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
    words = WordSpans(pc.ascii_lower(texts))
    # Pad with zero hashes so that a non-empty text shorter than the shingle width yields one shingle.
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.first[1:], padding), 0)
    counts = np.maximum(words.counts + padding - width + 1, 0)
    shingles = ngram_hashes(hashes, width)[
        concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = key_change_mask(segment_ids(counts), shingles)
    return shingles[distinct_mask], lengths_to_offsets(
        count_per_segment(distinct_mask, offsets)
    )


def row_block(node: Column, text_bytes: Column) -> Column:
    """Group adjacent rows into blocks of a few megabytes, using each block's first node as its id."""

    @arrow_udf("long")
    def assign_block_ids(nodes: pa.Array, sizes: pa.Array) -> pa.Array:
        block_starts, block_lengths = find_runs(
            key_change_mask(lengths_to_offsets(sizes.to_numpy())[:-1] // BATCH_BYTES)
        )
        return nodes.take(np.repeat(block_starts, block_lengths))

    return assign_block_ids(node, text_bytes)


def find_shared_shingles(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Replace ``row_block``, ``bytes`` and ``text`` with ``size``, ``shingles`` and ``prefix``.

    The input must be materialized and deduplicated. ``shingles`` is sorted by ascending document frequency
    and omits shingles unique to the text, since they cannot contribute to any overlap. Two similar texts
    share a shingle within their first ``prefix`` entries (prefix filtering; Bayardo et al., 2007).
    The list is empty if a text has too few shared shingles to reach the similarity threshold.
    """
    spark = texts.sparkSession
    passthrough_cols = texts.drop("row_block", "bytes", "text").columns
    total_bytes = texts.agg(F.sum("bytes")).first()[0] or 0
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_column_blocks = max(
        n_partitions, math.ceil(total_bytes / _TEXT_BYTES_PER_COLUMN_BLOCK)
    )

    def to_count_keys(shingles: np.ndarray) -> np.ndarray:
        """Pack the column block and a 32-bit tag into one key. Collisions can only overestimate frequencies."""
        return (shingles >> 32) % n_column_blocks << 32 | shingles & 0xFFFFFFFF

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["row_block"].to_numpy()
            for start, length in zip(*find_runs(key_change_mask(block_ids))):
                shingles, _ = shingle_sets(batch["text"].slice(start, length), width)
                keys, counts = np.unique(to_count_keys(shingles), return_counts=True)
                group_starts, sizes = find_runs(key_change_mask(keys >> 32))
                yield _build_messages(
                    np.full(len(group_starts), block_ids[start]),
                    keys[group_starts] >> 32,
                    keys,
                    counts,
                    sizes,
                )

    def prune_row_block(rows: pa.Table, block_counts: pa.Table) -> pa.Table:
        shingles, offsets = shingle_sets(rows["text"], width)
        tags, tag_offsets = unpack_binary(block_counts["tags"], _UINT32_DTYPE)
        keys = (
            np.repeat(
                block_counts["column_block"].to_numpy() << 32, np.diff(tag_offsets)
            )
            | tags
        )
        count_idx = (
            pc.index_in(to_count_keys(shingles), pa.array(keys))
            .fill_null(-1)
            .to_numpy()
        )
        frequency = np.append(
            unpack_binary(block_counts["counts"], _UINT32_DTYPE)[0], 1
        )[count_idx]
        shingle_cols = _sort_shingles_by_frequency(
            shingles, offsets, frequency, threshold
        )
        return pa.table({name: rows[name] for name in passthrough_cols} | shingle_cols)

    partial_counts = texts.select("row_block", "text").mapInArrow(
        emit_partial_counts, _MESSAGE_SCHEMA
    )
    global_counts = partial_counts.groupBy("column_block").applyInArrow(
        _aggregate_tag_counts, _MESSAGE_SCHEMA
    )
    cogrouped = texts.groupBy("row_block").cogroup(global_counts.groupBy("row_block"))
    schema = f"{texts.select(passthrough_cols).schema.toDDL()}, size long, shingles array<long>, prefix int"
    return cogrouped.applyInArrow(prune_row_block, schema)


def _build_messages(
    row_blocks: np.ndarray,
    column_blocks: np.ndarray,
    tags: np.ndarray,
    counts: np.ndarray,
    sizes: np.ndarray,
) -> pa.RecordBatch:
    offsets = lengths_to_offsets(sizes)
    columns = {
        "row_block": row_blocks,
        "column_block": column_blocks,
        "tags": pack_binary(tags.astype(_UINT32_DTYPE), offsets),
        "counts": pack_binary(
            np.minimum(counts, np.iinfo(_UINT32_DTYPE).max).astype(_UINT32_DTYPE),
            offsets,
        ),
    }
    return pa.record_batch(columns).filter(sizes > 0)


def _aggregate_tag_counts(messages: pa.Table) -> pa.Table:
    """Return one column block's messages with global counts, keeping only tags that occur more than once."""
    tags, offsets = unpack_binary(messages["tags"], _UINT32_DTYPE)
    counts, _ = unpack_binary(messages["counts"], _UINT32_DTYPE)
    # Sorting tags with their positions in the low bits is several times faster than argsort.
    sorted_keys = np.sort(tags.astype(np.int64) << 32 | np.arange(len(tags)))
    order = sorted_keys & 0xFFFFFFFF
    group_starts, group_sizes = find_runs(key_change_mask(sorted_keys >> 32))
    totals = np.empty(len(tags), np.int64)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], group_starts, dtype=np.int64), group_sizes
    )
    is_shared = totals > 1
    block_ids = (messages[name].to_numpy() for name in ("row_block", "column_block"))
    return pa.table(
        _build_messages(
            *block_ids,
            tags[is_shared],
            totals[is_shared],
            count_per_segment(is_shared, offsets),
        )
    )


def _sort_shingles_by_frequency(
    shingles: np.ndarray,
    offsets: np.ndarray,
    frequency: np.ndarray,
    threshold: Fraction,
) -> dict:
    sizes = np.diff(offsets)
    n_shared = count_per_segment(frequency > 1, offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    is_candidate = (sizes > 0) & (n_shared >= min_overlap)
    shared_idx = np.flatnonzero((frequency > 1) & np.repeat(is_candidate, sizes))
    # Each set is already sorted by hash, so a stable sort breaks ties consistently across texts.
    order = np.argsort(
        segment_ids(n_shared * is_candidate) << 32 | frequency[shared_idx],
        kind="stable",
    )
    return {
        "size": sizes,
        "shingles": lists(
            shingles[shared_idx[order]], lengths_to_offsets(n_shared * is_candidate)
        ),
        "prefix": ((n_shared - min_overlap + 1) * is_candidate).astype(np.int32),
    }
