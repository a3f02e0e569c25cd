"""Deduplicate passages across documents using super-k-mer partitioning, keeping the earliest occurrence.

A window's minimiser is the smallest hash among its word n-grams, so equal windows have equal minimisers.
Consecutive windows with the same minimiser form a *run*, known in k-mer counting as a super-k-mer
(Li et al., 2013). Each run is shuffled as one packed string to its minimiser's bucket, where windows are
sorted word by word to find duplicates. Two optimizations keep the buckets small:

- Minimisers are counted first, and runs whose minimiser occurs in no other document are filtered out.
- Hot (skewed) minimisers are not used as bucket keys. Their windows are partitioned by SHA-256 digest, and
  each task locally marks as duplicates the runs and windows it has already emitted for an earlier document.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, count, struct, xxhash64

from comove.llm.arrays import (
    key_change_mask,
    count_per_segment,
    lists,
    to_numpy_columns,
    lengths_to_offsets,
    segment_ids,
    pack_binary,
    concat_ranges,
    find_runs,
    make_struct_array,
)
from comove.llm.batches import configure_arrow_batch_size
from comove.llm.columns import id_to_rank, select_with_results
from comove.llm.joins import SkewSpec, lookup_join, salted_join
from comove.llm.scratch import ScratchDirectory
from comove.llm.words import WordSpans, ngram_hashes
from comove.runtime import materialize

_MINIMISER_WORDS = 10
# Repetitive text can have the same minimiser throughout, so cap the number of windows per run.
_MAX_RUN_LENGTH = 128
_MAX_CACHED_RUNS = 50_000
_ROWS_PER_BATCH = 10_000

# Documents are keyed by id rank and text hash. The hash distinguishes rows that share an id.
_DOCUMENT_KEYS = ["rank", "text_hash"]
_RUN_SCHEMA = "rank long, text_hash long, start int, windows int"
_PACKED_RUN_SCHEMA = "rank long, text_hash long, starts array<int>, windows int, bucket long, packed binary, crowded boolean"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, crowd: int = 256
) -> DataFrame:
    """Remove duplicate passages from ``text``, and add ``n_words``, ``n_removed`` and ``removed``.

    A word is removed if it lies in a window of ``window`` words that also occurs in a document with a smaller
    ``doc_id``. Windows are matched on the original input, without normalization. Each word is removed with its
    trailing whitespace; all other text is preserved. ``removed`` lists the word positions as ``start`` and
    exclusive ``stop``. A minimiser with more than ``crowd`` runs is treated as a hot key, which only affects
    performance.

    Null texts and texts shorter than a window are unchanged. Duplicates within a document, or between rows
    that share an id, are ignored. Rows with a null id rank last, so passages they share with any row that
    has an id are removed from them.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    configure_arrow_batch_size(docs.sparkSession)
    key_exprs = {"rank": id_to_rank("doc_id"), "text_hash": xxhash64("text")}
    texts = docs.select(
        *(key.alias(name) for name, key in key_exprs.items()),
        col("text").cast("binary"),
    )

    with ScratchDirectory(docs.sparkSession, "substrings") as scratch:
        all_runs = scratch.table(
            texts.mapInArrow(
                partial(_find_runs, window), f"{_RUN_SCHEMA}, minimiser long"
            )
        )
        shared_minimisers = scratch.table(
            all_runs.groupBy("minimiser")
            .agg(
                (F.min("rank") < F.max("rank")).alias("shared"),
                count("*").alias("n_runs"),
            )
            .filter("shared")
        )
        run_struct = struct(
            "start", "windows", "minimiser", (col("n_runs") > crowd).alias("crowded")
        )
        candidate_runs = salted_join(
            all_runs, shared_minimisers, ["minimiser"], SkewSpec("n_runs", "rank")
        ).groupBy(_DOCUMENT_KEYS)
        candidate_runs = candidate_runs.agg(collect_set(run_struct).alias("runs"))
        duplicate_runs = scratch.table(
            texts.join(candidate_runs.hint("merge"), _DOCUMENT_KEYS)
            .mapInArrow(partial(_pack_runs, window), _PACKED_RUN_SCHEMA)
            .repartition("bucket")
            .sortWithinPartitions("bucket", "packed", "rank")
            .mapInArrow(partial(_find_duplicate_runs, window), _RUN_SCHEMA)
        )
        span = struct(
            "start", (col("start") + col("windows") + window - 1).alias("stop")
        )
        spans = materialize(
            duplicate_runs.groupBy(_DOCUMENT_KEYS).agg(collect_set(span).alias("spans"))
        )

    joined, matched = lookup_join(docs, spans, **key_exprs)
    schema = "text string, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"
    cleaned = arrow_udf(_remove_spans, schema)("text", matched.spans)
    return select_with_results(
        joined,
        docs,
        **{name: cleaned[name] for name in ("text", "n_words", "n_removed", "removed")},
    )


def _find_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    width = min(_MINIMISER_WORDS, (window + 1) // 2)
    for batch in batches:
        words = WordSpans(batch["text"])
        positions, windows_per_text = words.windows(window)
        minimisers = _sliding_minimum(
            ngram_hashes(words.hashes(), width), window - width + 1
        )[positions]
        text_idx = segment_ids(windows_per_text)
        _, run_lengths = find_runs(key_change_mask(text_idx, minimisers))
        run_starts, run_lengths = find_runs(
            concat_ranges(0, run_lengths) % _MAX_RUN_LENGTH == 0
        )
        runs = _build_run_batch(
            batch,
            text_idx[run_starts],
            positions[run_starts] - words.first[text_idx[run_starts]],
            run_lengths,
        )
        yield runs.append_column("minimiser", pa.array(minimisers[run_starts]))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _build_run_batch(
    documents: pa.RecordBatch,
    row_idx: np.ndarray,
    starts: np.ndarray,
    n_windows: np.ndarray,
) -> pa.RecordBatch:
    columns = {name: documents[name].take(row_idx) for name in _DOCUMENT_KEYS}
    return pa.record_batch(
        columns
        | {"start": starts.astype(np.int32), "windows": n_windows.astype(np.int32)}
    )


def _pack_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    types = {
        "rank": "int64",
        "text_hash": "int64",
        "starts": pa.list_(pa.int32()),
        "windows": "int32",
    }
    schema = pa.schema(
        types | {"bucket": "int64", "packed": "binary", "crowded": "bool"}
    )
    for rows in batched(_iter_packed_runs(window, batches), _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), schema)


def _iter_packed_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield shuffle rows for a task's candidate runs. Known duplicates have a null ``packed`` payload."""
    first_seen_rank: dict[bytes, int] = {}
    previous_key = None
    for document in (row for batch in batches for row in batch.to_pylist()):
        rank, text_hash = doc_key = document["rank"], document["text_hash"]
        if doc_key == previous_key:
            continue
        previous_key = doc_key
        if len(first_seen_rank) > _MAX_CACHED_RUNS:
            first_seen_rank.clear()
        words = document["text"].split()
        starts_by_digest = defaultdict(list)
        for start, n_windows, minimiser, is_hot in map(dict.values, document["runs"]):
            packed = b" ".join(words[start : start + n_windows + window - 1])
            if not is_hot:
                yield *doc_key, [start], n_windows, minimiser, packed, False
            elif first_seen_rank.setdefault(packed, rank) < rank:
                yield *doc_key, [start], n_windows, rank ^ text_hash, None, True
            else:
                for position in range(start, start + n_windows):
                    starts_by_digest[
                        hashlib.sha256(
                            b" ".join(words[position : position + window])
                        ).digest()
                    ].append(position)
        duplicate_starts = []
        for digest, starts in starts_by_digest.items():
            if first_seen_rank.setdefault(digest, rank) < rank:
                duplicate_starts += starts
            else:
                yield *doc_key, starts, 1, int.from_bytes(
                    digest[:8], signed=True
                ), digest[8:], True
        if duplicate_starts:
            yield *doc_key, duplicate_starts, 1, rank ^ text_hash, None, True


def _find_duplicate_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate runs from sorted buckets, buffering only the distinct runs of an incomplete bucket."""
    buffered = []
    for batch in batches:
        runs = pa.concat_batches([*buffered, batch])
        is_duplicate = _duplicate_run_mask(runs)
        duplicates = runs.filter(is_duplicate)
        row_idx = pc.list_parent_indices(duplicates["starts"]).to_numpy()
        yield _build_run_batch(
            duplicates,
            row_idx,
            duplicates["starts"].flatten().to_numpy(),
            duplicates["windows"].to_numpy()[row_idx],
        )
        distinct_runs = runs.filter(~is_duplicate)
        in_last_bucket = pc.equal(distinct_runs["bucket"], runs["bucket"][-1])
        yield _find_duplicate_windows(
            window, distinct_runs.filter(pc.invert(in_last_bucket))
        )
        buffered = [distinct_runs.filter(in_last_bucket)]
    yield from (
        _find_duplicate_windows(window, last_bucket) for last_bucket in buffered
    )


def _duplicate_run_mask(runs: pa.RecordBatch) -> np.ndarray:
    """Flag runs that were marked as duplicates before the shuffle or equal a run with a smaller rank."""
    packed = runs["packed"]
    payload_changed = (
        pc.not_equal(packed[1:], packed[:-1])
        .fill_null(True)
        .to_numpy(zero_copy_only=False)
    )
    return _exceeds_group_min_rank(
        runs["rank"].to_numpy(), np.append(True, payload_changed)
    ) | np.asarray(packed.is_null())


def _exceeds_group_min_rank(
    ranks: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    group_starts, group_sizes = find_runs(is_group_start)
    return ranks > np.repeat(np.minimum.reduceat(ranks, group_starts), group_sizes)


def _find_duplicate_windows(
    window: int, distinct_runs: pa.RecordBatch
) -> pa.RecordBatch:
    """Sort the windows of complete buckets and return the runs of windows that also occur at a smaller rank."""
    buckets, is_hot = to_numpy_columns(distinct_runs, "bucket", "crowded")
    _, bucket_sizes = find_runs(key_change_mask(buckets))
    distinct_runs = distinct_runs.filter(
        np.repeat(bucket_sizes > 1, bucket_sizes) & ~is_hot
    )
    ranks = distinct_runs["rank"].to_numpy()
    run_starts = distinct_runs["starts"].flatten().to_numpy()

    words = WordSpans(distinct_runs["packed"])
    positions, windows_per_run = words.windows(window)
    run_idx = segment_ids(windows_per_run)
    word_ids = np.pad(words.numbered()[0], (0, window))
    windows = (
        sliding_window_view(word_ids, window)[positions]
        .view(f"V{word_ids.itemsize * window}")
        .ravel()
    )
    order = np.argsort(windows)
    duplicate_idx = np.sort(
        order[
            _exceeds_group_min_rank(
                ranks[run_idx[order]], key_change_mask(windows[order])
            )
        ]
    )

    run_idx, window_starts = (
        run_idx[duplicate_idx],
        (run_starts[run_idx] + positions - words.first[run_idx])[duplicate_idx],
    )
    group_starts, group_sizes = find_runs(
        key_change_mask(run_idx, window_starts - np.arange(len(window_starts)))
    )
    return _build_run_batch(
        distinct_runs, run_idx[group_starts], window_starts[group_starts], group_sizes
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = WordSpans(texts)
    word_offsets = words.first[pc.list_parent_indices(spans).to_numpy()]
    start_counts, stop_counts = (
        np.bincount(word_offsets + boundary.to_numpy(), minlength=len(words.starts) + 1)
        for boundary in spans.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - stop_counts)[:-1] > 0

    text_idx = segment_ids(words.counts)
    starts, lengths = find_runs(key_change_mask(text_idx, is_removed))
    starts, stops = starts[is_removed[starts]], (starts + lengths)[is_removed[starts]]
    text_idx = text_idx[starts]
    byte_starts = words.starts[starts]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(words.data))[stops], words.bounds[text_idx + 1]
        )
        - byte_starts
    )
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))

    cleaned = pack_binary(
        np.delete(words.data, concat_ranges(byte_starts, byte_lengths)),
        words.bounds - lengths_to_offsets(byte_lengths)[span_offsets],
    )
    removed_spans = make_struct_array(
        start=starts - words.first[text_idx], stop=stops - words.first[text_idx]
    )
    return make_struct_array(
        text=pc.if_else(texts.is_null(), None, cleaned.view(pa.string())),
        n_words=words.counts,
        n_removed=count_per_segment(is_removed, words.first),
        removed=lists(removed_spans, span_offsets),
    )
