"""Sharding by vector bin packing (the dot-product heuristic of Panigrahy et al., 2011).

An item is a group of identical texts, and its load is its fraction of the total bytes, tokens and rows. Each
item is greedily assigned to the shard whose remaining capacity has the highest dot product with its load.
The heuristic is sequential, so items are processed in rounds of similar load (*waves*). Each wave is
hash-partitioned into bounded buckets (*lanes*), which are packed in parallel and each get an equal share of
the capacity left by earlier waves.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from comove.llm.arrays import to_numpy_columns
from comove.llm.columns import (
    unused_column_prefix,
    text_digest,
    text_or_empty,
    select_with_results,
    word_count,
)
from comove.llm.joins import SkewSpec, lookup_join
from comove.llm.scratch import ScratchDirectory
from comove.runtime import ROW_OVERHEAD_BYTES, materialize

RECORD_OVERHEAD_BYTES = 16
_LOAD_COLUMNS = ("bytes", "tokens", "rows")
# An item is large if fewer than this many items of its size would fill a lane's share of a shard.
_LARGE_ITEMS_PER_SHARD = 16
# Among the other items, every Nth is placed last to even out shard sizes in bytes.
_HOLDBACK_INTERVAL = 8


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    token_count: Column | None = None,
    lane_items: int = 32_768,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (the row's consecutive, zero-based index within its shard).

    ``size`` is the text's UTF-8 length plus a per-record overhead. Shards are balanced primarily by size, then
    by ``token_count`` (word count by default) and row count. Identical texts share a shard unless they would
    exceed its capacity by more than one document, in which case the group is split by id. Slots are ordered by
    hash, so row order is pseudorandom but deterministic. Each task packs about ``lane_items`` groups at a time.

    Null and empty texts form one group, and null token counts are treated as 0. Rows with the same id (including
    null) and text get adjacent slots in one shard. Ties go to the lowest shard id; shards may be empty.
    """
    if num_shards < 1 or lane_items < 4 * num_shards:
        raise ValueError(
            "there must be a shard, and lanes must hold at least four items per shard"
        )
    prefix = unused_column_prefix(docs)
    size = octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
    helper_cols = {
        "group": text_digest(),
        "draw": xxhash64("doc_id", "text"),
        "bytes": size,
    }
    keyed_df = docs.withColumns(
        {prefix + name: column for name, column in helper_cols.items()}
    )
    group_key, row_hash, size = (col(prefix + name) for name in helper_cols)

    with ScratchDirectory(docs.sparkSession, "sharding") as scratch:
        token_count = (
            word_count()
            if token_count is None
            else coalesce(token_count.cast("long"), lit(0))
        )
        loads_df = keyed_df.select(
            group_key,
            row_hash,
            size.alias("bytes"),
            token_count.alias("tokens"),
            lit(1).alias("rows"),
        )
        loads_df = scratch.table(loads_df)
        totals = {
            name: total or 1
            for name, total in loads_df.agg(*_sum_loads()).first().asDict().items()
        }
        item_keys = {
            "group": group_key,
            "piece": pmod(
                row_hash,
                _split_count(loads_df, group_key, totals["bytes"] / num_shards),
            ),
        }
        items_df = loads_df.groupBy(
            *(key.alias(name) for name, key in item_keys.items())
        ).agg(*_sum_loads())
        normalized_df = items_df.withColumns(
            {name: col(name) / total for name, total in totals.items()}
        )
        assignments_df = materialize(
            _assign_items_to_shards(normalized_df, num_shards, lane_items, scratch)
        )
        item_skew = SkewSpec(col("rows") * totals["rows"], row_hash)

        # Number rows within hash buckets so that no task has to sort an entire shard.
        num_buckets = math.isqrt(totals["rows"] // num_shards) + 1
        bucket = pmod(row_hash, lit(num_buckets))
        loads_df, assignment = lookup_join(
            loads_df, assignments_df, item_skew, **item_keys
        )
        bucket_counts_df = loads_df.groupBy(
            assignment.shard.alias("shard"), bucket.alias("cell")
        ).count()
        preceding_rows = F.sum("count").over(
            Window.partitionBy("shard").orderBy("cell")
        ) - col("count")
        bucket_offsets_df = materialize(
            bucket_counts_df.withColumn("slot", preceding_rows)
        )

    joined_df, assignment = lookup_join(
        keyed_df, assignments_df, item_skew, **item_keys
    )
    bucket_skew = SkewSpec(
        "count", row_hash, table_bytes=num_shards * num_buckets * ROW_OVERHEAD_BYTES
    )
    joined_df, bucket_offset = lookup_join(
        joined_df, bucket_offsets_df, bucket_skew, shard=assignment.shard, cell=bucket
    )
    slot = (
        bucket_offset.slot
        + row_number().over(
            Window.partitionBy(assignment.shard, bucket).orderBy(row_hash)
        )
        - 1
    )
    return select_with_results(
        joined_df, docs, size=size, shard=assignment.shard, slot=slot
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _sum_loads() -> list[Column]:
    return [F.sum(name).alias(name) for name in _LOAD_COLUMNS]


def _split_count(loads_df: DataFrame, group_key: Column, capacity: float) -> Column:
    """Return the number of splits per group. Oversized groups get splits of about half a shard each.

    There are fewer oversized groups than shards, so they are safe to collect.
    """
    oversized_df = (
        loads_df.groupBy(group_key)
        .agg(*_sum_loads())
        .filter(col("bytes") * (1 - 1 / col("rows")) > capacity)
    )
    split_counts = oversized_df.select(
        group_key, ceil(2 * col("bytes") / capacity)
    ).collect()
    return coalesce(
        *(when(group_key == digest, count) for digest, count in split_counts), lit(1)
    )


def _assign_items_to_shards(
    items_df: DataFrame, num_shards: int, lane_items: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return each item's ``group``, ``piece``, fraction of total ``rows`` and assigned ``shard``.

    The first wave holds loads above ``1 / lane_items``. Each later wave covers a load range narrow enough that
    its largest item is still small relative to a lane's share of a shard.
    """
    depth = log(
        max(2.0, lane_items / (8 * num_shards)),
        1 / (greatest(*_LOAD_COLUMNS) * lane_items),
    )
    items_df = scratch.table(items_df.withColumn("wave", greatest(ceil(depth), lit(0))))
    remaining_capacity = np.full((num_shards, len(_LOAD_COLUMNS)), 1 / num_shards)
    wave_dfs = [items_df.filter(lit(False)).withColumn("shard", lit(0))]
    for wave, count in sorted(items_df.groupBy("wave").count().collect()):
        num_lanes = math.ceil(count / lane_items) if wave else 1
        wave_dfs.append(
            scratch.table(
                _pack_lanes(
                    items_df.filter(col("wave") == wave),
                    num_lanes,
                    remaining_capacity / num_lanes,
                )
            )
        )
        for shard, *load in (
            wave_dfs[-1].groupBy("shard").agg(*_sum_loads_exactly()).collect()
        ):
            remaining_capacity[shard] -= np.array(load, float)
    return reduce(
        DataFrame.union,
        (wave_df.select("group", "piece", "rows", "shard") for wave_df in wave_dfs),
    )


def _sum_loads_exactly() -> list[Column]:
    """Sum loads as decimals so that totals are order-independent and tie-breaking is deterministic."""
    return [F.sum(col(name).cast("decimal(28,24)")) for name in _LOAD_COLUMNS]


def _pack_lanes(items_df: DataFrame, num_lanes: int, capacity: np.ndarray) -> DataFrame:
    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("group", "ascending"), ("piece", "ascending")])
        loads = np.column_stack(to_numpy_columns(lane, *_LOAD_COLUMNS))
        order = _placement_order(loads, len(capacity))
        # Subtract the capacity this lane cannot fill evenly from all shards so that they end up balanced.
        spare_capacity = (capacity.sum(axis=0) - loads.sum(axis=0)) / len(capacity)
        return lane.take(order).append_column(
            "shard", [select_best_shards(loads[order], capacity - spare_capacity)]
        )

    bucketed_df = items_df.select(
        "group",
        "piece",
        *_LOAD_COLUMNS,
        pmod(xxhash64("group", "piece"), lit(num_lanes)).alias("lane"),
    )
    return bucketed_df.groupBy("lane").applyInArrow(
        pack_lane, bucketed_df.withColumn("shard", lit(None).cast("int")).schema
    )


def _placement_order(loads: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the placement order for shuffled items: large items, most others in input order, then held-back items.

    Sorting everything by size would leave only tiny texts to fill the last bytes, skewing row counts towards a
    few shards. Only the large and held-back items are therefore sorted by descending size.
    """
    is_large = (loads * num_shards * _LARGE_ITEMS_PER_SHARD > loads.sum(axis=0)).any(
        axis=1
    )
    is_held_back = ~is_large & (np.arange(len(loads)) % _HOLDBACK_INTERVAL == 0)
    return np.lexsort(
        (-loads[:, 0] * (is_large | is_held_back), is_held_back, ~is_large)
    )


def select_best_shards(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each load to the shard with the highest dot product among those with enough free bytes.

    If no shard has enough, fall back to the one with the most free bytes.
    """
    capacity = capacity.copy()
    free_bytes = capacity[:, 0]
    assignments = np.empty(len(loads), np.int32)
    for i, load in enumerate(loads):
        shard = np.where(free_bytes >= load[0], capacity @ load, -np.inf).argmax()
        if free_bytes[shard] < load[0]:
            shard = free_bytes.argmax()
        capacity[shard] -= load
        assignments[i] = shard
    return assignments
