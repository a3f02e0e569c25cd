"""Incremental training of online models on batches of precomputed feature rows.

A *learner* is a product's state: its model, if one has been trained, and a buffer of pending rows. Many learners
are updated in lockstep. Most of a row is the market (futures) block; on dates where all rows share the same
block, it is broadcast and only the products' own returns are shuffled. Other rows are shuffled in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comove.numerics import online
from comove.numerics.arrays import as_matrix
from comove.operators.cohorts import cohort_size
from comove.operators.training import WEIGHT_FIELDS, model_from_record, model_to_record
from comove.runtime import (
    ROW_OVERHEAD_BYTES,
    fits_broadcast,
    materialize,
    estimate_num_partitions,
)

# Pending rows are serialized as the bytes of a matrix whose columns are the day, the label and the features.
_LEARNER_SCHEMA = f"symbol string, learned boolean, pending_rows bigint, waiting binary, last_day int, {WEIGHT_FIELDS}"
_INITIAL_LEARNER_STATE = {"waiting": b"", "last_day": None, "n_seen": 0}
# Groups are hash partitioned, which only balances the load if each task gets several.
_GROUPS_PER_TASK = 8


class _MarketBlocks(NamedTuple):
    """Days in ascending order and the market block shared by all rows of each day."""

    days: np.ndarray
    values: np.ndarray


def create_empty_learners(spark: SparkSession) -> DataFrame:
    schema = StructType.fromDDL(_LEARNER_SCHEMA)
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def update_learners(
    learners: DataFrame, rows: DataFrame, lags: int, num_features: int, batch_size: int
) -> DataFrame:
    """Return the updated learner for each product in ``rows``; ``learned`` flags those that trained on any rows.

    ``rows`` are ``(symbol, date, features, y)`` with ``num_features`` features; the first ``lags`` are the product's own.
    """
    spark = rows.sparkSession
    schema = StructType.fromDDL(_LEARNER_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    dated_rows = rows.where(col("date").isNotNull()).select(
        "symbol", unix_date("date").alias("day"), "y", "features"
    )
    day_stats = materialize(_summarize_days(dated_rows, lags, num_features))
    row_count, day_count = day_stats.agg(
        coalesce(F.sum("rows"), lit(0)), count("*")
    ).first()

    blocks = _MarketBlocks(np.empty(0), np.empty((0, num_features - lags)))
    if fits_broadcast(spark, day_count * (8 * num_features + ROW_OVERHEAD_BYTES)):
        dated_rows, blocks = _split_market_blocks(
            dated_rows, day_stats.where("alike"), lags, num_features
        )
    broadcast_blocks = spark.sparkContext.broadcast(blocks)
    learners_per_cohort = cohort_size(
        day_count + online.warmup_size(batch_size), num_features
    )

    def update_group(incoming: pa.Table, stored: pa.Table) -> pa.Table:
        if not incoming.num_rows:
            return arrow_schema.empty_table()
        matched = stored.filter(pc.is_in(stored["symbol"], incoming["symbol"].unique()))
        learners_by_symbol = {
            learner["symbol"]: learner for learner in matched.to_pylist()
        }
        products = (
            (
                learners_by_symbol.get(
                    symbol, _INITIAL_LEARNER_STATE | {"symbol": symbol}
                ),
                matrix,
            )
            for symbol, matrix in _group_by_product(
                incoming, broadcast_blocks.value, lags, num_features
            )
        )
        cohorts = (
            _update_cohort(cohort, batch_size)
            for cohort in batched(products, learners_per_cohort)
        )
        return pa.concat_tables(
            pa.Table.from_pylist(records, arrow_schema) for records in cohorts
        )

    num_partitions = estimate_num_partitions(spark, row_count, 1)
    group_id = pmod(xxhash64("symbol"), lit(num_partitions * _GROUPS_PER_TASK))
    incoming, stored = (
        df.withColumn("group", group_id)
        .repartition(num_partitions, "group")
        .groupBy("group")
        for df in (dated_rows, learners)
    )
    return incoming.cogroup(stored).applyInArrow(update_group, schema)


def _summarize_days(rows: DataFrame, lags: int, num_features: int) -> DataFrame:
    """Return each day's row count (``rows``), a market ``block`` and whether all rows share it (``alike``)."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if set(pc.list_value_length(batch["features"]).unique().to_pylist()) - {
                num_features
            }:
                raise ValueError(f"every row must have {num_features} features")
            blocks = as_matrix(batch["features"])[:, lags:]
            _, first_indices, day_indices, counts = np.unique_all(
                batch["day"].to_numpy()
            )
            mismatch_counts = np.bincount(
                day_indices, (blocks != blocks[first_indices][day_indices]).any(axis=1)
            )
            yield batch.take(first_indices).append_column("rows", counts).append_column(
                "alike", mismatch_counts == 0
            )

    schema = "day int, features array<double>, rows bigint, alike boolean"
    partial_stats = rows.select("day", "features").mapInArrow(summarize, schema)
    block = F.slice("features", lags + 1, num_features - lags)
    is_shared = bool_and("alike") & (F.min(block) == F.max(block))
    return partial_stats.groupBy("day").agg(
        F.sum("rows").alias("rows"),
        F.min(block).alias("block"),
        is_shared.alias("alike"),
    )


def _split_market_blocks(
    rows: DataFrame, days: DataFrame, lags: int, num_features: int
) -> tuple[DataFrame, _MarketBlocks]:
    """Strip the market block from rows on the given ``days``, returning all rows and the extracted blocks."""
    block_table = days.select("day", "block").toArrow().sort_by("day")
    blocks = _MarketBlocks(
        block_table["day"].to_numpy(),
        as_matrix(block_table["block"]).reshape(len(block_table), num_features - lags),
    )
    flagged = rows.join(broadcast(days.select("day", "alike")), "day", "left")
    features = when(col("alike"), F.slice("features", 1, lags)).otherwise(
        col("features")
    )
    return flagged.select("symbol", "day", "y", features.alias("features")), blocks


def _group_by_product(
    rows: pa.Table, blocks: _MarketBlocks, lags: int, num_features: int
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each symbol with its full-width rows in the pending-row layout, deduplicated and sorted by day."""
    symbols = rows["symbol"].combine_chunks().dictionary_encode(null_encoding="encode")
    symbol_ids = symbols.indices.to_numpy()
    days = rows["day"].to_numpy()
    labels = rows["y"].to_numpy()
    lengths = pc.list_value_length(rows["features"]).to_numpy()
    values = pc.list_flatten(rows["features"]).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    indices_by_symbol = np.split(
        np.argsort(symbol_ids, kind="stable"), np.cumsum(np.bincount(symbol_ids))[:-1]
    )
    for symbol, indices in zip(symbols.dictionary.to_pylist(), indices_by_symbol):
        indices = indices[np.unique(days[indices], return_index=True)[1]]
        matrix = np.empty((len(indices), 2 + num_features))
        is_full_width = lengths[indices] == num_features
        matrix[:, 0], matrix[:, 1] = days[indices], labels[indices]
        matrix[:, 2 : 2 + lags] = values[offsets[indices, None] + np.arange(lags)]
        matrix[is_full_width, 2 + lags :] = values[
            offsets[indices[is_full_width], None] + np.arange(lags, num_features)
        ]
        matrix[~is_full_width, 2 + lags :] = blocks.values[
            np.searchsorted(blocks.days, days[indices[~is_full_width]])
        ]
        yield symbol, matrix


def _update_cohort(
    cohort: Sequence[tuple[dict[str, Any], np.ndarray]], batch_size: int
) -> list[dict[str, Any]]:
    """Buffer incoming rows newer than each learner's latest day, then train on the full batches."""
    models, train_rows, remaining_rows = [], [], []
    for learner, incoming in cohort:
        pending = np.frombuffer(learner["waiting"]).reshape(-1, incoming.shape[1])
        latest_day = pending[-1, 0] if len(pending) else learner["last_day"]
        queue = np.vstack(
            [
                pending,
                (
                    incoming
                    if latest_day is None
                    else incoming[incoming[:, 0] > latest_day]
                ),
            ]
        )
        model = None if learner["last_day"] is None else model_from_record(learner)
        train_count = (
            len(queue) - len(queue) % batch_size
            if model
            else online.rows_in_full_batches(len(queue), batch_size)
        )
        models.append(model)
        train_rows.append(queue[:train_count])
        remaining_rows.append(queue[train_count:])

    models = online.train_all(
        models,
        [(rows[:, 2:], rows[:, 1]) for rows in train_rows],
        [batch_size] * len(cohort),
    )
    return [
        learner
        | {
            "learned": len(rows) > 0,
            "pending_rows": len(pending),
            "waiting": pending.tobytes(),
        }
        | (model_to_record(model) | {"last_day": int(rows[-1, 0])} if len(rows) else {})
        for (learner, _), model, rows, pending in zip(
            cohort, models, train_rows, remaining_rows
        )
    ]
