"""Compute hourly closes and per-quote returns from a stream of intraday quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from comove.operators.key_ranges import build_key_range_filter
from comove.operators.prices import SERIES_KEYS, from_quotes
from comove.operators.quotes import (
    hourly_closes,
    flag_accepted_quotes,
    merge_close_aggs,
    series_heads,
)
from comove.runtime import materialize
from comove.sources.tables import SCHEMAS
from comove.sources.versioned import VersionedTable
from comove.sources.workspace import Workspace
from comove.streaming.accumulate import upsert_aggregates
from comove.streaming.runner import Schedule


def track_hourly_closes(
    quotes_folder: str, workspace: Workspace, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Upsert ``hourly_closes`` as quotes arrive in any order. Each quote is counted once, even if duplicated or late."""
    closes_table = workspace.table("hourly_closes")
    seen_ids_table = workspace.table("closed_quote_ids")

    def process_batch(prices_df: DataFrame, batch_id: int) -> None:
        closes_df = hourly_closes(
            _deduplicate_quotes(prices_df, seen_ids_table, batch_id)
        )
        upsert_aggregates(
            closes_table,
            closes_df,
            SERIES_KEYS,
            "hour_start",
            merge_close_aggs(),
            batch_id,
        )

    quotes_stream = schedule.arrivals(
        workspace.spark, quotes_folder, SCHEMAS["intraday_quotes"]
    )
    return schedule.start(
        from_quotes(quotes_stream), process_batch, workspace, "hourly_closes"
    )


def emit_quote_returns(
    quotes_folder: str, workspace: Workspace, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Append each quote and its log return to ``quote_returns`` as quotes arrive in id order.

    A quote that is not newer than the latest one in its series goes to ``late_quotes`` instead, so
    emitted rows never need updating.
    """
    returns_table = workspace.table("quote_returns")
    late_table = workspace.table("late_quotes")
    latest_quotes_table = workspace.table("series_heads")
    seen_ids_table = workspace.table("judged_quote_ids")
    output_cols = [
        col("seq").alias("quote_id"),
        *SERIES_KEYS,
        col("ts").alias("quoted_at"),
        "price",
    ]

    def process_batch(prices_df: DataFrame, batch_id: int) -> None:
        previous_quotes_df = latest_quotes_table.read_or(
            series_heads(prices_df.limit(0)), before=batch_id
        )
        flagged_df = materialize(
            flag_accepted_quotes(
                _deduplicate_quotes(prices_df, seen_ids_table, batch_id),
                previous_quotes_df,
            )
        )
        returns_table.append(
            flagged_df.filter("accepted").select(*output_cols, "ret"), batch_id
        )
        late_table.append(
            flagged_df.filter("NOT accepted").select(output_cols), batch_id
        )
        latest_quotes_table.upsert(
            series_heads(flagged_df.filter("accepted")), SERIES_KEYS, batch_id
        )

    quotes_stream = schedule.arrivals(
        workspace.spark, quotes_folder, SCHEMAS["intraday_quotes"]
    )
    return schedule.start(
        from_quotes(quotes_stream), process_batch, workspace, "quote_returns"
    )


def _deduplicate_quotes(
    prices_df: DataFrame, seen_ids_table: VersionedTable, batch_id: int
) -> DataFrame:
    """Return the distinct quotes not seen in earlier micro-batches and append their ids to ``seen_ids_table``.

    Streaming ``dropDuplicates`` would shuffle all duplicates of a quote to one task and, without
    a watermark, keep every id in executor state. Here duplicates are combined before the shuffle, and
    only stored ids within this batch's key ranges are read.
    """
    seen_ids_df = prices_df.select("seq").limit(0)
    if seen_ids_table.commit(before=batch_id):
        seen_ids_df = seen_ids_table.read_or(seen_ids_df, before=batch_id).filter(
            build_key_range_filter(prices_df, "seq")
        )
    new_quotes_df = materialize(
        prices_df.distinct().join(seen_ids_df, "seq", "left_anti")
    )
    seen_ids_table.append(
        new_quotes_df.select("seq").sortWithinPartitions("seq"), batch_id
    )
    return new_quotes_df
