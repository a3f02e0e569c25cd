"""Rerun the refresh pipeline whenever new invoices or futures prices arrive."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from comove.operators import pricing
from comove.operators.key_ranges import build_key_range_filter
from comove.plans.export import Export, restate_prices
from comove.plans.refresh import RefreshOptions, run_stages
from comove.sources.tables import SCHEMAS
from comove.sources.workspace import Workspace
from comove.streaming.accumulate import upsert_aggregates
from comove.streaming.invoices import PRICED_COLUMNS
from comove.streaming.runner import Schedule


def start_streaming_refresh(
    headers_folder: str,
    lines_folder: str,
    futures_folder: str,
    workspace: Workspace,
    initial_history: DataFrame | str | None = None,
    options: RefreshOptions = RefreshOptions(),
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Run the refresh once per micro-batch, resuming from the stored models.

    Every month and item affected by a batch is restated from a running sum and count, regardless of age.
    The history is therefore independent of how invoices were delivered, and ``options.restate_months`` is
    ignored. The stream must include all invoices dated on or after ``options.since``; earlier months keep the
    prices from ``initial_history``. Lines are buffered only until their header arrives.
    """
    headers_table = workspace.table("received/invoice_headers")
    futures_table = workspace.table("received/futures_prices")
    pending_table = workspace.table("received/waiting_lines")
    totals_table = workspace.table("received/monthly_totals")

    def export_prices(
        new_headers_df: DataFrame, lines_df: DataFrame, batch_id: int
    ) -> Export:
        stored_headers_df = headers_table.read_or(
            new_headers_df.limit(0), before=batch_id
        ).filter(build_key_range_filter(lines_df, "doc_no"))
        headers_df = new_headers_df.unionByName(stored_headers_df)
        lines_df = lines_df.unionByName(
            pending_table.read_or(lines_df.limit(0), before=batch_id)
        )
        batch_totals_df = pricing.monthly_totals(
            pricing.price_lines(headers_df, lines_df, options.since)
        )
        updated_df = upsert_aggregates(
            totals_table,
            batch_totals_df,
            ["symbol"],
            "date",
            pricing.merge_totals_aggs(),
            batch_id,
        )
        pending_table.replace(
            lines_df.join(headers_df, pricing.DOCUMENT_KEYS, "anti"), batch_id
        )
        previous_history = workspace.history(initial_history).load(before=batch_id)
        return restate_prices(
            previous_history,
            pricing.mean_prices(updated_df).drop("line_count"),
            workspace,
            batch_id,
        ).export

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_headers_df, lines_df, prices_df = (
            batch_df.filter(col(name).isNotNull()).select(f"{name}.*")
            for name in streams
        )
        headers_table.append(new_headers_df.sortWithinPartitions("doc_no"), batch_id)
        futures_table.append(prices_df, batch_id)
        run_stages(
            partial(export_prices, new_headers_df, lines_df, batch_id),
            futures_table.read(),
            workspace,
            options,
            batch_id,
        )

    read_stream = partial(schedule.arrivals, workspace.spark)
    streams = {
        "header": read_stream(headers_folder, SCHEMAS["invoice_headers"]),
        "line": read_stream(lines_folder, SCHEMAS["invoice_lines"])
        .filter(pricing.is_shipped())
        .select(PRICED_COLUMNS),
        "price": read_stream(futures_folder, SCHEMAS["futures_prices"]),
    }
    tagged_streams = (
        stream.select(struct("*").alias(name)) for name, stream in streams.items()
    )
    combined_stream = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )
    return schedule.start(combined_stream, process_batch, workspace, "refresh")
