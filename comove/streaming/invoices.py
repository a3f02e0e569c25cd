"""Monthly prices from streaming invoices, either continuously updated or finalized at month end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, greatest, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from comove.operators.key_ranges import build_key_range_filter
from comove.operators.pricing import (
    DEFAULT_SINCE,
    MONTH_ITEM_KEYS,
    merge_totals_aggs,
    mean_prices,
    monthly_totals,
    price_lines,
)
from comove.runtime import materialize
from comove.sources.tables import SCHEMAS
from comove.sources.workspace import Workspace
from comove.streaming.accumulate import upsert_aggregates
from comove.streaming.runner import Schedule

# A micro-batch reads every column of its stream, so prune streams to the columns needed for pricing.
PRICED_COLUMNS = ["doc_type", "doc_no", "item", "uom", "qty", "ext_price"]
_LATE_LINE_COLUMNS = ["line_id", "item", "month_end", "posted_at", "price_per_gallon"]


def track_monthly_prices(
    lines_folder: str,
    headers_df: DataFrame,
    workspace: Workspace,
    since: dt.date = DEFAULT_SINCE,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Upsert ``monthly_prices`` as invoice lines arrive. Late lines always update their month.

    A line is included only if its header exists when it arrives. The state, a sum and count per month and item,
    is stored in ``monthly_totals``: with Spark's state store, adaptive execution could not split a large document.
    """
    totals_table = workspace.table("monthly_totals")
    prices_table = workspace.table("monthly_prices")

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = monthly_totals(
            price_lines(
                headers_df.filter(build_key_range_filter(lines_df, "doc_no")),
                lines_df,
                since,
            )
        )
        updated_df = upsert_aggregates(
            totals_table,
            batch_totals_df,
            ["symbol"],
            "date",
            merge_totals_aggs(),
            batch_id,
        )
        prices_table.upsert(
            mean_prices(updated_df).select(*MONTH_ITEM_KEYS, "price", "line_count"),
            MONTH_ITEM_KEYS,
            batch_id,
        )

    lines_stream = schedule.arrivals(
        workspace.spark, lines_folder, SCHEMAS["invoice_lines"]
    ).select(PRICED_COLUMNS)
    return schedule.start(lines_stream, process_batch, workspace, "monthly_totals")


def close_months(
    headers_folder: str,
    lines_df: DataFrame,
    workspace: Workspace,
    since: dt.date = DEFAULT_SINCE,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Append each month to ``closed_months`` once a document posted after its end has arrived.

    Headers must arrive in posting order. Lines posted after month end, or arriving after their
    month was closed, go to ``late_lines`` and never change a price. Spark's time windows do not
    support calendar months, so running totals for open months are stored in ``open_months``.
    """
    closed_table, late_table, open_table = (
        workspace.table(name) for name in ("closed_months", "late_lines", "open_months")
    )

    def process_batch(headers_df: DataFrame, batch_id: int) -> None:
        previous_commit = open_table.commit(before=batch_id)
        closed_through = (
            previous_commit.properties["closed_through"] if previous_commit else None
        )
        priced_df = price_lines(
            headers_df,
            lines_df.filter(build_key_range_filter(headers_df, "doc_no")),
            since,
        ).select(_LATE_LINE_COLUMNS)
        priced_df = materialize(priced_df).filter(col("price_per_gallon").isNotNull())
        is_on_time = (
            col("posted_at").cast("date") <= col("month_end")
        ) & _is_month_open("month_end", closed_through)
        late_table.append(priced_df.filter(~is_on_time.eqNullSafe(True)), batch_id)

        batch_totals_df = monthly_totals(priced_df.filter(is_on_time))
        partial_totals_df = batch_totals_df.unionByName(
            open_table.read_or(batch_totals_df.limit(0), before=batch_id)
        )
        totals_df = partial_totals_df.groupBy(MONTH_ITEM_KEYS).agg(*merge_totals_aggs())
        closed_through = _max_epoch_day(
            headers_df, date_sub(col("posted_at").cast("date"), 1), closed_through
        )
        closed_table.append(
            mean_prices(totals_df.filter(~_is_month_open("date", closed_through))),
            batch_id,
        )
        open_table.replace(
            totals_df.filter(_is_month_open("date", closed_through)),
            batch_id,
            closed_through=closed_through,
        )

    headers_stream = schedule.arrivals(
        workspace.spark, headers_folder, SCHEMAS["invoice_headers"]
    )
    return schedule.start(headers_stream, process_batch, workspace, "closed_months")


def close_remaining_months(workspace: Workspace) -> None:
    """Close any months still open after the `close_months` stream has ended. Idempotent."""
    closed_table = workspace.table("closed_months")
    open_table = workspace.table("open_months")
    if commit := open_table.commit():
        totals_df = open_table.read()
        closed_table.append(
            mean_prices(totals_df).join(
                closed_table.read(), MONTH_ITEM_KEYS, "left_anti"
            )
        )
        closed_through = _max_epoch_day(
            totals_df, col("date"), commit.properties["closed_through"]
        )
        open_table.replace(totals_df.limit(0), closed_through=closed_through)


def _is_month_open(month_end_col: str, closed_through: int | None) -> Column:
    return (
        lit(True)
        if closed_through is None
        else unix_date(month_end_col) > closed_through
    )


def _max_epoch_day(
    df: DataFrame, date_col: Column, current_max: int | None
) -> int | None:
    """Return the greater of ``current_max`` and the maximum of ``date_col``, in days since the epoch."""
    return df.agg(greatest(F.max(unix_date(date_col)), lit(current_max))).first()[0]
