"""Streaming jobs that update the price tables and the panel from incoming files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from comove.operators import prices as tidy
from comove.operators.deliveries import (
    filter_valid_records,
    get_latest_records,
    rejected_files,
)
from comove.operators.prices import SERIES_KEYS
from comove.sources.delivery_folder import (
    SMALL_FILE_SETTINGS,
    scan_lines,
    parse_files_and_records,
    with_zero_byte_files,
)
from comove.sources.tables import SCHEMAS
from comove.sources.workspace import Workspace
from comove.streaming.runner import Schedule, list_batch_files


def watch_deliveries(
    folder: str, workspace: Workspace, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Upsert the latest delivered price per series and timestamp into ``latest_prices``, regardless of arrival order.

    Files that cannot be loaded are recorded in ``rejected_files`` and do not fail the stream.
    """
    latest_table = workspace.table("latest_prices")
    rejected_table = workspace.table("rejected_files")
    keys = [*SERIES_KEYS, "ts"]

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        files_df, records_df = parse_files_and_records(lines_df)
        batch_files_df = list_batch_files(workspace, "deliveries", batch_id)
        rejected_table.upsert(
            rejected_files(with_zero_byte_files(files_df, batch_files_df)),
            ["path"],
            batch_id,
        )
        incoming_df = get_latest_records(filter_valid_records(records_df)).drop(
            "row_no"
        )
        # Only stored rows from later files can take precedence, and there are none when files arrive in order.
        min_file_id = lit(files_df.agg(F.min("file_id")).first()[0])
        stored_df = latest_table.read_or(incoming_df.limit(0), before=batch_id).filter(
            col("file_id") > min_file_id
        )
        joined_df = incoming_df.join(
            stored_df.select(*keys, col("file_id").alias("rival")), keys, "left"
        )
        updates_df = joined_df.filter(
            col("rival").isNull() | (col("file_id") > col("rival"))
        )
        latest_table.upsert(
            updates_df.select(*keys, "price", "file_id"), keys, batch_id
        )

    lines_stream = schedule.source(
        workspace.spark, lambda reader: scan_lines(reader, folder), SMALL_FILE_SETTINGS
    )
    return schedule.start(lines_stream, process_batch, workspace, "deliveries")


def maintain_panel(
    products_folder: str,
    futures_folder: str,
    workspace: Workspace,
    frequency: str = "B",
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Maintain ``panel`` as the forward-filled panel of all feed rows received, including late data and corrections."""

    def process_batch(prices_df: DataFrame, batch_id: int) -> None:
        workspace.panel.update(prices_df, frequency, batch_id)

    products_stream = schedule.arrivals(
        workspace.spark, products_folder, SCHEMAS["product_prices"]
    )
    futures_stream = schedule.arrivals(
        workspace.spark, futures_folder, SCHEMAS["futures_prices"]
    )
    return schedule.start(
        tidy.from_feeds(products_stream, futures_stream),
        process_batch,
        workspace,
        "panel",
    )
