"""Jobs that build the panel from price feeds or wide files, and export it in wide format."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from comove.functions.calendars import parse_frequency
from comove.operators.panel import Panel, build_panel, describe_panel, panel_from_rows
from comove.operators.wide import to_long_rows, to_wide_columns
from comove.plans.ingest import DateFormats, load_feeds
from comove.runtime import materialize, estimate_num_partitions, run_concurrently
from comove.sources.wide_files import (
    read_wide_dimensions,
    read_wide_files,
    write_wide_files,
)
from comove.sources.workspace import Workspace

log = logging.getLogger(__name__)


def prepare_from_csv(
    products_csv: str,
    futures_csv: str,
    workspace: Workspace,
    frequency: str = "B",
    fill: str = "ffill",
    align: str = "exact",
    formats: DateFormats = DateFormats(),
) -> Panel:
    """Run `prepare` on both CSV feeds, keeping the last row for each date and symbol."""
    return prepare(
        load_feeds(products_csv, futures_csv, workspace, formats),
        workspace,
        frequency,
        fill,
        align,
    )


def prepare(
    prices: DataFrame,
    workspace: Workspace,
    frequency: str = "B",
    fill: str = "ffill",
    align: str = "exact",
) -> Panel:
    """Build the panel from long-format ``prices`` and overwrite ``panel`` and ``panel_metadata``."""
    panel = build_panel(prices, frequency, fill, align)
    saved_panel = workspace.panel.save(
        panel, updatable=(fill, align) == ("ffill", "exact")
    )
    write_metadata(saved_panel, workspace)
    return saved_panel


def write_metadata(panel: Panel, workspace: Workspace) -> DataFrame:
    """Write the panel metadata as one JSON record, and list its series in ``panel_symbols`` for downstream joins."""
    log.info(
        "the panel has %d series on %d dates",
        panel.extent.series_count,
        panel.calendar.length,
    )
    metadata, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.publish("panel_metadata", describe_panel(panel), "json"),
        lambda: workspace.table("panel_symbols").replace(panel.extent.series),
    )
    return metadata


def export_wide(panel: Panel, workspace: Workspace) -> str:
    """Overwrite ``wide_panel`` and return the directory containing its Parquet files."""
    num_partitions = estimate_num_partitions(
        workspace.spark, panel.extent.series_count, panel.calendar.length
    )
    return write_wide_files(
        to_wide_columns(panel), workspace.path("wide_panel"), tasks=num_partitions
    )


def import_wide(path: str, workspace: Workspace, frequency: str = "B") -> Panel:
    """Load the series in wide Parquet files and overwrite ``panel`` and ``panel_metadata``."""
    spark = workspace.spark
    _, date_type = (
        spark.range(0).select(parse_frequency(frequency).point(col("id"))).dtypes[0]
    )
    num_partitions = estimate_num_partitions(spark, *read_wide_dimensions(spark, path))
    rows = materialize(
        to_long_rows(read_wide_files(spark, path, date_type), num_partitions)
    )
    saved_panel = workspace.panel.save(panel_from_rows(rows, frequency))
    write_metadata(saved_panel, workspace)
    return saved_panel
