"""Jobs that ingest CSV price feeds and delivered price files."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from comove.operators import prices as tidy
from comove.operators.deliveries import filter_valid_records, rejected_files
from comove.runtime import default_settings, run_concurrently
from comove.sources.delivery_folder import (
    SMALL_FILE_SETTINGS,
    list_files,
    scan_lines,
    parse_files_and_records,
    with_zero_byte_files,
)
from comove.sources.price_csv import read_feed_csv
from comove.sources.workspace import Workspace

log = logging.getLogger(__name__)


class DateFormats(NamedTuple):
    """Spark datetime patterns for feeds that do not use ISO 8601."""

    products: str | None = None
    futures: str | None = None


def load_feeds(
    products_csv: str,
    futures_csv: str,
    workspace: Workspace,
    formats: DateFormats = DateFormats(),
) -> DataFrame:
    """Load both CSV feeds' valid prices in long format. Log read and drop counts and write them to ``feed_counts``."""
    products, futures = run_concurrently(
        workspace.spark,
        lambda: read_feed_csv(
            workspace.spark, products_csv, "product", formats.products
        ),
        lambda: read_feed_csv(workspace.spark, futures_csv, "futures", formats.futures),
    )
    for counts in workspace.publish(
        "feed_counts", tidy.count_feed_rows(products, futures), "json"
    ).collect():
        level = logging.WARNING if counts.bad_date or counts.bad_other else logging.INFO
        log.log(
            level,
            "feed %s: %d rows read, %d dropped for their date and %d for their symbol or price",
            *counts,
        )
    return tidy.from_feeds(products, futures)


def ingest_feeds(
    products_csv: str,
    futures_csv: str,
    workspace: Workspace,
    formats: DateFormats = DateFormats(),
) -> DataFrame:
    """Overwrite ``feed_prices`` with the last valid price per series and timestamp from both CSV feeds."""
    prices = load_feeds(products_csv, futures_csv, workspace, formats)
    return workspace.publish("feed_prices", tidy.deduplicate_prices(prices).drop("seq"))


def ingest_deliveries(folder: str, workspace: Workspace) -> DataFrame:
    """Overwrite ``delivered_prices`` with the valid rows of all files in a landing folder.

    Files that cannot be loaded are listed in ``rejected_files`` and do not fail the job.
    """
    spark = workspace.spark
    with default_settings(spark, SMALL_FILE_SETTINGS):
        files, records = parse_files_and_records(scan_lines(spark.read, folder))
    workspace.publish(
        "rejected_files",
        rejected_files(with_zero_byte_files(files, list_files(spark, folder))),
    )
    return workspace.publish("delivered_prices", filter_valid_records(records))
