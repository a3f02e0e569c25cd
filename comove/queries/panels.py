"""Panel queries: align the feeds to a common calendar at different frequencies and with different fill methods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from comove.operators import prices
from comove.operators.panel import PANEL_COLUMNS, Panel, build_panel, describe_panel
from comove.operators.pricing import monthly_prices
from comove.operators.rolling import rolling_stats
from comove.operators.wide import profile_columns
from comove.plans import prepare
from comove.queries.feeds import feed_prices, quote_prices
from comove.sources.tables import read_feeds, read_invoices, read_table
from comove.sources.wide_files import read_wide_files
from comove.sources.workspace import Workspace


def daily_panel(spark: SparkSession, data_dir: str) -> Panel:
    """Build the default panel: both feeds aligned to business days and forward-filled."""
    return build_panel(feed_prices(spark, data_dir))


def hourly_panel(spark: SparkSession, data_dir: str) -> Panel:
    """Build a panel of the latest intraday quote per series as of each hour."""
    return build_panel(quote_prices(spark, data_dir), "h", align="asof")


def realized_panel(spark: SparkSession, data_dir: str, workspace: Workspace) -> Panel:
    """Build a panel of monthly realized prices and each future's monthly closing price."""
    realized_prices = workspace.publish(
        "monthly_prices", monthly_prices(*read_invoices(spark, data_dir))
    )
    futures = read_table(spark, data_dir, "futures_prices")
    return build_panel(
        prices.from_monthly_prices(realized_prices, futures), "ME", align="close"
    )


def panel_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily panel's symbols, frequency, length and date range as a single JSON record."""
    return Workspace.fresh(spark, "metadata").publish(
        "panel_metadata", describe_panel(daily_panel(spark, data_dir)), "json"
    )


def panel_backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business-day panel with missing prices backward-filled."""
    return build_panel(feed_prices(spark, data_dir), fill="bfill").rows.select(
        PANEL_COLUMNS
    )


def panel_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business-day panel using as-of alignment, which picks up weekend and intraday prices."""
    panel_df = build_panel(feed_prices(spark, data_dir), align="asof").rows
    return panel_df.select("feed", "symbol", "date", "observed_at", "level", "ret")


def panel_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel sampled on Fridays, for products quoted weekly."""
    return build_panel(feed_prices(spark, data_dir), "W-FRI").rows.select(PANEL_COLUMNS)


def panel_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel sampled at month end, matching the dates of exported monthly prices."""
    return build_panel(feed_prices(spark, data_dir), "ME").rows.select(PANEL_COLUMNS)


def panel_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular intraday quotes to an hourly frequency."""
    return (
        hourly_panel(spark, data_dir)
        .rows.select(PANEL_COLUMNS)
        .withColumnRenamed("date", "ts")
    )


def update_panel_incremental(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2018, 12, 1)
) -> DataFrame:
    """Upsert rows loaded on or after ``cutoff`` into a panel built from earlier loads, and return the changes."""
    feeds = read_feeds(spark, data_dir)
    is_new = col("loaded_on") >= cutoff
    store = Workspace.fresh(spark, "panel-update").panel
    store.update(prices.from_feeds(*(feed.filter(~is_new) for feed in feeds)))
    changes = store.update(prices.from_feeds(*(feed.filter(is_new) for feed in feeds)))
    return changes.select(
        "feed", "symbol", "date", "action", "old_level", "level", "ret"
    )


def export_wide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily panel in wide format, then read it back and profile each column."""
    output_dir = prepare.export_wide(
        daily_panel(spark, data_dir), Workspace.fresh(spark, "wide")
    )
    return profile_columns(read_wide_files(spark, output_dir))


def rolling_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing five-day mean return and volatility for each series."""
    return rolling_stats(daily_panel(spark, data_dir))
