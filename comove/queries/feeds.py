"""Price feed queries: validation, deduplication and sampling frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comove.operators import cadence, prices
from comove.operators.deliveries import validate_texts
from comove.sources.tables import read_feeds, read_table


def feed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid prices from the product and futures feeds in long format."""
    return prices.from_feeds(*read_feeds(spark, data_dir))


def quote_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid intraday quotes as long-format prices."""
    return prices.from_quotes(read_table(spark, data_dir, "intraday_quotes"))


def clean_price_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feeds, keeping the latest valid price per series and timestamp."""
    return prices.deduplicate_prices(feed_prices(spark, data_dir))


def validate_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feed file for the required columns and count its loadable rows."""
    return validate_texts(read_table(spark, data_dir, "feed_files"))


def infer_base_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median interval between prices per series, to guide the choice of calendar and horizons."""
    return cadence.median_gaps(feed_prices(spark, data_dir))


def approx_base_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median interval between intraday quotes per series."""
    return cadence.approximate_median_gaps(quote_prices(spark, data_dir))
