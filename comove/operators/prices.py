"""Normalize all price sources to a common schema: ``(feed, symbol, ts, price, seq)``.

A series is keyed by feed and symbol, matched exactly. ``seq`` is the arrival order: when a
series has several prices for one timestamp, the highest ``seq`` takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by

from comove.functions.parsing import evaluate_once, parse_timestamp
from comove.functions.statistics import is_finite

# The feed names of products and futures, also used as prefixes in column and feature names.
PRODUCT = "chem"
FUTURE = "fut"

SERIES_KEYS = ["feed", "symbol"]


def is_valid_price() -> Column:
    """Check that a row has a non-empty symbol, a timestamp and a finite price. Zero and negative prices are valid."""
    return (col("symbol") != "") & is_finite(col("price")) & col("ts").isNotNull()


def _normalize_prices(
    df: DataFrame, feed: Column, ts: Column, seq: Column
) -> DataFrame:
    return df.select(
        feed.alias("feed"),
        "symbol",
        ts.alias("ts"),
        col("price").cast("double"),
        seq.alias("seq"),
    )


def from_feed(df: DataFrame, feed: str) -> DataFrame:
    """Normalize a feed with the columns ``(seq, date_text, symbol, price)`` and drop invalid rows."""
    ts = evaluate_once(parse_timestamp(col("date_text")))
    return _normalize_prices(df, lit(feed), ts, col("seq")).filter(is_valid_price())


def from_feeds(products: DataFrame, futures: DataFrame) -> DataFrame:
    """Union the valid prices from the product and futures feeds."""
    return from_feed(products, PRODUCT).unionByName(from_feed(futures, FUTURE))


def count_feed_rows(products: DataFrame, futures: DataFrame) -> DataFrame:
    """Count each feed's input rows (``rows_read``) and those that `from_feeds` drops (``bad_date``, ``bad_other``)."""
    has_timestamp = col("ts").isNotNull()
    is_valid = is_valid_price().eqNullSafe(True)
    products, futures = (
        df.withColumn("ts", parse_timestamp(col("date_text"))).agg(
            lit(feed).alias("feed"),
            count("*").alias("rows_read"),
            count_if(~has_timestamp).alias("bad_date"),
            count_if(has_timestamp & ~is_valid).alias("bad_other"),
        )
        for feed, df in ((PRODUCT, products), (FUTURE, futures))
    )
    return products.union(futures)


def from_monthly_prices(monthly_prices: DataFrame, futures: DataFrame) -> DataFrame:
    """All realized prices ``(date, symbol, price)``, stamped 00:00, as products beside a futures feed."""
    products = _normalize_prices(
        monthly_prices,
        lit(PRODUCT),
        col("date").cast("timestamp_ntz"),
        lit(0).cast("bigint"),
    )
    return products.unionByName(from_feed(futures, FUTURE))


def from_quotes(quotes: DataFrame) -> DataFrame:
    """Normalize intraday quotes, using ``quote_id`` as ``seq``, and drop invalid rows."""
    return _normalize_prices(
        quotes, col("feed"), col("quoted_at"), col("quote_id")
    ).filter(is_valid_price())


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Keep the last price received for each series and timestamp, with the number of ``versions`` received."""
    return prices.groupBy(*SERIES_KEYS, "ts").agg(
        max_by("price", "seq").alias("price"),
        F.max("seq").alias("seq"),
        count("*").alias("versions"),
    )
