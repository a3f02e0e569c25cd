"""Incremental inserts, upserts and reconciliation for a monthly price history.

A raw history has the columns ``(seq, price_date, symbol, price)`` and may have been edited by
hand. Stored and recomputed rows have ``(date, symbol, price)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, when

from comove.operators.pricing import MONTH_ITEM_KEYS


def _has_merge_keys() -> Column:
    return col("price_date").isNotNull() & col("symbol").isNotNull()


def high_water_mark(history: DataFrame) -> dt.date | None:
    """Return the latest date in the history across all symbols."""
    return history.agg(F.max("price_date")).first()[0]


def find_rows_missing_keys(history: DataFrame) -> DataFrame:
    """Return the rows that cannot be merged because their date or symbol is null."""
    return history.filter(~_has_merge_keys())


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Deduplicate by date and symbol, keeping the first row in file order even if its price is null."""
    return (
        history.filter(_has_merge_keys())
        .groupBy(col("price_date").alias("date"), "symbol")
        .agg(min_by("price", "seq").alias("price"))
    )


def insert_new(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Run an insert-only merge on date and symbol. Stored prices are never overwritten."""
    combined = stored.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    return combined.groupBy(MONTH_ITEM_KEYS).agg(
        min_by("price", "is_new").alias("price")
    )


def get_lookback_start_date(
    since: dt.date, watermark: dt.date | None, months: int
) -> dt.date:
    """Return the first invoice date needed to price the ``months`` months through the watermark's month, and later ones."""
    if months < 1:
        raise ValueError(f"months must be at least 1, not {months}")
    if watermark is None:
        return since
    year, month = divmod(watermark.year * 12 + watermark.month - months, 12)
    return max(since, dt.date(year, month + 1, 1)) if year >= since.year else since


def _side_by_side(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    old_prices = stored.select(
        *MONTH_ITEM_KEYS, col("price").alias("old"), lit(True).alias("is_stored")
    )
    return old_prices.join(
        recomputed.withColumnRenamed("price", "new"), MONTH_ITEM_KEYS, "full"
    )


def upsert_prices(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Upsert on date and symbol, recording each row's ``old_price`` and the ``action`` taken."""
    old_price = col("old")
    price = coalesce("new", "old")
    action = (
        when(col("is_stored").isNull(), "inserted")
        .when(price.eqNullSafe(old_price), "kept")
        .otherwise("updated")
    )
    return _side_by_side(stored, recomputed).select(
        *MONTH_ITEM_KEYS,
        price.alias("price"),
        old_price.alias("old_price"),
        action.alias("action"),
    )


def reconcile_prices(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compare stored prices with current invoice prices, marking each as missing, unbacked, same or changed."""
    old_price, new_price = col("old"), col("new")
    status = (
        when(col("is_stored").isNull(), "missing")
        .when(new_price.isNull(), "unbacked")
        .when(new_price == old_price, "same")
        .otherwise("changed")
    )
    return _side_by_side(stored, recomputed).select(
        *MONTH_ITEM_KEYS,
        old_price.alias("stored_price"),
        new_price.alias("invoice_price"),
        (new_price - old_price).alias("difference"),
        status.alias("status"),
    )
