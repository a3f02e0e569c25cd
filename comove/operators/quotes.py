"""Compute hourly closes and per-quote returns from normalized prices with one row per quote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from comove.functions.calendars import parse_frequency
from comove.functions.statistics import log_return
from comove.operators.prices import SERIES_KEYS
from comove.runtime import materialize


def hourly_closes(prices: DataFrame) -> DataFrame:
    """Return the number of ``quotes`` and the last quote's timestamp, price and ID per series and clock hour."""
    hourly_freq = parse_frequency("h")
    quotes = prices.select(
        *SERIES_KEYS,
        hourly_freq.point(hourly_freq.floor(col("ts"))).alias("hour_start"),
        lit(1).alias("quotes"),
        col("ts").alias("closed_at"),
        col("price").alias("close"),
        col("seq").alias("quote_id"),
    )
    return quotes.groupBy(*SERIES_KEYS, "hour_start").agg(*merge_close_aggs())


def merge_close_aggs() -> list[Column]:
    """Return aggregate expressions that merge the closes of disjoint quote sets. The highest ID breaks timestamp ties."""
    last_quote = F.max(struct("closed_at", "quote_id", "close"))
    return [
        F.sum("quotes").alias("quotes"),
        *(last_quote[name].alias(name) for name in ("closed_at", "close", "quote_id")),
    ]


def series_heads(prices: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the ``newest`` quote per series and ``extra_keys``, the only state needed to process later quotes."""
    return prices.groupBy(*SERIES_KEYS, *extra_keys).agg(
        F.max(_quote_sort_key()).alias("newest")
    )


def flag_accepted_quotes(prices: DataFrame, latest_quotes: DataFrame) -> DataFrame:
    """Flag a quote as ``accepted`` if it is newer than all earlier arrivals in its series, and add its log return ``ret``.

    ``latest_quotes`` holds the state from previous calls. The check needs only a running maximum, which
    is associative. To avoid skew, a high-volume series is range-partitioned by arrival order and processed
    in parallel, with each partition seeded by the maximum of the preceding partitions.
    """
    partitioned_df = materialize(
        prices.repartitionByRange(*SERIES_KEYS, "seq").withColumn(
            "stretch", spark_partition_id()
        )
    )
    partition_maxima = series_heads(partitioned_df, "stretch").unionByName(
        latest_quotes.withColumn("stretch", lit(-1))
    )
    prior_partitions_window = _preceding_rows_window(
        Window.partitionBy(SERIES_KEYS).orderBy("stretch")
    )
    prefix_maxima = partition_maxima.withColumn(
        "newest", F.max("newest").over(prior_partitions_window)
    )

    prior_quotes_window = _preceding_rows_window(
        Window.partitionBy(*SERIES_KEYS, "stretch").orderBy("seq")
    )
    return (
        partitioned_df.join(prefix_maxima, [*SERIES_KEYS, "stretch"])
        .withColumn(
            "previous",
            greatest(F.max(_quote_sort_key()).over(prior_quotes_window), "newest"),
        )
        .select(
            *prices.columns,
            (col("previous").isNull() | (col("ts") > col("previous.ts"))).alias(
                "accepted"
            ),
            log_return(col("previous.price"), col("price")).alias("ret"),
        )
    )


def _quote_sort_key() -> Column:
    """Return a sort key that orders quotes by timestamp, ranking the earliest arrival highest on ties."""
    return struct("ts", bitwise_not("seq").alias("earliness"), "price")


def _preceding_rows_window(window_spec: WindowSpec) -> WindowSpec:
    return window_spec.rowsBetween(Window.unboundedPreceding, -1)
