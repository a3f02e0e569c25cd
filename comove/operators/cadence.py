"""Quote frequency statistics for each series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, percentile_approx, when

from comove.functions.calendars import parse_frequency, seconds_between
from comove.operators.prices import SERIES_KEYS


def quote_gaps(prices: DataFrame, slice_frequency: str = "10min") -> DataFrame:
    """Return one row per series and distinct timestamp, with the ``gap`` in seconds since the previous one, if any.

    Gaps are computed within time slices to avoid sorting a high-volume series in a single task.
    Only the first row of each slice enters a second window, which computes the gaps between slices.
    """
    slice_window = Window.partitionBy(
        *SERIES_KEYS, parse_frequency(slice_frequency).floor(col("ts"))
    ).orderBy("ts")
    unbounded_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    timestamps = (
        prices.select(*SERIES_KEYS, "ts")
        .distinct()
        .withColumns(
            {
                "previous": lag("ts").over(slice_window),
                "slice_end": F.max("ts").over(unbounded_window),
            }
        )
    )
    interior_rows = timestamps.filter(col("previous").isNotNull())
    boundary_rows = timestamps.filter(col("previous").isNull()).withColumn(
        "previous",
        lag("slice_end").over(Window.partitionBy(*SERIES_KEYS).orderBy("ts")),
    )
    return interior_rows.unionByName(boundary_rows).select(
        *SERIES_KEYS, seconds_between(col("previous"), col("ts")).alias("gap")
    )


def median_gaps(prices: DataFrame) -> DataFrame:
    """Return each series' distinct timestamp count (``n_times``), exact median gap and whether all gaps are equal.

    The median is computed from a histogram of the gaps. Distinct gaps sum to at most the
    series' time span, so the histogram size is bounded by the square root of twice that
    span in microseconds, regardless of the number of quotes.
    """
    histogram = (
        quote_gaps(prices).groupBy(*SERIES_KEYS, "gap").agg(count("gap").alias("size"))
    )
    gap_window = Window.partitionBy(*SERIES_KEYS).orderBy("gap")
    cumulative_counts = histogram.withColumns(
        {
            "through": F.sum("size").over(gap_window),
            "total": F.sum("size").over(
                gap_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    lower_median = F.min(when(col("through") * 2 >= col("total"), col("gap")))
    upper_median = F.min(when(col("through") * 2 > col("total"), col("gap")))
    return cumulative_counts.groupBy(SERIES_KEYS).agg(
        (F.sum("size") + 1).alias("n_times"),
        ((lower_median + upper_median).cast("double") / 2).alias("base_step_seconds"),
        (F.min("gap") == F.max("gap")).alias("regular"),
    )


def approximate_median_gaps(prices: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Return each series' ``gap_count`` and approximate median gap, with rank error at most ``gap_count / accuracy``."""
    median = percentile_approx(col("gap").cast("double"), 0.5, accuracy)
    return (
        quote_gaps(prices)
        .groupBy(SERIES_KEYS)
        .agg(count("gap").alias("gap_count"), median.alias("base_step_seconds"))
    )
