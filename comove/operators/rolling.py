"""Rolling statistics over a trailing window of calendar rows. The result is null if any return in the window is missing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    max_by,
    nanvl,
    posexplode,
    stddev_samp,
    when,
    year,
)

from comove.numerics.association import windowed_correlations
from comove.operators.pairs import PAIR_KEYS, map_pairs, collect_pair_series
from comove.operators.panel import Panel
from comove.operators.prices import SERIES_KEYS

# Default rolling correlation window size, in calendar rows.
CORRELATION_WINDOW = 60


def _validate_window(window: int) -> None:
    if window < 2:
        raise ValueError(f"window must span at least 2 rows, not {window}")


def rolling_stats(panel: Panel, window: int = 5) -> DataFrame:
    """Compute the rolling mean (``roll_mean``) and sample standard deviation (``roll_std``) of returns per panel row."""
    _validate_window(window)
    window_spec = (
        Window.partitionBy(SERIES_KEYS)
        .orderBy("t")
        .rowsBetween(1 - window, Window.currentRow)
    )
    is_full_window = count("ret").over(window_spec) == window
    return panel.rows.select(
        *SERIES_KEYS,
        "date",
        when(is_full_window, avg("ret").over(window_spec)).alias("roll_mean"),
        when(is_full_window, stddev_samp("ret").over(window_spec)).alias("roll_std"),
    )


def rolling_correlations(
    panel: Panel, window: int = CORRELATION_WINDOW, pairs: DataFrame | None = None
) -> DataFrame:
    """Compute rolling correlations ``(chem, future, date, corr)`` per calendar date for ``pairs`` (default: all pairs)."""
    _validate_window(window)
    calendar = panel.calendar
    correlation_fn = partial(windowed_correlations, window=window)
    correlations = map_pairs(
        collect_pair_series(panel, pairs=pairs), correlation_fn, "corr array<double>"
    )
    return correlations.select(*PAIR_KEYS, posexplode("corr")).select(
        *PAIR_KEYS,
        calendar.frequency.point(col("pos").cast("bigint") + calendar.first).alias(
            "date"
        ),
        nanvl("col", lit(None)).alias("corr"),
    )


def yearly_stability(correlations: DataFrame) -> DataFrame:
    """Return the count, mean, min, max and latest value of the non-null rolling correlations per pair and year."""
    return (
        correlations.filter(col("corr").isNotNull())
        .groupBy(*PAIR_KEYS, year("date").alias("year"))
        .agg(
            count("*").alias("windows"),
            avg("corr").alias("mean_corr"),
            F.min("corr").alias("min_corr"),
            F.max("corr").alias("max_corr"),
            max_by("corr", "date").alias("last_corr"),
        )
    )
