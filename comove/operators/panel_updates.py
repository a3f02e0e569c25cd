"""Compute incremental updates to a forward-filled panel from new prices, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    octet_length,
    row_number,
    sequence,
    when,
)

from comove.functions.calendars import Calendar
from comove.functions.statistics import log_return
from comove.operators.key_ranges import build_key_range_filter
from comove.operators.prices import SERIES_KEYS
from comove.runtime import ROW_OVERHEAD_BYTES, broadcast_if_small


def compute_panel_upserts(
    stored_df: DataFrame,
    old_calendar: Calendar,
    new_calendar: Calendar,
    incoming_df: DataFrame,
) -> DataFrame:
    """Return the panel rows to upsert for ``incoming_df`` as the calendar grows from ``old_calendar`` to ``new_calendar``.

    ``action`` is ``inserted`` for a new date or series and ``updated`` where the row's level, or the
    preceding row's, differs from its ``old_level``. It is null where a price was resent unchanged:
    that row must still be written to record its higher ``seq``.

    Reads only the stored panel's last date, which is in the ``newest`` partition, plus the
    observed (non-filled) rows of series that received a late-arriving price or a correction.
    """
    incoming_df = incoming_df.select(*SERIES_KEYS, "t", "seq", "price")
    merged_df = (
        _select_context_rows(stored_df, old_calendar, incoming_df)
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*SERIES_KEYS, coalesce("t", lit(new_calendar.first - 1)).alias("at"))
        .agg(
            F.max("seq").alias("seq"),
            max_by("price", "seq").alias("price"),
            *(
                F.max(name).alias(name)
                for name in ("old_seq", "old_level", "is_stored")
            ),
        )
    )

    time_window = Window.partitionBy(SERIES_KEYS).orderBy("at")
    old_level = last("old_level", ignorenulls=True).over(time_window)
    intervals = merged_df.withColumns(
        {
            "old_level": old_level,
            "level": coalesce(
                last("price", ignorenulls=True).over(time_window), old_level
            ),
            "is_new_series": count("is_stored").over(Window.partitionBy(SERIES_KEYS))
            == 0,
        }
    ).withColumns(
        {
            "is_first": row_number().over(time_window) == 1,
            "stop": coalesce(lead("at").over(time_window) - 1, lit(new_calendar.last)),
            "previous": lag("level").over(time_window),
            "old_previous": lag("old_level").over(time_window),
        }
    )

    t = col("t")
    obs_t = col("at")
    level = col("level")
    needs_leading_rows = col("is_first") & (
        col("is_new_series") | lit(new_calendar.first < old_calendar.first)
    )
    start = when(needs_leading_rows, new_calendar.first).when(
        obs_t >= new_calendar.first, obs_t
    )
    level_changed = (t >= obs_t) & ~level.eqNullSafe(col("old_level"))
    previous_changed = (t == obs_t) & ~col("previous").eqNullSafe(col("old_previous"))
    seq_changed = (t == obs_t) & ~col("seq").eqNullSafe(col("old_seq"))
    is_inserted = col("is_new_series") | ~t.between(
        old_calendar.first, old_calendar.last
    )
    return (
        intervals.filter(start <= col("stop"))
        .withColumn("t", explode(sequence(start, col("stop"))))
        .withColumn(
            "action",
            when(is_inserted, "inserted").when(
                level_changed | previous_changed, "updated"
            ),
        )
        .filter(col("action").isNotNull() | seq_changed)
        .select(
            *SERIES_KEYS,
            "t",
            new_calendar.frequency.point(t).alias("date"),
            when(t >= obs_t, level).alias("level"),
            when(
                t >= obs_t,
                log_return(when(t == obs_t, col("previous")).otherwise(level), level),
            ).alias("ret"),
            when(t == obs_t, col("seq")).alias("seq"),
            "action",
            when((t >= obs_t) & ~is_inserted, col("old_level")).alias("old_level"),
        )
    )


def _select_context_rows(
    stored_df: DataFrame, old_calendar: Calendar, incoming_df: DataFrame
) -> DataFrame:
    """Select the stored rows needed to compute the new levels."""
    context_df = stored_df.filter(col("newest") & (col("t") == old_calendar.last))
    revised_keys = (
        incoming_df.filter(col("t") <= old_calendar.last).select(SERIES_KEYS).distinct()
    )
    size_bytes = revised_keys.agg(
        F.sum(octet_length("symbol") + ROW_OVERHEAD_BYTES)
    ).first()[0]
    if size_bytes:
        observations = stored_df.filter(
            col("seq").isNotNull()
            & (col("t") < old_calendar.last)
            & build_key_range_filter(revised_keys, "symbol")
        )
        context_df = context_df.unionByName(
            observations.join(
                broadcast_if_small(revised_keys, size_bytes), SERIES_KEYS, "semi"
            )
        )
    return context_df.select(
        *SERIES_KEYS,
        "t",
        "seq",
        col("level").alias("price"),
        col("seq").alias("old_seq"),
        col("level").alias("old_level"),
        lit(True).alias("is_stored"),
    )
