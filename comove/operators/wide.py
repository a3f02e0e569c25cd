"""Convert a panel to and from wide format, which has a level column and a return column per series.

The column count grows with the number of products, so it is never used as a Spark schema. Each
wide column is represented as a row, ``(column_no, column_name, ...)``, with its cells in an array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    min_by,
    nanvl,
    regexp_extract,
    sort_array,
    stack,
    struct,
    when,
)

from comove.operators.numbering import add_global_row_number
from comove.operators.panel import Panel
from comove.operators.prices import FUTURE, PRODUCT, SERIES_KEYS

# Columns are named lvl_chem_S, lvl_fut_F, chem_S and fut_F, and are grouped into blocks in that order.
LEVEL_PREFIX = "lvl_"
_COLUMN_NAME_PATTERN = rf"(?s)\A({LEVEL_PREFIX})?({PRODUCT}|{FUTURE})_(.*)\z"


def to_wide_columns(panel: Panel) -> DataFrame:
    """Return ``(column_no, column_name, dates, cells)`` per wide column, with symbols in code-point order per block.

    Only the names are sorted globally. Cells are shuffled once, when they are grouped into files downstream.
    """
    positions = add_global_row_number(
        panel.extent.series.filter(col("feed").isin(PRODUCT, FUTURE)),
        SERIES_KEYS,
        "place",
    )
    history = sort_array(collect_list(struct("date", "level", "ret")))
    name = concat("feed", lit("_"), "symbol")
    position = col("place")
    level_exprs = position, concat(lit(LEVEL_PREFIX), name), col("history.level")
    return_exprs = (
        position + panel.size(PRODUCT).series + panel.size(FUTURE).series,
        name,
        col("history.ret"),
    )

    def build_numbered_series(feed: str) -> DataFrame:
        series = panel.feed(feed).groupBy("symbol").agg(history.alias("history"))
        return series.join(
            positions.filter(col("feed") == feed).hint("merge"), "symbol"
        )

    stacked = stack(lit(2), *level_exprs, *return_exprs).alias(
        "column_no", "column_name", "cells"
    )
    return (
        build_numbered_series(PRODUCT)
        .unionByName(build_numbered_series(FUTURE))
        .select(col("history.date").alias("dates"), stacked)
    )


def to_long_rows(columns: DataFrame, num_partitions: int) -> DataFrame:
    """Unpivot wide columns into panel rows ``(feed, symbol, date, level, ret)``, ignoring unrecognized names.

    Each task holds the rows of its series in memory, so ``num_partitions`` must scale with the cell count.
    """
    level_prefix, feed, symbol = (
        regexp_extract("column_name", _COLUMN_NAME_PATTERN, group)
        for group in (1, 2, 3)
    )
    parsed = columns.filter(col("column_name").rlike(_COLUMN_NAME_PATTERN)).select(
        feed.alias("feed"),
        symbol.alias("symbol"),
        (level_prefix != "").alias("is_level"),
        "dates",
        "cells",
    )
    is_level = col("is_level")
    value = col("value")
    return (
        _explode_cells(parsed.repartition(num_partitions, "symbol"))
        .groupBy(*SERIES_KEYS, "date")
        .agg(
            F.max(when(is_level, value)).alias("level"),
            F.max(when(~is_level, value)).alias("ret"),
        )
    )


def profile_columns(columns: DataFrame) -> DataFrame:
    """Compute each wide column's non-null count, first non-null date and value, and maximum."""
    non_null_date = when(col("value").isNotNull(), col("date"))
    return (
        _explode_cells(columns)
        .groupBy("column_name", "column_no")
        .agg(
            count("value").alias("filled_cells"),
            F.min(non_null_date).alias("first_date"),
            min_by("value", non_null_date).alias("first_value"),
            F.max("value").alias("max_value"),
        )
    )


def _explode_cells(columns: DataFrame) -> DataFrame:
    """Explode to one row per cell. NaN is converted to null because other tools write it for empty cells."""
    cells = columns.select(
        "*", inline(arrays_zip("dates", "cells")).alias("date", "value")
    ).drop("dates", "cells")
    return cells.withColumn("value", nanvl("value", lit(None)))
