"""Readers for long-format price CSV files with the columns date, symbol and price."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    trim,
    when,
)

from comove.functions.csv_text import has_unclosed_quote
from comove.functions.money import MONEY_TYPE
from comove.functions.parsing import parse_number, parse_timestamp, parse_with_pattern
from comove.operators.deliveries import PRICE_COLUMNS
from comove.operators.numbering import add_row_number_by_run
from comove.sources import folders
from comove.sources.tables import empty_table
from comove.sources.versioned import CSV_READ_OPTIONS, resolve_current_path

_SPLIT_KEYS = ["file_path", "file_block_start"]


def add_row_number_in_file_order(df: DataFrame, output_column: str) -> DataFrame:
    """Add a 1-based row number to a file scan, ordered by file name and then by position in the file."""
    return add_row_number_by_run(
        df, [col("_metadata")[key] for key in _SPLIT_KEYS], output_column
    )


def read_feed_csv(
    spark: SparkSession, path: str, feed_name: str, date_format: str | None = None
) -> DataFrame:
    """Read a price feed ``(seq, date_text, symbol, price)`` from a CSV file or folder.

    Columns are resolved by name in each file and read as strings, preserving symbols such as ``0047`` and ``NA``.
    Dates are ISO 8601, unless ``date_format`` gives a Spark pattern such as ``MM/dd/yyyy HH:mm``.
    """
    raw_df = _read_price_columns(
        spark, path, {"header": True, "escape": '"'}, f"the {feed_name} feed"
    )
    date = (
        parse_with_pattern(col("date"), date_format).cast("string")
        if date_format
        else col("date")
    )
    return raw_df.select(
        "seq",
        date.alias("date_text"),
        "symbol",
        parse_number(col("price")).alias("price"),
    )


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """A price history ``(seq, price_date, symbol, price)``. A missing one is empty; a malformed one fails.

    Treating an unreadable history as empty would export every month again over the stored prices.
    """
    if not folders.exists(spark, path):
        return empty_table(spark, "price_history")
    raw_df = _read_price_columns(spark, path, CSV_READ_OPTIONS, "the price history")

    def require_parsed(name: str, parsed: Column) -> Column:
        error_message = concat(
            lit(f"the price history at {path} has an unreadable {name}: "), col(name)
        )
        return when(trim(name) != "", coalesce(parsed, raise_error(error_message)))

    return raw_df.select(
        "seq",
        require_parsed("date", parse_timestamp(col("date")).cast("date")).alias(
            "price_date"
        ),
        "symbol",
        require_parsed("price", col("price").try_cast(MONEY_TYPE)).alias("price"),
    )


def _read_price_columns(
    spark: SparkSession, path: str, options: dict, source_name: str
) -> DataFrame:
    path, dfs = resolve_current_path(spark, path), []
    for files, is_multiline in _group_files_by_layout(spark, path):
        df = spark.read.options(
            enforceSchema=False, multiLine=is_multiline, **options
        ).csv(files)
        if missing := [name for name in PRICE_COLUMNS if name not in df.columns]:
            raise ValueError(
                f"{source_name} at {files[0]} lacks the columns {', '.join(missing)}"
            )
        dfs.append(
            df.select(*PRICE_COLUMNS, *(f"_metadata.{key}" for key in _SPLIT_KEYS))
        )
    return add_row_number_by_run(
        reduce(DataFrame.union, dfs), [col(key) for key in _SPLIT_KEYS], "seq"
    ).drop(*_SPLIT_KEYS)


def _group_files_by_layout(
    spark: SparkSession, path: str
) -> list[tuple[list[str], bool]]:
    """Group files by header and by whether they have multiline fields, so that each group can be read in one scan.

    Only files with multiline fields are unsplittable and must each be read by a single task.
    """
    line = col("value")
    position = when(
        (col("_metadata.file_block_start") == 0) & (trim(line) != ""),
        monotonically_increasing_id(),
    )
    files = (
        spark.read.text(path)
        .select("_metadata.file_path", line, position.alias("place"))
        .groupBy("file_path")
    )
    files = files.agg(
        min_by(line, "place").alias("header"),
        bool_or(has_unclosed_quote(line)).alias("spans_lines"),
    )
    files = files.filter(col("header").isNotNull())
    layouts = files.select("header", "spans_lines").distinct().take(2)
    if len(layouts) < 2:
        return [([path], any(layout.spans_lines for layout in layouts))]
    paths_by_layout = defaultdict(list)
    for file_path, *layout in files.toLocalIterator():
        paths_by_layout[tuple(layout)].append(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_path))
        )
    return [
        (paths, is_multiline) for (_, is_multiline), paths in paths_by_layout.items()
    ]
