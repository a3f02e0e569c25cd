"""Validate and parse delivered price files, each of which has its own header.

Files are split into lines first so that a large file can be parsed in parallel. ``files`` DataFrames
have a ``header`` line, which is null for an empty file. ``records`` DataFrames have the ``line``, its
1-based ``row_no`` and the ``positions`` of the price columns in the source file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    lit,
    octet_length,
    posexplode_outer,
    struct,
    transform,
    when,
)

from comove.functions.csv_text import split_raw_fields, split_lines, unquote
from comove.functions.parsing import evaluate_once, parse_number, parse_timestamp
from comove.operators.prices import is_valid_price

PRICE_COLUMNS = ("date", "symbol", "price")

_LARGE_TEXT_BYTES = 4 * 1024 * 1024


def column_positions(header: Column) -> Column:
    """Return the 1-based positions of the first date, symbol and price columns in a header, or 0 where missing."""
    names = transform(split_raw_fields(coalesce(header, lit(""))), unquote)
    return array(*(array_position(names, name).cast("int") for name in PRICE_COLUMNS))


def check_headers(files: DataFrame) -> DataFrame:
    """Add ``status`` (ok, empty or missing_columns) and, for missing_columns, the ``missing`` column names."""
    positions = column_positions(col("header"))
    missing_columns = concat_ws(
        ",", *(when(positions[i] == 0, name) for i, name in enumerate(PRICE_COLUMNS))
    )
    status = (
        when(col("header").isNull(), "empty")
        .when(col("missing") != "", "missing_columns")
        .otherwise("ok")
    )
    return (
        files.withColumn("missing", missing_columns)
        .withColumn("status", status)
        .withColumn("missing", when(col("status") == "missing_columns", col("missing")))
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Return the files with no ``file_id`` (status ``unnumbered``) or an invalid header, listing any missing columns."""
    status = when(col("file_id").isNull(), "unnumbered").otherwise(col("status"))
    missing_columns = when(col("header").isNull(), ",".join(PRICE_COLUMNS)).otherwise(
        col("missing")
    )
    checked_files = check_headers(files).withColumns(
        {"status": status, "missing": missing_columns}
    )
    return checked_files.filter(col("status") != "ok").drop("header")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each line into ``ts``, ``symbol`` and ``price``, using null for missing or malformed values."""
    date, symbol, price = (
        unquote(get("fields", col("positions")[i] - 1))
        for i in range(len(PRICE_COLUMNS))
    )
    parsed = struct(
        parse_timestamp(date).alias("ts"),
        symbol.alias("symbol"),
        parse_number(price).alias("price"),
    )
    return (
        records.withColumn("fields", split_raw_fields(col("line")))
        .withColumn("parsed", evaluate_once(parsed))
        .select(
            *(name for name in records.columns if name not in ("line", "positions")),
            "parsed.*",
        )
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the parsed records with a symbol, a valid date and a finite price. Rejected files yield no records."""
    return parse_records(records).filter(is_valid_price())


def validate_texts(
    deliveries: DataFrame, large_text_bytes: int = _LARGE_TEXT_BYTES
) -> DataFrame:
    """Validate each file stored in ``csv_text`` and return its header status, ``data_rows`` and ``kept_rows``.

    Only lines from files larger than ``large_text_bytes`` are repartitioned to parallelize parsing.
    """
    group_keys = ["file_id", "file_name", "status", "missing"]

    def explode_lines(files: DataFrame) -> DataFrame:
        split_files = files.withColumn(
            "lines", split_lines(col("csv_text"))
        ).withColumn("header", get("lines", 0))
        checked_files = check_headers(split_files).withColumn(
            "positions", column_positions(col("header"))
        )
        return checked_files.select(
            *group_keys, "positions", posexplode_outer("lines").alias("row_no", "line")
        )

    is_large = coalesce(octet_length("csv_text"), lit(0)) > large_text_bytes
    large_file_lines = explode_lines(deliveries.filter(is_large)).repartition(
        "file_id", "row_no"
    )
    is_data_row = col("row_no") > 0
    has_valid_header = col("status") == "ok"
    return (
        parse_records(
            explode_lines(deliveries.filter(~is_large)).unionByName(large_file_lines)
        )
        .groupBy(group_keys)
        .agg(
            when(has_valid_header, count_if(is_data_row)).alias("data_rows"),
            when(has_valid_header, count_if(is_data_row & is_valid_price())).alias(
                "kept_rows"
            ),
        )
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Deduplicate by series and timestamp, keeping the last record from the most recently delivered file."""
    latest = F.max(struct("file_id", "row_no", "price"))
    return (
        records.groupBy("feed", "symbol", "ts")
        .agg(latest.alias("last"))
        .select("feed", "symbol", "ts", "last.*")
    )


def records_to_prices(records: DataFrame) -> DataFrame:
    """Deduplicate valid records and convert them to the long-format price schema used to build a panel."""
    return get_latest_records(records).select(
        "feed", "symbol", "ts", "price", col("file_id").alias("seq")
    )
