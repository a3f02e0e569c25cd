"""Read a landing folder of price files, laid out as ``<folder>/<feed>/<file_id>_<file name>``.

``file_id`` gives the arrival order. The files are read as plain text in splits, because
each has its own header and Spark's CSV reader applies one header to all files.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    input_file_block_start,
    input_file_name,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from comove.operators.deliveries import column_positions
from comove.runtime import ROW_OVERHEAD_BYTES, broadcast_if_small, materialize

# Spark's default file open cost is 4 MB, so it would start a task for every 32 files, however small.
# Looking up block locations is not worth the cost for small files either.
SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.sources.ignoreDataLocality": "true",
}

_DELIVERY_PATH_PATTERN = r"/([^/]+)/(-?\d+)_([^/]*)\z"
_SPLIT_KEYS = ["path", "split"]


def scan_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read ``(path, split, line)`` from all files in the folder, as a batch or streaming DataFrame."""
    text_df = reader.options(lineSep="\n", recursiveFileLookup=True).text(folder)
    return text_df.select(
        input_file_name().alias("path"),
        input_file_block_start().alias("split"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )


def parse_files_and_records(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse lines taken directly from a file scan into ``(files, records)`` DataFrames.

    Non-empty lines get consecutive ids within their split. A running total over each file's
    splits converts the ids to row numbers without sorting the lines or shuffling them by file.
    """
    lines_df = materialize(
        lines_df.withColumn(
            "id", when(col("line") != "", monotonically_increasing_id())
        )
    )
    file_window = Window.partitionBy("path").orderBy("split")
    splits_df = materialize(
        lines_df.groupBy(_SPLIT_KEYS)
        .agg(
            count("id").alias("size"),
            F.max("id").alias("last_id"),
            min_by("line", "id").alias("first_line"),
        )
        .select(
            *_SPLIT_KEYS,
            "size",
            (F.sum("size").over(file_window) - 1 - col("last_id")).alias(
                "id_to_row_no"
            ),
            first("first_line", ignorenulls=True).over(file_window).alias("header"),
        )
    )
    files_df = (
        splits_df.groupBy("path")
        .agg(F.max("header").alias("header"))
        .select(*_file_identity_columns(), "path", "header")
    )
    return files_df, _build_records(lines_df, splits_df)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every file in the folder, using Spark's file index."""
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return spark.createDataFrame(
        pa.table({"path": pa.array(listing_df.inputFiles(), pa.string())})
    )


def with_zero_byte_files(files_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Add zero-byte files to ``files_df``. They appear in ``listing_df`` but never in a scan."""
    unscanned_df = listing_df.join(files_df, "path", "left_anti")
    return files_df.unionByName(
        unscanned_df.select(*_file_identity_columns(), "path"), allowMissingColumns=True
    )


def _build_records(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Join each data line to its file's layout. Repartition only if a skewed split would slow down parsing."""
    path_bytes = octet_length("path") + ROW_OVERHEAD_BYTES
    layout_bytes, max_split_rows, total_rows = (
        splits_df.agg(F.sum(path_bytes) * 2, F.max("size"), F.sum("size"))
        .fillna(0)
        .first()
    )
    layout_df = splits_df.select(
        *_SPLIT_KEYS,
        *_file_identity_columns(),
        "id_to_row_no",
        column_positions(col("header")).alias("positions"),
    )
    records_df = (
        lines_df.join(
            broadcast_if_small(
                layout_df.filter(col("file_id").isNotNull()), layout_bytes
            ),
            _SPLIT_KEYS,
        )
        .select(
            "file_id",
            (col("id") + col("id_to_row_no")).alias("row_no"),
            "feed",
            "line",
            "positions",
        )
        .filter(col("row_no") > 0)
    )
    num_cores = lines_df.sparkSession.sparkContext.defaultParallelism
    return (
        records_df.repartition(num_cores, "file_id", "row_no")
        if max_split_rows > 2 * total_rows / num_cores
        else records_df
    )


def _file_identity_columns() -> list[Column]:
    feed, file_id, file_name = (
        regexp_extract("path", _DELIVERY_PATH_PATTERN, group) for group in (1, 2, 3)
    )

    def percent_decode(segment: Column) -> Column:
        return url_decode(replace(segment, lit("+"), lit("%2B")))

    return [
        file_id.try_cast("bigint").alias("file_id"),
        percent_decode(feed).alias("feed"),
        percent_decode(file_name).alias("file_name"),
    ]
