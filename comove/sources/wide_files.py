"""Wide panels stored as Parquet files, each with ``date`` and a contiguous range of columns.

Tasks write and read the files with PyArrow. Spark's own writer would need all column names
in one schema and would reject symbols that differ only in case.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comove.sources import folders
from comove.sources.versioned import VersionedTable, resolve_current_path

COLUMNS_PER_FILE = 256

_FIRST_COLUMN_KEY = b"first_column_no"


def write_wide_files(
    columns_df: DataFrame,
    path: str,
    columns_per_file: int = COLUMNS_PER_FILE,
    tasks: int | None = None,
) -> str:
    """Replace the wide panel at ``path`` with the columns in ``columns_df`` and return the output folder.

    If ``tasks`` is not set, Spark chooses the task count from the columns' compressed size.
    """
    spark = columns_df.sparkSession
    numbered_df = columns_df.withColumn(
        "file_no", floor((col("column_no") - 1) / columns_per_file)
    )
    file_groups = (
        numbered_df.repartition(tasks, "file_no") if tasks else numbered_df
    ).groupBy("file_no")

    def write_files(folder: str) -> None:
        target_uri = folders.qualify_path(spark, folder)
        file_groups.applyInArrow(
            lambda group: _write_file(group, target_uri), "columns bigint"
        ).agg(F.sum("columns")).collect()

    table = VersionedTable(spark, path)
    table.replace_files(write_files)
    return table.current_folder()


def read_wide_files(
    spark: SparkSession, path: str, date_type: str = "date"
) -> DataFrame:
    """Read a wide file or folder as one ``(column_no, column_name, dates, cells)`` row per numeric column."""
    schema = StructType.fromDDL(
        f"column_no bigint, column_name string, dates array<{date_type}>, cells array<double>"
    )
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["uri"].to_pylist():
                yield from _read_file(uri, arrow_schema)

    return _list_file_uris(spark, path).mapInArrow(read_files, schema)


def read_wide_dimensions(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total column count and the mean column length, reading only the Parquet footers."""

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fs, file_path in map(_resolve_filesystem, batch["uri"].to_pylist()):
                footer = pq.read_metadata(file_path, filesystem=fs)
                yield pa.record_batch(
                    {
                        "width": [footer.num_columns],
                        "cells": [footer.num_columns * footer.num_rows],
                    }
                )

    sizes_df = _list_file_uris(spark, path).mapInArrow(
        read_footers, "width bigint, cells bigint"
    )
    num_columns, num_cells = sizes_df.agg(F.sum("width"), F.sum("cells")).first()
    return (num_columns, math.ceil(num_cells / num_columns)) if num_columns else (0, 0)


def _list_file_uris(spark: SparkSession, path: str) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .load(resolve_current_path(spark, path))
    )
    return files_df.select(col("_metadata.file_path").alias("uri"))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_file(group: pa.Table, folder: str) -> pa.Table:
    """Write to a temporary path and then rename, so that a retried task leaves one complete file."""
    group = group.sort_by("column_no")
    first_column_no = group["column_no"][0].as_py()
    table = pa.table(
        [group["dates"][0].values, *(cells.values for cells in group["cells"])],
        names=["date", *group["column_name"].to_pylist()],
        metadata={_FIRST_COLUMN_KEY: str(first_column_no)},
    )
    fs, root = _resolve_filesystem(folder)
    fs.create_dir(root)
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    pq.write_table(table, temp_path, filesystem=fs)
    fs.move(temp_path, f"{root}/columns-{first_column_no:012d}.parquet")
    return pa.table({"columns": [group.num_rows]})


def _read_file(uri: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Read columns in batches, so that memory use stays bounded however wide the file is."""
    fs, path = _resolve_filesystem(uri)
    with pq.ParquetFile(path, filesystem=fs) as file:
        first_column_no = int(
            (file.schema_arrow.metadata or {}).get(_FIRST_COLUMN_KEY, 1)
        )
        if "date" not in file.schema_arrow.names:
            raise ValueError(f"wide file {uri} has no date column")
        dates = (
            file.read(["date"])["date"]
            .combine_chunks()
            .cast(schema.field("dates").type.value_type)
        )
        numeric_columns = [
            f.name
            for f in file.schema_arrow
            if pa.types.is_floating(f.type) or pa.types.is_integer(f.type)
        ]
        for start in range(0, len(numeric_columns), COLUMNS_PER_FILE):
            batch_columns = numeric_columns[start : start + COLUMNS_PER_FILE]
            table, offsets = file.read(batch_columns), [
                len(dates) * i for i in range(len(batch_columns) + 1)
            ]
            cells = pa.concat_arrays(
                [
                    table[name].combine_chunks().cast(pa.float64())
                    for name in batch_columns
                ]
            )
            yield pa.record_batch(
                [
                    list(
                        range(
                            first_column_no + start,
                            first_column_no + start + len(batch_columns),
                        )
                    ),
                    batch_columns,
                    pa.ListArray.from_arrays(
                        offsets, pa.concat_arrays([dates] * len(batch_columns))
                    ),
                    pa.ListArray.from_arrays(offsets, cells),
                ],
                schema=schema,
            )
