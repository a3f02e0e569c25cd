"""Read and write pairwise statistics as CSV matrices, with products as rows and futures as columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    lit,
    map_from_entries,
    posexplode,
    struct,
    when,
)

from comove.operators.prices import FUTURE, PRODUCT
from comove.runtime import materialize, run_concurrently
from comove.sources.price_csv import add_row_number_in_file_order
from comove.sources.versioned import VersionedTable, csv_reader


def write_matrices(
    pairs_df: DataFrame,
    futures: Sequence[str],
    paths: Mapping[str, str],
    sparse: Sequence[str] = (),
) -> None:
    """Write each statistic named in ``paths`` as a matrix, sharing a single sort.

    A matrix has a ``chem_<symbol>`` row per product, in code-point order, and a ``fut_<symbol>``
    column per future. Nulls are written as empty cells. A ``sparse`` statistic omits all-null rows
    and columns. If it has no values at all, no matrix is created and any existing one is emptied.
    """
    cells = map_from_entries(collect_list(struct("future", struct(*paths))))
    # A global sort samples its input first, so checkpoint to avoid computing the statistics twice.
    unsorted_df = materialize(pairs_df.groupBy("chem").agg(cells.alias("cells")))
    sorted_df = materialize(unsorted_df.orderBy("chem"))
    non_null_aggs = [
        collect_set(when(col(name).isNotNull(), col("future"))).alias(name)
        for name in sparse
    ]
    non_null_futures = pairs_df.agg(*non_null_aggs).first().asDict() if sparse else {}

    def write_matrix(statistic: str, path: str) -> None:
        table = VersionedTable(pairs_df.sparkSession, path, "csv")
        output_futures = sorted(non_null_futures.get(statistic, futures))
        if statistic in sparse and not output_futures and table.commit() is None:
            return
        values = [col("cells")[future][statistic] for future in output_futures]
        matrix_df = sorted_df.filter(
            coalesce(*values, lit(None)).isNotNull() | lit(statistic not in sparse)
        ).select(
            concat(lit(f"{PRODUCT}_"), "chem").alias("product"),
            *(
                value.alias(f"{FUTURE}_{future}")
                for future, value in zip(output_futures, values)
            ),
        )
        table.replace(matrix_df)

    run_concurrently(
        pairs_df.sparkSession,
        *(partial(write_matrix, statistic, path) for statistic, path in paths.items()),
    )


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a matrix and unpivot its non-empty cells into ``(row_label, column_label, row_no, column_no, value)``."""
    folder = VersionedTable(spark, path, "csv").current_folder()
    reader = csv_reader(spark, folder)
    # Read the header as data, because Spark renames columns that differ only in case.
    header = reader.csv(folder, header=False).first() or ["product"]
    labels = lit(list(header[1:])).cast("array<string>")
    value_columns = [f"cell_{i}" for i in range(1, len(header))]
    schema = ", ".join(
        ["row_label string", *(f"{name} double" for name in value_columns)]
    )
    matrix_df = add_row_number_in_file_order(
        reader.csv(folder, schema, header=True), "row_no"
    )
    values = array(value_columns).cast("array<double>")
    unpivoted_df = matrix_df.select(
        "row_label", "row_no", posexplode(values).alias("place", "value")
    )
    return unpivoted_df.filter(col("value").isNotNull()).select(
        "row_label",
        labels[col("place")].alias("column_label"),
        "row_no",
        (col("place") + 1).cast("bigint").alias("column_no"),
        "value",
    )
