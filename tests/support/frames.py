"""Helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comove.operators.panel import Panel, panel_from_rows
from comove.sources.tables import SCHEMAS

day = dt.date.fromisoformat
time = dt.datetime.fromisoformat


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples; ``schema`` is a DDL string or the name of an input table."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_tidy_prices_df(
    spark: SparkSession, rows: Iterable[tuple[str, str, str, float]], first_seq: int = 0
) -> DataFrame:
    """Create a tidy prices DataFrame from ``(feed, symbol, time, price)`` tuples, assigning ``seq`` in input order."""
    rows_with_seq = [
        (feed, symbol, time(ts), price, seq)
        for seq, (feed, symbol, ts, price) in enumerate(rows, first_seq)
    ]
    return create_df(
        spark,
        "feed string, symbol string, ts timestamp_ntz, price double, seq bigint",
        rows_with_seq,
    )


def create_returns_panel(
    spark: SparkSession,
    products: Mapping[str, Sequence],
    futures: Mapping[str, Sequence],
) -> Panel:
    """Create a panel with the given returns on consecutive days, starting on 1 January 2024."""
    rows = [
        (feed, symbol, day("2024-01-01") + dt.timedelta(offset), None, ret)
        for feed, series in (("chem", products), ("fut", futures))
        for symbol, returns in series.items()
        for offset, ret in enumerate(returns)
    ]
    return panel_from_rows(
        create_df(
            spark,
            "feed string, symbol string, date date, level double, ret double",
            rows,
        ),
        "D",
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@cache
def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_df_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list[dict],
    tolerance: float = 1e-12,
) -> None:
    """Assert equal columns and rows, ignoring row order. Doubles may differ by ``tolerance`` but must not be NaN."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    if isinstance(expected, list):
        assert all(set(record) <= set(actual.column_names) for record in expected)
        expected = pa.Table.from_pylist(
            expected, pa.schema((field.name, field.type) for field in actual.schema)
        )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending")
        for f in actual.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_list(f.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert (
                pc.list_value_length(left).to_pylist()
                == pc.list_value_length(right).to_pylist()
            ), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.type == right.type, name
        if pa.types.is_floating(left.type):
            assert left.is_null().to_pylist() == right.is_null().to_pylist(), name
            left = left.drop_null().to_numpy()
            right = right.drop_null().to_numpy()
            np.testing.assert_allclose(
                left,
                right,
                rtol=tolerance,
                atol=tolerance,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert left.to_pylist() == right.to_pylist(), name
