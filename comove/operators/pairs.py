"""Joins that pair products with futures.

There are many products and few futures. The futures side is broadcast when its measured size
allows, so products keep their partitioning and per-pair statistics need no further shuffle.
Above that size, the joins are salted by product. Products are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, octet_length, pmod, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comove.numerics.arrays import as_matrix
from comove.operators.panel import Panel
from comove.operators.prices import FUTURE, PRODUCT
from comove.runtime import (
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    broadcast_or_salted_join,
)

PAIR_KEYS = ["chem", "future"]

PairStatistic = Callable[[np.ndarray, np.ndarray], Iterable[dict]]


def product_returns(panel: Panel) -> DataFrame:
    """Return ``(chem, t, date, y)`` for every product and calendar row."""
    return panel.feed(PRODUCT).select(
        col("symbol").alias("chem"), "t", "date", col("ret").alias("y")
    )


def future_returns(panel: Panel) -> DataFrame:
    """Return ``(future, t, x)`` for every future and calendar row."""
    return panel.feed(FUTURE).select(
        col("symbol").alias("future"), "t", col("ret").alias("x")
    )


def _estimate_futures_bytes(
    panel: Panel, rows_per_future: int, values_per_row: int = 0
) -> int:
    size = panel.size(FUTURE)
    return rows_per_future * (
        size.series * (ROW_OVERHEAD_BYTES + 8 * values_per_row) + size.symbol_bytes
    )


def _join_on_date(panel: Panel, futures: DataFrame, rows_per_key: int = 1) -> DataFrame:
    """Join product returns to a DataFrame with up to ``rows_per_key`` rows per future and calendar row."""
    num_dates = panel.calendar.length
    futures_bytes = _estimate_futures_bytes(panel, num_dates * rows_per_key)
    return broadcast_or_salted_join(
        product_returns(panel),
        futures,
        ["t"],
        futures_bytes,
        "chem",
        panel.salts(num_dates),
    )


def pair_returns(panel: Panel) -> DataFrame:
    """Return ``(chem, future, t, date, y, x)`` for every pair and calendar row, including missing returns."""
    return _join_on_date(panel, future_returns(panel))


def lagged_pair_returns(panel: Panel, lags: range) -> DataFrame:
    """Return the rows of `pair_returns` once per ``lag``, with ``x`` taken that many calendar rows later.

    A return shifted past one end of the calendar wraps around as a null, so every pair
    keeps a row for every lag even if the calendar is shorter than the shift.
    """
    first = panel.calendar.first
    last = panel.calendar.last
    length = max(panel.calendar.length, 1)
    shifted_t = col("t") - col("lag")
    shifted = (
        future_returns(panel)
        .withColumn("lag", explode(lit(list(lags))))
        .select(
            "future",
            "lag",
            (pmod(shifted_t - first, lit(length)) + first).alias("t"),
            when(shifted_t.between(first, last), col("x")).alias("x"),
        )
    )
    return _join_on_date(panel, shifted, len(lags))


def collect_pair_series(
    panel: Panel, value_col: Column | str = "ret", pairs: DataFrame | None = None
) -> DataFrame:
    """Return one ``(chem, future, y, x)`` row per pair, with each side's ``value_col`` as an array over all dates.

    If ``pairs`` is given, only those pairs are built, and other products are filtered out before any shuffle.
    """
    futures = panel.packed(FUTURE, value_col).toDF("future", "x")
    futures_bytes = _estimate_futures_bytes(panel, 1, panel.calendar.length)
    if pairs is None:
        paired = broadcast_or_salted_join(
            panel.packed(PRODUCT, value_col),
            futures,
            [],
            futures_bytes,
            "symbol",
            panel.salts(1),
        )
    else:
        requested = pairs.select(col("chem").alias("symbol"), "future")
        requested_bytes = requested.agg(
            F.sum(octet_length(concat(*requested.columns)) + ROW_OVERHEAD_BYTES)
        ).first()[0]
        requested = broadcast_if_small(requested, requested_bytes or 0)
        products = panel.packed(PRODUCT, value_col, only=requested).join(
            requested, "symbol"
        )
        paired = broadcast_or_salted_join(
            products,
            futures,
            ["future"],
            futures_bytes,
            "symbol",
            panel.salts(panel.size(FUTURE).series),
        )
    return paired.select(
        col("symbol").alias("chem"), "future", col("values").alias("y"), "x"
    )


def map_pairs(
    series: DataFrame, statistic: PairStatistic, result_ddl: str
) -> DataFrame:
    """Apply ``statistic(y, x)`` to every pair. It may return any number of records matching ``result_ddl``."""
    schema = StructType.fromDDL(f"chem string, future string, {result_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def apply_statistic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for pair, y, x in zip(
                batch.select(PAIR_KEYS).to_pylist(),
                as_matrix(batch["y"]),
                as_matrix(batch["x"]),
            ):
                records.extend(pair | record for record in statistic(y, x))
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return series.mapInArrow(apply_statistic, schema)
