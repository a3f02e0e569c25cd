"""Validate training requests against the panel's products and calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from comove.functions.calendars import Calendar
from comove.functions.parsing import parse_horizon
from comove.numerics.online import BATCH_ROWS
from comove.operators.features import DEFAULT_LAGS, MIN_LAGS
from comove.operators.panel import Panel
from comove.operators.prices import PRODUCT

DEFAULT_HORIZON = "1D"
STATUS_OK = "ok"

_MAX_SYMBOLS_IN_ERROR = 20


def _horizon_steps_expr(seconds: Column, base_step: float | None) -> Column:
    """Convert a horizon to calendar steps; null unless it is a positive integer multiple of the base step."""
    step = lit(base_step).cast("double")
    return when((seconds > 0) & (seconds % step == 0), (seconds / step).try_cast("int"))


def with_product_flag(df: DataFrame, panel: Panel) -> DataFrame:
    """Add ``is_product``, which is true if the row's ``symbol`` exactly matches a product in the panel."""
    joined_df = df.join(
        panel.symbols(PRODUCT).withColumn("is_product", lit(True)), "symbol", "left"
    )
    return joined_df.fillna({"is_product": False})


def validate_requests(requests: DataFrame, panel: Panel) -> DataFrame:
    """Apply defaults to each request and add its validation ``status`` and, if valid, its horizon in ``steps``."""
    filled_df = requests.fillna(
        {"horizon": DEFAULT_HORIZON, "lags": DEFAULT_LAGS, "batch_rows": BATCH_ROWS}
    )
    seconds = col("seconds")
    steps = _horizon_steps_expr(seconds, panel.calendar.base_step_seconds(panel.spark))
    status = (
        when(~col("is_product"), "unknown_symbol")
        .when(seconds.isNull() | (seconds <= 0), "bad_horizon")
        .when(steps.isNull(), "uneven_horizon")
        .when(col("lags") < MIN_LAGS, "bad_lags")
        .when(col("batch_rows") < 1, "bad_batch")
        .otherwise(STATUS_OK)
    )
    return (
        with_product_flag(
            filled_df.withColumn("seconds", parse_horizon(col("horizon"))), panel
        )
        .withColumn("status", status)
        .withColumn("steps", when(col("status") == STATUS_OK, steps))
        .select("request_id", "symbol", "status", "lags", "batch_rows", "steps")
    )


def horizon_steps(panel: Panel, horizon: str) -> int:
    """Convert ``horizon`` to a number of calendar steps. Raise `ValueError` unless that is a positive integer.

    If the calendar is too short to infer a base step, fall back to the step of its frequency.
    """
    fallback_calendar = Calendar(panel.calendar.frequency, 0, 12)
    base_step = panel.calendar.base_step_seconds(
        panel.spark
    ) or fallback_calendar.base_step_seconds(panel.spark)
    duration = parse_horizon(lit(horizon))
    seconds, steps = (
        panel.spark.range(1, numPartitions=1)
        .select(duration, _horizon_steps_expr(duration, base_step))
        .first()
    )
    if seconds is None or seconds <= 0:
        raise ValueError(
            f"horizon {horizon!r} is not a positive duration such as '1D' or '48h'"
        )
    if steps is None:
        raise ValueError(
            f"horizon {horizon!r} is not a whole multiple of the panel's step, {base_step:.0f} seconds"
        )
    return steps


def require_products(panel: Panel, symbols: Sequence[str]) -> None:
    """Raise `ValueError`, listing some valid products, if any of ``symbols`` is not a product in the panel."""
    products = panel.symbols(PRODUCT)
    unknown = set(symbols) - {
        row.symbol
        for row in products.filter(col("symbol").isin(list(symbols))).collect()
    }
    if unknown:
        examples = [
            row.symbol for row in products.orderBy("symbol").take(_MAX_SYMBOLS_IN_ERROR)
        ]
        raise ValueError(
            f"unknown products {sorted(unknown)}; the panel's {products.count()} start with {examples}"
        )
