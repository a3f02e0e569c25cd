"""Exact six-decimal arithmetic for quantities and prices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, rint, try_divide, when

MONEY_TYPE = "decimal(18,6)"

_FLOAT_TOLERANCE = 1e-14
_MAX_MICROS = 2e18


def rounded_ratio(
    amount: Column, divisor: Column, factor: Column | None = None
) -> Column:
    """Compute ``amount / (divisor * factor)`` to exactly six decimals, rounding half away from zero.

    Returns null for a null input, a zero divisor or a result that overflows ``decimal(18,6)``.

    Decimal division is slow, and casting its already rounded quotient causes double rounding.
    Floating-point division is used instead when its error cannot cross a rounding boundary,
    with exact integer division as the fallback.
    """
    factor = lit(1) if factor is None else factor
    micros = try_divide(
        amount.cast("double") * 1e6, divisor.cast("double") * factor.cast("double")
    )
    rounded_micros = rint(micros)
    is_float_safe = (
        F.abs(micros - rounded_micros) + F.abs(micros) * _FLOAT_TOLERANCE < 0.5
    )
    half_micros = when(is_float_safe, rounded_micros.try_cast("bigint") * 2).when(
        F.abs(micros) < _MAX_MICROS,
        call_function("div", amount * 2_000_000, divisor * factor),
    )
    return (half_micros * lit(Decimal("0.0000005"))).try_cast(MONEY_TYPE)
