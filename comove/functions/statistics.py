"""Log returns, correlation and error metrics. Undefined results are null, never NaN or an exception."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    count,
    log,
    regr_sxx,
    regr_sxy,
    regr_syy,
    rint,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Uses plain comparisons to allow predicate pushdown."""
    return value.isNotNull() & (value > float("-inf")) & (value < float("inf"))


def log_return(previous: Column, current: Column) -> Column:
    """Return ``ln(current) - ln(previous)``, or null unless both prices are positive."""
    return log(current) - log(previous)


def correlation_from_sums(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Compute Pearson's r from centred sums of products, clamped to [-1, 1] to absorb rounding error."""
    r = try_divide(sxy, sqrt(sxx * syy))
    return when(F.abs(r) > 1, signum(r)).otherwise(r)


def has_variation(value: Column, other: Column) -> Column:
    """Aggregate: check whether ``value`` has multiple distinct values where ``other`` is not null."""
    paired = when(other.isNotNull(), value)
    return F.min(paired) < F.max(paired)


def pearson(y: Column, x: Column) -> Column:
    """Aggregate: compute Pearson's r over non-null pairs, returning null if either column is constant.

    The built-in ``corr`` fails on constant input in ANSI mode, and gap-filled prices
    often produce constant returns.
    """
    r = correlation_from_sums(regr_sxy(y, x), regr_sxx(y, x), regr_syy(y, x))
    return when(has_variation(y, x) & has_variation(x, y), r)


def correlation_strength(corr: Column) -> Column:
    """Round the absolute correlation to nine decimals so that floating-point noise does not affect rankings."""
    return F.round(F.abs(corr), 9)


def ranking_key(ret: Column) -> Column:
    """Build a sort key for ``ret`` that treats returns equal to twelve decimals as ties."""
    return rint(ret * 1e12).cast("bigint")


def mean_absolute_error(y: Column, forecast: Column) -> Column:
    """Aggregate: compute the mean absolute difference between actual and forecast values."""
    return avg(F.abs(y - forecast))


def r_squared(y: Column, forecast: Column) -> Column:
    """Aggregate: compute 1 - SSE/SST, returning null for fewer than two rows.

    For constant ``y``, returns 1 if every forecast is exact and 0 otherwise.
    """
    r2 = 1 - try_divide(avg((y - forecast) * (y - forecast)), var_pop(y))
    all_exact = bool_and(y == forecast).cast("double")
    return when(F.min(y) < F.max(y), r2).when(count(y) >= 2, all_exact)
