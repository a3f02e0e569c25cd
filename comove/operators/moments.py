"""Incremental correlation from mergeable moments, which avoids rereading historical returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    try_divide,
    when,
)

from comove.functions.statistics import correlation_from_sums


def compute_pair_moments(paired_returns: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each group's count, means, centered sums and ranges over rows where ``y`` and ``x`` are both non-null."""
    x = when(col("y").isNotNull(), col("x"))
    y = when(col("x").isNotNull(), col("y"))
    return paired_returns.groupBy(keys).agg(
        count(x).alias("n"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        regr_sxx(y, x).alias("sxx"),
        regr_syy(y, x).alias("syy"),
        regr_sxy(y, x).alias("sxy"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
        F.min(y).alias("min_y"),
        F.max(y).alias("max_y"),
    )


def merge_moments(partial_moments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each group's partial moments, which must cover disjoint rows (Chan, Golub and LeVeque 1979)."""
    n, window = col("n"), Window.partitionBy(keys)

    def pooled_mean(mean_col: str) -> Column:
        return try_divide(F.sum(n * col(mean_col)).over(window), F.sum(n).over(window))

    delta_x = col("mean_x") - col("pooled_x")
    delta_y = col("mean_y") - col("pooled_y")
    with_pooled = partial_moments.withColumns(
        {"pooled_x": pooled_mean("mean_x"), "pooled_y": pooled_mean("mean_y")}
    )
    return with_pooled.groupBy(keys).agg(
        F.sum(n).alias("n"),
        F.max("pooled_x").alias("mean_x"),
        F.max("pooled_y").alias("mean_y"),
        F.sum(col("sxx") + n * delta_x * delta_x).alias("sxx"),
        F.sum(col("syy") + n * delta_y * delta_y).alias("syy"),
        F.sum(col("sxy") + n * delta_x * delta_y).alias("sxy"),
        F.min("min_x").alias("min_x"),
        F.max("max_x").alias("max_x"),
        F.min("min_y").alias("min_y"),
        F.max("max_y").alias("max_y"),
    )


def correlation_from_moments() -> Column:
    """Compute Pearson's r from a row of moments, or null if either series is constant."""
    both_vary = (col("min_x") < col("max_x")) & (col("min_y") < col("max_y"))
    return when(both_vary, correlation_from_sums(col("sxy"), col("sxx"), col("syy")))
