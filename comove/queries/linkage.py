"""Correlation, lead-lag, Granger causality and cointegration queries for product-future pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comove.operators import causality, correlation, rolling
from comove.plans import correlate
from comove.queries.feeds import feed_prices
from comove.queries.panels import daily_panel, hourly_panel, realized_panel
from comove.sources.matrix_csv import read_matrix, write_matrices
from comove.sources.workspace import Workspace


def pearson_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of daily returns for each product-future pair."""
    return correlation.pearson_pairs(daily_panel(spark, data_dir))


def spearman_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's Spearman correlation of daily returns, which is robust to outliers."""
    return correlation.spearman_pairs(daily_panel(spark, data_dir))


def approx_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each pair's Spearman correlation to within 0.02 for low-cost screening."""
    return correlation.approximate_spearman_pairs(daily_panel(spark, data_dir))


def top_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON summary of the top six pairs by absolute correlation."""
    return correlate.write_summary(
        pearson_correlation(spark, data_dir), Workspace.fresh(spark, "top-pairs")
    )


def rolling_correlation_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 60-day rolling correlation for the six most strongly correlated pairs."""
    panel = daily_panel(spark, data_dir)
    top_pairs = correlate.write_summary(
        correlation.pearson_pairs(panel), Workspace.fresh(spark, "rolling")
    )
    return rolling.rolling_correlations(panel, pairs=top_pairs)


def rolling_correlation_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each pair's 60-day rolling correlation by year to detect decay or sign changes."""
    return rolling.yearly_stability(
        rolling.rolling_correlations(daily_panel(spark, data_dir))
    )


def cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV of each pair's cross-correlation at leads and lags of up to ten business days."""
    return correlate.write_cross_correlations(
        daily_panel(spark, data_dir), Workspace.fresh(spark, "cross")
    )


def best_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lag with the highest absolute correlation for each pair and identify the leading series."""
    return correlation.best_lags(
        correlation.cross_correlations(daily_panel(spark, data_dir))
    )


def hourly_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's cross-correlation of hourly returns at leads and lags of up to ten hours."""
    return correlation.cross_correlations(hourly_panel(spark, data_dir))


def realized_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate monthly realized-price returns with futures returns leading by zero to three months."""
    panel = realized_panel(spark, data_dir, Workspace.fresh(spark, "realized"))
    return correlation.lead_correlations(panel, max_lead=3).withColumnRenamed(
        "lead", "lead_months"
    )


def fill_method_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair's correlation across gap-filling methods."""
    return correlation.fill_sensitivity(feed_prices(spark, data_dir))


def granger_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether futures returns Granger-cause product returns at lags one to five."""
    return causality.granger_by_lag(daily_panel(spark, data_dir))


def granger_min_p(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's minimum Granger p-value across the five lags."""
    return causality.min_p_values(granger_tests(spark, data_dir))


def significant_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which futures Granger-cause which products at a 5% false discovery rate across all pairs."""
    return causality.significant_pairs(daily_panel(spark, data_dir))


def cointegration_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Engle-Granger test on each pair's returns, as in the correlation suite."""
    return causality.cointegration(daily_panel(spark, data_dir), on="ret")


def cointegration_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair's price levels for cointegration and estimate the hedge ratio."""
    return causality.cointegration(daily_panel(spark, data_dir), on="level")


def screen_then_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each product's three most correlated futures for Granger causality and cointegration."""
    return causality.screen_and_test(daily_panel(spark, data_dir))


def export_pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the correlation matrix as CSV and read it back in long format, one row per cell."""
    panel = daily_panel(spark, data_dir)
    path = Workspace.fresh(spark, "matrix").path("correlations/corr_pearson")
    write_matrices(correlation.pearson_pairs(panel), panel.futures, {"corr": path})
    return read_matrix(spark, path).withColumnRenamed("value", "corr")


def correlation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all correlation suite outputs and return each pair's correlations and test results."""
    workspace = Workspace.fresh(spark, "suite")
    return correlate.write_suite(
        workspace.panel.save(daily_panel(spark, data_dir)), workspace
    ).pairs
