"""Pricing queries: realized prices per gallon derived from invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comove.operators import pricing
from comove.plans import export
from comove.sources.tables import read_invoices, read_table
from comove.sources.workspace import Workspace


def priced_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipped invoice lines with gallons per unit, price per unit and price per gallon."""
    passthrough_cols = [
        "line_id",
        "item",
        "site",
        "uom",
        "doc_date",
        "month_end",
        "unit_price",
    ]
    priced_lines = pricing.price_lines(*read_invoices(spark, data_dir))
    return priced_lines.select(
        *passthrough_cols, "gallons", "price_per_uom", "price_per_gallon"
    )


def export_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the realized price per gallon by item and month as a new CSV price history."""
    return export.export_prices(
        *read_invoices(spark, data_dir), Workspace.fresh(spark, "export")
    ).prices.drop("added")


def monthly_prices_custom_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly prices with user-defined unit-to-gallon conversion rules."""
    rules = read_table(spark, data_dir, "unit_rules")
    return export.price_with_rules(
        *read_invoices(spark, data_dir), rules, Workspace.fresh(spark, "custom-units")
    )


def monthly_prices_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized, volume-weighted and list prices per shipping site to show where discounts are given."""
    return pricing.site_prices(pricing.price_lines(*read_invoices(spark, data_dir)))


def invoice_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile invoice line counts and revenue by outcome: priced, or excluded with a reason."""
    return pricing.reconcile_lines(*read_invoices(spark, data_dir))


def restate_recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and upsert the history's last three months and any newer ones; return all rows with their action."""
    history = read_table(spark, data_dir, "price_history")
    restated = export.restate_history(
        *read_invoices(spark, data_dir), Workspace.fresh(spark, "restate"), history
    )
    return restated.actions


def audit_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price history with current invoices to flag mismatched prices and missing months."""
    return export.audit_history(
        *read_invoices(spark, data_dir), read_table(spark, data_dir, "price_history")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line price quantiles by item and year to help detect incorrect unit conversion rules."""
    return pricing.price_quantiles(pricing.price_lines(*read_invoices(spark, data_dir)))


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct invoices, items and priced items per month."""
    return pricing.monthly_coverage(
        pricing.price_lines(*read_invoices(spark, data_dir))
    )
