"""Compute realized prices per gallon from invoice lines.

The only large shuffle is the join of lines to headers. Every downstream aggregate is a sum, count
or sketch that is partially aggregated before its shuffle, so a high-volume item causes no skew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    last_day,
    lit,
    percentile_approx,
    trunc,
    when,
    xxhash64,
    year,
)

from comove.functions.money import MONEY_TYPE, rounded_ratio
from comove.functions.units import DEFAULT_UNIT_RULES, UnitRule, gallons_per_unit
from comove.runtime import materialize

# The document type of an invoice, and the default start date of the price history.
INVOICE_DOC_TYPE = 3
DEFAULT_SINCE = dt.date(2015, 1, 1)

DOCUMENT_KEYS = ["doc_type", "doc_no"]
MONTH_ITEM_KEYS = ["date", "symbol"]

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Six-decimal prices below this limit have at most 15 digits, so they round-trip through a double without loss.
_EXACT_DOUBLE_LIMIT = 10**9


def date_literal(day: dt.date) -> Column:
    return lit(day.isoformat()).cast("date")


def filter_invoices_by_date(
    headers: DataFrame, since: dt.date = DEFAULT_SINCE, after: dt.date | None = None
) -> DataFrame:
    """Return invoice headers dated on or after ``since``, in months that end strictly after ``after``.

    The month condition is expressed as a bound on ``doc_date`` to allow predicate pushdown.
    """
    predicate = (col("doc_type") == INVOICE_DOC_TYPE) & (
        col("doc_date") >= date_literal(since)
    )
    if after is not None:
        last_month_end = date_sub(trunc(date_add(date_literal(after), 1), "month"), 1)
        predicate &= col("doc_date") > last_month_end
    return headers.filter(predicate)


def is_shipped() -> Column:
    """Check that a line belongs to an invoice and has a positive quantity."""
    return (col("doc_type") == INVOICE_DOC_TYPE) & (col("qty") > 0)


def get_shipped_lines(
    headers: DataFrame,
    lines: DataFrame,
    since: dt.date = DEFAULT_SINCE,
    after: dt.date | None = None,
) -> DataFrame:
    """Join shipped invoice lines to their headers and add ``month_end``."""
    return (
        lines.filter(is_shipped())
        .join(filter_invoices_by_date(headers, since, after), DOCUMENT_KEYS)
        .withColumn("month_end", last_day("doc_date"))
    )


def with_gallons(
    lines: DataFrame, rules: Sequence[UnitRule] = DEFAULT_UNIT_RULES
) -> DataFrame:
    """Add ``gallons`` per unit; null where no container rule matches."""
    return lines.withColumn("gallons", gallons_per_unit(col("uom"), col("item"), rules))


def with_prices(lines: DataFrame) -> DataFrame:
    """Add ``price_per_uom`` and ``price_per_gallon`` to lines that have a ``gallons`` column."""
    revenue, qty = col("ext_price"), col("qty")
    return lines.withColumns(
        {
            "price_per_uom": rounded_ratio(revenue, qty),
            "price_per_gallon": rounded_ratio(revenue, qty, col("gallons")),
        }
    )


def price_lines(
    headers: DataFrame,
    lines: DataFrame,
    since: dt.date = DEFAULT_SINCE,
    after: dt.date | None = None,
) -> DataFrame:
    """Return shipped lines with gallons and prices, using the default unit rules. Unpriced lines are kept with nulls."""
    return with_prices(with_gallons(get_shipped_lines(headers, lines, since, after)))


def _month_item_columns() -> list[Column]:
    return [col("month_end").alias("date"), col("item").alias("symbol")]


def _price_total_aggs() -> list[Column]:
    return [
        F.sum("price_per_gallon").alias("price_sum"),
        count("price_per_gallon").alias("line_count"),
    ]


def monthly_totals(priced_lines: DataFrame) -> DataFrame:
    """Aggregate priced lines into additive ``price_sum`` and ``line_count`` totals per month and item."""
    return priced_lines.groupBy(*_month_item_columns()).agg(*_price_total_aggs())


def merge_totals_aggs() -> list[Column]:
    """Return aggregate expressions that merge several `monthly_totals` results."""
    return [F.sum(name).alias(name) for name in ("price_sum", "line_count")]


def mean_prices(totals: DataFrame) -> DataFrame:
    """Compute the unweighted mean ``price`` from totals, dropping groups with no priced lines.

    Unpriced lines are excluded here because an upstream filter would evaluate each line's price twice.
    """
    mean = rounded_ratio(col("price_sum").cast("decimal(28,6)"), col("line_count"))
    return (
        totals.filter(col("line_count") > 0)
        .withColumn("price_sum", mean)
        .withColumnRenamed("price_sum", "price")
    )


def monthly_prices(
    headers: DataFrame,
    lines: DataFrame,
    since: dt.date = DEFAULT_SINCE,
    after: dt.date | None = None,
) -> DataFrame:
    """The realized price per gallon, ``(date, symbol, price)``, per month end and item over all sites."""
    return mean_prices(monthly_totals(price_lines(headers, lines, since, after))).drop(
        "line_count"
    )


def site_prices(priced_lines: DataFrame) -> DataFrame:
    """Compute the mean, volume-weighted and list price per gallon for each month, item and shipping site."""
    has_price = col("price_per_gallon").isNotNull()
    revenue = F.sum(when(has_price, col("ext_price")))
    volume = F.sum(when(has_price, col("qty") * col("gallons")))
    list_price = when(has_price, col("unit_price").cast("double") / col("gallons"))
    totals = priced_lines.groupBy(
        *_month_item_columns(), coalesce("site", lit("")).alias("site")
    ).agg(
        *_price_total_aggs(),
        (revenue.cast("double") / volume.cast("double")).alias("weighted_price"),
        avg(list_price).alias("list_price"),
    )
    return mean_prices(totals).select(
        "date", "symbol", "site", "line_count", "price", "weighted_price", "list_price"
    )


def reconcile_lines(
    headers: DataFrame, lines: DataFrame, since: dt.date = DEFAULT_SINCE
) -> DataFrame:
    """Count lines and sum revenue per item and ``outcome``: either ``priced`` or the first matching exclusion reason."""
    joined_df = lines.join(
        headers.withColumn("has_header", lit(True)), DOCUMENT_KEYS, "left"
    )
    outcome = (
        when(col("has_header").isNull(), "no_header")
        .when(col("doc_type") != INVOICE_DOC_TYPE, "not_invoice")
        .when(col("qty").isNull() | (col("qty") <= 0), "not_shipped")
        .when(col("doc_date").isNull(), "no_date")
        .when(col("doc_date") < date_literal(since), "before_cutoff")
        .when(col("gallons").isNull(), "unmapped_unit")
        .when(col("price_per_gallon").isNull(), "no_price")
        .otherwise("priced")
    )
    revenue = coalesce(col("ext_price"), lit(0)).cast("decimal(28,6)")
    return (
        with_prices(with_gallons(joined_df))
        .groupBy("item", outcome.alias("outcome"))
        .agg(count("*").alias("line_count"), F.sum(revenue).alias("revenue"))
    )


def monthly_coverage(priced_lines: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count shipped lines per month and estimate distinct invoices, items and priced items with HyperLogLog.

    The default sketch size has a standard error below 1%.
    """

    def approx_distinct(value: Column) -> Column:
        hashed = when(value.isNotNull(), xxhash64(value))
        return hll_sketch_estimate(hll_sketch_agg(hashed, precision_bits))

    return priced_lines.groupBy("month_end").agg(
        count("*").alias("line_count"),
        approx_distinct(col("doc_no")).alias("invoices"),
        approx_distinct(col("item")).alias("shipped_items"),
        approx_distinct(when(col("price_per_gallon").isNotNull(), col("item"))).alias(
            "priced_items"
        ),
    )


def price_quantiles(priced_lines: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute the approximate 5th, 50th and 95th percentiles of line prices per item and year.

    Each estimate is an actual price from its group, with a rank error of at most
    ``line_count / accuracy``.
    """
    group_keys = ["symbol", "year"]
    prices = priced_lines.select(
        col("item").alias("symbol"),
        year("doc_date").alias("year"),
        col("price_per_gallon").alias("price"),
    )
    percentiles = percentile_approx(
        col("price").cast("double"), list(_QUANTILES.values()), accuracy
    )
    estimates = materialize(
        prices.groupBy(group_keys)
        .agg(
            count("price").alias("line_count"),
            *(percentiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
        .filter(col("line_count") > 0)
    )
    decimal_columns = {name: col(name).try_cast(MONEY_TYPE) for name in _QUANTILES}
    if estimates.filter(
        greatest(*map(F.abs, _QUANTILES)) >= _EXACT_DOUBLE_LIMIT
    ).isEmpty():
        return estimates.withColumns(decimal_columns)

    # The sketch stores doubles, so estimates with more than 15 digits are looked up in the original decimal prices.
    def lookup_exact_price(name: str) -> Column:
        matching_price = when(col("price").cast("double") == col(name), col("price"))
        return coalesce(F.min(matching_price), F.min(decimal_columns[name])).alias(name)

    candidates = estimates.join(
        prices.filter(F.abs("price") >= _EXACT_DOUBLE_LIMIT), group_keys, "left"
    )
    return candidates.groupBy(*group_keys, "line_count").agg(
        *map(lookup_exact_price, _QUANTILES)
    )
