"""Unit conversion from a rules table ``(rule_id, rule_kind, needle, gallons)``; the lowest id takes precedence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    sequence,
    struct,
    when,
)

from comove.functions.money import MONEY_TYPE
from comove.functions.units import ITEM_ENDS, UOM_CONTAINS, UnitRule
from comove.operators.pricing import with_gallons

INLINE_RULE_LIMIT = 100


def _rule_error_expr() -> Column:
    is_known_kind = coalesce(col("rule_kind").isin(UOM_CONTAINS, ITEM_ENDS), lit(False))
    return (
        when(~is_known_kind, "unknown_kind")
        .when(col("needle").isNull() | (col("needle") == ""), "no_needle")
        .when(col("gallons").isNull() | (col("gallons") <= 0), "bad_gallons")
    )


def find_invalid_rules(rules: DataFrame) -> DataFrame:
    """Return the invalid rules, with the reason in ``problem``."""
    return rules.withColumn("problem", _rule_error_expr()).filter(
        col("problem").isNotNull()
    )


def with_gallons_from_table(
    lines: DataFrame, rules: DataFrame, inline_limit: int = INLINE_RULE_LIMIT
) -> DataFrame:
    """Add ``gallons`` per unit from the first valid rule that matches each line.

    Up to ``inline_limit`` rules are inlined as one expression to avoid a shuffle. Larger tables
    are matched with equi-joins against the distinct units and items.
    """
    valid_rules = rules.filter(_rule_error_expr().isNull())
    collected_rules = (
        valid_rules.orderBy("rule_id").select(*UnitRule._fields).take(inline_limit + 1)
    )
    if len(collected_rules) <= inline_limit:
        lines_with_gallons = with_gallons(
            lines, [UnitRule(*rule) for rule in collected_rules]
        )
        return lines_with_gallons.withColumn("gallons", col("gallons").cast(MONEY_TYPE))
    uom_matches = _find_first_matching_rule(lines, valid_rules, "uom", UOM_CONTAINS)
    item_matches = _find_first_matching_rule(lines, valid_rules, "item", ITEM_ENDS)
    joined = lines.join(uom_matches, "uom", "left").join(item_matches, "item", "left")
    return joined.select(
        *lines.columns, least("uom_rule", "item_rule")["gallons"].alias("gallons")
    )


def _find_first_matching_rule(
    lines: DataFrame, rules: DataFrame, column: str, kind: str
) -> DataFrame:
    """Find the first matching ``kind`` rule for each distinct value of ``column`` by joining on its substrings."""
    rules_by_pattern = (
        rules.filter(col("rule_kind") == kind)
        .groupBy("needle")
        .agg(F.min(struct("rule_id", "gallons")).alias("rule"))
    )
    max_pattern_length = rules_by_pattern.agg(F.max(length("needle"))).first()[0] or 1
    text = col(column)
    last_start = length(text) - col("size") + 1
    start_positions = (
        sequence(lit(1), last_start) if kind == UOM_CONTAINS else array(last_start)
    )
    return (
        lines.select(text)
        .filter(text != "")
        .distinct()
        .withColumn(
            "size",
            explode(sequence(lit(1), least(length(text), lit(max_pattern_length)))),
        )
        .withColumn("start", explode(start_positions))
        .select(text, text.substr(col("start"), col("size")).alias("needle"))
        .join(rules_by_pattern, "needle")
        .groupBy(column)
        .agg(F.min("rule").alias(f"{column}_rule"))
    )
