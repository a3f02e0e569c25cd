"""Unit-of-measure rules for converting sold units to gallons."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

UOM_CONTAINS = "uom_contains"
ITEM_ENDS = "item_ends"


class UnitRule(NamedTuple):
    """Gallons per unit for lines whose unit of measure contains, or whose item code ends with, ``needle``."""

    rule_kind: str
    needle: str
    gallons: int | Decimal


# Standard containers (tote, large drum, drum, pail) and item code suffixes, in order of precedence.
DEFAULT_UNIT_RULES = (
    UnitRule(UOM_CONTAINS, "250", 250),
    UnitRule(UOM_CONTAINS, "180", 180),
    UnitRule(UOM_CONTAINS, "55", 55),
    UnitRule(UOM_CONTAINS, "5", 5),
    UnitRule(ITEM_ENDS, "02", 180),
    UnitRule(ITEM_ENDS, "250", 250),
)


def gallons_per_unit(
    uom: Column, item: Column, rules: Sequence[UnitRule] = DEFAULT_UNIT_RULES
) -> Column:
    """Return the gallons from the first matching rule, or null. Matching is literal and case-sensitive."""
    predicates = {UOM_CONTAINS: uom.contains, ITEM_ENDS: item.endswith}
    matches = [
        when(predicates[rule.rule_kind](rule.needle), lit(rule.gallons))
        for rule in rules
    ]
    return coalesce(*matches, lit(None).cast("int"))
