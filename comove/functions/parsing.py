"""Strict parsers for date, price and horizon strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    create_map,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    to_timestamp_ntz,
    trim,
    try_element_at,
    try_to_timestamp,
    when,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)?"
_LOCAL_TIMESTAMP_PATTERN = (
    rf"\A *({_DATE_PATTERN}(?:(?= *\z)|{_TIME_PATTERN}(?={_UTC_OFFSET_PATTERN} *\z)))"
)

_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"

_SECONDS_PER_UNIT = {"w": 7 * 86_400, "d": 86_400, "h": 3_600, "min": 60}
_HORIZON_PATTERN = rf"\A([+-]?\d{{1,6}})({'|'.join(_SECONDS_PER_UNIT)})\z"


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown, so a downstream filter does not parse the text again."""
    return explode(array(value))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime as wall-clock time, returning null if it is invalid.

    A UTC offset is dropped rather than applied, so that a price keeps its local trading day.
    Lenient formats that a plain cast accepts, such as ``2016`` or ``2016-1-4``,
    are treated as invalid.
    """
    return nullif(regexp_extract(text, _LOCAL_TIMESTAMP_PATTERN, 1), lit("")).try_cast(
        "timestamp_ntz"
    )


def parse_with_pattern(text: Column, pattern: str) -> Column:
    """Parse text as wall-clock time using a Spark datetime pattern, returning null if it is invalid.

    Only ``try_to_timestamp`` returns null on failure, but its result depends on the session time zone,
    so it is used just for validation.
    """
    text, pattern_col = trim(text), lit(pattern)
    return when(
        try_to_timestamp(text, pattern_col).isNotNull(),
        to_timestamp_ntz(text, pattern_col),
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent, returning null for any other text."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_horizon(text: Column) -> Column:
    """Parse a horizon such as ``1D``, ``48h`` or ``1 W`` into seconds, returning null if it is invalid."""
    normalized = lower(replace(text, lit(" "), lit("")))
    amount = regexp_extract(normalized, _HORIZON_PATTERN, 1).try_cast("bigint")
    unit_seconds = create_map(
        *(lit(part) for entry in _SECONDS_PER_UNIT.items() for part in entry)
    )
    return amount * try_element_at(
        unit_seconds, regexp_extract(normalized, _HORIZON_PATTERN, 2)
    )
