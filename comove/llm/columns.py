"""Native column expressions and helpers that avoid name collisions between temporary and input columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    trim,
    unhex,
)

NULL_ID_RANK = 2**63 - 1


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column | str = "text") -> Column:
    return regexp_count(text_or_empty(text), lit(r"\S+")).cast("long")


def has_words(text: Column | str = "text") -> Column:
    return text_or_empty(text).rlike(r"\S")


def normalize_whitespace(text: Column | str = "text") -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(regexp_replace(text_or_empty(text), r"\s+", " "))


def text_digest(text: Column | str = "text") -> Column:
    """Return the 32-byte SHA-256 digest, used in place of the text for equality comparisons."""
    return unhex(sha2(text_or_empty(text), 256))


def id_to_rank(id_col: str) -> Column:
    """Convert an id to a non-null long sort key that orders null ids last."""
    return coalesce(col(id_col).cast("long"), lit(NULL_ID_RANK))


def unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no column name in ``df`` starts with."""
    return "_" * (1 + max(len(name) - len(name.lstrip("_")) for name in df.columns))


def select_with_results(
    df: DataFrame, original_df: DataFrame, **results: Column
) -> DataFrame:
    """Select the columns of ``original_df`` plus ``results`` from ``df``. Results replace same-named columns."""
    columns = {
        name.lower(): col("`" + name.replace("`", "``") + "`")
        for name in original_df.columns
    }
    return df.select(
        *(
            columns | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )
