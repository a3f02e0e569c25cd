"""Many-to-one joins for skewed data, where a single key may account for a third of the rows.

The lookup table is an aggregate of the input, so it has the row count for each key. Hot keys are *salted*:
their rows are hashed across salt values, and the lookup row is replicated for each salt. This needs neither
adaptive query execution nor random numbers, so partitioning is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from comove.llm.columns import unused_column_prefix
from comove.runtime import fits_broadcast

_ROWS_PER_SALT = 64
_MAX_SALTS = 32_768
# Salt at most this many keys to bound the broadcast size. Any other key has under 1 / _BUSY_KEYS of the rows.
_BUSY_KEYS = 10_000


class SkewSpec(NamedTuple):
    """Settings for salting a skewed join.

    ``matches`` is the lookup table column with the row count for each key. ``identity`` is the input column
    that distinguishes rows with the same key, and is hashed to choose their salt.
    If the measured ``table_bytes`` is within the broadcast limit, the lookup table is broadcast instead.
    """

    matches: Column | str
    identity: Column | str
    table_bytes: int | None = None


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    skew: SkewSpec,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join on ``keys``, salting hot keys across many tasks. ``lookup`` should be materialized."""
    if skew.table_bytes is not None and fits_broadcast(
        rows.sparkSession, skew.table_bytes
    ):
        return rows.join(broadcast(lookup), list(keys), how)
    salt_col = max(unused_column_prefix(rows), unused_column_prefix(lookup)) + "salt"
    salt_count = ceil(try_divide(skew.matches, lit(_ROWS_PER_SALT)))
    with_salt_counts = lookup.withColumn(salt_col, least(salt_count, lit(_MAX_SALTS)))
    hot_keys = (
        with_salt_counts.select(*keys, salt_col)
        .filter(col(salt_col) > 1)
        .orderBy(desc(salt_col))
        .limit(_BUSY_KEYS)
    )
    salted_rows = rows.join(broadcast(hot_keys), list(keys), "left")
    salted_rows = salted_rows.withColumn(
        salt_col, pmod(xxhash64(skew.identity), coalesce(salt_col, lit(1)))
    )
    salted_lookup = with_salt_counts.withColumn(
        salt_col, explode(sequence(lit(0), col(salt_col) - 1))
    )
    return salted_rows.join(salted_lookup.hint("merge"), [*keys, salt_col], how).drop(
        salt_col
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, skew: SkewSpec | None = None, /, **keys: Column
) -> tuple[DataFrame, Column]:
    """Left join ``rows`` to ``lookup``, where ``keys`` maps lookup column names to expressions over ``rows``.

    Returns the joined DataFrame and a struct of the lookup's non-key columns, null for unmatched rows. The struct
    avoids name collisions with ``rows``. The join keys are also retained, prefixed with ``unused_column_prefix``.
    Without ``skew`` the join is not salted, so each key must have few rows.
    """
    prefix = unused_column_prefix(rows)
    key_names = [prefix + name for name in keys]
    count_col = f"{prefix}_matches"
    columns = [col(name).alias(prefix + name) for name in keys]
    columns.append(
        struct(*(name for name in lookup.columns if name not in keys)).alias(prefix)
    )
    keyed_rows = rows.withColumns(dict(zip(key_names, keys.values())))
    if skew is None:
        return keyed_rows.join(
            lookup.select(columns).hint("merge"), key_names, "left"
        ), col(prefix)
    lookup = lookup.select(*columns, skew.matches).toDF(*key_names, prefix, count_col)
    return salted_join(
        keyed_rows, lookup, key_names, skew._replace(matches=count_col), "left"
    ), col(prefix)
