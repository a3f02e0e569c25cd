"""Incrementally merge micro-batch aggregates into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from comove.operators.key_ranges import build_key_range_filter
from comove.runtime import materialize
from comove.sources.versioned import VersionedTable


def upsert_aggregates(
    table: VersionedTable,
    updates_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    merge_aggs: Sequence[Column],
    batch_id: int,
) -> DataFrame:
    """Merge new and stored rows by ``keys`` and ``period_col`` using ``merge_aggs``, then upsert and return the result.

    A coarse range filter prunes stored periods that have no updates from the scan.
    """
    updates_df = materialize(updates_df)
    group_keys = [*keys, period_col]
    if table.commit(before=batch_id):
        stored_df = table.read_or(updates_df, before=batch_id).filter(
            build_key_range_filter(updates_df, period_col)
        )
        matched_df = stored_df.join(updates_df, group_keys, "semi")
        updates_df = materialize(
            updates_df.unionByName(matched_df).groupBy(group_keys).agg(*merge_aggs)
        )
    else:
        updates_df = updates_df.groupBy(group_keys).agg(*merge_aggs)
    table.upsert(updates_df, group_keys, batch_id)
    return updates_df
