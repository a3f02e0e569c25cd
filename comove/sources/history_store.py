"""The monthly price history on disk: CSV with the header date,symbol,price, ordered by date and symbol."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from comove.operators.history import high_water_mark
from comove.operators.pricing import MONTH_ITEM_KEYS
from comove.sources.price_csv import read_history_csv
from comove.sources.tables import empty_table
from comove.sources.versioned import VersionedTable


class History(NamedTuple):
    """Raw history rows and their high-water ``mark``: the latest date ever exported, if any."""

    rows: DataFrame
    mark: dt.date | None


class HistoryStore:
    """Price history stored at ``path``. Falls back to ``initial``, a CSV path or a DataFrame, until the first save."""

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | str | None = None
    ) -> None:
        self._spark = spark
        self._initial = initial
        self.table = VersionedTable(spark, path, "csv")

    def load(self, before: int | None = None) -> History:
        """Load the current history, or its state at the start of run number ``before``."""
        commit = self.table.commit(before)
        source = self.table.folder_of(commit) if commit else self._initial
        if source is None:
            return History(empty_table(self._spark, "price_history"), None)
        history_df = (
            read_history_csv(self._spark, source) if isinstance(source, str) else source
        )
        previous_watermark = commit.properties["earlier_mark"] if commit else None
        watermarks = [
            high_water_mark(history_df),
            previous_watermark and dt.date.fromisoformat(previous_watermark),
        ]
        return History(history_df, max(filter(None, watermarks), default=None))

    def save(
        self,
        prices_df: DataFrame,
        previous_watermark: dt.date | None = None,
        run_id: int | None = None,
    ) -> DataFrame:
        """Write ``prices_df`` as the next version and return the stored rows.

        The previous high-water mark is persisted because the row that set it may have been rejected.
        """
        sorted_df = prices_df.select(*MONTH_ITEM_KEYS, "price").orderBy(MONTH_ITEM_KEYS)
        self.table.replace(
            sorted_df,
            run_id,
            earlier_mark=previous_watermark and previous_watermark.isoformat(),
        )
        return self.table.read()
