"""Panel storage: Parquet partitioned by feed, with the calendar and settings in the commit properties.

Each write to an updatable panel puts the last calendar date at that time in a separate ``newest`` partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from comove.functions.calendars import Calendar, parse_frequency
from comove.operators.panel import (
    Panel,
    build_panel,
    measure,
    align_to_calendar,
    panel_from_rows,
)
from comove.operators.panel_updates import compute_panel_upserts
from comove.operators.prices import SERIES_KEYS
from comove.runtime import materialize
from comove.sources.versioned import VersionedTable

_STORED_COLUMNS = ["feed", "symbol", "t", "date", "level", "ret", "seq"]


class PanelStore:
    """A panel stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, partition_by=["feed", "newest"])
        self._unplaced = VersionedTable(spark, f"{path}/_unplaced")

    def save(
        self, panel: Panel, updatable: bool = False, batch: int | None = None
    ) -> Panel:
        """Replace the stored panel and return it as stored.

        Only a panel built from prices with exact alignment and forward fill is ``updatable``.
        """
        panel_df = panel.rows.select(
            [name for name in _STORED_COLUMNS if name in panel.rows.columns]
        )
        panel_df = panel_df.withColumn(
            "newest", (col("t") == panel.calendar.last) & lit(updatable)
        )
        self.table.replace(panel_df, batch, **_properties(panel.calendar, updatable))
        return Panel(self.table.read().drop("newest"), panel.extent)

    def load(self) -> Panel:
        panel_df = self.table.read().drop("newest")
        return panel_from_rows(panel_df, self.table.commit().properties["frequency"])

    def update(
        self, prices_df: DataFrame, frequency: str = "B", batch: int | None = None
    ) -> DataFrame:
        """Upsert new long-format prices into the panel and return the changed rows.

        The updated panel matches a full rebuild from all prices so far, regardless of arrival
        order or duplicate deliveries. ``frequency`` applies only if nothing is stored yet.
        """
        commit = self.table.commit()
        settings = (
            commit.properties
            if commit
            else _properties(Calendar(parse_frequency(frequency)), updatable=True)
        )
        if not settings["updatable"]:
            raise ValueError(
                f"{self.table.path} is not an exactly aligned, forward-filled panel; prepare it again"
            )
        old_calendar = Calendar(
            parse_frequency(settings["frequency"]), settings["first"], settings["last"]
        )
        if old_calendar.length == 0:
            return self._start(prices_df, settings["frequency"], batch)

        if "newest" not in self.table.read().columns:
            # One-time rewrite for a panel stored without the ``newest`` partition column.
            self.save(self.load(), updatable=True)
        aligned_df = materialize(align_to_calendar(prices_df, old_calendar.frequency))
        batch_extent = measure(aligned_df, old_calendar.frequency)
        new_calendar = (
            old_calendar.including(batch_extent.calendar)
            if batch_extent.series_count
            else old_calendar
        )
        changes_df = materialize(
            compute_panel_upserts(
                self.table.read(), old_calendar, new_calendar, aligned_df
            )
        )
        upserts_df = changes_df.select(
            *_STORED_COLUMNS, (col("t") == new_calendar.last).alias("newest")
        )
        self.table.upsert(
            upserts_df,
            [*SERIES_KEYS, "t"],
            batch,
            **_properties(new_calendar, updatable=True),
        )
        return changes_df.filter(col("action").isNotNull())

    def _start(
        self, prices_df: DataFrame, frequency: str, batch: int | None
    ) -> DataFrame:
        """Build the first panel. Prices that span no calendar date yet wait for the next update."""
        prices_df = prices_df.unionByName(self._unplaced.read_or(prices_df.limit(0)))
        panel = build_panel(prices_df, frequency)
        if panel.calendar.length == 0:
            self._unplaced.replace(prices_df, batch)
        stored_df = self.save(panel, updatable=True, batch=batch).rows
        return stored_df.withColumns(
            {"action": lit("inserted"), "old_level": lit(None).cast("double")}
        )


def _properties(calendar: Calendar, updatable: bool) -> dict:
    return {
        "frequency": calendar.frequency.name,
        "first": calendar.first,
        "last": calendar.last,
        "updatable": updatable,
    }
