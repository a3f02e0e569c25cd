"""The output folder shared by all jobs, and the layout of its tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from comove.runtime import new_run_folder
from comove.sources.history_store import HistoryStore
from comove.sources.model_store import ModelStore, is_plain_table
from comove.sources.panel_store import PanelStore
from comove.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Workspace:
    """A folder on shared storage where a job reads the output of upstream jobs and previous runs.

    ``panel_path`` and ``models_path`` override the default locations of the panel and the model store.
    """

    spark: SparkSession
    root: str
    panel_path: str | None = None
    models_path: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Workspace:
        """An empty workspace under ``spark.checkpoint.dir``."""
        return cls(spark, new_run_folder(spark, label))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str, file_format: str = "parquet") -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), file_format)

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace the named table's contents with ``df`` and return the stored rows."""
        table = self.table(name, file_format)
        table.replace(df)
        return table.read()

    def history(self, initial: DataFrame | str | None = None) -> HistoryStore:
        return HistoryStore(self.spark, self.path("price_history"), initial)

    @cached_property
    def panel(self) -> PanelStore:
        return PanelStore(self.spark, self.panel_path or self.path("panel"))

    @cached_property
    def models(self) -> ModelStore:
        """The model store. A plain Parquet table at ``models_path`` is read-only and seeds the workspace's store."""
        if self.models_path and not is_plain_table(self.spark, self.models_path):
            return ModelStore(self.spark, self.models_path)
        store = ModelStore(self.spark, self.path("models"))
        if self.models_path:
            store.adopt(self.spark.read.parquet(self.models_path))
        return store
