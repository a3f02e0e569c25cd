"""Model storage: an append-only Parquet table in which a symbol's highest ``model_id`` is its current model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from comove.operators.models import MODEL_COLUMNS
from comove.operators.numbering import add_row_number_by_run
from comove.sources import folders
from comove.sources.tables import empty_table
from comove.sources.versioned import VersionedTable


class ModelStore:
    """Models stored at ``path``. A store that does not exist yet reads as empty."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.table = VersionedTable(spark, path)

    def load(self, before: int | None = None) -> DataFrame:
        """Load all versions of all models, optionally as of the start of run number ``before``."""
        return self.table.read_or(empty_table(self._spark, "saved_models"), before)

    def adopt(self, models_df: DataFrame) -> None:
        """Seed a new store with external models, preserving their ids. Do nothing if the store already exists."""
        if self.table.commit() is None:
            self.table.append(models_df.select("model_id", *MODEL_COLUMNS))

    def add(self, models_df: DataFrame, batch: int | None = None) -> DataFrame:
        """Append the models as the latest versions for their symbols and return the stored rows."""
        max_model_id = (
            (self.load(batch).agg(F.max("model_id")).first()[0] or 0)
            if self.table.commit(batch)
            else 0
        )
        numbered_df = add_row_number_by_run(
            models_df.select(MODEL_COLUMNS), [spark_partition_id()], "place"
        )
        self.table.append(
            numbered_df.select(
                (col("place") + max_model_id).alias("model_id"), *MODEL_COLUMNS
            ),
            batch,
        )
        return self.load().filter(col("model_id") > max_model_id)


def is_plain_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a plain Parquet file or folder, rather than a versioned store or a missing path."""
    return any(
        not name.startswith(("version=", "_", "."))
        for name in folders.list_child_names(spark, path)
    )


def read_models(spark: SparkSession, path: str) -> DataFrame:
    """Read models from a store, or from a plain Parquet table with the same schema."""
    return (
        spark.read.parquet(path)
        if is_plain_table(spark, path)
        else ModelStore(spark, path).load()
    )
