"""Train one online model per product from a stream of labelled feature rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, lit
from pyspark.sql.streaming import StreamingQuery

from comove.numerics.online import BATCH_ROWS
from comove.operators.features import DEFAULT_LAGS, feature_count, feature_names
from comove.operators.learners import update_learners, create_empty_learners
from comove.runtime import materialize
from comove.sources.workspace import Workspace
from comove.streaming.runner import Schedule

FEATURE_SCHEMA = "symbol string, date date, features array<double>, y double"


def start_online_training(
    features_folder: str,
    futures: Sequence[str],
    workspace: Workspace,
    lags: int = DEFAULT_LAGS,
    steps: int = 1,
    batch_rows: int = BATCH_ROWS,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Train on feature rows that arrive in date order and were built with the given ``futures``, ``lags`` and ``steps``.

    Rows are buffered per product until the warm-up, and then each training batch, is full, so models do
    not depend on micro-batch boundaries. Rows dated on or before a product's latest row are ignored.
    Updated models become current in ``models``; ``training_progress`` also counts the buffered rows.

    State is stored in ``learners``: with Spark's state store, models could only be trained one at a time.
    """
    learners_table = workspace.table("learners")
    progress_table = workspace.table("training_progress")
    feature_names_col = feature_names(col("symbol"), lit(lags), futures)
    metadata_cols = {
        "lags": lit(lags),
        "steps": lit(steps),
        "feature_names": feature_names_col,
    }

    def process_batch(features_df: DataFrame, batch_id: int) -> None:
        state_df = learners_table.read_or(
            create_empty_learners(workspace.spark), before=batch_id
        )
        updated_df = materialize(
            update_learners(
                state_df,
                features_df,
                lags,
                feature_count(lags, len(futures)),
                batch_rows,
            )
        )
        learners_table.upsert(updated_df, ["symbol"], batch_id)
        updated_df = updated_df.withColumn("last_date", date_from_unix_date("last_day"))
        workspace.models.add(
            updated_df.filter("learned").withColumns(metadata_cols), batch_id
        )
        progress_df = updated_df.select(
            "symbol", "n_seen", "pending_rows", "last_date", "intercept", "coef"
        )
        progress_table.upsert(progress_df, ["symbol"], batch_id)

    features_stream = schedule.arrivals(
        workspace.spark, features_folder, FEATURE_SCHEMA
    )
    return schedule.start(features_stream, process_batch, workspace, "learning")
