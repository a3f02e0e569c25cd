"""Track correlations and forecast errors over a panel stream. Dates must arrive complete and in order.

Streams do not support row-based windows, so each job buffers the most recent dates in a table and
prepends them to the next micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, last_day, lit, when
from pyspark.sql.streaming import StreamingQuery

from comove.functions.calendars import parse_frequency
from comove.operators.correlation import correlate
from comove.operators.models import validate_models, score_rows, filter_valid
from comove.operators.moments import (
    merge_moments,
    correlation_from_moments,
    compute_pair_moments,
)
from comove.operators.pairs import PAIR_KEYS, pair_returns
from comove.operators.panel import PANEL_COLUMNS, Panel, panel_from_rows
from comove.operators.prices import PRODUCT
from comove.operators.rolling import CORRELATION_WINDOW
from comove.runtime import materialize
from comove.sources.workspace import Workspace
from comove.streaming.accumulate import upsert_aggregates
from comove.streaming.runner import Schedule

PANEL_SCHEMA = "feed string, symbol string, date date, level double, ret double"


class _RecentDatesBuffer:
    """Buffer of the most recent panel dates, persisted between micro-batches."""

    def __init__(self, workspace: Workspace, table_name: str, frequency: str) -> None:
        self._table = workspace.table(table_name)
        self._frequency = frequency

    def extend(self, batch_df: DataFrame, batch_id: int) -> tuple[Panel, Column]:
        """Return a panel of the buffered and new dates, and a predicate that selects the new ones."""
        previous_commit = self._table.commit(before=batch_id)
        is_new = lit(True)
        if previous_commit:
            is_new = col("date") > parse_frequency(self._frequency).point(
                lit(previous_commit.properties["last"])
            )
        combined_df = self._table.read_or(
            batch_df.limit(0), before=batch_id
        ).unionByName(batch_df.filter(is_new))
        return panel_from_rows(combined_df, self._frequency), is_new

    def keep(self, panel: Panel, num_dates: int, batch_id: int) -> None:
        last_index = panel.calendar.last
        if panel.calendar.length:
            self._table.replace(
                panel.rows.filter(col("t") > last_index - num_dates).select(
                    PANEL_COLUMNS
                ),
                batch_id,
                last=last_index,
            )


def track_correlations(
    panel_folder: str,
    workspace: Workspace,
    window: int = CORRELATION_WINDOW,
    frequency: str = "B",
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Maintain each pair's overall ``corr`` and its ``recent_corr`` over ``window`` dates in ``pair_correlations``.

    A new date affects every pair, so each micro-batch overwrites the whole table.
    """
    table = workspace.table("pair_correlations")
    recent_dates = _RecentDatesBuffer(workspace, "correlation_dates", frequency)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        panel, is_new = recent_dates.extend(batch_df, batch_id)
        pairs_df = pair_returns(panel)
        last_index = panel.calendar.last
        new_moments_df = compute_pair_moments(pairs_df.filter(is_new), PAIR_KEYS)
        stored_moments_df = table.read_or(
            new_moments_df.limit(0), before=batch_id
        ).select(new_moments_df.columns)
        recent_df = correlate(
            pairs_df.filter(col("t") > last_index - window), PAIR_KEYS
        ).select(*PAIR_KEYS, when(col("n") == window, col("corr")).alias("recent_corr"))
        overall_df = merge_moments(
            stored_moments_df.unionByName(new_moments_df), PAIR_KEYS
        ).withColumns(
            {
                "as_of": panel.calendar.frequency.point(lit(last_index)),
                "corr": correlation_from_moments(),
            }
        )
        table.replace(
            overall_df.join(recent_df.hint("merge"), PAIR_KEYS, "left"), batch_id
        )
        recent_dates.keep(panel, window, batch_id)

    panel_stream = schedule.arrivals(workspace.spark, panel_folder, PANEL_SCHEMA)
    return schedule.start(panel_stream, process_batch, workspace, "correlations")


def track_forecast_errors(
    panel_folder: str,
    models_df: DataFrame,
    workspace: Workspace,
    frequency: str = "B",
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Score incoming dates with the frozen models in ``models_df`` and track their monthly errors.

    Each forecast is appended to ``issued_forecasts`` immediately and held in ``open_forecasts`` until its
    actual value arrives. Its error is then aggregated into ``forecast_errors`` under the month it was issued.
    """
    issued_table, pending_table, errors_table = map(
        workspace.table, ("issued_forecasts", "open_forecasts", "forecast_errors")
    )
    recent_dates = _RecentDatesBuffer(workspace, "forecast_dates", frequency)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        panel, is_new = recent_dates.extend(batch_df, batch_id)
        valid_models_df = filter_valid(validate_models(models_df, panel))
        scored_df = score_rows(valid_models_df, panel).filter(is_new & col("unseen"))
        target_index = col("t") + col("steps")
        forecasts_df = materialize(
            scored_df.select(
                "symbol", "date", "model_id", "forecast", target_index.alias("due")
            )
        )
        issued_table.append(forecasts_df.drop("due"), batch_id)

        pending_df = forecasts_df.unionByName(
            pending_table.read_or(forecasts_df.limit(0), before=batch_id)
        )
        actuals_df = panel.feed(PRODUCT).select(
            "symbol", col("t").alias("due"), col("ret").alias("y")
        )
        errors_df = _monthly_errors(
            pending_df.join(actuals_df.filter(col("y").isNotNull()), ["symbol", "due"])
        )
        upsert_aggregates(
            errors_table,
            errors_df,
            ["symbol"],
            "month_end",
            _merge_error_aggs(),
            batch_id,
        )
        pending_table.replace(
            pending_df.filter(col("due") > panel.calendar.last), batch_id
        )
        recent_dates.keep(
            panel, valid_models_df.agg(F.max("lags")).first()[0] or 1, batch_id
        )

    panel_stream = schedule.arrivals(workspace.spark, panel_folder, PANEL_SCHEMA)
    return schedule.start(panel_stream, process_batch, workspace, "forecast_errors")


def _monthly_errors(matched_df: DataFrame) -> DataFrame:
    return matched_df.groupBy("symbol", last_day("date").alias("month_end")).agg(
        F.count("*").alias("forecasts"),
        avg(F.abs(col("y") - col("forecast"))).alias("mae"),
        avg(F.abs("y")).alias("baseline_mae"),
    )


def _merge_error_aggs() -> list[Column]:
    """Return aggregate expressions that merge the error metrics of disjoint sets of forecasts."""
    count = col("forecasts")
    weighted_means = [
        (F.sum(count * col(name)) / F.sum(count)).alias(name)
        for name in ("mae", "baseline_mae")
    ]
    return [F.sum(count).alias("forecasts"), *weighted_means]
