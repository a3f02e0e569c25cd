"""End-to-end refresh pipeline: export, prepare, correlate and train."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from comove.operators import prices as tidy
from comove.operators.correlation import shortlist_futures
from comove.operators.panel import Panel
from comove.operators.pricing import DEFAULT_SINCE
from comove.plans.correlate import write_suite
from comove.plans.export import Export, update_history
from comove.plans.prepare import prepare
from comove.plans.train import TrainingOptions, update_models
from comove.sources.workspace import Workspace

log = logging.getLogger(__name__)


class StageError(RuntimeError):
    """Raised when a refresh fails; ``stage`` names the failed stage."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"the refresh failed in stage {stage!r}: {cause}")
        self.stage = stage


@dataclass(frozen=True)
class RefreshOptions:
    """Options for the refresh stages. A positive ``restate_months`` recomputes recent months as well as appending."""

    since: dt.date = DEFAULT_SINCE
    restate_months: int = 0
    frequency: str = "B"
    fill: str = "ffill"
    align: str = "exact"
    training: TrainingOptions = TrainingOptions()


def refresh(
    headers: DataFrame,
    lines: DataFrame,
    futures: DataFrame,
    workspace: Workspace,
    initial_history: DataFrame | str | None = None,
    options: RefreshOptions = RefreshOptions(),
    run_id: int | None = None,
) -> DataFrame:
    """Refresh the history, panel, correlations and models, then write and return a ``summary`` per product.

    The run ID advances only once the summary is committed, so retries are idempotent. After a
    failure, the next call repeats the same run: it starts from the same history and models, skips
    any writes to them that were already committed, and produces the same rows.
    """
    if run_id is None:
        last_commit = workspace.table("summary").commit()
        run_id = last_commit.batch + 1 if last_commit else 0

    def export_prices() -> Export:
        return update_history(
            headers,
            lines,
            workspace,
            initial_history,
            options.restate_months,
            options.since,
            run_id,
        )

    return run_stages(export_prices, futures, workspace, options, run_id)


def run_stages(
    export_prices: Callable[[], Export],
    futures: DataFrame,
    workspace: Workspace,
    options: RefreshOptions,
    run_id: int,
) -> DataFrame:
    """Run the `refresh` stages, using the ``export_prices`` callback to update the history."""
    with _stage_context("export"):
        export = export_prices()
    with _stage_context("prepare"):
        prices = tidy.from_monthly_prices(export.prices, futures).filter(
            tidy.is_valid_price()
        )
        panel = prepare(
            prices, workspace, options.frequency, options.fill, options.align
        ).prepacked()
    with _stage_context("correlate"):
        suite = write_suite(panel, workspace)
    with _stage_context("train"):
        metrics = update_models(panel, workspace, options.training, run_id)

    summary = workspace.table("summary")
    summary.replace(
        _build_product_summary(panel, export.prices, suite.pairs, metrics), run_id
    )
    return summary.read()


@contextmanager
def _stage_context(name: str) -> Iterator[None]:
    log.info("starting stage %s", name)
    try:
        yield
    except Exception as error:
        raise StageError(name, error) from error


def _build_product_summary(
    panel: Panel, history: DataFrame, pairs: DataFrame, metrics: DataFrame
) -> DataFrame:
    counts = history.groupBy("symbol").agg(
        count("*").alias("history_rows"), count_if("added").alias("added_rows")
    )
    best_futures = shortlist_futures(
        pairs.withColumnRenamed("pearson", "corr"), per_product=1
    ).select(
        col("chem").alias("symbol"),
        col("future").alias("best_future"),
        col("corr").alias("best_corr"),
    )
    return (
        panel.symbols(tidy.PRODUCT)
        .join(counts, "symbol")
        .join(best_futures, "symbol", "left")
        .join(metrics, "symbol", "left")
    )
