"""Command-line interface for the batch jobs: ``python -m comove JOB --output FOLDER ...``."""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from comove.numerics.online import BATCH_ROWS
from comove.operators.correlation import MAX_LAG
from comove.operators.deliveries import records_to_prices
from comove.operators.features import DEFAULT_LAGS
from comove.operators.history import get_lookback_start_date
from comove.operators.panel import ALIGNMENTS, FILL_METHODS
from comove.operators.pricing import DEFAULT_SINCE
from comove.operators.requests import DEFAULT_HORIZON
from comove.operators.rolling import CORRELATION_WINDOW
from comove.plans import correlate, export, ingest, predict, prepare, train
from comove.plans.refresh import RefreshOptions, refresh
from comove.sources.database import InvoiceDatabase
from comove.sources.model_store import read_models
from comove.sources.price_csv import read_feed_csv
from comove.sources.tables import Invoices, read_invoices, read_table
from comove.sources.workspace import Workspace

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on the active Spark session, or on one configured by ``spark-submit``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("comove").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("comove").getOrCreate()
    args.job(args, Workspace(spark, args.output, args.panel, args.models))


def _export_price_history(args: Arguments, workspace: Workspace) -> None:
    """Add new months of invoice data to the monthly price history."""
    headers, lines = _read_invoices(args, workspace)
    if args.from_scratch:
        export.export_prices(headers, lines, workspace, args.since)
    else:
        export.update_history(
            headers, lines, workspace, args.history, args.restate_months, args.since
        )


def _ingest_deliveries(args: Arguments, workspace: Workspace) -> None:
    """Load a landing folder of delivered CSV price files."""
    records = ingest.ingest_deliveries(args.deliveries, workspace)
    if args.prepare:
        prepare.prepare(
            records_to_prices(records), workspace, args.frequency, args.fill, args.align
        )


def _prepare_panel(args: Arguments, workspace: Workspace) -> None:
    """Align two CSV price feeds to a common calendar and store the panel."""
    formats = _get_date_formats(args)
    prepare.prepare_from_csv(
        args.products,
        args.futures,
        workspace,
        args.frequency,
        args.fill,
        args.align,
        formats,
    )


def _ingest_feeds(args: Arguments, workspace: Workspace) -> None:
    """Load two CSV price feeds into a typed table and count the rows that are dropped."""
    ingest.ingest_feeds(args.products, args.futures, workspace, _get_date_formats(args))


def _import_wide(args: Arguments, workspace: Workspace) -> None:
    """Import a panel from wide-format Parquet files."""
    prepare.import_wide(args.wide, workspace, args.frequency)


def _export_wide(args: Arguments, workspace: Workspace) -> None:
    """Write the stored panel with one row per date and two columns per series."""
    prepare.export_wide(workspace.panel.load(), workspace)


def _correlate(args: Arguments, workspace: Workspace) -> None:
    """Write correlations, lead-lag tables and causality tests for the stored panel."""
    correlate.write_suite(workspace.panel.load(), workspace, args.window, args.max_lag)


def _train(args: Arguments, workspace: Workspace) -> None:
    """Incrementally train the stored models, retrain incompatible or missing ones, and write holdout metrics."""
    job = train.train_products if args.from_scratch else train.update_models
    job(workspace.panel.load(), workspace, _get_training_options(args))


def _train_requests(args: Arguments, workspace: Workspace) -> None:
    """Train a model for each training request."""
    train.train_requests(
        workspace.panel.load(),
        read_table(workspace.spark, args.tables, "train_requests"),
        workspace,
    )


def _predict(args: Arguments, workspace: Workspace) -> None:
    """Forecast the next return with the stored models."""
    models = read_models(workspace.spark, args.models or workspace.path("models"))
    predict.predict(workspace.panel.load(), models, workspace, args.symbols).show(
        truncate=False
    )


def _update_models(args: Arguments, workspace: Workspace) -> None:
    """Update the stored models, then forecast with them."""
    panel = workspace.panel.load()
    train.update_models(panel, workspace, _get_training_options(args))
    predict.predict(panel, workspace.models.load(), workspace, args.symbols)


def _predict_requests(args: Arguments, workspace: Workspace) -> None:
    """Forecast with the models that train-requests stored."""
    path = args.models or workspace.table("requested_models").current_folder()
    models = read_models(workspace.spark, path)
    predict.predict_requests(
        workspace.panel.load(), models, workspace, args.requests
    ).show(truncate=False)


def _refresh(args: Arguments, workspace: Workspace) -> None:
    """Export, prepare, correlate and train in one run."""
    options = RefreshOptions(
        args.since,
        args.restate_months,
        args.frequency,
        args.fill,
        args.align,
        _get_training_options(args),
    )
    futures = read_feed_csv(
        workspace.spark, args.futures, "futures", _get_date_formats(args).futures
    )
    refresh(*_read_invoices(args, workspace), futures, workspace, args.history, options)


def _read_invoices(args: Arguments, workspace: Workspace) -> Invoices:
    if args.tables:
        return read_invoices(workspace.spark, args.tables)
    watermark = (
        None
        if getattr(args, "from_scratch", False)
        else workspace.history(args.history).load().mark
    )
    start_date = get_lookback_start_date(
        args.since, watermark, max(args.restate_months, 1)
    )
    return InvoiceDatabase(**json.loads(args.database.read_text())).read(
        workspace.spark, start_date
    )


def _get_date_formats(args: Arguments) -> ingest.DateFormats:
    return ingest.DateFormats(
        args.date_format, args.futures_date_format or args.date_format
    )


def _get_training_options(args: Arguments) -> train.TrainingOptions:
    horizon = int(args.horizon) if args.horizon.isdigit() else args.horizon
    return train.TrainingOptions(args.symbols, horizon, args.lags, args.batch_rows)


def _build_parser() -> argparse.ArgumentParser:
    invoices = argparse.ArgumentParser(add_help=False)
    source = invoices.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--tables", help="folder with invoice_headers.parquet and invoice_lines.parquet"
    )
    source.add_argument(
        "--database",
        type=Path,
        help="JSON file with the JDBC options under 'connection'",
    )
    invoices.add_argument("--history", help="CSV price history to start from")
    invoices.add_argument(
        "--since",
        type=dt.date.fromisoformat,
        default=DEFAULT_SINCE,
        help="earliest invoice date",
    )
    invoices.add_argument(
        "--restate-months", type=int, default=0, help="recent months to recompute"
    )

    frequency = argparse.ArgumentParser(add_help=False)
    frequency.add_argument(
        "--frequency", default="B", help="B, D, W-FRI, ME, MS, h, 15min, ..."
    )

    panel = argparse.ArgumentParser(add_help=False, parents=[frequency])
    panel.add_argument(
        "--fill",
        choices=FILL_METHODS,
        default="ffill",
        help="what a date without a price takes",
    )
    panel.add_argument(
        "--align", choices=ALIGNMENTS, default="exact", help="which price a date takes"
    )

    feeds = argparse.ArgumentParser(add_help=False)
    feeds.add_argument(
        "--futures", required=True, help="CSV futures prices: date, symbol, price"
    )
    feeds.add_argument(
        "--date-format",
        help="pattern of the CSV dates, such as 'MM/dd/yyyy HH:mm', if not ISO 8601",
    )
    feeds.add_argument(
        "--futures-date-format", help="pattern of the futures' dates, if it is another"
    )

    both_feeds = argparse.ArgumentParser(add_help=False, parents=[feeds])
    both_feeds.add_argument(
        "--products", required=True, help="CSV product prices: date, symbol, price"
    )

    symbols = argparse.ArgumentParser(add_help=False)
    symbols.add_argument(
        "--symbols", nargs="+", help="products to include; all if left out"
    )

    training = argparse.ArgumentParser(add_help=False, parents=[symbols])
    training.add_argument(
        "--horizon",
        default=DEFAULT_HORIZON,
        help="a duration, or a number of calendar rows",
    )
    training.add_argument(
        "--lags", type=int, default=DEFAULT_LAGS, help="past returns used as features"
    )
    training.add_argument(
        "--batch-rows", type=int, default=BATCH_ROWS, help="rows per model update"
    )

    from_scratch = argparse.ArgumentParser(add_help=False)
    from_scratch.add_argument(
        "--from-scratch", action="store_true", help="disregard what is stored"
    )

    parser = argparse.ArgumentParser(
        prog="comove", description="Link product prices to futures prices."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str,
        job: Callable[[Arguments, Workspace], None],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        command.add_argument(
            "--output", required=True, help="workspace folder that the jobs share"
        )
        command.add_argument(
            "--panel", help="stored panel to use instead of the workspace's own"
        )
        command.add_argument(
            "--models",
            help="model store to use instead, or a Parquet table of models to start from",
        )
        command.set_defaults(job=job)
        return command

    add_command("export", _export_price_history, invoices, from_scratch)
    command = add_command("ingest", _ingest_deliveries, panel)
    command.add_argument(
        "--deliveries", required=True, help="folder of <feed>/<file_id>_<name> files"
    )
    command.add_argument(
        "--prepare",
        action="store_true",
        help="also store the panel of the loaded prices",
    )
    add_command("ingest-feeds", _ingest_feeds, both_feeds)
    add_command("prepare", _prepare_panel, both_feeds, panel)
    command = add_command("import-wide", _import_wide, frequency)
    command.add_argument("--wide", required=True, help="wide Parquet file or folder")
    add_command("export-wide", _export_wide)
    command = add_command("correlate", _correlate)
    command.add_argument(
        "--window",
        type=int,
        default=CORRELATION_WINDOW,
        help="rows in a rolling correlation",
    )
    command.add_argument(
        "--max-lag", type=int, default=MAX_LAG, help="furthest lead or lag, in rows"
    )
    add_command("train", _train, training, from_scratch)
    command = add_command("train-requests", _train_requests)
    command.add_argument(
        "--tables", required=True, help="folder with train_requests.parquet"
    )
    add_command("predict", _predict, symbols)
    add_command("update-models", _update_models, training)
    command = add_command("predict-requests", _predict_requests)
    command.add_argument(
        "--requests",
        type=int,
        nargs="+",
        help="request ids to include; all if left out",
    )
    add_command("refresh", _refresh, invoices, feeds, panel, training)
    return parser
