from __future__ import annotations

import pyarrow.csv
import pytest

from comove.cli import main
from comove.operators.models import get_latest_models
from comove.operators.panel import PANEL_COLUMNS
from comove.queries.panels import daily_panel
from comove.sources.workspace import Workspace
from tests.support.arrivals import land_files
from tests.support.frames import day, run_sql, collect_sorted_tuples


@pytest.fixture
def futures_csv(odd_dir, tmp_path) -> str:
    feed = run_sql(
        odd_dir,
        "SELECT date_text AS date, symbol, price FROM futures_prices ORDER BY seq",
    )
    pyarrow.csv.write_csv(feed, tmp_path / "futures.csv")
    return str(tmp_path / "futures.csv")


def test_jobs_run_end_to_end_from_invoices_to_forecast(odd_dir, futures_csv, workspace):
    def run_cli(*args: str) -> None:
        main([*args, "--output", workspace.root])

    run_cli("export", "--tables", odd_dir)
    run_cli(
        "prepare",
        "--products",
        workspace.path("price_history"),
        "--futures",
        futures_csv,
        "--frequency",
        "ME",
        "--align",
        "close",
    )
    run_cli("correlate", "--window", "4", "--max-lag", "1")
    run_cli("train", "--symbols", "HOT", "--horizon", "2", "--lags", "3")
    run_cli("predict")

    assert set(
        collect_sorted_tuples(workspace.table("correlations/crosscorr").read(), "lag")
    ) == {(-1,), (0,), (1,)}
    assert collect_sorted_tuples(
        get_latest_models(workspace.models.load()), "symbol", "lags", "steps"
    ) == [("HOT", 3, 2)]
    (forecast,) = workspace.table("forecasts").read().collect()
    assert (forecast.symbol, forecast.status, str(forecast.as_of)) == (
        "HOT",
        "ok",
        "2018-12-31",
    )


def test_ingested_panel_round_trips_through_wide_format(odd_dir, workspace, tmp_path):
    land_files(run_sql(odd_dir, "FROM feed_files"), tmp_path / "in")
    main(
        [
            "ingest",
            "--deliveries",
            str(tmp_path / "in"),
            "--prepare",
            "--frequency",
            "D",
            "--output",
            workspace.root,
        ]
    )
    prepared_rows = collect_sorted_tuples(
        workspace.table("panel").read(), *PANEL_COLUMNS
    )
    assert ("chem", "0047", day("2018-01-02"), 3.0, None) in prepared_rows

    main(["export-wide", "--output", workspace.root])
    main(
        [
            "import-wide",
            "--wide",
            workspace.path("wide_panel"),
            "--frequency",
            "D",
            "--output",
            workspace.root,
        ]
    )
    assert "seq" not in workspace.table("panel").read().columns
    assert (
        collect_sorted_tuples(workspace.table("panel").read(), *PANEL_COLUMNS)
        == prepared_rows
    )


def test_accepts_panel_and_model_paths_outside_workspace(
    spark, odd_dir, workspace, tmp_path
):
    external = Workspace(spark, str(tmp_path / "elsewhere"))
    external.panel.save(daily_panel(spark, odd_dir))

    def run_cli(*args: str) -> None:
        main([*args, "--panel", external.path("panel"), "--output", workspace.root])

    run_cli(
        "update-models",
        "--models",
        f"{odd_dir}/saved_models.parquet",
        "--symbols",
        "FOLLOWER",
        "--lags",
        "4",
    )
    assert (
        workspace.models.load().count()
        == run_sql(odd_dir, "FROM saved_models").num_rows + 1
    )
    main(
        [
            "predict",
            "--models",
            workspace.path("models"),
            "--symbols",
            "FOLLOWER",
            "--output",
            external.root,
        ]
    )
    assert (
        collect_sorted_tuples(external.table("forecasts").read())
        == collect_sorted_tuples(workspace.table("forecasts").read().dropna())
        != []
    )

    run_cli("train-requests", "--tables", odd_dir)
    (request_id,), *_ = collect_sorted_tuples(
        workspace.table("requested_models").read(), "request_id"
    )
    run_cli("predict-requests", "--requests", str(request_id))
    assert collect_sorted_tuples(
        workspace.table("request_forecasts").read().dropna(), "request_id", "status"
    ) == [(request_id, "ok")]


def test_export_requires_invoice_source(capsys):
    with pytest.raises(SystemExit):
        main(["export", "--output", "unused"])
    assert "--tables --database" in capsys.readouterr().err
