"""Tests that streaming jobs match batch results despite restarts between deliveries and mid-batch failures."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import pytest

from comove.operators.models import validate_models, get_latest_models
from comove.operators.panel import PANEL_COLUMNS
from comove.queries import (
    features_sql,
    feeds_sql,
    forecasting_sql,
    linkage_sql,
    panels_sql,
    pricing_sql,
)
from comove.queries.panels import daily_panel
from comove.sources.tables import read_table
from comove.streaming import feeds, invoices, learning, monitoring, quotes, refresh
from comove.streaming.runner import Schedule
from tests.support import brute_force
from tests.support.arrivals import (
    split_by_date,
    land_files,
    land_rows,
    split_into_thirds,
)
from tests.support.frames import (
    assert_df_equal,
    day,
    create_df,
    run_sql,
    time,
    collect_sorted_tuples,
)
from tests.support.odd_tables import FUTURES
from tests.support.stops import stop_before_commit


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def sql(odd_dir):
    return lambda query: run_sql(odd_dir, query)


def run_batches_with_failure(
    batches, inbox, start_query, failing_table: str, land_batch=land_rows
) -> None:
    """Land each batch and run the job. The second batch fails before committing ``failing_table`` and is retried."""
    for i, batch in enumerate(batches):
        land_batch(batch, inbox)
        if i == 1:
            with stop_before_commit(failing_table):
                start_query().awaitTermination()
        start_query().awaitTermination()


def test_late_lines_update_monthly_prices(spark, odd_dir, sql, inbox, workspace):
    headers_df = read_table(spark, odd_dir, "invoice_headers")
    batches = split_into_thirds(sql("FROM invoice_lines"))
    run_batches_with_failure(
        batches,
        inbox,
        lambda: invoices.track_monthly_prices(str(inbox), headers_df, workspace),
        "monthly_prices",
    )
    assert_df_equal(
        workspace.table("monthly_prices").read(),
        sql(pricing_sql.MONTHLY_PRICES_WITH_COUNTS),
    )


def test_months_close_once_and_late_lines_are_quarantined(
    spark, odd_dir, sql, inbox, workspace
):
    lines_df = read_table(spark, odd_dir, "invoice_lines")
    batches = split_into_thirds(
        sql("FROM invoice_headers ORDER BY posted_at NULLS FIRST")
    )
    run_batches_with_failure(
        batches,
        inbox,
        lambda: invoices.close_months(str(inbox), lines_df, workspace),
        "open_months",
    )
    invoices.close_remaining_months(workspace)

    priced_lines_sql = (
        f"({pricing_sql.LINES_WITH_PRICES}) WHERE price_per_gallon IS NOT NULL"
    )
    is_on_time = "coalesce(posted_at::DATE <= month_end, false)"
    closed_months_sql = f"""SELECT month_end AS date, item AS symbol, {pricing_sql.MEAN_PRICE} AS price, count(*) AS line_count
                 FROM {priced_lines_sql} AND {is_on_time} GROUP BY 1, 2"""
    assert_df_equal(workspace.table("closed_months").read(), sql(closed_months_sql))
    assert_df_equal(
        workspace.table("late_lines").read().select("line_id"),
        sql(f"SELECT line_id FROM {priced_lines_sql} AND NOT {is_on_time}"),
    )


def test_month_stays_open_until_month_end_and_never_reopens(spark, inbox, workspace):
    lines_df = create_df(
        spark,
        "invoice_lines",
        [
            (i, 3, str(i), "A", "N", "PAIL5", Decimal(1), Decimal(5 * i), None, None)
            for i in (1, 2)
        ],
    )

    def post_invoice(doc_no: str, posted_at: str) -> None:
        land_rows(
            create_df(
                spark,
                "invoice_headers",
                [(doc_no, 3, day("2024-01-10"), time(posted_at))],
            ).toArrow(),
            inbox,
        )
        invoices.close_months(str(inbox), lines_df, workspace).awaitTermination()

    post_invoice("1", "2024-01-31 23:59")
    assert workspace.table("closed_months").read().count() == 0
    with stop_before_commit("open_months"):
        invoices.close_remaining_months(workspace)
    invoices.close_remaining_months(workspace)
    post_invoice("2", "2024-01-15")
    assert collect_sorted_tuples(workspace.table("closed_months").read()) == [
        (day("2024-01-31"), "A", 1, 1)
    ]
    assert collect_sorted_tuples(workspace.table("late_lines").read(), "line_id") == [
        (2,)
    ]


def test_latest_file_takes_precedence_regardless_of_arrival_order(
    sql, inbox, workspace
):
    files = sql("FROM feed_files ORDER BY file_id = 0, file_id DESC")
    run_batches_with_failure(
        split_into_thirds(files),
        inbox,
        lambda: feeds.watch_deliveries(str(inbox), workspace),
        "latest_prices",
        land_files,
    )
    stale_file = pa.table(
        {
            "file_id": [-1],
            "feed": ["fut"],
            "file_name": ["old.csv"],
            "csv_text": ["date,symbol,price\n2017-10-01,S0,-5"],
        }
    )
    land_files(stale_file, inbox)
    feeds.watch_deliveries(str(inbox), workspace).awaitTermination()
    assert_df_equal(
        workspace.table("latest_prices").read(), brute_force.get_latest_records(files)
    )
    assert collect_sorted_tuples(
        workspace.table("rejected_files").read(), "file_id"
    ) == [(file_id,) for file_id in range(15, 31, 3)]


def test_panel_is_updated_incrementally_from_both_feeds(sql, inbox, workspace):
    def land_feeds(feed_batches, folder):
        for name, batch in zip(("products", "futures"), feed_batches):
            land_rows(batch, folder / name)

    batches = zip(
        split_into_thirds(sql("FROM product_prices ORDER BY seq")),
        split_into_thirds(sql("FROM futures_prices ORDER BY loaded_on")),
    )
    run_batches_with_failure(
        batches,
        inbox,
        lambda: feeds.maintain_panel(
            f"{inbox}/products", f"{inbox}/futures", workspace
        ),
        "panel",
        land_feeds,
    )
    assert_df_equal(
        workspace.panel.load().rows.select(PANEL_COLUMNS), sql(panels_sql.DAILY_PANEL)
    )


def test_hourly_closes_count_each_quote_once(sql, inbox, workspace):
    run_batches_with_failure(
        split_into_thirds(sql("FROM intraday_quotes")),
        inbox,
        lambda: quotes.track_hourly_closes(str(inbox), workspace),
        "hourly_closes",
    )
    closes = {}
    for quote in sql(
        f"{feeds_sql.VALID_QUOTES} ORDER BY quoted_at, quote_id"
    ).to_pylist():
        key = (
            quote["feed"],
            quote["symbol"],
            quote["quoted_at"].replace(minute=0, second=0, microsecond=0),
        )
        closes[key] = (
            closes.get(key, [0])[0] + 1,
            quote["quoted_at"],
            quote["price"],
            quote["quote_id"],
        )
    assert collect_sorted_tuples(workspace.table("hourly_closes").read()) == sorted(
        key + close for key, close in closes.items()
    )


def test_running_stream_reads_one_file_per_batch_and_preserves_session_conf(
    spark, sql, inbox, workspace
):
    for batch in split_into_thirds(sql("FROM intraday_quotes")):
        land_rows(batch, inbox)
    query = quotes.track_hourly_closes(
        str(inbox), workspace, Schedule(interval="100 milliseconds", max_files=1)
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert workspace.table("hourly_closes").commit().batch == 2
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_quote_returns_drop_duplicates_and_quarantine_late_quotes(
    sql, inbox, workspace
):
    is_late_quote = f"quote_id = (SELECT min(quote_id) FROM ({feeds_sql.VALID_QUOTES}))"
    first, second, third = split_into_thirds(
        sql(f"FROM intraday_quotes ORDER BY {is_late_quote}, quote_id")
    )
    batches = [
        first,
        pa.concat_tables([first[-20:], second, *[second[:1]] * 100]),
        third,
    ]
    run_batches_with_failure(
        batches,
        inbox,
        lambda: quotes.emit_quote_returns(str(inbox), workspace),
        "series_heads",
    )
    expected_returns, expected_late_quotes = brute_force.quote_returns(
        sql(f"FROM ({feeds_sql.VALID_QUOTES}) ORDER BY {is_late_quote}, quote_id")
    )
    assert_df_equal(workspace.table("quote_returns").read(), expected_returns)
    assert_df_equal(workspace.table("late_quotes").read(), expected_late_quotes)


def test_correlations_are_updated_as_new_dates_arrive(sql, inbox, workspace):
    batches = split_by_date(sql(panels_sql.DAILY_PANEL), 30, -20)
    run_batches_with_failure(
        batches,
        inbox,
        lambda: monitoring.track_correlations(str(inbox), workspace),
        "correlation_dates",
    )
    expected_sql = f"""
        SELECT chem, future, as_of, n, corr, recent_corr FROM ({linkage_sql.PEARSON_CORRELATIONS})
        JOIN (SELECT chem, future, date AS as_of, corr AS recent_corr FROM ({linkage_sql.ROLLING_CORRELATIONS})
              QUALIFY date = max(date) OVER ()) USING (chem, future)"""
    assert_df_equal(
        workspace.table("pair_correlations")
        .read()
        .select(sql(expected_sql).column_names),
        sql(expected_sql),
    )


def test_pending_forecasts_persist_across_restarts_until_scored(
    spark, odd_dir, sql, inbox, workspace
):
    models_df = read_table(spark, odd_dir, "saved_models")
    batches = split_by_date(sql(panels_sql.DAILY_PANEL), 200, 201)
    run_batches_with_failure(
        batches,
        inbox,
        lambda: monitoring.track_forecast_errors(str(inbox), models_df, workspace),
        "forecast_dates",
    )
    out_of_sample_sql = f"({forecasting_sql.SCORED_HISTORY}) WHERE unseen"
    expected_sql = f"""SELECT symbol, last_day(date) AS month_end, count(*) AS forecasts,
                          avg(abs(y - forecast)) AS mae, avg(abs(y)) AS baseline_mae FROM {out_of_sample_sql} GROUP BY 1, 2"""
    assert_df_equal(workspace.table("forecast_errors").read(), sql(expected_sql))
    assert workspace.table("open_forecasts").read().count() == 2
    assert (
        workspace.table("issued_forecasts").read().count()
        == sql(f"FROM {out_of_sample_sql}").num_rows + 2
    )


def test_online_training_matches_batch_training_on_full_batches(
    spark, odd_dir, sql, inbox, workspace
):
    feature_rows = sql(features_sql.FEATURE_ROWS)
    first, second, third = split_by_date(feature_rows, 120, 233)
    batches = [first, second, pa.concat_tables([third, second, third])]
    run_batches_with_failure(
        batches,
        inbox,
        lambda: learning.start_online_training(str(inbox), FUTURES, workspace),
        "training_progress",
    )
    progress_df = workspace.table("training_progress").read()
    assert_df_equal(progress_df, brute_force.train_streaming_models(feature_rows), 1e-9)
    models_df = validate_models(workspace.models.load(), daily_panel(spark, odd_dir))
    assert collect_sorted_tuples(models_df, "symbol", "coef") == collect_sorted_tuples(
        progress_df.filter("n_seen > 0"), "symbol", "coef"
    )
    assert set(collect_sorted_tuples(models_df, "status", "versions")) == {("ok", 2)}


def test_repeated_refreshes_complete_partial_month_and_resume_training(
    sql, inbox, workspace
):
    split_conditions = {
        "invoice_headers": "coalesce(doc_date < DATE '2018-11-15', true)",
        "invoice_lines": "doc_no NOT IN (SELECT doc_no FROM invoice_headers WHERE doc_date > DATE '2018-11-05')",
        "futures_prices": "loaded_on < DATE '2018-11-15'",
    }
    for negation in ("", "NOT"):
        for name, condition in split_conditions.items():
            land_rows(sql(f"FROM {name} WHERE {negation} ({condition})"), inbox / name)
        refresh.start_streaming_refresh(
            *(str(inbox / name) for name in split_conditions), workspace
        ).awaitTermination()

    assert_df_equal(workspace.history().table.read(), sql(pricing_sql.MONTHLY_PRICES))
    old_model, new_model = (
        workspace.models.load().filter("symbol = 'HOT'").orderBy("model_id").collect()
    )
    assert (
        new_model.n_updates - old_model.n_updates
        == new_model.n_seen - old_model.n_seen
        > 0
    )
    trained_df = workspace.table("summary").read().filter("mae IS NOT NULL")
    assert collect_sorted_tuples(trained_df, "symbol") == collect_sorted_tuples(
        get_latest_models(workspace.models.load()), "symbol"
    )


def test_streaming_refresh_prices_arbitrarily_late_invoices(spark, inbox, workspace):
    def make_header(doc_no: int, doc_date: str, posted_at: str | None) -> tuple:
        return str(doc_no), 3, day(doc_date), posted_at and time(posted_at)

    def make_line(doc_no: int) -> tuple:
        return (
            doc_no,
            3,
            str(doc_no),
            "A",
            "N",
            "PAIL5",
            Decimal(1),
            Decimal(5 * doc_no),
            None,
            None,
        )

    def land_tables(**tables: list[tuple]) -> None:
        for name, rows in tables.items():
            land_rows(create_df(spark, name, rows).toArrow(), inbox / name)

    def run_refresh() -> None:
        folders = (
            str(inbox / name)
            for name in ("invoice_headers", "invoice_lines", "futures_prices")
        )
        refresh.start_streaming_refresh(*folders, workspace).awaitTermination()

    on_time_headers = [
        make_header(1, "2024-01-10", "2024-01-10"),
        make_header(2, "2024-07-10", "2024-07-10"),
    ]
    land_tables(
        invoice_headers=on_time_headers,
        invoice_lines=[make_line(1), make_line(2), make_line(3)],
        futures_prices=[],
    )
    run_refresh()
    late_headers = [
        make_header(3, "2024-01-20", "2024-07-20"),
        make_header(9, "2023-05-02", None),
    ]
    land_tables(invoice_headers=late_headers, invoice_lines=[make_line(9)])
    with stop_before_commit("price_history"):
        run_refresh()
    run_refresh()
    expected = [
        (day("2023-05-31"), "A", 9),
        (day("2024-01-31"), "A", 2),
        (day("2024-07-31"), "A", 2),
    ]
    assert collect_sorted_tuples(workspace.history().table.read()) == expected
    assert workspace.table("received/waiting_lines").read().count() == 0
