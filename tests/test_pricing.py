from __future__ import annotations

import json
import uuid
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from comove.cli import main
from comove.operators import history, pricing
from comove.operators.unit_rules import with_gallons_from_table
from comove.queries import pricing_sql
from comove.sources.tables import read_table
from tests.support.frames import (
    assert_df_equal,
    day,
    create_df,
    run_sql,
    collect_sorted_tuples,
)


def invoices(spark, *sales: tuple[str, str, int]):
    """Build header and line DataFrames with one invoice per ``(date, item, price per gallon)``, each for one five-gallon pail."""
    headers = [
        (str(invoice_id), 3, day(date), None)
        for invoice_id, (date, _, _) in enumerate(sales)
    ]
    lines = [
        (
            invoice_id,
            3,
            str(invoice_id),
            item,
            "N",
            "PAIL5",
            Decimal(1),
            Decimal(5 * price),
            None,
            None,
        )
        for invoice_id, (_, item, price) in enumerate(sales)
    ]
    return create_df(spark, "invoice_headers", headers), create_df(
        spark, "invoice_lines", lines
    )


def read_history_text(workspace) -> str:
    return "".join(
        part_file.read_text()
        for part_file in sorted(
            Path(workspace.history().table.current_folder()).glob("*.csv")
        )
    )


@pytest.fixture
def sales(spark):
    return invoices(
        spark,
        ("2014-12-31", "A", 1),
        ("2024-02-29", "B", 7),
        ("2024-02-01", "A", 4),
        ("2024-01-05", "A", 8),
        ("2024-01-31", "A", 11),
    )


def test_insert_only_merge_keeps_existing_row_even_with_null_price(spark):
    schema = "date date, symbol string, price double"
    existing_df = create_df(
        spark, schema, [(day("2024-01-31"), "A", 3.0), (day("2024-01-31"), "B", None)]
    )
    incoming_df = create_df(
        spark, schema, [(day("2024-01-31"), symbol, 9.0) for symbol in "ABC"]
    )
    assert collect_sorted_tuples(
        history.insert_new(existing_df, incoming_df), "symbol", "price"
    ) == [("A", 3.0), ("B", None), ("C", 9.0)]


@pytest.mark.parametrize(
    ("mark", "months"),
    [("2024-01-30", 2), ("2024-01-31", 1), ("2024-02-01", 1), ("9999-12-31", 0)],
)
def test_reads_only_months_ending_after_watermark(sales, mark, months):
    assert (
        pricing.monthly_prices(*sales, after=day(mark))
        .select("date")
        .distinct()
        .count()
        == months
    )


def test_unit_conversion_is_unchanged_when_rules_exceed_inline_limit(spark, odd_dir):
    lines_df = read_table(spark, odd_dir, "invoice_lines")
    rules_df = read_table(spark, odd_dir, "unit_rules")
    assert_df_equal(
        with_gallons_from_table(lines_df, rules_df, inline_limit=2),
        with_gallons_from_table(lines_df, rules_df),
    )


def test_approximate_aggregates_are_accurate_for_hot_key(spark):
    n_rows = 200_000
    priced_df = spark.range(n_rows, numPartitions=7).select(
        lit("HOT").alias("item"),
        (col("id") % 90_000).cast("string").alias("doc_no"),
        *(lit(day("2024-01-31")).alias(name) for name in ("doc_date", "month_end")),
        (col("id") * 7919 % n_rows).cast("decimal(18,6)").alias("price_per_gallon"),
    )
    quantiles = pricing.price_quantiles(priced_df).first()
    assert [
        float(quantiles[name]) / n_rows for name in ("p05", "p50", "p95")
    ] == pytest.approx([0.05, 0.5, 0.95], abs=0.002)
    assert pricing.monthly_coverage(priced_df).first().invoices == pytest.approx(
        90_000, rel=0.03
    )


@pytest.fixture(scope="module")
def connection(spark, odd_dir) -> dict[str, str]:
    """Load the edge-case invoices into Spark's bundled Derby and return the JDBC options.

    The database runs in memory in this process, so no server or port is needed.
    """
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    options = {"url": f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"}
    for name in ("invoice_headers", "invoice_lines"):
        writer = read_table(spark, odd_dir, name).write.option(
            "createTableColumnTypes", "doc_no VARCHAR(20)"
        )
        writer.jdbc(options["url"], name)
    return options


def test_cli_exports_from_jdbc_source(connection, odd_dir, workspace, tmp_path):
    (tmp_path / "database.json").write_text(
        json.dumps({"connection": connection, "parallel_reads": 2})
    )
    (tmp_path / "history.csv").write_text("date,symbol,price\n2018-06-30,,\n")
    source_args = [
        "--database",
        str(tmp_path / "database.json"),
        "--history",
        str(tmp_path / "history.csv"),
    ]
    main(["export", *source_args, "--restate-months", "2", "--output", workspace.root])
    expected_sql = (
        f"FROM ({pricing_sql.MONTHLY_PRICES}) WHERE date >= DATE '2018-05-01'"
    )
    assert_df_equal(workspace.history().table.read(), run_sql(odd_dir, expected_sql))
