from __future__ import annotations

import pytest

from comove.operators.deliveries import validate_texts
from comove.plans.ingest import ingest_deliveries
from comove.runtime import BROADCAST_LIMIT_CONF_KEY
from comove.sources.tables import read_table
from tests.support import brute_force
from tests.support.arrivals import land_files
from tests.support.frames import assert_df_equal, run_sql, collect_sorted_tuples
from tests.support.session import settings

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": 1500,
    "spark.sql.files.openCostInBytes": 10,
    BROADCAST_LIMIT_CONF_KEY: 0,
}


@pytest.mark.parametrize(
    "scan_settings", [{}, SMALL_SPLIT_CONF], ids=["whole files", "tiny splits"]
)
def test_parses_each_file_with_its_own_header(
    spark, odd_dir, workspace, tmp_path, scan_settings
):
    files = run_sql(odd_dir, "SELECT * FROM feed_files")
    land_files(files, tmp_path / "landing zone")
    with settings(spark, scan_settings):
        assert_df_equal(
            ingest_deliveries(str(tmp_path / "landing zone"), workspace),
            brute_force.get_accepted_records(files),
        )


def test_ingest_is_idempotent_and_records_rejected_files(odd_dir, workspace, tmp_path):
    land_files(run_sql(odd_dir, "SELECT * FROM feed_files"), tmp_path / "in")
    (tmp_path / "in/chem/stray.csv").write_text("date,symbol,price\n2018-01-02,A,1\n")
    first_run, rerun = (
        collect_sorted_tuples(ingest_deliveries(str(tmp_path / "in"), workspace))
        for _ in range(2)
    )
    assert first_run == rerun
    rejected_df = workspace.table("rejected_files").read()
    assert collect_sorted_tuples(rejected_df, "file_id", "status", "missing") == [
        (None, "unnumbered", None),
        (15, "missing_columns", "date,price"),
        (18, "missing_columns", "date,symbol,price"),
        (21, "missing_columns", "date,symbol,price"),
        *((file_id, "empty", "date,symbol,price") for file_id in (24, 27, 30)),
    ]
    assert set(
        collect_sorted_tuples(rejected_df.filter("file_id IS NOT NULL"), "file_name")
    ) == {("p q+%.csv",)}


def test_validation_is_independent_of_large_text_threshold(spark, odd_dir):
    files_df = read_table(spark, odd_dir, "feed_files")
    assert_df_equal(
        validate_texts(files_df, large_text_bytes=30), validate_texts(files_df)
    )
