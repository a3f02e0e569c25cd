"""Tests that wide file imports scale by adding tasks rather than using more memory per task."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import input_file_name

from comove.plans.prepare import import_wide
from comove.runtime import ROWS_PER_TASK_CONF_KEY
from tests.support.frames import day, collect_sorted_tuples
from tests.support.session import settings


def test_wide_import_respects_rows_per_task_limit(spark, workspace, tmp_path):
    dates = [day(f"2024-01-{i:02d}") for i in range(1, 11)]
    columns = {
        f"{prefix}chem_P{i}": [float(i)] * 10
        for prefix in ("lvl_", "")
        for i in range(300)
    }
    pq.write_table(pa.table({"date": dates} | columns), tmp_path / "wide.parquet")
    with settings(spark, {ROWS_PER_TASK_CONF_KEY: 500}):
        panel_df = import_wide(str(tmp_path / "wide.parquet"), workspace, "D").rows
    expected = sorted((f"P{i}", date, i, i) for i in range(300) for date in dates)
    assert collect_sorted_tuples(panel_df, "symbol", "date", "level", "ret") == expected
    rows_per_file_df = (
        panel_df.select(input_file_name().alias("file")).groupBy("file").count()
    )
    assert max(collect_sorted_tuples(rows_per_file_df, "count")) <= (500,)
