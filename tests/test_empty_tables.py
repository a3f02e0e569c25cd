"""Jobs that write, collect or iterate must handle empty input tables, as on an initial run."""

from __future__ import annotations

import pytest

from comove.queries import forecasting, linkage, panels, pricing
from comove.sources.tables import SCHEMAS
from tests.support.odd_tables import write_table


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(directory, name, [])
    return str(directory)


@pytest.mark.parametrize(
    "query",
    [
        pricing.monthly_prices_custom_units,
        pricing.restate_recent_months,
        panels.update_panel_incremental,
        panels.export_wide_panel,
        linkage.export_pearson_matrix,
        forecasting.train_pooled_model,
        forecasting.refresh_all_stages,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
