"""Compare every query that SQL can express with its reference SQL on the sample and edge-case tables."""

from __future__ import annotations

import pytest

from comove.queries import (
    features,
    features_sql,
    feeds,
    feeds_sql,
    forecasting,
    forecasting_sql,
    linkage,
    linkage_sql,
    panels,
    panels_sql,
    pricing,
    pricing_sql,
)
from tests.support.frames import assert_df_equal, run_sql

REFERENCE_SQL = {
    pricing.priced_invoice_lines: pricing_sql.PRICED_LINES,
    pricing.export_monthly_prices: pricing_sql.MONTHLY_PRICES,
    pricing.monthly_prices_custom_units: pricing_sql.CUSTOM_UNIT_PRICES,
    pricing.monthly_prices_by_site: pricing_sql.SITE_PRICES,
    pricing.invoice_line_reconciliation: pricing_sql.LINE_OUTCOMES,
    pricing.restate_recent_months: pricing_sql.RESTATED_HISTORY,
    pricing.audit_price_history: pricing_sql.HISTORY_AUDIT,
    feeds.clean_price_feeds: feeds_sql.CLEAN_PRICES,
    feeds.infer_base_step: feeds_sql.BASE_STEPS,
    panels.panel_metadata: panels_sql.PANEL_METADATA,
    panels.panel_backward_fill: panels_sql.BACKWARD_FILLED_PANEL,
    panels.panel_asof: panels_sql.ASOF_PANEL,
    panels.panel_weekly: panels_sql.WEEKLY_PANEL,
    panels.panel_month_end: panels_sql.MONTH_END_PANEL,
    panels.panel_hourly: panels_sql.HOURLY_PANEL,
    panels.update_panel_incremental: panels_sql.PANEL_CHANGES,
    panels.export_wide_panel: panels_sql.WIDE_COLUMN_PROFILE,
    panels.rolling_return_stats: panels_sql.ROLLING_RETURN_STATS,
    linkage.pearson_correlation: linkage_sql.PEARSON_CORRELATIONS,
    linkage.spearman_correlation: linkage_sql.SPEARMAN_CORRELATIONS,
    linkage.top_correlated_pairs: linkage_sql.TOP_PAIRS,
    linkage.rolling_correlation_top_pairs: linkage_sql.ROLLING_TOP_CORRELATIONS,
    linkage.rolling_correlation_stability: linkage_sql.YEARLY_STABILITY,
    linkage.cross_correlation: linkage_sql.CROSS_CORRELATIONS,
    linkage.best_lead_lag: linkage_sql.BEST_LAGS,
    linkage.hourly_lead_lag: linkage_sql.HOURLY_CROSS_CORRELATIONS,
    linkage.realized_price_correlation: linkage_sql.REALIZED_CORRELATIONS,
    linkage.fill_method_sensitivity: linkage_sql.FILL_SENSITIVITY,
    linkage.export_pearson_matrix: linkage_sql.PEARSON_MATRIX_CELLS,
    features.validate_training_requests: features_sql.VALIDATED_REQUESTS,
    features.build_features: features_sql.FEATURE_ROWS,
    features.build_requested_features: features_sql.REQUESTED_FEATURE_ROWS,
    features.feature_scaling_stats: features_sql.SCALING_STATS,
    features.standardize_features: features_sql.STANDARDIZED_ROWS,
    features.training_batches: features_sql.BATCH_SCHEDULE,
    forecasting.check_saved_models: forecasting_sql.MODEL_CHECKS,
    forecasting.predict_next_return: forecasting_sql.NEXT_RETURNS,
    forecasting.predict_last_known_return: forecasting_sql.LAST_KNOWN_RETURNS,
    forecasting.score_history: forecasting_sql.SCORED_HISTORY,
    forecasting.evaluate_saved_models: forecasting_sql.MODEL_EVALUATION,
}

# Dividing by a small standard deviation amplifies floating-point differences between the two log implementations.
TOLERANCES = {features.standardize_features: 1e-9}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(data_dir, REFERENCE_SQL[query])
    assert expected.num_rows > 0
    assert_df_equal(query(spark, data_dir), expected, TOLERANCES.get(query, 1e-12))
