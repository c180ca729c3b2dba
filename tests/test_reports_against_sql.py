"""Every report job agrees with its independently written DuckDB SQL.

Checked on the smallest bundled scale and on the odd copy, which holds
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from shrinkscope.plans import report_sql, reports
from tests.conftest import assert_same_rows, duck

# job name -> independent SQL of the same result; column names match the job's layout.
CASES = {
    "enrich_lines": report_sql.ENRICHED_LINES_SQL,
    "iqr_fences": report_sql.IQR_FENCES_SQL,
    "summary_metrics": report_sql.SUMMARY_METRICS_SQL,
    "shrinkage_metrics": report_sql.SHRINKAGE_METRICS_SQL,
    "quantity_reconciliation": report_sql.QUANTITY_RECONCILIATION_SQL,
    "outcome_breakdown": report_sql.OUTCOME_BREAKDOWN_SQL,
    "anomaly_impact": report_sql.ANOMALY_IMPACT_SQL,
    "has_multiple_periods": report_sql.HAS_MULTIPLE_PERIODS_SQL,
    "anomaly_listing": report_sql.ANOMALY_LISTING_SQL,
    "top_discrepancies": report_sql.TOP_DISCREPANCIES_SQL,
    "variance_by_category": report_sql.VARIANCE_BY_CATEGORY_SQL,
    "variance_by_location": report_sql.VARIANCE_BY_LOCATION_SQL,
    "shrinkage_by_category": report_sql.SHRINKAGE_BY_CATEGORY_SQL,
    "shrinkage_by_location": report_sql.SHRINKAGE_BY_LOCATION_SQL,
    "benchmark_by_category": report_sql.BENCHMARK_BY_CATEGORY_SQL,
    "benchmark_by_location": report_sql.BENCHMARK_BY_LOCATION_SQL,
    "benchmark_by_location_category": report_sql.BENCHMARK_BY_LOCATION_CATEGORY_SQL,
    "benchmark_by_location_period": report_sql.BENCHMARK_BY_LOCATION_PERIOD_SQL,
    "anomalies_by_location": report_sql.ANOMALIES_BY_LOCATION_SQL,
    "accuracy_trend": report_sql.ACCURACY_TREND_SQL,
    "accuracy_trend_by_location": report_sql.ACCURACY_TREND_BY_LOCATION_SQL,
    "recurring_offenders": report_sql.RECURRING_OFFENDERS_SQL,
    "recurring_offenders_by_location": report_sql.RECURRING_OFFENDERS_BY_LOCATION_SQL,
    "top_recurring": report_sql.TOP_RECURRING_SQL,
    "loss_series": report_sql.LOSS_SERIES_SQL,
    "shrinkage_trajectory": report_sql.SHRINKAGE_TRAJECTORY_SQL,
    "shrinkage_trajectory_by_location": report_sql.SHRINKAGE_TRAJECTORY_BY_LOCATION_SQL,
    "trend_counts": report_sql.TREND_COUNTS_SQL,
    "location_loss_series": report_sql.LOCATION_LOSS_SERIES_SQL,
    "typical_stock": report_sql.TYPICAL_STOCK_SQL,
    "latest_count_snapshot": report_sql.LATEST_COUNT_SNAPSHOT_SQL,
    "stockout_risk": report_sql.STOCKOUT_RISK_SQL,
    "stockout_risk_item_latest": report_sql.STOCKOUT_RISK_ITEM_LATEST_SQL,
    "export_layout": report_sql.EXPORT_LAYOUT_SQL,
    "filter_options": report_sql.FILTER_OPTIONS_SQL,
    "location_scorecard": report_sql.LOCATION_SCORECARD_SQL,
    "shrinkage_trajectory_by_category": report_sql.SHRINKAGE_TRAJECTORY_BY_CATEGORY_SQL,
    "late_upload_impact": report_sql.LATE_UPLOAD_IMPACT_SQL,
    "missed_counts": report_sql.MISSED_COUNTS_SQL,
    "loss_concentration": report_sql.LOSS_CONCENTRATION_SQL,
    "spelling_variants": report_sql.SPELLING_VARIANTS_SQL,
}

ORDERED = {"top_discrepancies", "top_recurring", "outcome_breakdown", "trend_counts"}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, small_dir, odd_dir, which, name):
    base = small_dir if which == "small" else odd_dir
    df = getattr(reports, name)(spark, base)
    con = duck(base)
    result = con.execute(CASES[name])
    expected_cols = [d[0] for d in result.description]
    expected = result.fetchall()
    assert df.columns == expected_cols
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)
