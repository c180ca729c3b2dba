"""Batch report jobs over the landed count lines.

Each job reads ``count_lines`` from ``base_dir``, enriches it (values read,
variances added, outliers flagged over the whole table) and applies one
report.  Reports use default parameters: IQR multiplier 1.5, grades at 3 %
and 5 %, two periods for a repeat shortage or a trajectory, 20 % of typical
for a low-stock alert.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shrinkscope.operators import dimensions, enrich, kpis, listings, scorecard, sketches, stock, trends
from shrinkscope.operators import uploads as uploads_ops
from shrinkscope.session import checkpoint_dir, keep, materialize
from shrinkscope.sources import export
from shrinkscope.sources.tables import check_required_columns, read_table


def enriched_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed count lines, checked, read, enriched and flagged, in report layout."""
    lines = check_required_columns(read_table(spark, base_dir, "count_lines"))
    return enrich.enrich_lines(lines)


def read_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count lines with values read and variances added, for reports that ignore outlier flags."""
    return enrich.add_variances(enrich.read_values(read_table(spark, base_dir, "count_lines")))


def enriched_lines_shared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched lines for jobs that read them in several passes.

    Reading numbers and dates from text costs far more than adding them up, so it
    is done once and the read values are kept in the shared folder.  The one-row
    fence table is computed once too.
    """
    lines = check_required_columns(read_table(spark, base_dir, "count_lines"))
    read = keep(enrich.read_values(lines).select(*enrich.READ_COLUMNS), "read_lines")
    return enrich.flag_kept_lines(read).select(*enrich.ENRICHED_COLUMNS)


def enrich_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched_lines(spark, base_dir)


def iqr_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_table(spark, base_dir, "count_lines")
    return enrich.iqr_fences(enrich.add_variances(enrich.read_values(lines)))


def approx_iqr_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_table(spark, base_dir, "count_lines")
    return enrich.approx_iqr_fences(enrich.add_variances(enrich.read_values(lines)))


def approx_trailing_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate outlier fences over the year up to each month, from one sketch per count date."""
    return sketches.trailing_fences(materialize(sketches.variance_sketches(read_lines(spark, base_dir))))


def summary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.summary_metrics(enriched_lines(spark, base_dir))


def shrinkage_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.shrinkage_metrics(enriched_lines(spark, base_dir))


def quantity_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.quantity_reconciliation(enriched_lines(spark, base_dir))


def outcome_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.outcome_breakdown(enriched_lines(spark, base_dir))


def anomaly_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.anomaly_impact(enriched_lines(spark, base_dir))


def has_multiple_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.has_multiple_periods(enriched_lines(spark, base_dir))


def anomaly_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return listings.anomaly_listing(enriched_lines(spark, base_dir))


def top_discrepancies(spark: SparkSession, base_dir: str) -> DataFrame:
    return listings.top_discrepancies(enriched_lines(spark, base_dir), n=10)


def variance_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.variance_by(enriched_lines(spark, base_dir), "category")


def variance_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.variance_by(enriched_lines(spark, base_dir), "location")


def shrinkage_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.shrinkage_by(enriched_lines(spark, base_dir), "category")


def shrinkage_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.shrinkage_by(enriched_lines(spark, base_dir), "location")


def benchmark_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.benchmark_by(enriched_lines(spark, base_dir), "category")


def benchmark_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which shops lose too large a share of their stock (the flagship report)."""
    return dimensions.benchmark_by(enriched_lines(spark, base_dir), "location")


def benchmark_by_location_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.benchmark_by(enriched_lines(spark, base_dir), ["location", "category"])


def benchmark_by_location_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.benchmark_by(enriched_lines(spark, base_dir), ["location", "count_date"])


def anomalies_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.anomalies_by(enriched_lines(spark, base_dir), "location")


def accuracy_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.accuracy_trend(enriched_lines(spark, base_dir))


def accuracy_trend_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.accuracy_trend(enriched_lines(spark, base_dir), by="location")


def recurring_offenders(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.recurring_offenders(enriched_lines(spark, base_dir))


def recurring_offenders_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.recurring_offenders(
        enriched_lines(spark, base_dir), by=["product_name", "location"], with_locations=False
    )


def top_recurring(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.top_recurring(enriched_lines(spark, base_dir))


def loss_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.loss_series(enriched_lines(spark, base_dir))


def shrinkage_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.shrinkage_trajectory(enriched_lines(spark, base_dir))


def shrinkage_trajectory_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.shrinkage_trajectory(
        enriched_lines(spark, base_dir), by=["product_name", "location"]
    )


def trend_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.trend_counts(trends.shrinkage_trajectory(enriched_lines(spark, base_dir)))


def top_worsening(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.top_worsening(trends.shrinkage_trajectory(enriched_lines(spark, base_dir)))


def location_loss_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.location_loss_series(enriched_lines(spark, base_dir))


def typical_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.typical_stock(enriched_lines(spark, base_dir))


def approx_typical_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.approx_typical_stock(enriched_lines(spark, base_dir))


def stockout_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.stockout_risk(enriched_lines(spark, base_dir))


def latest_count_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.latest_count_snapshot(enriched_lines(spark, base_dir))


def stockout_risk_item_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock.stockout_risk_item_latest(enriched_lines(spark, base_dir))


def export_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    return listings.processed_records(enriched_lines(spark, base_dir))


def export_processed_records(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the processed records as CSV and return them.

    Without ``out_dir`` the export goes to a new folder under the session's
    shared checkpoint folder.
    """
    records = export_layout(spark, base_dir)
    if out_dir is None:
        root = checkpoint_dir(spark).rstrip("/")
        out_dir = f"{root}/exports/processed-records-{uuid.uuid4().hex}"
    export.write_csv(records, out_dir)
    return records


def filter_options(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.filter_options(enriched_lines(spark, base_dir))


def location_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecard.location_scorecard(enriched_lines(spark, base_dir))


def shrinkage_trajectory_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss trajectory per category over all count dates, as category buyers read it."""
    return trends.shrinkage_trajectory(enriched_lines(spark, base_dir), by="category")


def late_upload_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shop, lines landing more than 14 days after their count date and their loss."""
    lines = check_required_columns(read_table(spark, base_dir, "count_lines"))
    enriched = enrich.enrich(lines)
    return uploads_ops.late_upload_impact(enriched)


def missed_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of count dates on which a shop did not count; loss trends read them as zero loss."""
    return trends.missed_counts(read_lines(spark, base_dir))


def loss_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of the total loss the costliest products make up."""
    return dimensions.loss_concentration(read_lines(spark, base_dir))


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product, category and shop names whose totals are split over several spellings."""
    return dimensions.spelling_variants(read_lines(spark, base_dir))
