"""Jobs over the current stock-take, in which corrected uploads have replaced what they correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shrinkscope.operators import follow_up, uploads
from shrinkscope.operators.enrich import add_variances, flag_kept_lines, read_values
from shrinkscope.session import keep
from shrinkscope.sources.tables import read_table

_COLUMNS = ("file_id", "line_no", "product_name", "location", "count_date", "expected_qty", "counted_qty", "unit_cost")
_MEASURES = ("qty_variance", "value_variance")


def _current_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that count now, with values and variances, before any outlier is flagged."""
    current = uploads.current_counts(read_table(spark, base_dir, "count_lines"), read_table(spark, base_dir, "count_files"))
    return add_variances(read_values(current)).select(*_COLUMNS, *_MEASURES)


def _judged_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same lines with outlier flags, for jobs that read them several times; text is read once."""
    current = uploads.current_counts(read_table(spark, base_dir, "count_lines"), read_table(spark, base_dir, "count_files"))
    return flag_kept_lines(keep(read_values(current).select(*_COLUMNS), "current_lines"))


def month_end_valuation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value each shop's stock at every month end, for the accounts."""
    return follow_up.month_end_valuation(_current_lines(spark, base_dir))


def misplaced_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tell shortages that surfaced as surplus elsewhere from units truly missing."""
    return follow_up.misplaced_stock(_current_lines(spark, base_dir))


def recount_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """List the products that each shop should recount first, and why."""
    return follow_up.recount_list(_judged_lines(spark, base_dir))


def anomalies_when_counted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trace published outlier flags by the fences of their own count date."""
    return follow_up.anomalies_when_counted(_judged_lines(spark, base_dir))


def restated_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Show every loss figure as it was known at any moment, late uploads and corrections included."""
    lines = add_variances(read_values(read_table(spark, base_dir, "count_lines")))
    return follow_up.restated_figures(lines, read_table(spark, base_dir, "count_files"))
