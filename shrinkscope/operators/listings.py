"""Line listings: outliers and the largest discrepancies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tie-break order for line listings after the absolute value variance.
LINE_TIES = (
    "sku",
    "product_name",
    "category",
    "location",
    "count_date",
    "expected_qty",
    "counted_qty",
    "unit_cost",
    "file_id",
    "line_no",
)

ANOMALY_LISTING_COLUMNS = (
    "sku",
    "product_name",
    "category",
    "location",
    "count_date",
    "expected_qty",
    "counted_qty",
    "qty_variance",
    "pct_variance",
    "value_variance",
)

# The twelve-column export layout of processed records.
EXPORT_COLUMNS = (
    "sku",
    "product_name",
    "category",
    "location",
    "count_date",
    "expected_qty",
    "counted_qty",
    "qty_variance",
    "pct_variance",
    "unit_cost",
    "value_variance",
    "is_anomaly",
)


def line_order(ties=LINE_TIES):
    return [F.abs(F.col("value_variance")).desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ties
    ]


def anomaly_listing(enriched: DataFrame) -> DataFrame:
    """Every outlier line, largest absolute value variance first.

    A distributed sort: Spark range-partitions the flagged lines, so no
    task holds them all.
    """
    return (
        enriched.where(F.col("is_anomaly"))
        .orderBy(*line_order(ANOMALY_LISTING_COLUMNS[:7]))
        .select(*ANOMALY_LISTING_COLUMNS)
    )


def top_discrepancies(enriched: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` lines with the largest absolute value variance, sign kept, ranked.

    ``orderBy().limit(n)`` plans as a per-partition top-``n`` followed by a
    merge of ``n`` rows per partition, never a full sort.
    """
    order = line_order()
    top = enriched.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", *[c for c in top.columns if c != "rank"]
    )


def processed_records(enriched: DataFrame) -> DataFrame:
    """Enriched lines in the twelve-column export layout."""
    return enriched.select(*EXPORT_COLUMNS)
