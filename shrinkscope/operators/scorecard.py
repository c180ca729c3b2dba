"""One row per shop combining its headline figures, loss grade and repeat shortages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkscope.functions.measures import DEFAULT_AMBER, DEFAULT_RED
from shrinkscope.operators.dimensions import benchmark_measures, grade, non_null
from shrinkscope.operators.kpis import summary_measures
from shrinkscope.operators.trends import DEFAULT_MIN_PERIODS, recurring_offenders

SCORECARD_COLUMNS = (
    "location",
    "records",
    "accuracy",
    "net_value",
    "anomalies",
    "shrinkage_value",
    "stock_value",
    "shrinkage_pct",
    "status",
    "recurring_products",
)


def location_scorecard(
    enriched: DataFrame,
    amber: float = DEFAULT_AMBER,
    red: float = DEFAULT_RED,
    min_periods: int = DEFAULT_MIN_PERIODS,
) -> DataFrame:
    """Per shop: lines, accuracy, net value, outliers, loss grade and repeat-shortage products.

    The headline and loss measures are one grouped aggregate; repeat
    shortages come from per product-and-shop offenders counted per shop.
    """
    shops = enriched.where(non_null(["location"]))
    figures = grade(
        shops.groupBy("location").agg(*summary_measures(), *benchmark_measures(amber, red)),
        amber,
        red,
    )
    repeat = (
        recurring_offenders(
            enriched, ["product_name", "location"], min_periods, with_locations=False
        )
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("recurring_products"))
    )
    return (
        figures.join(repeat, "location", "left")
        .withColumn("recurring_products", F.coalesce("recurring_products", F.lit(0)).cast("long"))
        .select(*SCORECARD_COLUMNS)
        .orderBy(F.col("shrinkage_pct").desc(), "location")
    )
