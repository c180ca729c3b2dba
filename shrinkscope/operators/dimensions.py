"""Reports per value of one or more grouping columns (shop, category, date).

Group values are compared exactly as written; lines with a null group value
are left out.  Every report is one ``groupBy().agg()``, which Spark runs as
a partial aggregate before the shuffle, so a hot shop or product sends one
partial row per task rather than its lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shrinkscope.functions.measures import (
    DEFAULT_AMBER,
    DEFAULT_RED,
    pct,
    status_action,
    status_band,
    sum0,
)
from shrinkscope.operators.kpis import is_short, value, count_where, stock_value, summary_measures


def _keys(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def non_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def variance_by(enriched: DataFrame, by: str | Sequence[str]) -> DataFrame:
    """Net value variance per group, surpluses offsetting losses, most negative first."""
    keys = _keys(by)
    return (
        enriched.where(non_null(keys))
        .groupBy(*keys)
        .agg(sum0(value()).alias("value_variance"))
        .orderBy("value_variance", *keys)
    )


def shrinkage_by(enriched: DataFrame, by: str | Sequence[str]) -> DataFrame:
    """Loss value of short lines per group; groups with no short line are absent."""
    keys = _keys(by)
    return (
        enriched.where(non_null(keys) & is_short())
        .groupBy(*keys)
        .agg(sum0(value()).alias("shrinkage_value"))
        .orderBy("shrinkage_value", *keys)
    )


def benchmark_measures(amber: float = DEFAULT_AMBER, red: float = DEFAULT_RED) -> list[Column]:
    """Aggregate columns of a loss benchmark; apply ``grade`` to the result."""
    return [
        sum0(F.when(is_short(), value())).alias("shrinkage_value"),
        stock_value().alias("stock_value"),
    ]


def grade(df: DataFrame, amber: float = DEFAULT_AMBER, red: float = DEFAULT_RED) -> DataFrame:
    """Add loss percentage of stock value, its status grade and the reader action."""
    return df.withColumn(
        "shrinkage_pct", pct(F.abs(F.col("shrinkage_value")), F.col("stock_value"))
    ).withColumn("status", status_band("shrinkage_pct", amber, red)).withColumn(
        "action", status_action("status")
    )


def benchmark_by(
    enriched: DataFrame,
    by: str | Sequence[str],
    amber: float = DEFAULT_AMBER,
    red: float = DEFAULT_RED,
) -> DataFrame:
    """Loss as a share of stock value per group, graded green, amber or red.

    Groups without a short line are present with zero loss.  The grade is
    read from the unrounded percentage: at least ``red`` is red, at least
    ``amber`` is amber.  Highest share first.
    """
    keys = _keys(by)
    agg = enriched.where(non_null(keys)).groupBy(*keys).agg(*benchmark_measures(amber, red))
    return grade(agg, amber, red).orderBy(F.col("shrinkage_pct").desc(), *keys)


def anomalies_by(enriched: DataFrame, by: str | Sequence[str]) -> DataFrame:
    """Outlier lines per group: how many, their absolute value and how many are short."""
    keys = _keys(by)
    flagged = enriched.where(non_null(keys) & F.col("is_anomaly"))
    return (
        flagged.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("flagged_lines"),
            sum0(F.abs(value())).alias("flagged_abs_value"),
            count_where(is_short()).alias("flagged_short"),
        )
        .orderBy(F.col("flagged_abs_value").desc(), *keys)
    )


def summary_by(enriched: DataFrame, by: str | Sequence[str]) -> DataFrame:
    """Headline KPIs per group (records, accuracy, net and absolute value, outliers)."""
    keys = _keys(by)
    return enriched.where(non_null(keys)).groupBy(*keys).agg(*summary_measures())


def filter_options(enriched: DataFrame) -> DataFrame:
    """Sorted distinct categories, shops and count dates available for filtering.

    Text values are kept exactly as written; dates are written yyyy-MM-dd.
    One scan emits a (field, value) pair per column and a single distinct
    aggregate (combined map-side) reduces them.
    """
    pairs = F.array(
        F.struct(F.lit("category").alias("field"), F.col("category").alias("value")),
        F.struct(F.lit("location").alias("field"), F.col("location").alias("value")),
        F.struct(
            F.lit("count_date").alias("field"),
            F.date_format("count_date", "yyyy-MM-dd").alias("value"),
        ),
    )
    return (
        enriched.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .distinct()
        .orderBy("field", "value")
    )


def loss_concentration(enriched: DataFrame) -> DataFrame:
    """Each losing product's share of the total loss, alone and with all products that lost as much or more.

    Losses equal to four decimals are ties.  Products are ranked within
    buckets of similar loss (steps of about one percent); only the bucket
    totals, at most a few thousand however many products there are, are
    added up in one task.
    """
    products = (
        shrinkage_by(enriched, "product_name")
        .withColumn("size", -F.round("shrinkage_value", 4))
        .where(F.col("size") > F.lit(0.0))
        .withColumn("bucket", F.floor(F.log2("size") * F.lit(64)))
    )
    larger = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    buckets = products.groupBy("bucket").agg(F.sum("shrinkage_value").alias("loss")).select(
        "bucket",
        F.coalesce(F.sum("loss").over(larger), F.lit(0.0)).alias("above"),
        F.sum("loss").over(Window.partitionBy()).alias("total"),
    )
    inside = F.sum("shrinkage_value").over(Window.partitionBy("bucket").orderBy(F.col("size").desc()))
    return products.withColumn("inside", inside).join(buckets, "bucket").select(
        "product_name",
        "shrinkage_value",
        (F.col("shrinkage_value") / F.col("total") * F.lit(100.0)).alias("loss_share"),
        ((F.col("above") + F.col("inside")) / F.col("total") * F.lit(100.0)).alias("cumulative_share"),
    )


def spelling_variants(
    enriched: DataFrame, fields: Sequence[str] = ("product_name", "category", "location")
) -> DataFrame:
    """Names written in several ways (letter case, outer white space), with the spelling most lines use."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("spelling")) for f in fields])
    spellings = (
        enriched.select("qty_variance", "value_variance", F.inline(pairs))
        .where(F.col("spelling").isNotNull())
        .groupBy("field", "spelling")
        .agg(F.count(F.lit(1)).alias("lines"), sum0(F.when(is_short(), value())).alias("shrinkage_value"))
        .withColumn("name", F.lower(F.btrim("spelling", F.lit(" \t\r\n"))))
    )
    names = (
        spellings.groupBy("field", "name")
        .agg(
            F.min(F.struct((-F.col("lines")).alias("rank"), "spelling")).alias("first"),
            F.count(F.lit(1)).alias("spellings"),
        )
        .where(F.col("spellings") > 1)
    )
    return spellings.join(names, ["field", "name"]).select(
        "field", "spelling", F.col("first.spelling").alias("preferred"), "lines", "shrinkage_value"
    )
