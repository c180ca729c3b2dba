"""Outlier fences of any stretch of dates from small stored summaries, without reading lines again.

Each count date keeps one quantile sketch of its value variances.  Sketches merge,
so the fences of a month, a year or any other set of dates cost a few kilobytes per
date.  A quartile read from them lies within 0.2 % of the lines' number of its exact
rank (with 99 % confidence); results differ slightly from run to run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkscope.operators.enrich import DEFAULT_IQR_K

# Larger sketches are more accurate; 2,000 gives a rank error of 0.14 %.
SKETCH_SIZE = 2000


def variance_sketches(enriched: DataFrame) -> DataFrame:
    """Per count date: ``n_values`` known value variances and their ``sketch``."""
    known = enriched.where("count_date is not null and value_variance is not null")
    return known.groupBy("count_date").agg(
        F.count(F.lit(1)).alias("n_values"), F.kll_sketch_agg_double("value_variance", SKETCH_SIZE).alias("sketch")
    )


def merged_fences(sketches: DataFrame, by: list[str], k: float = DEFAULT_IQR_K) -> DataFrame:
    """Fences of each group of sketches; with no ``by``, those of all together."""
    merged = sketches.groupBy(*by).agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    quartiles = merged.where("n_values > 0").select(
        *by, "n_values", *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(q) for q, p in (("q1", 0.25), ("q3", 0.75))]
    )
    reach = F.lit(k) * (F.col("q3") - F.col("q1"))
    return quartiles.withColumns({"lower_fence": F.col("q1") - reach, "upper_fence": F.col("q3") + reach})


def trailing_fences(sketches: DataFrame, months: int = 12, k: float = DEFAULT_IQR_K) -> DataFrame:
    """Per month with counts, the fences over it and the months before it, ``months`` in all."""
    first = F.trunc("count_date", "month")
    serves = F.sequence(first, F.add_months(first, months - 1), F.expr("interval 1 month"))
    counted = sketches.select(first.alias("month")).distinct()
    return merged_fences(sketches.select("n_values", "sketch", F.explode(serves).alias("month")), ["month"], k).join(
        counted, "month", "left_semi"
    )
