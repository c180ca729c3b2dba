"""Headline stock-take KPIs, each a single one-row aggregate.

Each report is one ``agg`` so Spark computes all of its measures in a
single pass with partial (map-side) aggregation; an empty input still
yields one row, of zeros.  Outcome classes follow the sign of
``qty_variance``: short below 0, over above 0, exact at 0; a line whose
variance cannot be computed is in none of them but stays in the line count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shrinkscope.functions.measures import pct, sum0, whole


def qty() -> Column:
    return F.col("qty_variance")


def value() -> Column:
    return F.col("value_variance")


def is_short() -> Column:
    """A short line: counted below expected."""
    return qty() < F.lit(0.0)


def is_over() -> Column:
    """An over line: counted above expected."""
    return qty() > F.lit(0.0)


def is_exact() -> Column:
    """An exact line: counted as expected."""
    return qty() == F.lit(0.0)


# Outcome labels in report order, with the predicate that selects them.
OUTCOMES = (("Exact", is_exact), ("Overcount", is_over), ("Shortage", is_short))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def exact_units(cond: Column) -> Column:
    """Sum of unit variances of matching lines, all of one sign, truncated toward zero.

    Each line's variance is rounded to nine decimals and summed as a
    decimal, so the total is exact and a sum that should be a whole number
    is never truncated from just below it.  Mistyped quantities too large for
    that are added as doubles; they exceed the range of the result, which
    then is its end.
    """
    is_large = F.abs(qty()) >= F.lit(1e20)
    units = F.sum(F.when(cond & ~is_large, qty()).cast("decimal(38,9)")).cast("double")
    return whole(F.coalesce(units, F.lit(0.0)) + sum0(F.when(cond & is_large, qty())))


def stock_value() -> Column:
    """Expected stock value: expected quantity times unit cost, where both are known."""
    return sum0(F.col("expected_qty") * F.col("unit_cost"))


def summary_measures() -> list[Column]:
    records = F.count(F.lit(1))
    return [
        records.alias("records"),
        pct(count_where(is_exact()), records).alias("accuracy"),
        sum0(value()).alias("net_value"),
        sum0(F.abs(value())).alias("abs_value"),
        count_where(F.col("is_anomaly")).alias("anomalies"),
    ]


def shrinkage_measures() -> list[Column]:
    shrinkage = sum0(F.when(is_short(), value()))
    return [
        shrinkage.alias("shrinkage_value"),
        sum0(F.when(is_over(), value())).alias("overage_value"),
        exact_units(is_short()).alias("shrinkage_units"),
        exact_units(is_over()).alias("overage_units"),
        pct(count_where(is_short()), F.count(F.lit(1))).alias("shortage_rate"),
        pct(F.abs(shrinkage), stock_value()).alias("shrinkage_pct_of_stock"),
    ]


def reconciliation_measures() -> list[Column]:
    expected = sum0("expected_qty")
    counted = sum0("counted_qty")
    positive = expected > F.lit(0.0)
    share = F.greatest(F.lit(0.0), F.least(counted / expected, F.lit(1.0))) * F.lit(100.0)
    return [
        expected.alias("total_expected"),
        counted.alias("total_counted"),
        F.when(positive, share).alias("counted_share"),
        F.when(positive, counted >= expected).alias("reaches_expected"),
    ]


def summary_metrics(enriched: DataFrame) -> DataFrame:
    """Lines, count accuracy %, net and absolute value variance, outliers flagged."""
    return enriched.agg(*summary_measures())


def shrinkage_metrics(enriched: DataFrame) -> DataFrame:
    """Loss and surplus value and units, shortage rate and loss as % of stock value.

    Units are summed and then truncated toward zero; a short line with a
    zero or missing cost still counts as short.
    """
    return enriched.agg(*shrinkage_measures())


def quantity_reconciliation(enriched: DataFrame) -> DataFrame:
    """Total expected vs counted units; counted share clamped to 0-100 %."""
    return enriched.agg(*reconciliation_measures())


def outcome_breakdown(enriched: DataFrame) -> DataFrame:
    """Always three rows: lines counted exactly, over and short."""
    counts = enriched.agg(*[count_where(cond()).alias(label) for label, cond in OUTCOMES])
    stack = ", ".join(f"'{label}', `{label}`" for label, _ in OUTCOMES)
    return counts.selectExpr(f"stack({len(OUTCOMES)}, {stack}) AS (outcome, lines)")


def anomaly_impact(enriched: DataFrame) -> DataFrame:
    """Number of outlier lines and their total absolute value variance."""
    flagged = F.col("is_anomaly")
    return enriched.agg(
        count_where(flagged).alias("flagged_lines"),
        sum0(F.when(flagged, F.abs(value()))).alias("flagged_abs_value"),
    )


def has_multiple_periods(enriched: DataFrame) -> DataFrame:
    """Distinct non-null count dates, and whether there is more than one."""
    periods = F.count_distinct(F.col("count_date"))
    return enriched.agg(periods.alias("periods")).select(
        F.col("periods").cast("long").alias("periods"),
        (F.col("periods") > F.lit(1)).alias("multiple_periods"),
    )
