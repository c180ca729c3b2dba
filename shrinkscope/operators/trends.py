"""Reports over count dates: accuracy trends, repeat shortages and loss trajectories.

A *period* is one distinct count date of the input; there is no calendar.
Loss series are dense over every period of the input, zero where a product
had no shortage.  The sorted period list is a one-row aggregate used as a
scalar subquery (it grows with the calendar, not with the lines), so each
product's series is built with array expressions from its own sparse
per-date totals, with no join and no cross product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shrinkscope.functions.measures import (
    TREND_ORDER,
    loss_path,
    pct,
    sum0,
    trend_class,
    trend_rank,
)
from shrinkscope.operators.dimensions import non_null
from shrinkscope.operators.kpis import is_exact, is_short, value, count_where

DEFAULT_MIN_PERIODS = 2

TRAJECTORY_COLUMNS = ("trend", "first_value", "latest_value", "change", "series")


def _keys(by: str | Sequence[str] | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def trend_measures() -> list[Column]:
    records = F.count(F.lit(1))
    return [
        pct(count_where(is_exact()), records).alias("accuracy"),
        sum0(value()).alias("net_value_variance"),
        sum0(F.abs(value())).alias("abs_value_at_risk"),
        records.alias("records"),
    ]


def accuracy_trend(enriched: DataFrame, by: str | Sequence[str] | None = None) -> DataFrame:
    """Accuracy, net value variance, absolute value at risk and lines per count date.

    With ``by`` (for instance ``"location"``) the trend is kept per group,
    with rows only for dates the group counted.  Oldest first.
    """
    keys = _keys(by) + ["count_date"]
    return (
        enriched.where(non_null(keys))
        .groupBy(*keys)
        .agg(*trend_measures())
        .orderBy(*keys)
    )


def recurring_offenders(
    enriched: DataFrame,
    by: str | Sequence[str] = "product_name",
    min_periods: int = DEFAULT_MIN_PERIODS,
    with_locations: bool = True,
) -> DataFrame:
    """Groups short on at least ``min_periods`` distinct count dates, worst loss first.

    Short lines with a null date add to the totals but not to the period
    count.  ``locations`` lists the distinct shops involved in code-point
    order.  The lines are first reduced to one row per group, date and
    shop (a partial aggregate bounded by the vocabulary), so the distinct
    counting and the shop sets work on those rows, not on lines.
    """
    keys = _keys(by)
    short = enriched.where(non_null(keys) & is_short())
    detail_keys = list(dict.fromkeys(keys + ["count_date", "location"]))
    per_day = short.groupBy(*detail_keys).agg(
        F.sum(value()).alias("_v"), F.sum("qty_variance").alias("_q")
    )
    aggs = [
        F.count_distinct("count_date").cast("long").alias("periods_short"),
        sum0("_v").alias("total_shrinkage_value"),
        sum0("_q").alias("total_units_lost"),
    ]
    if with_locations:
        aggs.append(F.array_join(F.array_sort(F.collect_set("location")), ", ").alias("locations"))
    return (
        per_day.groupBy(*keys)
        .agg(*aggs)
        .where(F.col("periods_short") >= F.lit(min_periods))
        .orderBy("total_shrinkage_value", *keys)
    )


def top_ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows in ``order`` with a 1-based ``rank`` column in front."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", *df.columns
    )


def top_recurring(enriched: DataFrame, n: int = 10, min_periods: int = DEFAULT_MIN_PERIODS) -> DataFrame:
    """The ``n`` costliest repeat-shortage products, ranked."""
    offenders = recurring_offenders(enriched, "product_name", min_periods)
    return top_ranked(offenders, [F.col("total_shrinkage_value"), F.col("product_name")], n)


def period_list(enriched: DataFrame) -> Column:
    """Sorted distinct non-null count dates of the input, as a scalar array column."""
    periods = enriched.where(F.col("count_date").isNotNull()).agg(
        F.array_sort(F.collect_set("count_date")).alias("periods")
    )
    return periods.select("periods").scalar()


def loss_grid(
    enriched: DataFrame,
    by: str | Sequence[str],
    members: str = "short",
) -> DataFrame:
    """Per group, its loss on every period of the input, as ``series`` (oldest first).

    Groups are those with non-null keys and at least one dated short line
    (``members="short"``) or at least one dated line (``members="dated"``).
    The per-date totals of a group are collected into a map of at most one
    entry per period, then read in period order; missing periods are 0.
    """
    keys = _keys(by)
    dated = enriched.where(non_null(keys) & F.col("count_date").isNotNull())
    if members == "short":
        dated = dated.where(is_short())
    per_day = dated.groupBy(*keys, "count_date").agg(sum0(F.when(is_short(), value())).alias("_loss"))
    per_group = per_day.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("count_date", "_loss"))).alias("_by_day")
    )
    # The period array is attached first and read as a column, since a
    # scalar subquery cannot be used inside a higher-order function.
    with_periods = per_group.withColumn("periods", period_list(enriched))
    series = F.transform(
        "periods", lambda d: F.coalesce(F.try_element_at(F.col("_by_day"), d), F.lit(0.0))
    )
    return with_periods.select(*keys, "periods", series.alias("series"))


def loss_series(enriched: DataFrame, by: str | Sequence[str] = "product_name") -> DataFrame:
    """Loss per group on every count date of the input, zero where it had no shortage."""
    keys = _keys(by)
    grid = loss_grid(enriched, keys)
    cells = grid.select(*keys, F.inline(F.arrays_zip(F.col("periods").alias("count_date"),
                                                     F.col("series").alias("loss"))))
    return cells.select(*keys, "count_date", "loss").orderBy(*keys, "count_date")


def trajectory_columns(series: Column) -> dict[str, Column]:
    first = F.element_at(series, 1)
    latest = F.element_at(series, -1)
    change = latest - first
    return {
        "trend": trend_class(first, change),
        "first_value": first,
        "latest_value": latest,
        "change": change,
        "series": series,
    }


def shrinkage_trajectory(
    enriched: DataFrame,
    by: str | Sequence[str] = "product_name",
    min_periods: int = DEFAULT_MIN_PERIODS,
) -> DataFrame:
    """Per group, the loss series over all periods, its endpoints, change and trend.

    Only the first and last periods decide the trend; groups with some
    negative element are kept; with fewer than ``min_periods`` periods in
    the input there are no rows.  Ordered worsening, stable, improving,
    then by change.
    """
    keys = _keys(by)
    grid = loss_grid(enriched, keys).where(
        (F.size("periods") >= F.lit(min_periods)) & F.exists("series", lambda x: x < F.lit(0.0))
    )
    cols = trajectory_columns(F.col("series"))
    out = grid.select(*keys, *[c.alias(name) for name, c in cols.items()])
    return out.orderBy(trend_rank("trend"), "change", *keys)


def trend_counts(trajectory: DataFrame) -> DataFrame:
    """Always three rows: how many groups are worsening, stable and improving."""
    counts = trajectory.agg(
        *[count_where(F.col("trend") == F.lit(t)).alias(t) for t in TREND_ORDER]
    )
    stack = ", ".join(f"'{t}', `{t}`" for t in TREND_ORDER)
    return counts.selectExpr(f"stack({len(TREND_ORDER)}, {stack}) AS (trend, products)")


def top_worsening(trajectory: DataFrame, n: int = 12, key: str = "product_name") -> DataFrame:
    """Up to ``n`` worsening groups, most worsened first, with a readable loss path."""
    worsening = trajectory.where(F.col("trend") == F.lit("worsening")).select(
        key, "change", loss_path("series").alias("loss_path")
    )
    return top_ranked(worsening, [F.col("change"), F.col(key)], n)


def location_loss_series(enriched: DataFrame) -> DataFrame:
    """Loss per shop on every period, with the previous period's loss and the change.

    Shops are those with at least one dated line; periods with no shortage
    read 0; the first period has no previous loss and no change.
    """
    grid = loss_grid(enriched, "location", members="dated")
    positions = F.sequence(F.lit(1), F.size("periods"))

    def cell(i: Column) -> Column:
        return F.struct(
            F.element_at("periods", i).alias("count_date"),
            F.element_at("series", i).alias("loss"),
            F.when(i > F.lit(1), F.element_at("series", i - F.lit(1))).alias("previous_loss"),
        )

    rows = grid.select("location", F.inline(F.transform(positions, cell)))
    return rows.withColumn("change", F.col("loss") - F.col("previous_loss")).orderBy(
        "location", "count_date"
    )


def missed_counts(enriched: DataFrame) -> DataFrame:
    """Per shop, each run of count dates after its first on which it did not count.

    Only the distinct shop and date pairs are ranked; each is joined with
    its place among the input's count dates and compared with the shop's next one.
    """
    counted = enriched.where(non_null(["location", "count_date"])).select("location", "count_date").distinct()
    every = counted.agg(F.array_sort(F.collect_set("count_date")).alias("periods"))
    place = every.select(
        F.posexplode("periods").alias("at", "count_date"),
        F.size("periods").alias("n"),
        F.element_at("periods", -1).alias("last_period"),
    )
    calendar = Window.orderBy("at")  # one row per count date
    place = place.withColumns(
        {"before": F.lag("count_date").over(calendar), "after": F.lead("count_date").over(calendar)}
    )
    shop = Window.partitionBy("location").orderBy("at")
    runs = counted.join(place, "count_date").withColumns(
        {
            "next_at": F.coalesce(F.lead("at").over(shop), F.col("n")),
            "last_missed": F.coalesce(F.lead("before").over(shop), F.col("last_period")),
        }
    )
    return runs.where(F.col("next_at") > F.col("at") + 1).select(
        "location",
        F.col("after").alias("first_missed"),
        "last_missed",
        (F.col("next_at") - F.col("at") - 1).cast("long").alias("periods_missed"),
        F.col("count_date").alias("last_counted"),
    )
