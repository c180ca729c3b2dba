"""What a team does after a count: recount, search, value the stock, and explain changed figures.

All but :func:`restated_figures` take enriched lines of the current stock-take,
in which a corrected upload has replaced its predecessor.  Names compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shrinkscope.functions.measures import sum0
from shrinkscope.operators.dimensions import benchmark_measures, grade, non_null
from shrinkscope.operators.enrich import DEFAULT_IQR_K
from shrinkscope.operators.kpis import is_over, is_short, qty, value
from shrinkscope.operators.quantiles import exact_running_quantiles
from shrinkscope.operators.stock import ITEM_KEYS, stockout_risk_item_latest
from shrinkscope.operators.trends import recurring_offenders, shrinkage_trajectory
from shrinkscope.operators.uploads import dedupe_lines

FLAGS = ("recurring", "worsening", "low_stock", "outlier")

# Money from this size on is mistyped; running totals keep it apart from exact decimals.
_MISTYPED = 1e20


def month_end_valuation(lines: DataFrame) -> DataFrame:
    """Per shop and month, the counted and book value of its stock at the month's end.

    Each product is valued by the shop's latest count of it so far, so one that is
    no longer counted keeps its value.  Months are those in which any shop counted;
    a shop has a row for each from its first count on.  Lines need a product, shop,
    date, counted quantity and cost; an unknown expected quantity adds nothing to
    the book value.
    """
    item = list(ITEM_KEYS)
    valued = lines.where(non_null([*item, "count_date", "counted_qty", "unit_cost"]))
    per_day = valued.groupBy(*item, "count_date").agg(
        F.sum(F.col("counted_qty") * F.col("unit_cost")).alias("counted"),
        sum0(F.col("expected_qty") * F.col("unit_cost")).alias("book"),
    )
    per_month = per_day.groupBy(*item, F.last_day("count_date").alias("month")).agg(
        F.max(F.struct("count_date", "counted", "book")).alias("last")
    )
    months = valued.agg(F.array_sort(F.collect_set(F.last_day("count_date"))).alias("months")).select("months").scalar()
    following = F.lead("month").over(Window.partitionBy(*item).orderBy("month"))
    standing = per_month.withColumns({"until": following, "months": months})
    in_force = F.filter(
        "months", lambda m: (m >= F.col("month")) & (F.col("until").isNull() | (m < F.col("until")))
    )
    return standing.select("location", "last", F.explode(in_force).alias("month_end")).groupBy("location", "month_end").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("last.counted").alias("counted_value"),
        F.sum("last.book").alias("book_value"),
        F.min("last.count_date").alias("oldest_count"),
    )


def misplaced_stock(lines: DataFrame) -> DataFrame:
    """Per product that ran short: units found in the same shop, in other shops, and truly missing.

    A shortage is first set against the surplus of the same product, date and
    shop, and what remains against that of other shops on the same date.
    """
    known = lines.where(non_null([*ITEM_KEYS, "count_date", "qty_variance"]))
    in_shop = known.groupBy("product_name", "count_date", "location").agg(
        sum0(F.when(is_short(), -qty())).alias("short"),
        sum0(F.when(is_over(), qty())).alias("over"),
        sum0(F.when(is_short(), value())).alias("loss"),
    )
    same_shop = F.least("short", "over")
    in_chain = in_shop.groupBy("product_name", "count_date").agg(
        F.sum("short").alias("short"),
        F.sum(same_shop).alias("same"),
        F.sum(F.col("short") - same_shop).alias("still_short"),
        F.sum(F.col("over") - same_shop).alias("still_over"),
        F.sum("loss").alias("loss"),
    )
    other_shops = F.least("still_short", "still_over")
    totals = in_chain.groupBy("product_name").agg(
        F.sum("short").alias("units_short"),
        F.sum("same").alias("found_same_shop"),
        F.sum(other_shops).alias("found_other_shops"),
        F.sum(F.col("still_short") - other_shops).alias("units_missing"),
        F.sum("loss").alias("shrinkage_value"),
    )
    units = ("units_short", "found_same_shop", "found_other_shops", "units_missing")
    return totals.where("units_short > 0").select("product_name", *[F.round(u, 4).alias(u) for u in units], "shrinkage_value")


def recount_list(enriched: DataFrame) -> DataFrame:
    """Per shop, the products to recount, costliest first, and why.

    Reasons: short on two or more dates, a worsening loss, a low latest count, or
    an outlier on the shop's latest count date.  Each report gives rows with its
    own flag, which one aggregation puts together; ``recount_order`` shares places
    among equal losses.
    """
    item = list(ITEM_KEYS)
    latest = enriched.where(non_null(["location"])).groupBy("location").agg(F.max("count_date").alias("latest_date"))
    outliers = enriched.where(non_null(item) & F.col("is_anomaly")).groupBy(*item).agg(F.max("count_date").alias("count_date"))
    reasons = {
        "recurring": recurring_offenders(enriched, item, with_locations=False),
        "worsening": shrinkage_trajectory(enriched, item).where(F.col("trend") == "worsening"),
        "low_stock": stockout_risk_item_latest(enriched),
        "outlier": outliers.join(latest, "location").where("count_date = latest_date"),
    }

    def rows(df: DataFrame, reason: str | None, loss: Column) -> DataFrame:
        return df.select("location", "product_name", *[F.lit(f == reason).alias(f) for f in FLAGS], loss.alias("loss"))

    every = rows(enriched.where(non_null(item) & is_short()), None, value())
    for reason, found in reasons.items():
        every = every.unionAll(rows(found, reason, F.lit(None).cast("double")))
    listed = every.groupBy("location", "product_name").agg(*[F.bool_or(f).alias(f) for f in FLAGS], sum0("loss").alias("loss"))
    costliest = Window.partitionBy("location").orderBy(F.round("loss", 4))
    return listed.where(" or ".join(FLAGS)).withColumn("recount_order", F.rank().over(costliest).cast("long"))


def anomalies_when_counted(enriched: DataFrame, k: float = DEFAULT_IQR_K) -> DataFrame:
    """Lines that were outliers on their count date, by the fences of all lines dated up to it.

    Newer counts move the fences of the whole stock-take; ``still_flagged`` tells
    whether a line lies outside those too.
    """
    reach = F.lit(k) * (F.col("q3") - F.col("q1"))
    fences = exact_running_quantiles(enriched, "count_date", "value_variance", (0.25, 0.75), ("q1", "q3")).select(
        "count_date", (F.col("q1") - reach).alias("lower_fence"), (F.col("q3") + reach).alias("upper_fence")
    )
    return enriched.join(fences, "count_date").where(
        (value() < F.col("lower_fence")) | (value() > F.col("upper_fence"))
    ).select(
        "file_id", "line_no", "product_name", "location", "count_date", "value_variance", "lower_fence", "upper_fence",
        F.col("is_anomaly").alias("still_flagged"),
    )


def _standing(amount: str, so_far) -> Column:
    """Running total of an amount that comes and goes; exactly 0 once all of it has gone."""
    large = F.sum(f"{amount}_large").over(so_far)
    return F.sum(amount).over(so_far).cast("double") + F.when(F.sum(f"{amount}_larges").over(so_far) > 0, large).otherwise(0.0)


def restated_figures(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per shop and count date, its loss as known at each moment that an upload changed it.

    ``lines`` have their values and variances.  An upload's lines count from its
    arrival until the next upload of the same file name (the larger ``file_id`` is
    the later of two at once).  Each upload adds its totals when it comes and takes
    them back when it is replaced, so work grows with the uploads, not with their
    square; decimals keep these running totals exact.
    """
    once = dedupe_lines(lines)
    versions = files.select("file_id", "file_name", "uploaded_at").join(once.select("file_id").distinct(), "file_id", "left_semi")
    order = Window.partitionBy("file_name").orderBy("uploaded_at", "file_id")
    versions = versions.select("file_id", "uploaded_at", F.lead("uploaded_at").over(order).alias("replaced_at"))
    day = ["location", "count_date"]
    totals = once.where(non_null(day)).groupBy("file_id", *day).agg(F.count(F.lit(1)).alias("lines"), *benchmark_measures())
    moments = F.array(
        F.struct(F.col("uploaded_at").alias("known_from"), F.lit(1).alias("sign")),
        F.struct(F.col("replaced_at").alias("known_from"), F.lit(-1).alias("sign")),
    )
    moves = totals.join(versions, "file_id").select("*", F.inline(moments)).where("known_from is not null")
    amounts = ("shrinkage_value", "stock_value")
    sums = [F.sum(F.col("lines") * F.col("sign")).alias("lines")]
    for a in amounts:
        large = F.abs(F.col(a)) >= F.lit(_MISTYPED)
        sums += [
            F.sum(F.when(large, F.lit(0.0)).otherwise(F.col(a) * F.col("sign")).cast("decimal(38,9)")).alias(a),
            F.sum(F.when(large, F.col(a) * F.col("sign")).otherwise(0.0)).alias(f"{a}_large"),
            F.sum(F.when(large, F.col("sign")).otherwise(0)).alias(f"{a}_larges"),
        ]
    changes = moves.groupBy(*day, "known_from").agg(*sums)
    in_time = Window.partitionBy(*day).orderBy("known_from")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = changes.select(
        *day, "known_from", F.lead("known_from").over(in_time).alias("known_to"), F.sum("lines").over(so_far).alias("lines"),
        *[_standing(a, so_far).alias(a) for a in amounts],
    )
    return grade(known).drop("action")
