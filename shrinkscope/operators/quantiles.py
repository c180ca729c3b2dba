"""Exact and approximate quantiles that never gather a column into one task.

Spark's exact ``percentile`` merges a value-to-count map of every partial
aggregate in a single task for a global quantile, so its memory grows with
the number of distinct values in the whole table.  The exact global
quantiles here are computed instead from a distributed value histogram:

1. ``groupBy(value).count()`` with map-side combine gives the distinct
   values and their multiplicities (a hot value collapses to one row);
2. each distinct value falls into a bucket on a signed log scale
   (``floor(sign(v) * log1p(|v|) * 1024)``), which is order-preserving, so
   bucket totals and their running sum place every target rank in one
   bucket.  The bucket table is bounded by the scale (at most ~1.5 million
   buckets over the whole double range, a few thousand in practice);
3. only the histogram rows of the (at most two per quantile) target buckets
   are ranked with a window, and the values at the two ranks around each
   position ``p * (n - 1)`` are interpolated linearly.

Grouped medians rank each group's distinct values with a window partitioned
by the group key, so a hot group costs as many rows as it has distinct
values, not lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_LOG_UNIT = 1024


def _log_bucket(v: Column) -> Column:
    # Never null, so the optimizer adds no null filter that would stop the
    # histogram's shuffle from being reused by both of its consumers.
    scaled = F.signum(v) * F.log1p(F.abs(v)) * F.lit(float(BUCKETS_PER_LOG_UNIT))
    return F.coalesce(F.floor(scaled), F.lit(0).cast("long"))


def _interpolate(lo: Column, hi: Column, pos: Column) -> Column:
    return lo + (pos - F.floor(pos)) * (hi - lo)


def exact_quantiles(
    df: DataFrame,
    column: str,
    probs: Sequence[float],
    names: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """One row: ``n_values`` and the exact quantile of ``column`` at each prob.

    Quantiles interpolate linearly between the sorted non-null values at
    positions ``floor`` and ``ceil`` of ``p * (n - 1)``.  With no non-null
    value, ``n_values`` is 0 and every quantile is null.  With ``weight``,
    each row stands for that many values (a histogram as input).
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    values = df.select(F.col(column).cast("double").alias("v"), w.alias("w")).where(
        F.col("v").isNotNull()
    )
    hist = values.groupBy("v").agg(F.sum("w").alias("cnt")).withColumn(
        "b", _log_bucket(F.col("v"))
    )
    buckets = hist.groupBy("b").agg(F.sum("cnt").alias("bcnt"))
    by_bucket = Window.orderBy("b")
    buckets = buckets.select(
        "b",
        "bcnt",
        F.coalesce(
            F.sum("bcnt").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("before"),
        F.sum("bcnt")
        .over(by_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("n"),
    )
    targets = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - F.lit(1))
        for side, rank in ((0, F.floor(pos)), (1, F.ceil(pos))):
            targets.append(
                F.struct(
                    F.lit(i).alias("i"),
                    F.lit(side).alias("side"),
                    rank.cast("long").alias("r"),
                    pos.alias("pos"),
                )
            )
    wanted = (
        buckets.select("b", "bcnt", "before", "n", F.explode(F.array(*targets)).alias("t"))
        .where((F.col("t.r") >= F.col("before")) & (F.col("t.r") < F.col("before") + F.col("bcnt")))
        .select("b", "before", "n", "t.i", "t.side", "t.r", "t.pos")
    )
    # At most two rows per quantile, so the broadcast side is bounded.
    ranked = hist.join(F.broadcast(wanted), "b")
    within = Window.partitionBy("i", "side").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    picked = ranked.withColumn(
        "at", F.col("before") + F.coalesce(F.sum("cnt").over(within), F.lit(0))
    ).where((F.col("r") >= F.col("at")) & (F.col("r") < F.col("at") + F.col("cnt")))
    aggs = [F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("n_values")]
    for i, name in enumerate(names):
        lo = F.max(F.when((F.col("i") == i) & (F.col("side") == 0), F.col("v")))
        hi = F.max(F.when((F.col("i") == i) & (F.col("side") == 1), F.col("v")))
        pos = F.max(F.when(F.col("i") == i, F.col("pos")))
        aggs.append(_interpolate(lo, hi, pos).alias(name))
    return picked.agg(*aggs)


def exact_group_quantile(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    prob: float,
    name: str,
    count_name: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Per group of non-null ``keys``: the exact quantile of ``column``.

    Every group with non-null keys is present; its quantile is null when it
    has no non-null value.  Repeated values each count; with ``weight``,
    each row stands for that many values.
    """
    keys = list(keys)
    rows = df.where(_all_not_null(keys))
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    hist = rows.groupBy(*keys, F.col(column).alias("v")).agg(F.sum(w).alias("cnt"))
    counted = F.when(F.col("v").isNotNull(), F.col("cnt")).otherwise(F.lit(0))
    ordered = Window.partitionBy(*keys).orderBy(F.col("v").asc_nulls_last())
    ranked = hist.select(
        *keys,
        "v",
        "cnt",
        F.coalesce(
            F.sum(counted).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("before"),
        F.sum(counted).over(Window.partitionBy(*keys)).alias("n"),
    )
    pos = F.lit(float(prob)) * (F.col("n") - F.lit(1))

    def covers(rank: Column) -> Column:
        return F.col("v").isNotNull() & (F.col("before") <= rank) & (rank < F.col("before") + F.col("cnt"))

    out = ranked.groupBy(*keys).agg(
        F.max(F.when(covers(F.floor(pos)), F.col("v"))).alias("_lo"),
        F.max(F.when(covers(F.ceil(pos)), F.col("v"))).alias("_hi"),
        F.max(pos).alias("_pos"),
        F.max("n").cast("long").alias("_n"),
    )
    cols = [*keys]
    if count_name:
        cols.append(F.col("_n").alias(count_name))
    cols.append(_interpolate(F.col("_lo"), F.col("_hi"), F.col("_pos")).alias(name))
    return out.select(*cols)


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def approx_quantiles(
    df: DataFrame, column: str, probs: Sequence[float], names: Sequence[str], rank_error: float
) -> DataFrame:
    """One row: exact ``n_values`` and approximate quantiles within ``rank_error * n`` ranks.

    Uses Spark's mergeable quantile summaries, whose partial aggregates are
    small and fixed in size, so no task ever holds the raw values.
    """
    accuracy = int(round(1.0 / rank_error)) * 10
    v = F.col(column).cast("double")
    q = F.percentile_approx(v, [float(p) for p in probs], accuracy)
    row = df.agg(F.count(v).alias("n_values"), q.alias("_q"))
    return row.select(
        F.col("n_values").cast("long").alias("n_values"),
        *[
            F.when(F.col("n_values") > 0, F.col("_q")[i]).alias(name)
            for i, name in enumerate(names)
        ],
    )


def exact_running_quantiles(
    df: DataFrame, at: str, column: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per value of ``at`` (such as a date), exact quantiles of ``column`` over all rows up to it.

    Works like :func:`exact_quantiles`: bucket totals, here per date, place each
    date's ranks, and only the few buckets that hold them are looked into.  The
    table of totals has a row for each date and bucket at most, however many rows
    there are.  Rows with a null in either column play no part.
    """
    values = df.select(F.col(at).alias("at"), F.col(column).cast("double").alias("v")).where("at is not null and v is not null")
    hist = values.groupBy("at", "v").agg(F.count(F.lit(1)).alias("cnt")).withColumn("b", _log_bucket(F.col("v")))
    by_day = hist.groupBy("b", "at").agg(F.sum("cnt").alias("cnt")).groupBy("b").agg(
        F.map_from_entries(F.collect_list(F.struct("at", "cnt"))).alias("by_day")
    )
    days = hist.agg(F.array_sort(F.collect_set("at")).alias("days")).select("days").scalar()
    cells = by_day.withColumn("days", days).select("b", "by_day", F.explode("days").alias("at"))
    so_far = Window.partitionBy("b").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = cells.select("b", "at", F.sum(F.coalesce(F.try_element_at("by_day", F.col("at")), F.lit(0))).over(so_far).alias("bcnt"))
    below = Window.partitionBy("at").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.where("bcnt > 0").select(
        "b", "at", "bcnt", F.coalesce(F.sum("bcnt").over(below), F.lit(0)).alias("before"),
        F.sum("bcnt").over(Window.partitionBy("at")).alias("n"),
    )
    ranks = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - F.lit(1))
        for side, rank in enumerate((F.floor(pos), F.ceil(pos))):
            ranks.append(F.struct(F.lit(i).alias("i"), F.lit(side).alias("side"), rank.cast("long").alias("r"), pos.alias("pos")))
    wanted = placed.select(F.col("b"), F.col("at").alias("day"), "bcnt", "before", F.inline(F.array(*ranks))).where(
        "r >= before and r < before + bcnt"
    )
    target = ["day", "i", "side"]
    found = hist.join(wanted, "b").where("at <= day").groupBy(*target, "before", "r", "pos", "v").agg(F.sum("cnt").alias("cnt"))
    within = Window.partitionBy(*target).orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    picked = found.withColumn("first", F.col("before") + F.coalesce(F.sum("cnt").over(within), F.lit(0))).where(
        "r >= first and r < first + cnt"
    )
    out = []
    for i, name in enumerate(names):
        lo, hi = (F.max(F.when((F.col("i") == i) & (F.col("side") == side), F.col("v"))) for side in (0, 1))
        out.append(_interpolate(lo, hi, F.max(F.when(F.col("i") == i, F.col("pos")))).alias(name))
    return picked.groupBy(F.col("day").alias(at)).agg(*out)
