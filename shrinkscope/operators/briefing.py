"""The statistics record behind a written management briefing, and briefing requests.

A briefing is written from computed figures only, never from raw rows.
The record nests the headline KPIs, the loss figures and five report lists
(net variance by category, loss by shop, the accuracy trend, the costliest
repeat shortages and the largest single discrepancies).  It can be built
for any number of selections at once (the whole table, every shop, every
saved view, the scope of every question) through the rolled-up cells of
:mod:`shrinkscope.operators.selections`; every list is bounded (by the
vocabulary, the calendar or a top-k) before it is collected per selection.

Headline figures are rounded half to even on the exact binary value
(accuracy and shortage rate to 1 decimal, money and loss share to 2);
list entries are not rounded.  No language model is called here: the
requests are returned as text for whichever service writes the briefing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shrinkscope.functions.measures import round_half_even
from shrinkscope.operators.listings import LINE_TIES
from shrinkscope.operators.selections import (
    CELL_MEASURES,
    LISTED,
    OPEN,
    cells,
    first_ranked,
    selection_product_shortages,
    selection_top_lines,
    selection_totals,
    shop_names,
    short_lines,
    short_shops,
)
from shrinkscope.session import materialize
from shrinkscope.operators.views import VIEW_STATES, kpi_columns, trend_columns, view_selections

OVERVIEW_TYPE = (
    "struct<records:bigint,count_accuracy_pct:double,net_value_variance:double,"
    "absolute_value_at_risk:double,anomalies_flagged:bigint>"
)
SHRINKAGE_TYPE = (
    "struct<total_shortage_value:double,total_overage_value:double,"
    "shortage_rate_pct:double,shrinkage_pct_of_stock_value:double>"
)
LIST_TYPES = {
    "value_variance_by_category": "array<struct<category:string,value_variance:double>>",
    "shrinkage_by_location": "array<struct<location:string,shrinkage_value:double>>",
    "accuracy_trend": (
        "array<struct<count_date:date,accuracy:double,net_value_variance:double,"
        "abs_value_at_risk:double,records:bigint>>"
    ),
    "recurring_shortage_products": (
        "array<struct<product_name:string,periods_short:bigint,total_shrinkage_value:double,"
        "total_units_lost:double,locations:string>>"
    ),
    "largest_discrepancies": (
        "array<struct<product_name:string,location:string,count_date:date,value_variance:double>>"
    ),
}
PAYLOAD_FIELDS = ("overview", "shrinkage", *LIST_TYPES)

# The four section headings a written briefing must have, in order.
BRIEFING_SECTIONS = ("Executive summary", "Key findings", "Shrinkage & loss risk", "Recommendations")


def _sorted_list(df: DataFrame, sort_key: Column, entry: Column, name: str) -> DataFrame:
    pairs = F.array_sort(F.collect_list(F.struct(sort_key.alias("k"), entry.alias("e"))))
    return df.groupBy("sel_id").agg(F.transform(pairs, lambda x: x["e"]).alias(name))


def _headline(totals: DataFrame) -> DataFrame:
    k = kpi_columns()
    overview = F.struct(
        k["records"].alias("records"),
        round_half_even(k["accuracy"], 1).alias("count_accuracy_pct"),
        round_half_even(k["net_value"], 2).alias("net_value_variance"),
        round_half_even(k["abs_value"], 2).alias("absolute_value_at_risk"),
        k["anomalies"].alias("anomalies_flagged"),
    )
    shrinkage = F.struct(
        round_half_even(k["shrinkage_value"], 2).alias("total_shortage_value"),
        round_half_even(k["overage_value"], 2).alias("total_overage_value"),
        round_half_even(k["shortage_rate"], 1).alias("shortage_rate_pct"),
        round_half_even(k["shrinkage_pct_of_stock"], 2).alias("shrinkage_pct_of_stock_value"),
    )
    return totals.select("sel_id", overview.alias("overview"), shrinkage.alias("shrinkage"))


def stats_payloads(
    enriched: DataFrame,
    selections: DataFrame,
    top_n: int = 10,
    recurring_n: int = 10,
    min_periods: int = 2,
    states: dict[str, str] | None = None,
) -> DataFrame:
    """One statistics record per selection: ``sel_id`` and the seven payload fields.

    ``states`` describes how the selections use each dimension (see
    :func:`shrinkscope.operators.selections.selection_totals`).
    """
    cell_table = materialize(cells(enriched))
    if states is None:  # selections of a given family follow from small tables; others are looked at by every report
        selections = materialize(selections)
    ids = selections.select("sel_id")

    def totals(keep=(), measures=CELL_MEASURES):
        return selection_totals(cell_table, selections, keep, states=states, measures=measures)

    heads = _headline(ids.join(totals(), "sel_id", "left"))

    by_cat = totals(["category"], ["net"]).where(
        F.col("category").isNotNull()
    )
    net = F.coalesce(F.col("net").cast("double"), F.lit(0.0))
    cat_list = _sorted_list(
        by_cat, F.struct(net, F.col("category")),
        F.struct(F.col("category"), net.alias("value_variance")), "value_variance_by_category",
    )

    by_loc = totals(["location"], ["shrink", "short_n"]).where(
        F.col("location").isNotNull() & (F.col("short_n") > 0)
    )
    loss = F.coalesce(F.col("shrink").cast("double"), F.lit(0.0))
    loc_list = _sorted_list(
        by_loc, F.struct(loss, F.col("location")),
        F.struct(F.col("location"), loss.alias("shrinkage_value")), "shrinkage_by_location",
    )

    by_day = totals(["day"], ["records", "exact_n", "net", "abs_net"]).where(F.col("day").isNotNull())
    day_entry = F.struct(F.to_date("day").alias("count_date"), *trend_columns())
    trend_list = _sorted_list(by_day, F.col("day"), day_entry, "accuracy_trend").withColumn(
        "accuracy_trend",
        F.when(F.size("accuracy_trend") >= F.lit(min_periods), F.col("accuracy_trend")),
    )

    shops = short_shops(cell_table, "dim_location")
    offenders = selection_product_shortages(short_lines(enriched), selections, shops, min_periods, recurring_n).select(
        "sel_id",
        "product_name",
        "periods_short",
        F.col("shrink").alias("total_shrinkage_value"),
        F.col("short_units").alias("total_units_lost"),
        "_shops",
    )
    offender_entry = F.struct(
        "product_name", "periods_short", "total_shrinkage_value", "total_units_lost", "locations"
    )
    costliest = first_ranked(
        offenders, ["sel_id"], [F.col("total_shrinkage_value"), F.col("product_name")], recurring_n
    ).withColumn("locations", shop_names(shops))
    recurring_list = _sorted_list(costliest, F.col("_rank"), offender_entry, "recurring_shortage_products")

    order = [F.abs(F.col("value_variance")).desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in LINE_TIES
    ]
    top = selection_top_lines(
        enriched, selections, top_n, order,
        ["value_variance", *LINE_TIES], states,
    )
    top_list = _sorted_list(
        top, F.col("_rank"),
        F.struct("product_name", "location", "count_date", "value_variance"),
        "largest_discrepancies",
    )

    out = heads
    for part in (cat_list, loc_list, trend_list, recurring_list, top_list):
        out = out.join(part, "sel_id", "left")
    return out.select(
        "sel_id",
        "overview",
        "shrinkage",
        *[F.coalesce(F.col(n), F.array().cast(t)).alias(n) for n, t in LIST_TYPES.items()],
    )


# How each family of selections uses the dimensions.
WHOLE_TABLE_STATES = {d: OPEN for d in ("category", "location", "day", "is_anomaly", "complete")}
LOCATION_STATES = {**WHOLE_TABLE_STATES, "location": LISTED}


def whole_table_selection(enriched: DataFrame) -> DataFrame:
    """A single selection holding every line, known keys or not."""
    spark = enriched.sparkSession
    return spark.range(1).select(
        F.lit(0).cast("long").alias("sel_id"),
        F.lit(None).cast("array<string>").alias("categories"),
        F.lit(None).cast("array<string>").alias("locations"),
        F.lit(None).cast("array<string>").alias("days"),
        F.lit(False).alias("only_flagged"),
        F.lit(False).alias("complete_only"),
    )


def location_selections(enriched: DataFrame) -> DataFrame:
    """One selection per distinct known shop: all of that shop's lines."""
    return (
        enriched.select("location").where(F.col("location").isNotNull()).distinct()
        .select(
            F.col("location").alias("sel_id"),
            F.lit(None).cast("array<string>").alias("categories"),
            F.array("location").alias("locations"),
            F.lit(None).cast("array<string>").alias("days"),
            F.lit(False).alias("only_flagged"),
            F.lit(False).alias("complete_only"),
        )
    )


def _normalised(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def question_selections(enriched: DataFrame, views: DataFrame, questions: DataFrame) -> DataFrame:
    """The scope of each non-empty question as a selection keyed by ``question_id``.

    A question about a saved view covers that view's lines (none when the
    view does not exist), else every line; a question about a shop then
    keeps the lines of shops whose name matches after trimming and
    ignoring case.
    """
    asked = questions.where(F.length(F.regexp_replace("question", r"^\s+|\s+$", "")) > 0)
    v = view_selections(views).withColumnRenamed("sel_id", "view_id").withColumn("_found", F.lit(True))
    known = (
        enriched.select("location").where(F.col("location").isNotNull()).distinct()
        .groupBy(_normalised(F.col("location")).alias("_norm"))
        .agg(F.collect_list("location").alias("_matches"))
    )
    q = (
        asked.select("question_id", "view_id", _normalised(F.col("location")).alias("_q_norm"),
                     F.col("location").alias("_q_loc"))
        .join(v, "view_id", "left")
        .join(known, F.col("_q_norm") == F.col("_norm"), "left")
    )
    missing_view = F.col("view_id").isNotNull() & F.col("_found").isNull()
    empty = F.array().cast("array<string>")
    shop_filtered = F.when(
        F.col("locations").isNull(), F.coalesce(F.col("_matches"), empty)
    ).otherwise(F.filter("locations", lambda x: _normalised(x) == F.col("_q_norm")))
    locations = F.when(F.col("_q_loc").isNull(), F.col("locations")).otherwise(shop_filtered)
    return q.select(
        F.col("question_id").alias("sel_id"),
        F.when(missing_view, empty).otherwise(F.col("categories")).alias("categories"),
        locations.alias("locations"),
        F.col("days"),
        F.coalesce(F.col("only_flagged"), F.lit(False)).alias("only_flagged"),
        F.col("view_id").isNotNull().alias("complete_only"),
    )


def with_shared_scopes(selections: DataFrame) -> DataFrame:
    """Add ``scope_id``: the smallest ``sel_id`` among selections that keep the same lines by equal lists.

    Many questions are about the whole chain or the same shop; their figures are computed once.
    """
    lists = [F.array_sort(F.array_distinct(c)) for c in ("categories", "locations", "days")]
    same = Window.partitionBy(*lists, "only_flagged", "complete_only")
    return selections.withColumn("scope_id", F.min("sel_id").over(same))


def payload_json(payloads: DataFrame) -> Column:
    """The seven payload fields as one JSON document (nulls written, dates yyyy-MM-dd)."""
    return F.to_json(F.struct(*PAYLOAD_FIELDS), {"ignoreNullFields": "false"})


def briefing_prompt(scope: Column, document: Column) -> Column:
    """A request for a four-part Markdown briefing grounded in the statistics only."""
    headings = "\n".join(f"## {s}" for s in BRIEFING_SECTIONS)
    return F.concat(
        F.lit("Write a stock-take management briefing for "), scope,
        F.lit(". Use only the figures in the statistics below; do not add, estimate or "
              "recompute any figure that is not in them.\n\nStatistics (JSON):\n"),
        document,
        F.lit("\n\nFormat the briefing in Markdown with exactly these four sections, "
              "in this order:\n" + headings + "\n"),
    )


def question_prompt(question: Column, document: Column) -> Column:
    """A request to answer a question from the attached statistics only."""
    return F.concat(
        F.lit("Answer the question below about a stock-take using only the statistics "
              "that follow. If they do not hold what the answer needs, say so instead "
              "of guessing.\n\nQuestion: "),
        question,
        F.lit("\n\nStatistics (JSON):\n"),
        document,
        F.lit("\n"),
    )
