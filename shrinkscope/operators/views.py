"""Saved dashboard views: which lines each view shows and the reports over them.

A view keeps a line when its category, shop and count day are each in the
view's list (a null list admits any known value, an empty list admits
nothing) and, if the view asks for it, the line is an outlier.  Lines with
an unknown category, shop or date are in no view.  Outlier flags always
come from fences over the whole table.  Aggregate reports evaluate all
views together through :mod:`shrinkscope.operators.selections`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shrinkscope.functions.measures import (
    DEFAULT_AMBER,
    DEFAULT_RED,
    TREND_ORDER,
    pct,
    trend_class,
    whole,
)
from shrinkscope.operators.dimensions import grade
from shrinkscope.operators.enrich import ENRICHED_COLUMNS
from shrinkscope.operators.listings import line_order
from shrinkscope.operators.members import Exact, Members, codes, starts, together, whole_groups
from shrinkscope.operators.selections import (
    DIMS,
    LIST_COLUMNS,
    LISTED,
    SELECTION_SCHEMA,
    cells,
    cells_from_products,
    own_scales,
    product_cells,
    selection_product_shortages,
    selection_top_lines,
    selection_totals,
    shop_names,
    short_cells_from_products,
    short_lines,
    short_shops,
    with_dims,
)
from shrinkscope.operators.stock import DEFAULT_CRITICAL_PCT, STOCKOUT_COLUMNS
from shrinkscope.session import materialize


# Saved views always keep only lines whose keys are all known.
VIEW_STATES = {"complete": LISTED}


def view_selections(views: DataFrame) -> DataFrame:
    """Saved views as selections: lists as saved, known keys only."""
    return views.select(
        F.col("view_id").alias("sel_id"),
        "categories",
        "locations",
        F.col("count_dates").alias("days"),
        F.coalesce(F.col("only_flagged"), F.lit(False)).alias("only_flagged"),
        F.lit(True).alias("complete_only"),
    )


def kpi_columns(prefix: str = "") -> dict[str, Column]:
    """Headline, loss and quantity KPIs from the summed cell measures."""
    def m(name: str) -> Column:
        return F.coalesce(F.col(prefix + name), F.lit(0))

    records = m("records").cast("long")
    shrinkage = m("shrink").cast("double")
    expected = m("total_expected").cast("double")
    counted = m("total_counted").cast("double")
    share = F.greatest(F.lit(0.0), F.least(counted / expected, F.lit(1.0))) * F.lit(100.0)
    return {
        "records": records,
        "accuracy": pct(m("exact_n"), records),
        "net_value": m("net").cast("double"),
        "abs_value": m("abs_net").cast("double"),
        "anomalies": m("anomalies").cast("long"),
        "shrinkage_value": shrinkage,
        "overage_value": m("over_value").cast("double"),
        "shrinkage_units": whole(m("short_units")),
        "overage_units": whole(m("over_units")),
        "shortage_rate": pct(m("short_n"), records),
        "shrinkage_pct_of_stock": pct(F.abs(shrinkage), m("stock").cast("double")),
        "total_expected": expected,
        "total_counted": counted,
        "counted_share": F.when(expected > F.lit(0.0), share),
    }


def _per_view(views: DataFrame, totals: DataFrame) -> DataFrame:
    return views.select("view_id").join(
        totals.withColumnRenamed("sel_id", "view_id"), "view_id", "left"
    )


def view_kpis(enriched: DataFrame, views: DataFrame) -> DataFrame:
    """Headline KPIs for every view; a view selecting nothing gives zeros."""
    totals = selection_totals(cells(enriched), view_selections(views), states=VIEW_STATES)
    cols = kpi_columns()
    names = (
        "records", "accuracy", "net_value", "abs_value", "anomalies", "shrinkage_value",
        "overage_value", "shrinkage_units", "overage_units", "shortage_rate",
        "shrinkage_pct_of_stock", "total_expected", "total_counted", "counted_share",
    )
    return _per_view(views, totals).select("view_id", *[cols[n].alias(n) for n in names])


def view_coverage(enriched: DataFrame, views: DataFrame) -> DataFrame:
    """For every view: lines it shows and lines in total."""
    totals = selection_totals(cells(enriched), view_selections(views), states=VIEW_STATES)
    total = enriched.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    return _per_view(views, totals).select(
        "view_id",
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("rows_in_view"),
        total.cast("long").alias("rows_total"),
    )


def view_benchmark_by_location(
    enriched: DataFrame, views: DataFrame, amber: float = DEFAULT_AMBER, red: float = DEFAULT_RED
) -> DataFrame:
    """Per view and shop among its lines: loss over stock value, graded."""
    totals = selection_totals(
        cells(enriched), view_selections(views), keep=["location"], states=VIEW_STATES
    )
    base = totals.select(
        F.col("sel_id").alias("view_id"),
        "location",
        F.coalesce(F.col("shrink").cast("double"), F.lit(0.0)).alias("shrinkage_value"),
        F.coalesce(F.col("stock").cast("double"), F.lit(0.0)).alias("stock_value"),
    )
    return grade(base, amber, red).orderBy("view_id", F.col("shrinkage_pct").desc(), "location")


def trend_columns() -> list[Column]:
    records = F.coalesce(F.col("records"), F.lit(0)).cast("long")
    return [
        pct(F.col("exact_n"), records).alias("accuracy"),
        F.coalesce(F.col("net").cast("double"), F.lit(0.0)).alias("net_value_variance"),
        F.coalesce(F.col("abs_net").cast("double"), F.lit(0.0)).alias("abs_value_at_risk"),
        records.alias("records"),
    ]


def view_accuracy_trend(enriched: DataFrame, views: DataFrame) -> DataFrame:
    """Per view and count date among its lines: accuracy and value at risk."""
    totals = selection_totals(
        cells(enriched), view_selections(views), keep=["day"], states=VIEW_STATES
    )
    return totals.select(
        F.col("sel_id").alias("view_id"), F.to_date("day").alias("count_date"), *trend_columns()
    ).orderBy("view_id", "count_date")


def selection_trends(
    cell_table: DataFrame,
    short_table: DataFrame,
    selections: DataFrame,
    min_periods: int = 2,
    states: dict[str, str] | None = None,
) -> DataFrame:
    """Per selection and product: loss trend over the selection's own count dates.

    The periods of a selection are the distinct days among its lines;
    only the first and last matter for the trend, and a product is kept
    when some period's loss is negative.
    """
    days = selection_totals(cell_table, selections, keep=["day"], states=states).where(
        F.col("records") > 0
    )
    span = days.groupBy("sel_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("periods"),
    )
    chosen = selections.join(span.where(F.col("periods") >= F.lit(min_periods)), "sel_id")
    table = chosen.select(*SELECTION_SCHEMA, "first_day", "last_day").toArrow()
    members, ends = Members(table), pc.unique(pa.chunked_array([*table["first_day"].chunks, *table["last_day"].chunks], pa.string()))
    first_day, last_day = (pc.index_in(table[c], value_set=ends).to_numpy() for c in ("first_day", "last_day"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["product_name"]):
            product, day = codes(rows["product_name"]), codes(rows["_day"])
            end = pc.index_in(rows["_day"], value_set=ends).fill_null(-1).to_numpy()
            losses = Exact(rows["shrink"], own_scales(rows["scale"].to_numpy(), "shrink"))
            for selection, row in members.pairs(rows):
                first = starts(selection, product[row], day[row])
                loss, chosen, at = losses.sums(row, first), selection[first], row[first]
                group = starts(chosen, product[at])
                kept = np.flatnonzero(np.logical_or.reduceat(loss < 0, group))
                yield pa.RecordBatch.from_arrays(
                    [
                        members.ids.take(pa.array(chosen[group[kept]])),
                        rows["product_name"].combine_chunks().take(pa.array(at[group[kept]])),
                        *(
                            pa.array(np.add.reduceat(np.where(end[at] == days[chosen], loss, 0.0), group)[kept])
                            for days in (first_day, last_day)
                        ),
                    ],
                    ["sel_id", "product_name", "first_value", "latest_value"],
                )

    kind = selections.schema["sel_id"].dataType.simpleString()
    per_product = together(short_table, ["product_name"], "_day").mapInArrow(
        compare, f"sel_id {kind}, product_name string, first_value double, latest_value double"
    )
    change = F.col("latest_value") - F.col("first_value")
    return per_product.select(
        "sel_id", "product_name", trend_class(F.col("first_value"), change).alias("trend"),
        "first_value", "latest_value", change.alias("change"),
    )


def view_trend_counts(enriched: DataFrame, views: DataFrame, min_periods: int = 2) -> DataFrame:
    """Per view, how many products' losses are worsening, stable and improving within it."""
    products = materialize(product_cells(enriched))
    trends = selection_trends(
        cells_from_products(products),
        short_cells_from_products(products),
        view_selections(views),
        min_periods,
        VIEW_STATES,
    )
    counts = trends.groupBy(F.col("sel_id").alias("view_id"), "trend").agg(
        F.count(F.lit(1)).alias("products")
    )
    labels = views.select("view_id", F.explode(F.array(*[F.lit(t) for t in TREND_ORDER])).alias("trend"))
    return labels.join(counts, ["view_id", "trend"], "left").select(
        "view_id", "trend", F.coalesce("products", F.lit(0)).cast("long").alias("products")
    )


def lines_in_views(enriched: DataFrame, views: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``view_id`` and ``columns`` of each view's lines, repeated rows kept.

    Views are grouped by which of their lists are null.  For each group a small
    table tells which views take the lines with some listed values and outlier
    flag; a line looks itself up in these tables where it lies, so that the lines
    are read once and neither they nor the result are shuffled.
    """
    lines = with_dims(enriched).where(F.col("dim_complete")).withColumn("_flag", F.col("is_anomaly"))
    flags = F.when(
        F.coalesce(F.col("only_flagged"), F.lit(False)), F.array(F.lit(True))
    ).otherwise(F.array(F.lit(True), F.lit(False)))
    base = views.select(
        "view_id", "categories", "locations", F.col("count_dates").alias("days"), F.explode(flags).alias("_flag")
    )
    found = []
    for open_pattern in product((True, False), repeat=len(LIST_COLUMNS)):
        sel, keys = base, ["_flag"]
        for (dim, list_col), is_open in zip(LIST_COLUMNS.items(), open_pattern):
            if is_open:
                sel = sel.where(F.col(list_col).isNull())
            else:
                sel = sel.where(F.col(list_col).isNotNull()).withColumn(
                    dim, F.explode(F.array_distinct(F.array_compact(F.col(list_col))))
                )
                keys.append(dim)
        found.append(f"_views_{len(found)}")
        lines = lines.join(F.broadcast(sel.groupBy(*keys).agg(F.collect_list("view_id").alias(found[-1]))), keys, "left")
    ids = F.concat(*[F.coalesce(F.col(c), F.array().cast(lines.schema[c].dataType)) for c in found])
    return lines.select(F.explode(ids).alias("view_id"), *columns)


def view_lines(enriched: DataFrame, views: DataFrame) -> DataFrame:
    """One row per view and line it shows, repeated rows kept."""
    return lines_in_views(enriched, views, ["file_id", "line_no", "value_variance", "is_anomaly"])


def view_loss_breakdown(
    enriched: DataFrame, views: DataFrame, amber: float = DEFAULT_AMBER, red: float = DEFAULT_RED
) -> DataFrame:
    """Per view, net variance, loss and graded loss share of each category and each shop in it."""
    cell_table, chosen = cells(enriched), view_selections(views)

    def money(name: str) -> Column:
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0))

    parts = [
        selection_totals(cell_table, chosen, keep=[dim], states=VIEW_STATES).select(
            F.col("sel_id").alias("view_id"),
            F.lit(dim).alias("dimension"),
            F.col(dim).alias("value"),
            money("net").alias("value_variance"),
            F.col("short_n").cast("long").alias("short_lines"),
            money("shrink").alias("shrinkage_value"),
            money("stock").alias("stock_value"),
        )
        for dim in ("category", "location")
    ]
    return grade(parts[0].unionByName(parts[1]), amber, red).drop("action")


def view_recurring_offenders(enriched: DataFrame, views: DataFrame, min_periods: int = 2) -> DataFrame:
    """Per view, the products short on at least ``min_periods`` of the count dates it shows."""
    short = short_lines(enriched)
    shops = short_shops(short)
    found = selection_product_shortages(short, view_selections(views), shops, min_periods)
    return found.select(
        F.col("sel_id").alias("view_id"),
        "product_name",
        "periods_short",
        F.col("shrink").alias("total_shrinkage_value"),
        F.col("short_units").alias("total_units_lost"),
        shop_names(shops).alias("locations"),
    )


def view_top_discrepancies(enriched: DataFrame, views: DataFrame, n: int = 10) -> DataFrame:
    """Per view, its ``n`` lines with the largest absolute value variance, sign kept, ranked."""
    top = selection_top_lines(
        enriched, view_selections(views), n, line_order(), ENRICHED_COLUMNS, VIEW_STATES
    )
    return top.select(F.col("sel_id").alias("view_id"), F.col("_rank").alias("rank"), *ENRICHED_COLUMNS)


def view_stockout_risk(
    enriched: DataFrame, views: DataFrame, critical_pct: float = DEFAULT_CRITICAL_PCT
) -> DataFrame:
    """Per view, the lines of its latest count date at or below ``critical_pct`` of typical.

    An item's typical level is the median over the view's own lines of it.
    The latest date comes from the cells.  All lines of an item lie together,
    and medians are taken only for views whose latest date has a line that
    could be low.
    """
    selections = view_selections(views)
    days = selection_totals(cells(enriched), selections, keep=["day"], states=VIEW_STATES, measures=["records"])
    latest = days.groupBy("sel_id").agg(F.array(F.max("day")).alias("latest"))
    table = selections.join(latest, "sel_id").select(*SELECTION_SCHEMA, "latest").toArrow()
    members = Members(table)
    newest = Members(table.drop(["days"]).rename_columns({"latest": "days"}))
    item_keys = ["location", "product_name"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, item_keys):
            expected, counted = (rows[c].fill_null(np.nan).to_numpy() for c in ("expected_qty", "counted_qty"))
            product_name = codes(rows["product_name"])
            first = starts(codes(rows["location"]), product_name)
            length = np.diff(np.append(first, len(expected)))
            item = np.repeat(np.arange(len(first)), length)
            # The least is NaN if any is null: a view that takes only such lines lists them all.
            least, most = (f.reduceat(expected, first)[item] for f in (np.minimum, np.fmax))
            maybe = ~(counted > 0) | ~(least > 0) | (counted * 100 <= critical_pct * most * (1 + 1e-9)) | (product_name < 0)
            low = np.flatnonzero(maybe)
            for selection, row in newest.pairs(rows.take(pa.array(low))):
                row = low[row]
                group = starts(selection, item[row])
                typical = members.medians(rows, expected, selection[group], first[item[row[group]]], length[item[row[group]]])
                typical[product_name[row[group]] < 0] = np.nan
                typical = np.repeat(typical, np.diff(np.append(group, len(row))))
                with np.errstate(all="ignore"):
                    share = np.where(typical == 0, np.nan, counted[row] / typical) * 100
                share[np.isnan(share)] = 0
                kept = np.flatnonzero(share <= critical_pct)
                found = rows.select(["product_name", "category", "location", "counted_qty", "unit_cost", "count_date"]).take(pa.array(row[kept]))
                found = found.append_column("view_id", members.ids.take(pa.array(selection[kept])))
                found = found.append_column("typical_qty", pa.array(typical[kept], from_pandas=True))
                yield from found.append_column("pct_of_typical", pa.array(share[kept])).combine_chunks().to_batches()

    lines = with_dims(enriched).where("dim_complete").select(
        *DIMS, *item_keys, "category", "expected_qty", "counted_qty", "unit_cost", "count_date"
    )
    kind = views.schema["view_id"].dataType.simpleString()
    return together(lines, item_keys, "expected_qty").mapInArrow(
        judge,
        "product_name string, category string, location string, counted_qty double, unit_cost double, count_date date, "
        f"view_id {kind}, typical_qty double, pct_of_typical double",
    ).select("view_id", *STOCKOUT_COLUMNS[:-1], F.col("count_date").alias("latest_date"))


def filter_view(
    enriched: DataFrame,
    categories: list[str] | None = None,
    locations: list[str] | None = None,
    count_dates: list[str] | None = None,
    only_flagged: bool = False,
) -> DataFrame:
    """Lines of one dashboard view, for interactive use.

    ``None`` keeps every known value of that column (lines with an unknown
    category, shop or date leave the view); an empty list keeps nothing.
    Dates are yyyy-MM-dd text.  Outlier flags must already be on the lines,
    computed over the whole table, so filtering never moves the fences.
    """
    cond = F.lit(True)
    day = F.date_format("count_date", "yyyy-MM-dd")
    for column, chosen in (("category", categories), ("location", locations), (day, count_dates)):
        col = F.col(column) if isinstance(column, str) else column
        cond = cond & (col.isNotNull() if chosen is None else col.isin(list(chosen)))
    if only_flagged:
        cond = cond & F.col("is_anomaly")
    return enriched.where(cond)
