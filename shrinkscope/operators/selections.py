"""Reports over selections of lines: saved views, single shops, question scopes.

A *selection* picks lines by membership lists on category, shop and count
day (a null list means "any"), optionally only outlier lines and optionally
only lines whose category, shop and date are all known (saved dashboard
views work that way).  Many selections are evaluated together without ever
pairing lines with selections:

1. lines are reduced to *cells*: one row per distinct (category, shop, day,
   outlier flag, keys-complete, product) with additive measures.  The cell
   table is bounded by the vocabulary and calendar, not by the lines, and
   every report below reads the same cell aggregate, so Spark shuffles it
   once and reuses the exchange;
2. cells are rolled up with grouping sets, so "any category" is a single
   pre-summed row rather than a list of every category;
3. each selection is exploded into a handful of combinations of its list
   values (one row per listed value, one "any" row per null list) and
   equi-joined with the rolled cells on the grouping id and the dimension
   values.  Lists of dimensions that a report is broken down by are looked
   into instead.  The join work grows with selections times their list lengths.

Selections are a DataFrame with columns ``sel_id`` (any type),
``categories``, ``locations``, ``days`` (arrays of strings or null),
``only_flagged`` and ``complete_only`` (booleans).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shrinkscope.functions.measures import at_scale, from_scale, scale_of
from shrinkscope.operators.kpis import count_where, is_exact, is_over, is_short, qty, value
from shrinkscope.operators.members import Exact, Members, bits, codes, first_of_each, starts, whole_groups

# Dimensions a selection filters on, in grouping order.  They are copies of
# line columns under their own names, so rolled-up (nulled) dimensions never
# shadow a line's values.
DIMS = ("dim_category", "dim_location", "dim_day", "dim_is_anomaly", "dim_complete")

# Dimension -> selection list column.
LIST_COLUMNS = {"dim_category": "categories", "dim_location": "locations", "dim_day": "days"}

# Additive measures kept per cell; every report is derived from these sums.
CELL_MEASURES = (
    "records",
    "exact_n",
    "short_n",
    "net",
    "abs_net",
    "anomalies",
    "shrink",
    "over_value",
    "short_units",
    "over_units",
    "stock",
    "total_expected",
    "total_counted",
)

SELECTION_SCHEMA = (
    "sel_id", "categories", "locations", "days", "only_flagged", "complete_only"
)


def with_dims(enriched: DataFrame) -> DataFrame:
    """Add the selection dimensions (the day is yyyy-MM-dd text)."""
    return enriched.withColumns(
        {
            "dim_category": F.col("category"),
            "dim_location": F.col("location"),
            "dim_day": F.date_format("count_date", "yyyy-MM-dd"),
            "dim_is_anomaly": F.col("is_anomaly"),
            "dim_complete": F.col("category").isNotNull()
            & F.col("location").isNotNull()
            & F.col("count_date").isNotNull(),
        }
    )


def _dim(name: str) -> str:
    return name if name.startswith("dim_") else f"dim_{name}"


def _plain(name: str) -> str:
    return name.removeprefix("dim_")


# Measures that are added exactly as decimals, and the line value that each is made of.
# Published money figures are rounded; exact sums make them independent of the order
# in which Spark happens to add lines.
EXACT_MEASURES = {
    "net": "value", "abs_net": "value", "shrink": "value", "over_value": "value",
    "short_units": "units", "over_units": "units", "stock": "stock",
}
# First bits of the three values' scales in a cell's ``scale``, which is 0 but for
# mistyped quantities or costs of 2**60 and more.
_SCALE_BITS = {"value": 0, "units": 6, "stock": 12}


def _own_scale(scale: Column, measure: str) -> Column:
    return F.shiftright(scale, _SCALE_BITS[EXACT_MEASURES[measure]]).bitwiseAND(F.lit(63))


def own_scales(scale: np.ndarray, measure: str) -> np.ndarray:
    """As ``_own_scale``, for an array of cells' scales."""
    return scale >> _SCALE_BITS[EXACT_MEASURES[measure]] & 63


def _sums(measures: Sequence[str]) -> list[Column]:
    return [F.sum(m).alias(m) for m in measures]


def _scaled_values(lines: DataFrame) -> DataFrame:
    """Add each line's value, unit and stock figures at their scales, and ``scale``, which holds these."""
    figures = {"value": value(), "units": qty(), "stock": F.col("expected_qty") * F.col("unit_cost")}
    scales = lines.withColumns({f"_{k}_scale": scale_of(c) for k, c in figures.items()})
    code = sum((F.shiftleft(f"_{k}_scale", bit) for k, bit in _SCALE_BITS.items()), F.lit(0))
    return scales.withColumns({f"_{k}": at_scale(c, F.col(f"_{k}_scale")) for k, c in figures.items()} | {"scale": code})


def _cell_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("records"),
        count_where(is_exact()).alias("exact_n"),
        count_where(is_short()).alias("short_n"),
        F.sum("_value").alias("net"),
        F.sum(F.abs("_value")).alias("abs_net"),
        count_where(F.col("is_anomaly")).alias("anomalies"),
        F.sum(F.when(is_short(), F.col("_value"))).alias("shrink"),
        F.sum(F.when(is_over(), F.col("_value"))).alias("over_value"),
        F.sum(F.when(is_short(), F.col("_units"))).alias("short_units"),
        F.sum(F.when(is_over(), F.col("_units"))).alias("over_units"),
        F.sum("_stock").alias("stock"),
        F.sum("expected_qty").alias("total_expected"),
        F.sum("counted_qty").alias("total_counted"),
    ]


def cells(enriched: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Lines reduced to one row per distinct dimension values (and ``extra`` keys) and scale."""
    return _scaled_values(with_dims(enriched)).groupBy(*DIMS, *extra, "scale").agg(*_cell_measures())


def _totals(matched: DataFrame, keys: Sequence[str], measures: Sequence[str], *others: Column) -> DataFrame:
    """Sum cells over all scales; exact measures become doubles.

    What was added at the usual scale is summed as decimals.  The few cells at other
    scales are added in a fixed order, the largest first, so that large values which cancel
    each other out leave the others as they are.
    """
    exact = [m for m in measures if m in EXACT_MEASURES]
    usual = [F.sum(F.when(_own_scale(F.col("scale"), m) == 0, F.col(m))).alias(m) for m in exact]
    large = F.sort_array(F.collect_list(F.when(F.col("scale") != 0, F.struct("scale", *exact))), asc=False).alias("_large")
    summed = matched.groupBy(*keys).agg(*usual, *_sums([m for m in measures if m not in exact]), large, *others)

    def total(m: str) -> Column:
        def add(so_far: Column, cell: Column) -> Column:
            own = _own_scale(cell["scale"], m)
            return so_far + F.when(own != 0, F.coalesce(from_scale(cell[m], own), F.lit(0.0))).otherwise(F.lit(0.0))

        usual = F.col(m).cast("double")
        return F.when(F.size("_large") == 0, usual).otherwise(F.aggregate("_large", F.lit(0.0), add) + F.coalesce(usual, F.lit(0.0)))

    return summed.withColumns({m: total(m) for m in exact}).drop("_large")


SHORT_MEASURES = ("shrink", "short_units", "short_n")


def product_cells(enriched: DataFrame) -> DataFrame:
    """Cells per dimension values and product: the one pass over the lines the reports need."""
    return cells(enriched, extra=("product_name",))


def cells_from_products(product_table: DataFrame) -> DataFrame:
    """Cells without the product key, summed from product-level cells."""
    return product_table.groupBy(*DIMS, "scale").agg(*_sums(CELL_MEASURES))


def short_cells_from_products(product_table: DataFrame) -> DataFrame:
    """Short-line cells of known products, from product-level cells.

    ``_days`` and ``_shops`` copy the day and shop outside the grouping
    columns, so rolled-up rows still know which days and shops they cover.
    """
    return product_table.where(F.col("product_name").isNotNull() & (F.col("short_n") > 0)).select(
        *DIMS,
        "product_name",
        "scale",
        *SHORT_MEASURES,
        F.col("dim_day").alias("_day"),
        F.col("dim_location").alias("_shop"),
    )


def short_lines(enriched: DataFrame) -> DataFrame:
    """Short lines of known products as rows of ``short_cells_from_products``, each line for itself."""
    return _scaled_values(with_dims(enriched).where(F.col("product_name").isNotNull() & is_short())).select(
        *DIMS,
        "product_name",
        "scale",
        F.col("_value").alias("shrink"),
        F.col("_units").alias("short_units"),
        F.lit(1).cast("long").alias("short_n"),
        F.col("dim_day").alias("_day"),
        F.col("dim_location").alias("_shop"),
    )


def _subsets(items: Sequence[str]):
    for r in range(len(items) + 1):
        yield from combinations(items, r)


# How a family of selections uses a dimension: always "open" (any value),
# always "listed" (explicit values), or "either".  Knowing it keeps the
# rollup to the grouping sets the selections can actually ask for.
OPEN, LISTED, EITHER = "open", "listed", "either"


def _state(states: dict[str, str] | None, dim: str) -> str:
    return (states or {}).get(_plain(dim), EITHER)


def _kept_subsets(rollable: Sequence[str], states: dict[str, str] | None):
    """Subsets of ``rollable`` dimensions kept (not rolled up) that selections can need."""
    for subset in _subsets(rollable):
        ok = True
        for d in rollable:
            st = _state(states, d)
            if (st == OPEN and d in subset) or (st == LISTED and d not in subset):
                ok = False
                break
        if ok:
            yield subset


def _needed_subsets(
    selections: DataFrame, keep: Sequence[str], extra: Sequence[str], states: dict[str, str] | None
) -> list[tuple[str, ...]]:
    """Kept-dimension subsets the selections ask for.

    With ``states`` the answer follows from them; otherwise the distinct
    grouping ids of the selections' combinations are read (at most 32
    small numbers), so the rollup builds only the grouping sets in use.
    """
    rollable = [d for d in DIMS if d not in keep]
    if states is not None:
        return list(_kept_subsets(rollable, states))
    order = [*keep, *extra, *rollable]
    width = len(order)
    gids = {r["gid"] for r in _combos(selections, keep, extra).select("gid").distinct().collect()}
    subsets = []
    for subset in _subsets(rollable):
        gid = sum(1 << (width - 1 - order.index(d)) for d in rollable if d not in subset)
        if gid in gids:
            subsets.append(subset)
    return subsets or [tuple()]


def _rollup(
    cell_table: DataFrame,
    keep: Sequence[str],
    extra: Sequence[str],
    subsets: Sequence[Sequence[str]],
    measures: Sequence[Column],
) -> DataFrame:
    rollable = [d for d in DIMS if d not in keep]
    sets = [[*keep, *extra, *s] for s in subsets]
    return cell_table.groupingSets(sets, *keep, *extra, *rollable).agg(
        F.grouping_id().alias("gid"), *measures
    )


def _combos(selections: DataFrame, keep: Sequence[str], extra: Sequence[str]) -> DataFrame:
    """One row per combination of a selection's list values, with its grouping id.

    Lists of ``keep`` dimensions stay whole, in ``_listed_`` columns.
    """
    rollable = [d for d in DIMS if d not in keep]
    order = [*keep, *extra, *rollable]
    width = len(order)
    df = selections
    for dim, list_col in LIST_COLUMNS.items():
        df = df.withColumn(f"_open_{dim}", F.col(list_col).isNull())
        if dim in keep:
            df = df.withColumn(f"_listed_{dim}", F.col(list_col))
            continue
        cleaned = F.array_distinct(F.array_compact(F.col(list_col)))
        values = F.coalesce(cleaned, F.array(F.lit(None).cast("string")))
        df = df.withColumn(dim, F.explode(values))
    df = df.withColumn("_open_dim_is_anomaly", ~F.coalesce(F.col("only_flagged"), F.lit(False)))
    df = df.withColumn("dim_is_anomaly", F.when(~F.col("_open_dim_is_anomaly"), F.lit(True)))
    df = df.withColumn("_open_dim_complete", ~F.coalesce(F.col("complete_only"), F.lit(False)))
    df = df.withColumn("dim_complete", F.when(~F.col("_open_dim_complete"), F.lit(True)))
    gid = F.lit(0).cast("long")
    for dim in rollable:
        bit = 1 << (width - 1 - order.index(dim))
        gid = gid + F.when(F.col(f"_open_{dim}"), F.lit(bit)).otherwise(F.lit(0))
    return df.withColumn("gid", gid).select("sel_id", "gid", *rollable, *[f"_listed_{d}" for d in keep])


def _match(rolled: DataFrame, combos: DataFrame, keep: Sequence[str], extra: Sequence[str],
           columns: Sequence[str]) -> DataFrame:
    """Rolled cells each selection combination covers, tagged with ``sel_id``."""
    c, r = combos.alias("c"), rolled.alias("r")
    cond = F.col("c.gid") == F.col("r.gid")
    for d in DIMS:
        if d in keep:
            listed = F.col(f"c._listed_{d}")
            cond = cond & (listed.isNull() | F.array_contains(listed, F.col(f"r.{d}")))
        else:
            cond = cond & F.col(f"c.{d}").eqNullSafe(F.col(f"r.{d}"))
    return c.join(r, cond).select(
        F.col("c.sel_id").alias("sel_id"),
        *[F.col(f"r.{d}").alias(_plain(d)) for d in keep],
        *[F.col(f"r.{k}").alias(k) for k in extra],
        *[F.col(f"r.{m}").alias(m) for m in columns],
    )


def selection_totals(
    cell_table: DataFrame,
    selections: DataFrame,
    keep: Sequence[str] = (),
    extra: Sequence[str] = (),
    states: dict[str, str] | None = None,
    measures: Sequence[str] = CELL_MEASURES,
) -> DataFrame:
    """Cell measures summed per selection (and per ``keep`` dimension and ``extra`` key).

    ``states`` may say, per dimension (``category``, ``location``, ``day``,
    ``is_anomaly``, ``complete``), that the selections always leave it open
    or always list it, which prunes the rollup.  Selections that cover no
    line are absent; callers that need a row per selection left-join them.
    """
    keep, scaled = [_dim(k) for k in keep], [*extra, "scale"]
    subsets = _needed_subsets(selections, keep, scaled, states)
    rolled = _rollup(cell_table, keep, scaled, subsets, _sums(measures))
    matched = _match(rolled, _combos(selections, keep, scaled), keep, scaled, measures)
    return _totals(matched, ["sel_id", *[_plain(k) for k in keep], *extra], measures)


def short_shops(table: DataFrame, column: str = "_shop") -> list[str]:
    """Names of all shops in a table of short lines or of cells with short lines, in order."""
    return sorted(r[0] for r in table.where(F.col(column).isNotNull() & (F.col("short_n") > 0)).select(column).distinct().collect())


# Short lines that one task adds up; it may hold a cell for each of them.
SHORT_LINES_PER_TASK = 500_000


def _product_cells_together(short_table: DataFrame) -> DataFrame:
    """Short lines or cells summed up to cells, those of a product in one task and by day.

    Lines are dealt by product before they are summed, so that they are shuffled once,
    over more tasks the more there are.
    """
    cell = ["product_name", "_day", "_shop", *DIMS, "scale"]
    tasks = int(short_table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(tasks, -(-short_table.count() // SHORT_LINES_PER_TASK))
    dealt = short_table.select(*DIMS, "product_name", "scale", "shrink", "short_units").repartition(tasks, "product_name")
    summed = dealt.groupBy("product_name", *DIMS, "scale").agg(F.sum("shrink").alias("shrink"), F.sum("short_units").alias("short_units"))
    own = summed.withColumns({"_day": F.col("dim_day"), "_shop": F.col("dim_location")})
    return own.select(*cell, "shrink", "short_units").sortWithinPartitions("product_name", "_day")


def selection_product_shortages(
    short_table: DataFrame, selections: DataFrame, names: Sequence[str], min_periods: int = 1, costliest: int | None = None
) -> DataFrame:
    """Per selection and product short on ``min_periods`` days or more: loss, units, number of days, and shops.

    The shops are bits of ``_shops``, counted along ``names`` (see :func:`shop_names`),
    so that rows stay small while they are ranked.  With ``costliest``, only each
    selection's products with the largest losses are returned, ``costliest`` of each task;
    they hold those of all tasks together.
    """
    members = Members(selections.select(*SELECTION_SCHEMA).toArrow())
    shops = pa.array(names, pa.string())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["product_name"]):
            product, day = codes(rows["product_name"]), codes(rows["_day"])
            scale = rows["scale"].to_numpy()
            money, units = (Exact(rows[m], own_scales(scale, m)) for m in ("shrink", "short_units"))
            place = pc.index_in(rows["_shop"].combine_chunks(), value_set=shops, skip_nulls=True).fill_null(-1).to_numpy(zero_copy_only=False)
            sets = bits(place, len(shops))
            for selection, row in members.pairs(rows):
                first = starts(selection, product[row])
                new_day = np.zeros(len(row), np.int64)
                new_day[starts(selection, product[row], day[row])] = 1
                days = np.add.reduceat(new_day * (day[row] >= 0), first)
                words = np.stack([np.bitwise_or.reduceat(w[row], first) for w in sets], 1)
                enough = np.flatnonzero(days >= min_periods)
                found = pa.ListArray.from_arrays(
                    np.arange(len(enough) + 1, dtype=np.int32) * words.shape[1], words[enough].ravel()
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        members.ids.take(pa.array(selection[first[enough]])),
                        rows["product_name"].combine_chunks().take(pa.array(row[first[enough]])),
                        pa.array(money.sums(row, first)[enough]),
                        pa.array(units.sums(row, first)[enough]),
                        pa.array(days[enough]),
                        found,
                    ],
                    ["sel_id", "product_name", "shrink", "short_units", "periods_short", "_shops"],
                )

    def add_up_costliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return first_of_each(add_up(batches), "sel_id", ["shrink", "product_name"], costliest)

    kind = selections.schema["sel_id"].dataType.simpleString()
    return _product_cells_together(short_table).mapInArrow(
        add_up if costliest is None else add_up_costliest,
        f"sel_id {kind}, product_name string, shrink double, short_units double, periods_short long, _shops array<long>",
    )


def shop_names(names: Sequence[str]) -> Column:
    """The names that ``_shops`` stands for, joined by commas."""
    shops = F.lit(list(names)).cast("array<string>")
    return F.array_join(
        F.filter(shops, lambda _, i: F.getbit(F.get("_shops", F.shiftright(i, 6)), i.bitwiseAND(F.lit(63))) == 1), ", "
    )


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
          salt_from: Sequence[str] = ("file_id", "line_no"), salt_buckets: int = 16) -> DataFrame:
    """First ``k`` rows per group in ``order``, in two window stages.

    The first stage ranks within (group, salt) so a hot group is spread
    over ``salt_buckets`` tasks; the second ranks the at most
    ``k * salt_buckets`` survivors of each group.  Adds ``_rank``.
    """
    salt = F.pmod(F.xxhash64(*salt_from), F.lit(salt_buckets))
    stage1 = (
        df.withColumn("_salt", salt)
        .withColumn("_rank", F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order)))
        .where(F.col("_rank") <= F.lit(k))
        .drop("_salt", "_rank")
    )
    return first_ranked(stage1, keys, order, k)


def first_ranked(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows per group in ``order`` with their ``_rank``, for groups that are small already."""
    return df.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ).where(F.col("_rank") <= F.lit(k))


# The line column that tells a dimension's values apart.
_LINE_COLUMNS = {"dim_category": "category", "dim_location": "location", "dim_day": "count_date", "dim_is_anomaly": "is_anomaly"}


def _largest_lines(enriched: DataFrame, key: str, k: int) -> DataFrame:
    """Lines that can be among the ``k`` with the largest absolute value variance of their ``key``.

    Lines are first counted by the size of their variance, so few are left to be sorted.
    """
    size = F.when(F.isnan(value()), F.lit((1 << 63) - 1)).otherwise(F.floor(F.log1p(F.abs(value())) * F.lit(64.0)))
    sized = enriched.withColumn("_size", F.coalesce(size, F.lit(-1)))
    larger = Window.partitionBy(key).orderBy(F.desc("_size")).rowsBetween(Window.unboundedPreceding, -1)
    counts = sized.groupBy(key, "_size").count().withColumn("_larger", F.coalesce(F.sum("count").over(larger), F.lit(0)))
    least = counts.where(F.col("_larger") < k).groupBy(F.col(key).alias("_key")).agg(F.min("_size").alias("_least"))
    wanted = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_size") >= F.col("_least"))
    return sized.join(F.broadcast(least), wanted).select(*enriched.columns)


def _first_lines(enriched: DataFrame, divided: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` lines in ``order`` of each cell, cells being told apart by ``divided``.

    ``order`` begins with the largest absolute value variance.  Each task first drops what
    is not among the first ``k`` of its own lines of a cell, so a large cell is not
    gathered whole.  Whole shops are few and large: of these, only lines with a large
    enough variance are sorted.
    """
    if not divided:
        return enriched.orderBy(*order).limit(k)
    if list(divided) == ["dim_location"]:
        enriched = _largest_lines(enriched, "location", k)
    keys = [F.col(c) for d, c in _LINE_COLUMNS.items() if d in divided]
    if "dim_complete" in divided:
        keys += [F.col(c).isNull() for d, c in _LINE_COLUMNS.items() if d in LIST_COLUMNS and d not in divided]
    return enriched.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("_place") <= k).drop("_place")


def selection_top_lines(
    enriched: DataFrame,
    selections: DataFrame,
    k: int,
    order: Sequence[Column],
    columns: Sequence[str],
    states: dict[str, str] | None = None,
) -> DataFrame:
    """Per selection, its first ``k`` lines in ``order`` with ``columns`` and ``_rank``.

    Each cell keeps its own top ``k``.  The cells of a shop lie in one task, which
    goes through their lines in ``order`` and hands each selection its first ``k``;
    a selection of many shops takes the top ``k`` of these.
    Dimensions that ``states`` calls always open don't divide cells.
    """
    divided = [d for d in DIMS if _state(states, d) != OPEN]
    cell_top = with_dims(_first_lines(enriched, divided, order, k)).select(*DIMS, *columns)
    members = Members(selections.select(*SELECTION_SCHEMA).toArrow())

    def hand_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.full(len(members.ids), k)
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            for selection, row in members.pairs(rows, wanted > 0):
                first = starts(selection)
                found = np.diff(np.append(first, len(row)))
                kept = np.flatnonzero(np.arange(len(row)) - np.repeat(first, found) < wanted[selection])
                wanted[selection[first]] -= np.minimum(found, wanted[selection[first]])
                ids = members.ids.take(pa.array(selection[kept]))
                taken = rows.select(list(columns)).take(pa.array(row[kept]))
                yield from taken.add_column(0, "sel_id", ids).combine_chunks().to_batches()

    tasks = int(enriched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shops = cell_top.repartition(tasks, "dim_location").sortWithinPartitions(*order)
    schema = StructType([selections.schema["sel_id"], *(cell_top.schema[c] for c in columns)])
    return first_ranked(shops.mapInArrow(hand_out, schema), ["sel_id"], order, k)
