"""Operators over the upload manifest and the landed lines.

Shops upload count sheets; some arrive twice (identical copies of every
line) and some are corrected later under the same file name.  These jobs
validate headers, pick a reader per upload, remove redelivered copies,
keep only each file name's latest upload, measure what corrections changed
and audit unreadable values per upload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shrinkscope.functions.parsing import parse_count_date, parse_number
from shrinkscope.functions.measures import pct, sum0
from shrinkscope.operators.enrich import DEFAULT_IQR_K, add_variances, read_values
from shrinkscope.operators.kpis import count_where, shrinkage_measures, summary_measures
from shrinkscope.operators.quantiles import exact_group_quantile
from shrinkscope.operators.stock import DEFAULT_CRITICAL_PCT, ITEM_KEYS
from shrinkscope.sources.csv_uploads import missing_names

LINE_KEY = ("file_id", "line_no")

# File-name endings read with the workbook reader (compared case-insensitively).
WORKBOOK_EXTENSIONS = (".xlsx", ".xls")


def validate_uploads(files: DataFrame) -> DataFrame:
    """Per upload: whether its header has the eight required names, what is missing and found."""
    missing = missing_names(F.col("header"))
    return files.select(
        "file_id",
        "file_name",
        (F.size(missing) == F.lit(0)).alias("valid"),
        F.array_join(missing, ", ").alias("missing_names"),
        F.coalesce(F.array_join("header", ", "), F.lit("")).alias("found_names"),
    )


def reader_routing(files: DataFrame) -> DataFrame:
    """Per upload: ``workbook`` for .xlsx/.xls names (any case), else ``csv``; name as label."""
    name = F.lower(F.col("file_name"))
    is_workbook = F.lit(False)
    for ext in WORKBOOK_EXTENSIONS:
        is_workbook = is_workbook | name.endswith(ext)
    return files.select(
        "file_id",
        F.when(F.coalesce(is_workbook, F.lit(False)), F.lit("workbook"))
        .otherwise(F.lit("csv"))
        .alias("reader"),
        F.col("file_name").alias("source_label"),
    )


# Line numbers that share one number whose bits tell which of them an upload has.
BLOCK_LINES = 60


def line_bit() -> tuple[Column, Column]:
    """The block that a line's number is in, and its bit there."""
    bit = F.expr(f"shiftleft(1L, pmod(line_no, {BLOCK_LINES}))")
    return F.floor(F.col("line_no") / F.lit(BLOCK_LINES)).alias("block"), bit


def line_blocks(lines: DataFrame) -> DataFrame:
    """Which line numbers each upload has, as bits of ``seen`` for each block of numbers, and how many rows they take.

    An upload's rows mostly lie together, so each task makes few blocks of many lines.
    """
    block, bit = line_bit()
    return lines.groupBy("file_id", block).agg(F.bit_or(bit).alias("seen"), F.count(F.lit(1)).alias("rows"))


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per upload line: copies of a redelivered line (identical rows) collapse.

    Nothing else is merged: lines of different uploads stay separate.  Few uploads
    hold a line twice.  They are found by their line numbers alone, packed as bits, so
    only their lines are shuffled whole; all others stay where they lie.
    """
    twice = line_blocks(lines).where("rows > coalesce(bit_count(seen), 0)")
    repeated = F.broadcast(twice.select(F.col("file_id").alias("_repeated")).distinct())
    of_repeated = F.col("file_id").eqNullSafe(F.col("_repeated"))
    once = lines.join(repeated, of_repeated, "left_anti")
    return once.unionByName(lines.join(repeated, of_repeated, "left_semi").dropDuplicates(list(LINE_KEY)))


def upload_versions(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Uploads that have landed lines, with their version number within the file name.

    Versions of a file name are ordered by upload time, then upload id.
    ``version`` counts from 1 (oldest); ``is_current`` marks the newest.
    """
    landed = lines.select("file_id").distinct()
    versions = files.select("file_id", "file_name", "uploaded_at").join(landed, "file_id", "left_semi")
    oldest_first = Window.partitionBy("file_name").orderBy("uploaded_at", "file_id")
    newest_first = Window.partitionBy("file_name").orderBy(
        F.col("uploaded_at").desc(), F.col("file_id").desc()
    )
    return versions.select(
        "file_id",
        "file_name",
        "uploaded_at",
        F.row_number().over(oldest_first).alias("version"),
        F.lag("file_id").over(oldest_first).alias("previous_file_id"),
        (F.row_number().over(newest_first) == F.lit(1)).alias("is_current"),
    )


def current_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The current stock-take: only each file name's latest upload, each line once.

    The ids of these uploads go to every task, so that lines are not shuffled to
    meet them; an upload has hundreds of lines.
    """
    current = upload_versions(lines, files).where(F.col("is_current")).select("file_id")
    return dedupe_lines(lines.join(F.broadcast(current), "file_id", "left_semi"))


def correction_deltas(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per corrected upload: lines changed, added and removed, and the change in value.

    Each later version of a file name is compared with the one just before
    it, matching lines by line number.  A count differs when the read
    numbers differ (a null against a number differs; two nulls do not).
    """
    versions = upload_versions(lines, files)
    pairs = versions.where(F.col("previous_file_id").isNotNull()).select(
        "file_name", "file_id", "previous_file_id"
    )
    values = dedupe_lines(lines).select(
        *LINE_KEY,
        parse_number("counted_qty").alias("counted"),
        (
            (parse_number("counted_qty") - parse_number("expected_qty"))
            * parse_number("unit_cost")
        ).alias("value"),
    )
    new = values.join(pairs, "file_id").select(
        "file_id", "line_no", F.col("counted").alias("new_counted"), F.col("value").alias("new_value")
    )
    old = values.join(
        pairs.select(F.col("file_id").alias("new_id"), F.col("previous_file_id").alias("file_id")),
        "file_id",
    ).select(
        F.col("new_id").alias("file_id"),
        "line_no",
        F.col("counted").alias("old_counted"),
        F.col("value").alias("old_value"),
    )
    return _summarise_deltas(new, old, pairs)


def _summarise_deltas(new: DataFrame, old: DataFrame, pairs: DataFrame) -> DataFrame:
    tagged_new = new.withColumn("_in_new", F.lit(True))
    tagged_old = old.withColumn("_in_old", F.lit(True))
    both = tagged_new.join(tagged_old, ["file_id", "line_no"], "full_outer")
    matched = F.col("_in_new").isNotNull() & F.col("_in_old").isNotNull()
    agg = both.groupBy("file_id").agg(
        count_where(matched & ~F.col("new_counted").eqNullSafe(F.col("old_counted"))).alias(
            "changed_lines"
        ),
        count_where(F.col("_in_old").isNull()).alias("added_lines"),
        count_where(F.col("_in_new").isNull()).alias("removed_lines"),
        (sum0("new_value") - sum0("old_value")).alias("value_change"),
    )
    return pairs.join(agg, "file_id", "left").select(
        "file_name",
        "file_id",
        "previous_file_id",
        F.coalesce("changed_lines", F.lit(0)).cast("long").alias("changed_lines"),
        F.coalesce("added_lines", F.lit(0)).cast("long").alias("added_lines"),
        F.coalesce("removed_lines", F.lit(0)).cast("long").alias("removed_lines"),
        F.coalesce("value_change", F.lit(0.0)).alias("value_change"),
    )


def _unreadable(text: Column, value: Column) -> Column:
    return text.isNotNull() & value.isNull()


def bad_value_audit(lines: DataFrame) -> DataFrame:
    """Per upload: lines, null or unreadable numbers and dates, and missing grouping fields.

    Every landed row counts, repeated rows included.  ``bad_values``
    counts rows with at least one number or date that has text which does
    not read; ``missing_keys`` rows whose product, category or shop is null.
    """
    e = parse_number("expected_qty")
    c = parse_number("counted_qty")
    u = parse_number("unit_cost")
    d = parse_count_date("count_date")
    bad = (
        _unreadable(F.col("expected_qty"), e)
        | _unreadable(F.col("counted_qty"), c)
        | _unreadable(F.col("unit_cost"), u)
        | _unreadable(F.col("count_date"), d)
    )
    missing = (
        F.col("product_name").isNull() | F.col("category").isNull() | F.col("location").isNull()
    )
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        count_where(e.isNull()).alias("null_expected"),
        count_where(c.isNull()).alias("null_counted"),
        count_where(u.isNull()).alias("null_cost"),
        count_where(d.isNull()).alias("null_date"),
        count_where(bad).alias("bad_values"),
        count_where(missing).alias("missing_keys"),
    )


def write_table(df: DataFrame, path: str) -> None:
    """Write a derived table, replacing an earlier run's output (so reruns agree)."""
    df.write.mode("overwrite").parquet(path)


def rebuild_current_counts(
    spark: SparkSession, lines: DataFrame, files: DataFrame, path: str
) -> DataFrame:
    """Write the current-counts table at ``path`` and return it as read back."""
    write_table(current_counts(lines, files), path)
    return spark.read.parquet(path)


def late_upload_impact(enriched_with_landing: DataFrame, allowed_lateness_days: int = 14) -> DataFrame:
    """Per shop: lines landing late, their share, and the loss value they carried.

    A line is late when it lands more than ``allowed_lateness_days`` after
    00:00 UTC of its count date.  Late counts hide loss from the reports of
    their period until they land, so shops that upload late are chased.
    Needs enriched lines that still carry ``loaded_at``.
    """
    due = F.timestamp_seconds((F.unix_date("count_date") + F.lit(allowed_lateness_days)) * F.lit(86400))
    landed_day = F.floor(F.unix_seconds("loaded_at") / F.lit(86400)).cast("int")
    late = F.coalesce(F.col("loaded_at") > due, F.lit(False))
    shops = enriched_with_landing.where(F.col("location").isNotNull())
    out = shops.groupBy("location").agg(
        F.count(F.lit(1)).alias("lines"),
        count_where(late).alias("late_lines"),
        sum0(F.when(late & (F.col("qty_variance") < F.lit(0.0)), F.col("value_variance"))).alias(
            "late_loss_value"
        ),
        F.max(F.when(late, landed_day - F.unix_date("count_date"))).alias(
            "max_days_late"
        ),
    )
    return out.withColumn(
        "late_share", F.col("late_lines") / F.col("lines") * F.lit(100.0)
    ).orderBy(F.col("late_loss_value"), "location")


def upload_reports(lines: DataFrame, uploads: DataFrame, critical_pct: float = DEFAULT_CRITICAL_PCT) -> DataFrame:
    """Headline figures of each upload over its own lines, as if it were the only one.

    ``uploads`` has one row per upload (``reader``, ``file_id``,
    ``source_label``, ``valid``, ``missing_names``), ``lines`` their count
    lines with ``reader`` and ``file_id``.  Outlier fences, the latest date
    and typical levels come from the upload's lines alone, by grouping on
    the upload.  Valid uploads without lines read 0, invalid ones null.
    """
    upload = ["reader", "file_id"]
    values = add_variances(read_values(lines))
    quartiles = [exact_group_quantile(values, upload, "value_variance", p, n) for p, n in ((0.25, "q1"), (0.75, "q3"))]
    reach = F.lit(DEFAULT_IQR_K) * (F.col("q3") - F.col("q1"))
    v = F.col("value_variance")
    outlier = (v < F.col("q1") - reach) | (v > F.col("q3") + reach)
    latest = values.groupBy(*upload).agg(F.max("count_date").alias("latest_date"))
    of_upload = quartiles[0].join(quartiles[1], upload).join(latest, upload)
    typical = exact_group_quantile(values, [*upload, *ITEM_KEYS], "expected_qty", 0.5, "typical_qty")
    judged = (
        values.join(of_upload, upload)
        .join(typical, [*upload, *ITEM_KEYS], "left")
        .withColumn("is_anomaly", F.coalesce(outlier, F.lit(False)))
    )
    low = (F.col("count_date") == F.col("latest_date")) & (pct("counted_qty", "typical_qty") <= F.lit(critical_pct))
    figures = judged.groupBy(*upload).agg(
        *summary_measures(), *shrinkage_measures(), count_where(low).alias("low_stock")
    )
    names = (
        "records", "accuracy", "net_value", "abs_value", "anomalies", "shrinkage_value", "overage_value",
        "shortage_rate", "shrinkage_pct_of_stock", "low_stock",
    )
    return uploads.join(figures, upload, "left").select(
        "file_id", "reader", "source_label", "valid", "missing_names",
        *[F.when(F.col("valid"), F.coalesce(F.col(n), F.lit(0))).alias(n) for n in names],
    )
