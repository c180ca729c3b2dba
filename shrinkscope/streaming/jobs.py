"""Streaming jobs over arriving count lines.

Every job takes a streaming DataFrame of landed count lines (the
``count_lines`` schema) and output folders, starts a query and returns the
:class:`~pyspark.sql.streaming.StreamingQuery`.  A matching ``read_*``
function reads the job's current result as a batch DataFrame.  No job
uses a watermark: a line that lands months after its count date still
counts, so per-date, per-shop and per-product state is kept for the life of
the job (bounded by the calendar, the shop list and the product list, not
by the lines).

Jobs whose result depends on every line seen so far keep what they need as
versioned count tables (a value histogram for the outlier fences, expected
levels per item for low-stock alerts), one version per batch built from the
previous one, so a replayed batch replaces its own version instead of
adding twice; lines are appended under their batch id for the same reason.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shrinkscope.functions.measures import DEFAULT_AMBER, DEFAULT_RED, pct, sum0
from shrinkscope.operators import enrich
from shrinkscope.operators.dimensions import grade
from shrinkscope.operators.kpis import count_where, is_exact, is_short, value
from shrinkscope.functions.parsing import parse_count_date
from shrinkscope.operators.quantiles import exact_group_quantile
from shrinkscope.operators.stock import DEFAULT_CRITICAL_PCT, ITEM_KEYS, low_stock_alerts
from shrinkscope.operators.trends import DEFAULT_MIN_PERIODS
from shrinkscope.operators.uploads import line_bit, line_blocks, upload_versions

LINE_KEY = ["file_id", "line_no"]

# Lines landing more than this many days after 00:00 UTC of their count date are late.
DEFAULT_ALLOWED_LATENESS_DAYS = 14


def line_stream(
    spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Count lines arriving as Parquet files in ``landing_dir``, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _values(lines: DataFrame) -> DataFrame:
    """Read numbers and dates and add the row-level variances (no fences needed)."""
    return enrich.add_variances(enrich.read_values(lines))


def _start(writer, checkpoint: str, name: str) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).queryName(name).start()


class _Overwrite:
    """Batch writer replacing ``path`` with each (complete) batch, optionally reshaped."""

    def __init__(self, path: str, shape=None):
        self.path = path
        self.shape = shape

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.shape(batch) if self.shape else batch
        out.write.mode("overwrite").parquet(self.path)


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def _append_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Write a batch under its own id; a replay of the batch replaces it."""
    batch.write.mode("overwrite").parquet(_batch_dir(root, batch_id))


def _read_batches(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("basePath", root).parquet(root).drop("batch_id")


class _Parts:
    """A table under ``root`` that grows by one part per batch.

    Every ``MERGE_AFTER`` parts are merged with all before them by ``keys``, so that a
    batch reads few folders however many batches there were.  What a batch finds
    depends on earlier batches alone, so a replayed batch finds the same and
    replaces its own part.
    """

    MERGE_AFTER = 32

    def __init__(self, root: str, keys: list[str], *merged: str):
        self.parts, self.merges = os.path.join(root, "parts"), os.path.join(root, "merged")
        self.keys, self.merged = keys, merged

    def append(self, batch_id: int, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Write the batch's part; return it as written, and the rows of all batches before it."""
        spark = rows.sparkSession
        _append_batch(rows, self.parts, batch_id)
        own = spark.read.parquet(_batch_dir(self.parts, batch_id))
        merges = [v for v in _committed_versions(spark, self.merges) if v < batch_id]
        last = merges[-1] if merges else -1
        since = [v for v in _committed_versions(spark, self.parts) if last < v < batch_id]
        paths = [_batch_dir(self.merges, last)] * bool(merges) + [_batch_dir(self.parts, v) for v in since]
        earlier = spark.read.schema(own.schema).parquet(*paths) if paths else own.where("false")
        if len(since) >= self.MERGE_AFTER:
            both = earlier.unionByName(own).groupBy(*self.keys).agg(*[F.expr(m) for m in self.merged])
            _append_batch(both.select(own.columns), self.merges, batch_id)
        return own, earlier


# Landing -----------------------------------------------------------------


class _Landing:
    """Append a batch's lines that have not landed yet.

    Which lines an upload has is kept as bits (see :func:`line_blocks`).  Most uploads
    arrive once: their lines are written where they lie, and only those of
    uploads that bring a line again are looked up one by one.
    """

    def __init__(self, lines_root: str, seen_root: str):
        self.lines_root = lines_root
        self.seen = _Parts(seen_root, ["file_id", "block"], "bit_or(seen) as seen", "sum(rows) as rows")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.land(batch, batch_id)

    def land(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Land the batch; return the ids of all uploads that have landed lines."""
        own, earlier = self.seen.append(batch_id, line_blocks(batch))
        before = earlier.select("file_id", "block", F.col("seen").alias("before"))
        again = own.where("rows > bit_count(seen)").select("file_id").union(
            own.join(before, ["file_id", "block"]).where("seen & before <> 0").select("file_id")
        )
        again = F.broadcast(again.distinct())
        of_again = batch.join(again, "file_id", "left_semi").dropDuplicates(LINE_KEY)
        block, bit = line_bit()
        landed = before.join(again, "file_id", "left_semi").groupBy("file_id", "block").agg(F.bit_or("before").alias("before"))
        new = of_again.withColumns({"block": block, "bit": bit}).join(landed, ["file_id", "block"], "left").where(
            "before is null or before & bit = 0"
        )
        lines = batch.join(again, "file_id", "left_anti").unionByName(new.select(batch.columns))
        _append_batch(lines, self.lines_root, batch_id)
        return own.select("file_id").union(earlier.select("file_id")).distinct()


def land_lines(stream: DataFrame, landed_dir: str, checkpoint: str) -> StreamingQuery:
    """Land each upload line once: repeats, in one batch or across batches, add nothing.

    Each batch is written under its own id, so a replayed batch writes nothing twice.
    """
    landing = _Landing(os.path.join(landed_dir, "lines"), os.path.join(landed_dir, "seen"))
    return _start(stream.writeStream.foreachBatch(landing), checkpoint, "land_lines")


def read_landed(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _read_batches(spark, os.path.join(landed_dir, "lines"))


# Running aggregates --------------------------------------------------------


def _graded(amber: float, red: float):
    def shape(batch: DataFrame) -> DataFrame:
        return grade(batch, amber, red)

    return shape


def maintain_benchmark_by_location(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    amber: float = DEFAULT_AMBER,
    red: float = DEFAULT_RED,
) -> StreamingQuery:
    """Keep every shop's loss, stock value, loss share and grade current.

    Per-shop sums are the query's state (partial aggregation per batch);
    after each batch the graded table is rewritten whole.
    """
    lines = _values(stream).where(F.col("location").isNotNull())
    totals = lines.groupBy("location").agg(
        sum0(F.when(is_short(), value())).alias("shrinkage_value"),
        sum0(F.col("expected_qty") * F.col("unit_cost")).alias("stock_value"),
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        _Overwrite(out_dir, _graded(amber, red))
    )
    return _start(writer, checkpoint, "benchmark_by_location")


def read_benchmark_by_location(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).orderBy(F.col("shrinkage_pct").desc(), "location")


def _trend_shape(batch: DataFrame) -> DataFrame:
    return batch.select(
        "count_date",
        pct(F.col("_exact"), F.col("records")).alias("accuracy"),
        "net_value_variance",
        "abs_value_at_risk",
        "records",
    )


def maintain_accuracy_trend(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Keep accuracy and value at risk per count date current, late lines included."""
    lines = _values(stream).where(F.col("count_date").isNotNull())
    totals = lines.groupBy("count_date").agg(
        count_where(is_exact()).alias("_exact"),
        sum0(value()).alias("net_value_variance"),
        sum0(F.abs(value())).alias("abs_value_at_risk"),
        F.count(F.lit(1)).alias("records"),
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        _Overwrite(out_dir, _trend_shape)
    )
    return _start(writer, checkpoint, "accuracy_trend")


def read_accuracy_trend(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).orderBy("count_date")


def maintain_recurring_offenders(
    stream: DataFrame, out_dir: str, checkpoint: str
) -> StreamingQuery:
    """Keep per-product sets of short dates and shops, and loss totals, current.

    The sets are bounded by the calendar and the shop list.  Distinct
    aggregates are not available on streams, so set sizes are counted.
    """
    short = _values(stream).where(is_short() & F.col("product_name").isNotNull())
    totals = short.groupBy("product_name").agg(
        F.collect_set("count_date").alias("short_dates"),
        sum0(value()).alias("total_shrinkage_value"),
        sum0("qty_variance").alias("total_units_lost"),
        F.collect_set("location").alias("shops"),
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(_Overwrite(out_dir))
    return _start(writer, checkpoint, "recurring_offenders")


def read_recurring_offenders(
    spark: SparkSession, out_dir: str, min_periods: int = DEFAULT_MIN_PERIODS
) -> DataFrame:
    state = spark.read.parquet(out_dir)
    return (
        state.select(
            "product_name",
            F.size("short_dates").cast("long").alias("periods_short"),
            "total_shrinkage_value",
            "total_units_lost",
            F.array_join(F.array_sort("shops"), ", ").alias("locations"),
        )
        .where(F.col("periods_short") >= F.lit(min_periods))
        .orderBy("total_shrinkage_value", "product_name")
    )


# Late lines ----------------------------------------------------------------


def late_condition(allowed_lateness_days: int = DEFAULT_ALLOWED_LATENESS_DAYS):
    """True for a line landing after 00:00 UTC of its count date plus the allowed lateness.

    Lines without a readable date or a shop are never late (nor counted).
    """
    parsed = parse_count_date(F.col("count_date"))
    due = F.timestamp_seconds((F.unix_date(parsed) + F.lit(allowed_lateness_days)) * F.lit(86400))
    return F.coalesce(
        parsed.isNotNull() & F.col("location").isNotNull() & (F.col("loaded_at") > due),
        F.lit(False),
    )


def split_late_lines(
    stream: DataFrame,
    late_dir: str,
    totals_dir: str,
    checkpoint_dir: str,
    allowed_lateness_days: int = DEFAULT_ALLOWED_LATENESS_DAYS,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Route late lines, unchanged, to a side table; total on-time lines per shop and date.

    Two queries share the source: late lines go to a file sink as they
    arrived; on-time lines with a shop and a readable date are totalled per
    shop and date.  The outcome does not depend on how lines are batched.
    """
    late = late_condition(allowed_lateness_days)
    late_writer = (
        stream.where(late).writeStream.format("parquet").outputMode("append").option("path", late_dir)
    )
    late_query = _start(late_writer, os.path.join(checkpoint_dir, "late"), "late_lines")

    on_time = _values(stream.where(~late)).where(
        F.col("count_date").isNotNull() & F.col("location").isNotNull()
    )
    totals = on_time.groupBy("location", "count_date").agg(
        F.count(F.lit(1)).alias("lines"),
        sum0(F.when(is_short(), value())).alias("loss"),
        sum0(F.col("expected_qty") * F.col("unit_cost")).alias("stock_value"),
    )
    totals_writer = totals.writeStream.outputMode("complete").foreachBatch(_Overwrite(totals_dir))
    totals_query = _start(totals_writer, os.path.join(checkpoint_dir, "on_time"), "on_time_totals")
    return late_query, totals_query


def read_on_time_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    return spark.read.parquet(totals_dir).orderBy("location", "count_date")


# Jobs over everything landed so far ------------------------------------------


def _committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a completely written folder (``_SUCCESS`` present) under ``root``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("batch_id=") and fs.exists(done):
            versions.append(int(name.split("=", 1)[1]))
    return sorted(versions)


def _next_version(
    spark: SparkSession, root: str, batch_id: int, delta: DataFrame, keys: list[str]
) -> DataFrame:
    """Write version ``batch_id`` of a count table: the last earlier version plus ``delta``.

    A replayed batch rebuilds its version from the same earlier version, so
    it never adds its counts twice.  Returns the new version as written.
    """
    earlier = [v for v in _committed_versions(spark, root) if v < batch_id]
    merged = delta
    if earlier:
        previous = spark.read.parquet(_batch_dir(root, earlier[-1]))
        merged = delta.unionByName(previous).groupBy(*keys).agg(F.sum("n").alias("n"))
    merged.write.mode("overwrite").parquet(_batch_dir(root, batch_id))
    return spark.read.parquet(_batch_dir(root, batch_id))


class _FenceRefresh:
    """Append the batch's value variances; update the value histogram and the fences."""

    def __init__(self, lines_root: str, counts_root: str, fences_dir: str):
        self.lines_root = lines_root
        self.counts_root = counts_root
        self.fences_dir = fences_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        values = _values(batch).select(*LINE_KEY, "value_variance")
        _append_batch(values, self.lines_root, batch_id)
        delta = (
            values.where(F.col("value_variance").isNotNull())
            .groupBy("value_variance")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        counts = _next_version(spark, self.counts_root, batch_id, delta, ["value_variance"])
        enrich.iqr_fences_from_counts(counts).write.mode("overwrite").parquet(self.fences_dir)


def maintain_anomaly_flags(
    stream: DataFrame, state_root: str, fences_dir: str, checkpoint: str
) -> StreamingQuery:
    """Flag outliers among arriving lines, re-judging earlier lines as the fences move.

    Each batch appends its lines' value variances (keyed by batch id) and
    folds its distinct values into a histogram of every value seen so far
    (one version per batch); the one-row fence table is rewritten from the
    exact quartiles of that histogram.  The work per batch grows with the
    distinct values, not with all lines seen.  Flags are read against the
    current fences, so every earlier line whose side of a fence changed is
    re-judged at once.
    """
    refresh = _FenceRefresh(
        os.path.join(state_root, "lines"), os.path.join(state_root, "counts"), fences_dir
    )
    return _start(stream.writeStream.foreachBatch(refresh), checkpoint, "anomaly_flags")


def read_anomaly_flags(spark: SparkSession, state_root: str, fences_dir: str) -> DataFrame:
    seen = _read_batches(spark, os.path.join(state_root, "lines"))
    return enrich.flag_anomalies(seen, spark.read.parquet(fences_dir)).select(
        *LINE_KEY, "value_variance", "is_anomaly"
    )


ALERT_LINE_COLUMNS = (
    "product_name", "category", "location", "counted_qty", "unit_cost", "count_date",
)


class _AlertRefresh:
    """Update item-level counts and the latest date; keep the lines of that date; rebuild alerts."""

    def __init__(self, state_root: str, alerts_dir: str, critical_pct: float):
        self.lines_root = os.path.join(state_root, "lines")
        self.levels = _Parts(os.path.join(state_root, "levels"), [*ITEM_KEYS, "expected_qty"], "sum(n) as n")
        self.latest_root = os.path.join(state_root, "latest")
        self.alerts_dir = alerts_dir
        self.critical_pct = critical_pct

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = _values(batch)
        keys = [*ITEM_KEYS, "expected_qty"]
        delta = (
            typed.where(F.col("product_name").isNotNull() & F.col("location").isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"))
        )
        own, earlier = self.levels.append(batch_id, delta)
        latest_delta = typed.agg(F.max("count_date").alias("latest")).select(
            "latest", F.lit(1).alias("n")
        )
        latest = _next_version(spark, self.latest_root, batch_id, latest_delta, ["latest"])
        day = latest.agg(F.max("latest")).first()[0]
        if day is None:
            spark.createDataFrame([], _ALERT_SCHEMA).write.mode("overwrite").parquet(self.alerts_dir)
            return
        is_latest = F.col("count_date") == F.lit(day)
        _append_batch(typed.where(is_latest).select(*ALERT_LINE_COLUMNS), self.lines_root, batch_id)
        on_latest = _read_batches(spark, self.lines_root).where(is_latest)
        items = F.broadcast(on_latest.select(*ITEM_KEYS).distinct())
        levels = own.unionByName(earlier).join(items, list(ITEM_KEYS), "left_semi")
        typical = exact_group_quantile(levels, ITEM_KEYS, "expected_qty", 0.5, "typical_qty", weight="n")
        low_stock_alerts(on_latest, typical, self.critical_pct).write.mode("overwrite").parquet(
            self.alerts_dir
        )


_ALERT_SCHEMA = (
    "product_name string, category string, location string, counted_qty double, "
    "typical_qty double, pct_of_typical double, unit_cost double, latest_date date"
)


def maintain_low_stock_alerts(
    stream: DataFrame,
    state_root: str,
    alerts_dir: str,
    checkpoint: str,
    critical_pct: float = DEFAULT_CRITICAL_PCT,
) -> StreamingQuery:
    """Keep the low-stock alert list current, withdrawing alerts that stop qualifying.

    Each batch adds its items' expected quantities as counts, tracks the
    latest date and keeps its lines of that date; lines of earlier dates can
    raise no alert any more.  The alert list is rebuilt from the latest date's
    lines and the exact medians of their items alone, and replaces the previous
    list, so a newer date or a moved median withdraws alerts.  These items, at most
    one for each product and shop, go to every task.
    """
    refresh = _AlertRefresh(state_root, alerts_dir, critical_pct)
    return _start(stream.writeStream.foreachBatch(refresh), checkpoint, "low_stock_alerts")


def read_low_stock_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    return spark.read.parquet(alerts_dir).orderBy("pct_of_typical", "product_name", "location")


class _CurrentRefresh:
    """Land the batch's new lines; list the uploads that are current now.

    Lines that arrive before their upload is in the manifest wait: every batch looks
    all uploads up again.
    """

    def __init__(self, read_files: Callable[[], DataFrame], state_root: str, current_dir: str):
        self.read_files = read_files
        self.landing = _Landing(os.path.join(current_dir, "lines"), os.path.join(state_root, "seen"))
        self.uploads_root = os.path.join(current_dir, "uploads")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        landed = self.landing.land(batch, batch_id)
        current = upload_versions(landed, self.read_files()).where("is_current")
        _append_batch(current.select("file_id"), self.uploads_root, batch_id)


def maintain_current_counts(
    stream: DataFrame,
    files: DataFrame | Callable[[], DataFrame],
    state_root: str,
    current_dir: str,
    checkpoint: str,
) -> StreamingQuery:
    """Apply arriving uploads to the current stock-take, by file name.

    A corrected upload replaces every line of its predecessor; lines of an
    older version that arrive after a newer one never become current;
    repeated lines count once.  Each batch writes its new lines and a new list of
    the current uploads.  A superseded upload is deleted by leaving that list, so no
    line is ever written again, and the work per batch follows the batch and the
    number of uploads, not the whole stock-take.

    ``files`` is the upload manifest.  A table read from files keeps the list of
    files it had when it was read, so for a manifest that grows give a function
    that reads it; every batch calls it once.
    """
    refresh = _CurrentRefresh(files if callable(files) else lambda: files, state_root, current_dir)
    return _start(stream.writeStream.foreachBatch(refresh), checkpoint, "current_counts")


def read_current_counts(spark: SparkSession, current_dir: str) -> DataFrame:
    """The lines of the uploads in the newest list."""
    uploads_root = os.path.join(current_dir, "uploads")
    current = spark.read.parquet(_batch_dir(uploads_root, _committed_versions(spark, uploads_root)[-1]))
    lines = _read_batches(spark, os.path.join(current_dir, "lines"))
    return lines.join(F.broadcast(current), "file_id", "left_semi")
