"""The nightly run: from waiting uploads to a scored stock-take, committed as one.

Each run writes five tables: ``landed`` (lines read tonight), ``uploads`` (the
uploads they came from), ``quarantined`` (uploads that can't be used, and why),
``current`` (the lines that count now) and ``scores`` (a row for each shop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shrinkscope.operators.enrich import enrich
from shrinkscope.operators.scorecard import location_scorecard
from shrinkscope.operators.uploads import LINE_KEY, dedupe_lines
from shrinkscope.sources import csv_uploads, workbook
from shrinkscope.sources.runs import Run
from shrinkscope.sources.tables import REQUIRED_COLUMNS

LINE_COLUMNS = (*LINE_KEY, *REQUIRED_COLUMNS, "notes")
LANDED = "file_id long, line_no int, " + ", ".join(f"{c} string" for c in (*REQUIRED_COLUMNS, "notes")) + ", loaded_at timestamp"
UPLOADS = "file_id long, file_name string, uploaded_at timestamp"


def read_waiting(run: Run, sheets: DataFrame, books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read the uploads that no committed run has read: this run's ``landed`` and ``uploads``.

    Uploads without a required column and unreadable workbooks go to
    ``quarantined`` with the names missing and found; they and empty ones have no lines.
    """
    known = run.committed("uploads", UPLOADS).select("file_id")
    sheets, books = (df.join(known, "file_id", "left_anti") for df in (sheets, books))
    parsed = csv_uploads.parse_uploads(sheets)
    # Each workbook is parsed once, though lines and rejections are written apart.
    cells = run.write("parsed_workbooks", workbook.parse_workbooks(books))
    lines = csv_uploads.bind_lines(parsed).select(*LINE_COLUMNS)
    lines = lines.unionByName(cells.where("missing is null").select(*LINE_COLUMNS))
    landed = run.write("landed", lines.withColumn("loaded_at", F.current_timestamp()))
    names = [F.array_join(c, ", ").alias(f"{c}_names") for c in ("missing", "header")]
    rejected = parsed.where("not valid").select("file_id", "file_name", "uploaded_at", *names)
    unusable = cells.where("missing is not null").select("file_id", "missing", "found")
    unusable = books.join(unusable, "file_id").select("file_id", "file_name", "uploaded_at", "missing", "found")
    quarantined = rejected.unionAll(unusable).withColumnRenamed("header_names", "found_names")
    run.write("quarantined", quarantined.withColumn("quarantined_at", F.current_timestamp()))
    columns = ["file_id", "file_name", "uploaded_at"]
    return landed, run.write("uploads", sheets.select(columns).unionAll(books.select(columns)))


def latest_uploads(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Of the uploads with lines, the newest under each file name; of equally new ones, that with the larger id."""
    filled = uploads.join(lines.select("file_id").distinct(), "file_id", "left_semi")
    newest = Window.partitionBy("file_name").orderBy(F.col("uploaded_at").desc(), F.col("file_id").desc())
    return filled.withColumn("_place", F.row_number().over(newest)).where("_place = 1").select("file_id")


def refresh(spark: SparkSession, store: str, landed: DataFrame, files: DataFrame, sheets: DataFrame, books: DataFrame) -> DataFrame:
    """One night: read waiting ``sheets`` and workbooks, apply corrections and score every shop.

    ``landed`` lines with their uploads in ``files`` were there before; lines of unlisted
    uploads are left out.  Under each file name only the newest upload with lines
    counts, each of its line numbers once.  Fences and all figures come from these
    lines alone.  A run that stops before its commit leaves nothing that a later one sees.
    """
    run = Run(spark, store)
    new_lines, new_uploads = read_waiting(run, sheets, books)
    columns = ["file_id", "file_name", "uploaded_at"]
    uploads = files.select(columns).unionAll(run.committed("uploads", UPLOADS)).unionAll(new_uploads).dropDuplicates(["file_id"])
    lines = landed.select(*LINE_COLUMNS, "loaded_at").unionAll(run.committed("landed", LANDED)).unionAll(new_lines)
    counted = dedupe_lines(lines.join(F.broadcast(latest_uploads(lines, uploads)), "file_id", "left_semi"))
    scores = run.write("scores", location_scorecard(enrich(run.write("current", counted))))
    run.commit()
    return scores
