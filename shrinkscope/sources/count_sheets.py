"""Loading count sheets from files: CSV or workbook chosen by the file name.

Sheets are read as whole files (one row per file) through the binary file
source, so files are read in parallel and each keeps its name as the
source label.  A name ending in ``.xlsx`` or ``.xls`` (any case) goes to
the workbook reader, anything else to the CSV parser; columns are bound by
each file's own header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shrinkscope.operators.uploads import WORKBOOK_EXTENSIONS
from shrinkscope.sources import csv_uploads, workbook
from shrinkscope.sources.tables import REQUIRED_COLUMNS

SHEET_COLUMNS = ("source_label", "line_no", *REQUIRED_COLUMNS, "notes")


def _is_workbook(name):
    lowered = F.lower(name)
    cond = F.lit(False)
    for ext in WORKBOOK_EXTENSIONS:
        cond = cond | lowered.endswith(ext)
    return cond


def _named_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    files = spark.read.format("binaryFile").load(paths)
    return files.select(
        "path",
        "content",
        F.xxhash64("path").alias("file_id"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("content").alias("body"),
    )


def read_count_sheets(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Count lines of every valid sheet under ``paths``, text values, labelled by file name."""
    named = _named_files(spark, paths)
    books = named.where(_is_workbook(F.col("file_name")))
    sheets = named.where(~_is_workbook(F.col("file_name"))).select(
        "file_id",
        "file_name",
        F.lit(None).cast("timestamp").alias("uploaded_at"),
        F.col("content").cast("string").alias("body"),
    )
    labels = sheets.select("file_id", F.col("file_name").alias("source_label"))
    csv_lines = csv_uploads.ingest_uploads(sheets).join(labels, "file_id").select(*SHEET_COLUMNS)
    book_lines = workbook.workbook_lines(books).withColumnRenamed("file_name", "source_label")
    return csv_lines.unionByName(book_lines.select(*SHEET_COLUMNS))


def rejected_sheets(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Sheets that cannot be used: the missing required names, by file name."""
    named = _named_files(spark, paths)
    sheets = named.where(~_is_workbook(F.col("file_name"))).select(
        "file_id",
        "file_name",
        F.lit(None).cast("timestamp").alias("uploaded_at"),
        F.col("content").cast("string").alias("body"),
    )
    csv_bad = csv_uploads.rejected_uploads(sheets).select("file_name", "missing_names")
    book_bad = (
        workbook.parse_workbooks(named.where(_is_workbook(F.col("file_name"))))
        .where(F.col("missing").isNotNull())
        .select("file_name", F.col("missing").alias("missing_names"))
    )
    return csv_bad.unionByName(book_bad)
