"""Loading count sheets from files, display formats and the single-view filter."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from shrinkscope.functions.display import money, percent, report_labels
from shrinkscope.operators import enrich, views
from shrinkscope.sources.count_sheets import read_count_sheets, rejected_sheets
from tests.test_small_tables import D1, SINGLE, lines
from tests.test_workbook_reader import tiny_workbook


def test_sheets_route_by_extension_and_bind_by_header(spark):
    folder = tempfile.mkdtemp(prefix="sheets-")
    # Made-up sheets for the test: a reordered CSV with CRLF and a byte-order
    # mark, a workbook with an upper-case extension, and a sheet missing sku.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("﻿location,sku,product_name,category,expected_qty,counted_qty,unit_cost,count_date\r\n"
                 'Old Town,S-9,"Rump, 1kg",Beef,12,10,9.75,2026-01-01\r\n')
    with open(os.path.join(folder, "b.XLSX"), "wb") as fh:
        fh.write(tiny_workbook())
    with open(os.path.join(folder, "c.txt"), "w", encoding="utf-8") as fh:
        fh.write("SKU,product_name,category,location,expected_qty,counted_qty,unit_cost,count_date\n"
                 "X,p,c,l,1,1,1,2026-01-01\n")
    got = {r.source_label: r for r in read_count_sheets(spark, folder).collect()}
    assert set(got) == {"a.csv", "b.XLSX"}
    assert (got["a.csv"].product_name, got["a.csv"].location) == ("Rump, 1kg", "Old Town")
    assert got["b.XLSX"].count_date == "2026-01-01"
    assert [tuple(r) for r in rejected_sheets(spark, folder).collect()] == [("c.txt", "sku")]


def test_display_formats_and_labels(spark):
    df = spark.createDataFrame([(-12.5, 2.675, 1234.5)], "a double, b double, c double")
    row = df.select(money("a"), money("c", 0), percent("b", 2)).collect()[0]
    assert tuple(row) == ("$-12.50", "$1,234", "2.67%")
    renamed = report_labels(spark.createDataFrame([("p", 1)], "product_name string, x int"),
                            {"product_name": "Product", "gone": "Gone"})
    assert renamed.columns == ["Product", "x"]


def test_filter_view_defaults_and_empty_selection(spark):
    rows = SINGLE + [("S6", "ham", None, "Quay", 1, 1, 1, D1)]
    e = enrich.enrich_lines(lines(spark, rows))
    assert views.filter_view(e).count() == 5
    assert views.filter_view(e, categories=[]).count() == 0
    assert [r.sku for r in views.filter_view(e, categories=["Poultry"], only_flagged=True).collect()] == ["S4"]
    assert views.filter_view(e, count_dates=[D1]).where(F.col("location") == "Mill").count() == 3
