"""CSV export: a round trip gives back the same rows, awkward text included."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from shrinkscope.plans import reports
from shrinkscope.sources import export
from tests.conftest import assert_same_rows


def test_round_trip_of_awkward_text(spark):
    # Made-up rows for the test: separators, quotes, line breaks, padding,
    # empty text and nulls in text fields.
    rows = [
        ("S,1", 'Rump "Premium"', "  Beef ", "Old\nTown", dt.date(2025, 1, 1),
         12.0, 10.5, -1.5, -12.5, 9.75, -14.625, False),
        ("", None, "Pork", "Crème Fraîche", None, None, 3.0, None, 0.0, 2.0, None, False),
        ("S3", "Pâté\r\nslab", "Deli", "A", dt.date(2026, 12, 15), 1e-7, 2.5e20, 2.5e20, 1e30,
         0.1, 0.1 + 0.2, True),
    ]
    df = spark.createDataFrame(rows, export.EXPORT_SCHEMA)
    out = os.path.join(tempfile.mkdtemp(prefix="export-test-"), "records")
    export.write_csv(df, out)
    back = export.read_csv(spark, out)
    assert back.columns == df.columns
    assert_same_rows(back.collect(), df.collect(), abs_tol=0.0)


def test_export_job_writes_the_enriched_layout(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="export-job-"), "records")
    records = reports.export_processed_records(spark, small_dir, out)
    assert records.columns == [
        "sku", "product_name", "category", "location", "count_date", "expected_qty",
        "counted_qty", "qty_variance", "pct_variance", "unit_cost", "value_variance", "is_anomaly",
    ]
    back = export.read_csv(spark, out)
    assert_same_rows(back.collect(), records.collect(), abs_tol=0.0)
    with open(next(os.path.join(out, f) for f in sorted(os.listdir(out)) if f.endswith(".csv")),
              encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == ",".join(records.columns)
