"""Upload-side jobs: SQL agreement, a brute-force CSV check and table maintenance."""

from __future__ import annotations

import csv
import io
import os
import tempfile

import pytest

from shrinkscope.operators import enrich
from shrinkscope.operators.uploads import dedupe_lines
from shrinkscope.sources.tables import REQUIRED_COLUMNS
from shrinkscope.sources.workbook import workbook_lines


def brute_force_lines(bodies):
    """Parse bodies with Python's csv module: the expected landed lines."""
    out = []
    for file_id, body in bodies:
        text = body[1:] if body.startswith("﻿") else body
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
        if not rows:
            continue
        header, data = rows[0], rows[1:]
        if any(name not in header for name in REQUIRED_COLUMNS):
            continue
        for i, row in enumerate(data, start=1):
            def get(name):
                if name not in header:
                    return None
                j = header.index(name)
                return (row[j] if j < len(row) else None) or None
            out.append((file_id, i, *[get(n) for n in REQUIRED_COLUMNS], get("notes")))
    return out


def test_only_lines_of_repeated_uploads_are_shuffled_whole(spark):
    # Made-up lines: upload 2 came twice, upload 3 has two lines without a number.
    rows = [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (2, 1, "c"), (2, 2, "d"), (2, 2, "d"), (3, None, "e"), (3, None, "e"), (4, 1, "a")]
    lines = spark.createDataFrame(rows, "file_id long, line_no int, notes string")
    kept = dedupe_lines(lines)
    assert sorted(kept.collect(), key=str) == sorted(set(lines.collect()), key=str)
    plan = kept._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union" and "LeftAnti" in plan.toString()
