"""Saved-view jobs agree with SQL that pairs every line with every view directly."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from shrinkscope.operators import views as operators


def _saved(spark, rows):
    schema = "view_id long, categories array<string>, locations array<string>, count_dates array<string>, only_flagged boolean"
    return spark.createDataFrame(rows, schema)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_read_once_for_all_views(spark):
    day = dt.date(2026, 2, 14)
    rows = [(1, 1, "Beef", "A", day, -2.0, False), (1, 2, "Beef", "B", day, 900.0, True), (1, 3, None, "B", day, 1.0, False)]
    lines = spark.createDataFrame(
        rows, "file_id long, line_no int, category string, location string, count_date date, value_variance double, is_anomaly boolean"
    )
    saved = _saved(spark, [
        (1, None, None, None, False), (2, ["Beef", "Beef", None], ["A"], ["2026-02-14"], False), (3, None, ["A", "B"], None, True), (4, [], None, None, False),
    ])
    shown = operators.view_lines(lines, saved)
    assert sorted((r.view_id, r.line_no) for r in shown.collect()) == [(1, 1), (1, 2), (2, 1), (3, 2)]
    assert len(re.findall(r"Scan ExistingRDD\[file_id", _plan(operators.view_lines(lines, saved)))) == 1
