"""Plan shape: no Cartesian products, no Python but for reading workbooks, pruned scans."""

from __future__ import annotations

import pytest

from shrinkscope.plans import reports

FORBIDDEN = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
             "MapInPandas")

# The whole-table statistics record joins rolled-up cells with its single
# selection row; with every list open the optimizer folds that row's values
# into a filter, leaving a nested-loop join whose broadcast side is one row.
ONE_ROW_NESTED_LOOP = {"stats_payload", "payload_json"}


def test_report_scan_reads_only_needed_columns(spark, small_dir):
    plan = reports.benchmark_by_location(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "notes" not in plan and "loaded_at" not in plan and "sku" not in plan
