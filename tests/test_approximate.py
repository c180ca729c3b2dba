"""Approximate quantiles stay within their stated rank error (checked by brute force)."""

from __future__ import annotations

import bisect

from shrinkscope.plans import report_sql, reports
from tests.conftest import duck


def _positions(sorted_values, value):
    """First and last 0-based positions a value spans in the sorted values."""
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value) - 1
    return lo, hi


def _within(sorted_values, value, target, slack):
    lo, hi = _positions(sorted_values, value)
    return lo <= hi and lo - slack <= target <= hi + slack


def test_approx_fences_within_rank_error(spark, medium_dir):
    row = reports.approx_iqr_fences(spark, medium_dir).collect()[0]
    values = sorted(v for (v,) in duck(medium_dir).execute(
        report_sql.ENRICHED_CTE + "SELECT value_variance FROM enriched WHERE value_variance IS NOT NULL"
    ).fetchall())
    n = len(values)
    assert row.n_values == n
    slack = 0.001 * n
    assert _within(values, row.q1, 0.25 * (n - 1), slack)
    assert _within(values, row.q3, 0.75 * (n - 1), slack)
    assert row.lower_fence == row.q1 - 1.5 * (row.q3 - row.q1)


def test_approx_typical_stock_within_rank_error(spark, small_dir):
    got = {(r.product_name, r.location): r for r in reports.approx_typical_stock(spark, small_dir).collect()}
    groups = {}
    for product, location, expected in duck(small_dir).execute(
        report_sql.ENRICHED_CTE + "SELECT product_name, location, expected_qty FROM enriched "
        "WHERE product_name IS NOT NULL AND location IS NOT NULL"
    ).fetchall():
        groups.setdefault((product, location), []).append(expected)
    assert set(got) == set(groups)
    for key, raw in groups.items():
        values = sorted(v for v in raw if v is not None)
        row = got[key]
        assert row["values"] == len(values)
        if not values:
            assert row.typical_qty is None
            continue
        # Within 1 % of the group's size, and never more than half a position off.
        slack = max(0.01 * len(values), 0.5)
        assert _within(values, row.typical_qty, 0.5 * (len(values) - 1), slack), (key, values, row)
