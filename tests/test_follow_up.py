"""Follow-up jobs agree with their SQL, and keep their promises on small cases."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from shrinkscope.operators import follow_up
from shrinkscope.operators.enrich import add_variances, enrich, read_values
from shrinkscope.operators.quantiles import exact_running_quantiles
from shrinkscope.plans import follow_up as jobs
from shrinkscope.plans import follow_up_sql
from tests.conftest import assert_same_rows, duck

CASES = {
    "month_end_valuation": follow_up_sql.MONTH_END_VALUATION_SQL,
    "misplaced_stock": follow_up_sql.MISPLACED_STOCK_SQL,
    "recount_list": follow_up_sql.RECOUNT_LIST_SQL,
    "anomalies_when_counted": follow_up_sql.ANOMALIES_WHEN_COUNTED_SQL,
    "restated_figures": follow_up_sql.RESTATED_FIGURES_SQL,
}
LINE = (
    "file_id long, line_no int, sku string, product_name string, category string, location string, "
    "expected_qty string, counted_qty string, unit_cost string, count_date string"
)


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, small_dir, odd_dir, which, name):
    base = small_dir if which == "small" else odd_dir
    found = getattr(jobs, name)(spark, base)
    result = duck(base).execute(CASES[name])
    assert found.columns == [d[0] for d in result.description]
    rows = found.collect()
    assert rows
    assert_same_rows(rows, result.fetchall())


def count_lines(spark, *rows):
    """Lines from (file_id, product, shop, expected, counted, cost, date); each is its sheet's next line."""
    return spark.createDataFrame(
        [(f, i, "s", p, "c", shop, e, c, u, d) for i, (f, p, shop, e, c, u, d) in enumerate(rows)], LINE
    )


def test_replaced_loss_leaves_nothing_behind(spark):
    lines = count_lines(
        spark,
        (1, "tea", "North", "10", "9.9", "0.1", "2024-01-01"),
        (2, "tea", "North", "1e30", "1", "1", "2024-01-01"),
        (3, "tea", "South", "5", "5", "1", "2024-01-01"),
    )
    day = dt.datetime(2024, 1, 2)
    files = spark.createDataFrame(
        [(i, "north.csv", day + dt.timedelta(days=i)) for i in (1, 2, 3)], "file_id long, file_name string, uploaded_at timestamp"
    )
    found = follow_up.restated_figures(add_variances(read_values(lines)), files).where("location = 'North'").orderBy("known_from")
    assert [(r.lines, r.stock_value, r.status) for r in found.collect()] == [(1, 1.0, "green"), (1, 1e30, "red"), (0, 0.0, "green")]
    assert found.collect()[-1].shrinkage_pct == 0.0 and found.collect()[-1].known_to is None


def test_stock_no_longer_counted_keeps_its_value(spark):
    lines = count_lines(
        spark,
        (1, "tea", "North", None, "2", "3", "2024-01-05"),
        (1, "jam", "North", "4", "4", "1", "2024-03-31"),
        (1, "jam", "South", "1", "1", "1", "2024-02-10"),
    )
    found = follow_up.month_end_valuation(read_values(lines)).orderBy("location", "month_end").collect()
    assert [(r.location, r.month_end.month, r.products, r.counted_value, r.book_value) for r in found] == [
        ("North", 1, 1, 6.0, 0.0), ("North", 2, 1, 6.0, 0.0), ("North", 3, 2, 10.0, 4.0), ("South", 2, 1, 1.0, 1.0), ("South", 3, 1, 1.0, 1.0),
    ]


def test_surplus_is_found_in_the_same_shop_first(spark):
    lines = count_lines(
        spark,
        (1, "tea", "North", "10", "4", "1", "2024-01-05"),
        (1, "tea", "North", "0", "1", "1", "2024-01-05"),
        (1, "tea", "South", "0", "2", "1", "2024-01-05"),
        (1, "tea", "South", "0", "9", "1", "2024-01-06"),
    )
    found = follow_up.misplaced_stock(add_variances(read_values(lines))).collect()
    assert [tuple(r) for r in found] == [("tea", 6.0, 1.0, 2.0, 3.0, -6.0)]


def test_running_quartiles_equal_those_of_each_prefix(spark):
    rows = [(d, float((d * 37 + i * i) % 23) - 7.5) for d in range(1, 9) for i in range(d % 4 + 1)] + [(3, None), (None, 1.0)]
    df = spark.createDataFrame(rows, "day int, v double")
    found = {r.day: (r.q1, r.q3) for r in exact_running_quantiles(df, "day", "v", (0.25, 0.75), ("q1", "q3")).collect()}
    for day in range(1, 9):
        so_far = sorted(v for d, v in rows if d is not None and d <= day and v is not None)
        expected = statistics.quantiles(so_far, n=4, method="inclusive") if len(so_far) > 1 else [so_far[0]] * 3
        assert found[day] == pytest.approx((expected[0], expected[2]))


def test_empty_stock_take(spark):
    lines = count_lines(spark, (1, "tea", "North", "1", "1", "1", "2024-01-05")).where("false")
    judged = enrich(lines)
    for report in (follow_up.month_end_valuation, follow_up.misplaced_stock, follow_up.recount_list, follow_up.anomalies_when_counted):
        assert report(judged).collect() == []


def test_lines_read_several_times_are_kept_in_files(spark, small_dir):
    kept = jobs._judged_lines(spark, small_dir)
    assert kept.inputFiles() and kept.where("is_anomaly").count() > 0
