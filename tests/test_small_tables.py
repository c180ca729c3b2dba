"""Reports on small hand-built stock-takes, including the awkward cases.

Inputs are text, as sheets land, so every test also exercises reading.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shrinkscope.functions.measures import loss_path, round_half_even
from shrinkscope.operators import dimensions, enrich, kpis, trends
from shrinkscope.sources.tables import MissingColumnsError

COLUMNS = ("sku", "product_name", "category", "location", "expected_qty", "counted_qty",
           "unit_cost", "count_date")
SCHEMA = "file_id bigint, line_no int, " + ", ".join(f"{c} string" for c in COLUMNS)


def lines(spark, rows):
    """Count lines from (sku, product, category, shop, expected, counted, cost, date) tuples."""
    def text(v):
        return None if v is None else str(v)

    data = [(1, i + 1, *[text(v) for v in r]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def enriched(spark, rows, k=1.5):
    return enrich.enrich_lines(lines(spark, rows), k)


D1 = "2026-02-14"
SINGLE = [
    ("S1", "chuck", "Beef", "Quay", 40, 36, 7.5, D1),
    ("S2", "mince", "Beef", "Quay", 80, 80, 6, D1),
    ("S3", "thighs", "Poultry", "Mill", 0, 3, 8, D1),
    ("S4", "wings", "Poultry", "Mill", 60, 260, 2, D1),
    ("S5", "brisket", "Beef", "Mill", 25, 25, 14, D1),
]
DATES = (D1, "2026-03-14", "2026-04-11")
MULTI = [r for d in DATES for r in (
    ("R1", "ribeye", "Beef", "Quay", 30, 27, 20, d),
    ("R2", "sausages", "Pork", "Mill", 90, 90, 3, d),
    ("R3", "bacon", "Pork", "Mill", 50, 52, 5, d),
)]


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_variances_and_flags_of_a_single_period(spark):
    rows = {r.sku: r for r in enriched(spark, SINGLE).collect()}
    assert (rows["S1"].qty_variance, rows["S1"].value_variance, rows["S1"].pct_variance) == (-4, -30, -10)
    assert (rows["S3"].pct_variance, rows["S3"].value_variance) == (0, 24)
    assert [sku for sku, r in rows.items() if r.is_anomaly] == ["S4"]
    fences = one(enrich.iqr_fences(enriched(spark, SINGLE)))
    assert (fences.q1, fences.q3, fences.lower_fence, fences.upper_fence) == (0, 24, -36, 60)


def test_kpis_of_a_single_period(spark):
    e = enriched(spark, SINGLE)
    s = one(kpis.summary_metrics(e))
    assert (s.records, s.accuracy, s.net_value, s.abs_value, s.anomalies) == (5, 40, 394, 454, 1)
    m = one(kpis.shrinkage_metrics(e))
    assert (m.shrinkage_value, m.overage_value, m.shrinkage_units, m.overage_units) == (-30, 424, -4, 203)
    assert m.shortage_rate == 20 and m.shrinkage_pct_of_stock == pytest.approx(2.4)
    q = one(kpis.quantity_reconciliation(e))
    assert (q.total_expected, q.total_counted, q.counted_share, q.reaches_expected) == (205, 404, 100, True)
    assert [tuple(r) for r in kpis.outcome_breakdown(e).collect()] == [
        ("Exact", 2), ("Overcount", 2), ("Shortage", 1)]
    assert tuple(one(kpis.anomaly_impact(e))) == (1, 400)
    assert tuple(one(kpis.has_multiple_periods(e))) == (1, False)


def test_multi_period_reports(spark):
    e = enriched(spark, MULTI)
    assert one(kpis.has_multiple_periods(e)).multiple_periods
    trend = trends.accuracy_trend(e).collect()
    assert [r.count_date.isoformat() for r in trend] == list(DATES)
    assert all((r.net_value_variance, r.abs_value_at_risk, r.records) == (-50, 70, 3) for r in trend)
    assert [r.accuracy for r in trend] == pytest.approx([100 / 3] * 3)
    assert [tuple(r) for r in trends.recurring_offenders(e).collect()] == [("ribeye", 3, -180, -9, "Quay")]
    traj = [tuple(r) for r in trends.shrinkage_trajectory(e).collect()]
    assert traj == [("ribeye", "stable", -60, -60, 0, [-60, -60, -60])]


def test_worsening_trajectory_and_its_path(spark):
    rows = [("R9", "lamb rack", "Lamb", "Mill", 45, c, 16, d) for c, d in zip((43, 44, 30), DATES)]
    traj = trends.shrinkage_trajectory(enriched(spark, rows))
    r = one(traj)
    assert (r.trend, r.change, r.series) == ("worsening", -208, [-32, -16, -240])
    assert one(trends.top_worsening(traj)).loss_path == "$32 → $16 → $240"


def test_missed_counts_start_after_a_shops_first_count(spark):
    days = [f"2026-01-0{i}" for i in range(1, 7)]
    counted = {"Quay": days, "Mill": [days[1], days[4]], "Dock": [days[5]]}
    rows = [("S", "p", "X", shop, 1, 1, 1, d) for shop, dates in counted.items() for d in dates + [None]]
    got = trends.missed_counts(enriched(spark, rows)).orderBy("first_missed").collect()
    assert [(r.location, r.first_missed.day, r.last_missed.day, r.periods_missed, r.last_counted.day) for r in got] == [
        ("Mill", 3, 4, 2, 2), ("Mill", 6, 6, 1, 5)]


def test_tied_losses_share_their_cumulative_share(spark):
    rows = [("S", p, "X", "W", 100, 100 - lost, 1, D1) for p, lost in (("a", 50), ("b", 20), ("c", 20), ("d", 10), ("e", 0))]
    got = dimensions.loss_concentration(enriched(spark, rows)).orderBy("product_name").collect()
    assert [(r.product_name, round(r.loss_share, 6), round(r.cumulative_share, 6)) for r in got] == [
        ("a", 50, 50), ("b", 20, 90), ("c", 20, 90), ("d", 10, 100)]


def test_unreadable_numbers_become_null_and_stay_counted(spark):
    bad = ["NaN", "inf", "12d", "1,000", "$5", "", " ", "twelve", "-", "1e400"]
    rows = [("S", "p", "X", "W", 10, v, 2, D1) for v in bad] + [("S", "p", "X", "W", 10, " 1e3 ", 2, D1)]
    e = enriched(spark, rows).collect()
    assert [r.counted_qty for r in e] == [None] * len(bad) + [1000.0]
    assert all(r.value_variance is None and r.pct_variance == 0 and not r.is_anomaly for r in e[:-1])
    mixed = enriched(spark, [("S", "p", "X", "W", 10, "abc", 2, D1), ("S", "p", "X", "W", 10, 10, 2, D1)])
    assert one(kpis.summary_metrics(mixed)).accuracy == 50
    assert one(dimensions.benchmark_by(mixed, "location")).stock_value == 40


def test_null_groups_are_left_out_and_costless_groups_give_zero(spark):
    rows = [("A", "p", None, "W", 10, 8, 1, D1), ("B", "q", "Z", "W", 10, 8, None, D1)]
    assert [tuple(r) for r in dimensions.variance_by(enriched(spark, rows), "category").collect()] == [("Z", 0)]


def test_zero_stock_group_grades_green(spark):
    r = one(dimensions.benchmark_by(enriched(spark, [("C", "p", "X", "W", 0, 5, 4, D1)]), "location"))
    assert (r.shrinkage_pct, r.status) == (0, "green")


def test_rounding_is_half_even_on_the_binary_value(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (1234.5,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [2.67, 0.12, 1234.5]
    paths = spark.createDataFrame([([-1234.5, 0.0, -50.0],)], "s array<double>")
    assert one(paths.select(loss_path("s"))).__getitem__(0) == "$1,234 → $0 → $50"


def test_null_dates_add_to_totals_but_not_to_periods(spark):
    rows = [("A", "p", "X", "W", 10, 8, 1, d) for d in (DATES[0], DATES[1], None)]
    r = one(trends.recurring_offenders(enriched(spark, rows)))
    assert (r.periods_short, r.total_shrinkage_value, r.total_units_lost) == (2, -6, -6)


def test_equal_quartiles_flag_everything_off_the_quartile(spark):
    rows = [("S", "p", "X", "W", 0, q, 1, D1) for q in (0, 0, 0, 0, 1)]
    e = enriched(spark, rows)
    assert one(enrich.iqr_fences(e))[1:] == (0, 0, 0, 0)
    assert [r.is_anomaly for r in e.collect()] == [False, False, False, False, True]


def test_gaps_in_a_loss_series_read_zero(spark):
    rows = [("A", "p", "X", "W", 10, 10, 1, DATES[0]), ("A", "p", "X", "W", 10, 1, 1, DATES[1]),
            ("A", "p", "X", "W", 10, 10, 1, DATES[2])]
    r = one(trends.shrinkage_trajectory(enriched(spark, rows)))
    assert (r.series, r.trend) == ([0, -9, 0], "stable")


def test_units_are_truncated_after_summing(spark):
    rows = [("A", "p", "X", "W", 10, 8.5, 1, D1), ("B", "p", "X", "W", 10, 8.75, 1, D1)]
    m = one(kpis.shrinkage_metrics(enriched(spark, rows)))
    assert (m.shrinkage_value, m.shrinkage_units) == (-2.75, -2)


def test_one_date_in_two_shops_is_not_a_repeat(spark):
    rows = [("A", "p", "X", w, 10, 8, 1, D1) for w in ("W1", "W2")]
    assert trends.recurring_offenders(enriched(spark, rows)).count() == 0


def test_grade_boundaries(spark):
    rows = [("A", "p", "X", w, 100, c, 1, D1) for w, c in (("g", 98), ("a", 97), ("r", 95))]
    got = {r.location: r.status for r in dimensions.benchmark_by(enriched(spark, rows), "location").collect()}
    assert got == {"g": "green", "a": "amber", "r": "red"}


@pytest.mark.parametrize("first,latest,trend", [
    (-100, -104, "stable"), (-100, -105, "worsening"), (-100, -95, "improving"),
    (-1000, -1009, "stable"), (-1000, -1010, "worsening"),
])
def test_trend_classes(spark, first, latest, trend):
    rows = [("A", "p", "X", "W", 10000, 10000 + first, 1, DATES[0]),
            ("A", "p", "X", "W", 10000, 10000 + latest, 1, DATES[2]),
            ("B", "q", "X", "W", 1, 1, 1, DATES[1])]
    assert one(trends.shrinkage_trajectory(enriched(spark, rows))).trend == trend


def test_missing_required_column_is_named(spark):
    df = lines(spark, SINGLE).withColumnRenamed("sku", "SKU")
    with pytest.raises(MissingColumnsError, match="sku"):
        enrich.enrich_lines(df)


def test_repartitioning_changes_nothing(spark):
    e1 = enriched(spark, MULTI + SINGLE)
    e2 = enrich.enrich_lines(lines(spark, MULTI + SINGLE).repartition(7))
    a = sorted(tuple(r) for r in dimensions.benchmark_by(e1, "location").collect())
    b = sorted(tuple(r) for r in dimensions.benchmark_by(e2, "location").collect())
    assert a == b


def test_flags_do_not_change_when_a_view_is_filtered(spark):
    e = enriched(spark, SINGLE)
    flagged = e.where(F.col("category") == "Poultry").where("is_anomaly").collect()
    assert [r.sku for r in flagged] == ["S4"]
