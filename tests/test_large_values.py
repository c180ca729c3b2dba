"""Mistyped quantities and costs of any size stop no report, and sums don't depend on the lines' order."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shrinkscope.operators import briefing, enrich, kpis, views
from tests.test_small_tables import lines

D1, D2 = "2026-02-14", "2026-03-14"
# Made-up typing errors among plain lines; those of shop B cancel each other out but for 0.25.
ROWS = [
    ("S1", "chuck", "Beef", "A", 40, 36, "7.5", D1), ("S1", "chuck", "Beef", "A", "1e30", 36, "7.5", D2),
    ("S2", "mince", "Beef", "A", "3e25", 1, "1e5", D1), ("S2", "mince", "Beef", "A", "1.7e19", "2", "3", D2),
    ("S3", "wings", "Fowl", "B", 0, "1e30", "1", D1), ("S3", "wings", "Fowl", "B", "1e30", 0, "1", D1),
    ("S3", "wings", "Fowl", "B", 0, "0.25", "1", D2), ("S4", "thigh", "Fowl", "C", "1e300", 3, "1e-9", D2),
    ("S4", "thigh", "Fowl", "C", 5, "1e308", "1e30", D2), ("S5", "ham", "Pork", "D", "123456789012345678901", 0, "1", D1),
]


@pytest.fixture(scope="module")
def saved(spark):
    rows = [(1, None, None, None, False), (2, None, ["A"], None, False), (3, ["Fowl"], ["B", "C"], None, False), (4, None, ["B"], None, False), (5, None, None, None, True)]
    schema = "view_id long, categories array<string>, locations array<string>, count_dates array<string>, only_flagged boolean"
    return spark.createDataFrame(rows, schema).withColumn("requested_at", F.current_timestamp())


def test_views_hold_exact_totals(spark, saved):
    got = {r.view_id: r for r in views.view_kpis(enrich.enrich(lines(spark, ROWS)), saved).collect()}
    value = lambda r: (Fraction(float(r[5])) - Fraction(float(r[4]))) * Fraction(float(r[6]))
    shop_a = [value(r) for r in ROWS if r[3] == "A"]
    assert got[2].net_value == pytest.approx(float(sum(shop_a)), rel=1e-12)
    assert got[2].abs_value == pytest.approx(float(sum(map(abs, shop_a))), rel=1e-12)
    assert (got[4].net_value, got[4].overage_value, got[4].shrinkage_value) == (0.25, 1e30, -1e30)
    assert got[2].shrinkage_units == -(1 << 63) and got[4].overage_units == (1 << 63) - 1
    assert got[1].net_value == got[3].net_value == float("inf")


def test_no_report_stops_and_order_changes_nothing(spark, saved):
    held = lines(spark, ROWS[:8] + ROWS[9:])

    def reports(table):
        enriched = enrich.enrich(table)
        chosen = briefing.whole_table_selection(enriched)
        stats = briefing.stats_payloads(enriched, chosen, states=briefing.WHOLE_TABLE_STATES)
        parts = [kpis.shrinkage_metrics(enriched).select("shrinkage_units", "overage_units"), stats, views.view_kpis(enriched, saved), views.view_recurring_offenders(enriched, saved)]
        return [sorted(map(str, p.collect())) for p in parts]

    first = reports(held)
    assert first == reports(held.repartition(5, F.col("line_no"))) == reports(held.orderBy(F.col("line_no").desc()))
    assert "-9223372036854775808" in first[0][0]
