"""Properties that hold for any stock-take, on generated tables with junk values."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shrinkscope.operators import enrich, kpis, trends
from tests.test_small_tables import lines

NUMBER_TEXT = st.one_of(
    st.integers(min_value=0, max_value=60).map(str),
    st.decimals(min_value=0, max_value=60, places=2).map(str),
    st.sampled_from(["", "n/a", "NaN", "12d", "$5", " 7 ", "1,200", None]),
)
ROW = st.tuples(
    st.sampled_from(["S1", "S2", None]),
    st.sampled_from(["Mince", "Ribs", "Pâté", None]),
    st.sampled_from(["Beef", "beef ", "Pork", None]),
    st.sampled_from(["Old Town", "OLD TOWN", "Quay", None]),
    NUMBER_TEXT,
    NUMBER_TEXT,
    st.sampled_from(["2.50", "9.75", "0", "x", None]),
    st.sampled_from(["2026-01-01", "15/01/2026", "2026-02-01 00:00:00", "TBC", None]),
)
TABLES = st.lists(ROW, min_size=0, max_size=25)
FAST = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@FAST
@given(rows=TABLES)
def test_net_is_loss_plus_surplus_and_outcomes_cover_all_lines(spark, rows):
    e = enrich.enrich_lines(lines(spark, rows))
    s = kpis.summary_metrics(e).collect()[0]
    m = kpis.shrinkage_metrics(e).collect()[0]
    assert s.net_value == pytest.approx(m.shrinkage_value + m.overage_value, abs=1e-6)
    counts = {r.outcome: r.lines for r in kpis.outcome_breakdown(e).collect()}
    unreadable = e.where("qty_variance IS NULL").count()
    assert sum(counts.values()) + unreadable == s.records == len(rows)


@FAST
@given(rows=TABLES)
def test_wider_fences_never_flag_more(spark, rows):
    table = lines(spark, rows)
    narrow = enrich.enrich_lines(table, k=1.5).where("is_anomaly").count()
    wide = enrich.enrich_lines(table, k=3.0).where("is_anomaly").count()
    assert wide <= narrow


@FAST
@given(rows=TABLES)
def test_series_cover_every_period(spark, rows):
    e = enrich.enrich_lines(lines(spark, rows))
    periods = e.where("count_date IS NOT NULL").select("count_date").distinct().count()
    for r in trends.shrinkage_trajectory(e).collect():
        assert len(r.series) == periods >= 2
