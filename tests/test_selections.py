"""Reports over many selections read, roll up and shuffle the lines no more often than they must."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from shrinkscope.operators import selections
from shrinkscope.operators.briefing import location_selections, question_selections, with_shared_scopes
from shrinkscope.operators.enrich import enrich_lines
from shrinkscope.operators.listings import LINE_TIES, line_order
from shrinkscope.plans import reports

DAYS = ("2025-01-01", "2025-02-01", "2025-03-01")


def made_up_lines(spark, n=240):
    """Count lines made up for these tests."""
    i = F.col("id").cast("int")
    return enrich_lines(
        spark.range(n).select(
            (F.col("id") % 6).alias("file_id"), i.alias("line_no"), F.lit("S").alias("sku"),
            F.concat(F.lit("Product "), i % 5).alias("product_name"), F.concat(F.lit("Category "), i % 2).alias("category"),
            F.concat(F.lit("Shop "), i % 3).alias("location"), F.lit("10").alias("expected_qty"),
            (i % 13).cast("string").alias("counted_qty"), F.lit("2.5").alias("unit_cost"),
            F.element_at(F.lit(list(DAYS)), i % 3 + 1).alias("count_date"),
        )
    )


def chosen(spark):
    rows = [(1, None, ["Shop 1", "Shop 2"], list(DAYS[1:]), False, True), (2, ["Category 0"], None, None, False, True)]
    return spark.createDataFrame(
        rows, "sel_id long, categories array<string>, locations array<string>, days array<string>, only_flagged boolean, complete_only boolean"
    )


def test_breakdown_rolls_cells_up_once(spark):
    lines = made_up_lines(spark)
    totals = selections.selection_totals(
        selections.cells(lines), chosen(spark), keep=["day"], states={"complete": selections.LISTED}, measures=["records"]
    )
    assert totals._jdf.queryExecution().optimizedPlan().toString().count("Expand") == 1
    found = {(r.sel_id, r.day): r.records for r in totals.collect()}
    expected = {}
    for r in lines.collect():
        day = r.count_date.isoformat()
        if r.location in ("Shop 1", "Shop 2") and day in DAYS[1:]:
            expected[1, day] = expected.get((1, day), 0) + 1
        if r.category == "Category 0":
            expected[2, day] = expected.get((2, day), 0) + 1
    assert found == expected


def test_first_lines_of_a_cell_are_gathered_once(spark):
    lines = made_up_lines(spark)
    states = {"category": selections.OPEN, "day": selections.OPEN, "is_anomaly": selections.OPEN, "complete": selections.OPEN}
    top = selections.selection_top_lines(lines, location_selections(lines), 4, line_order(), ["value_variance", *LINE_TIES], states)
    rows = lines.collect()
    for shop in {r.location for r in rows}:
        best = sorted((-abs(r.value_variance), r.product_name, r.category, r.count_date, r.counted_qty, r.file_id, r.line_no) for r in rows if r.location == shop)[:4]
        assert sorted(r.line_no for r in top.where(F.col("sel_id") == shop).collect()) == sorted(b[-1] for b in best)
    assert "_salt" not in selections._first_lines(lines, ["dim_location"], line_order(), 4)._jdf.queryExecution().optimizedPlan().toString()


def test_only_lines_with_a_large_variance_are_sorted(spark):
    # Variances made up for the test; shop C has fewer known ones than are asked for, and one that is no number.
    rows = [("A", float(v)) for v in range(-50, 40)] + [(None, 1.0), ("C", None), ("C", float("nan")), ("C", 0.0)]
    lines = spark.createDataFrame(rows, "location string, value_variance double")
    kept = [tuple(r) for r in selections._largest_lines(lines, "location", 3).collect()]
    assert {("A", -50.0), ("A", -49.0), ("A", -48.0), (None, 1.0)} <= set(kept)
    assert len([r for r in kept if r[0] == "A"]) < 10 and len([r for r in kept if r[0] == "C"]) == 3


def test_short_lines_are_dealt_over_more_tasks_the_more_there_are(spark, monkeypatch):
    short = selections.short_lines(made_up_lines(spark))
    monkeypatch.setattr(selections, "SHORT_LINES_PER_TASK", 5)
    assert selections._product_cells_together(short).rdd.getNumPartitions() == -(-short.count() // 5)


def test_lines_read_in_several_passes_are_parsed_once(spark, small_dir):
    plan = reports.enriched_lines_shared(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" not in plan and "regexp" not in plan

def test_question_scopes_total_as_their_lines(spark):
    lines = made_up_lines(spark)
    views = spark.createDataFrame(
        [(7, ["Category 1"], None, [DAYS[0]], False)],
        "view_id long, categories array<string>, locations array<string>, count_dates array<string>, only_flagged boolean",
    )
    asked = dt.datetime(2025, 4, 1)
    questions = spark.createDataFrame(  # questions made up for this test
        [(1, 7, " shop 0 ", "Why?", asked), (2, None, None, "How much?", asked), (3, 8, None, "Where?", asked)],
        "question_id long, view_id long, location string, question string, asked_at timestamp",
    )
    totals = selections.selection_totals(
        selections.cells(lines), question_selections(lines, views, questions), keep=["location"], measures=["records"]
    )
    assert totals._jdf.queryExecution().optimizedPlan().toString().count("Expand") == 1
    rows, found = lines.collect(), {(r.sel_id, r.location): r.records for r in totals.collect()}
    in_view = [r for r in rows if r.category == "Category 1" and r.count_date.isoformat() == DAYS[0] and r.location == "Shop 0"]
    expected = {(2, f"Shop {i}"): sum(r.location == f"Shop {i}" for r in rows) for i in range(3)}
    assert found == expected | ({(1, "Shop 0"): len(in_view)} if in_view else {})


def test_questions_about_the_same_lines_share_a_scope(spark):
    # Selections made up for the test; the third names the second's shops in another order.
    rows = [(3, None, None), (5, None, ["W1", "W2"]), (4, None, ["W2", "W1", "W1"]), (1, None, None), (2, [], None)]
    made = spark.createDataFrame(rows, "sel_id long, categories array<string>, locations array<string>").selectExpr(
        "*", "cast(null as array<string>) as days", "false as only_flagged", "false as complete_only"
    )
    assert {r.sel_id: r.scope_id for r in with_shared_scopes(made).collect()} == {1: 1, 3: 1, 5: 4, 4: 4, 2: 2}
