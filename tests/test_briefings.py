"""Briefing records agree with SQL over explicitly scoped lines; JSON and prompts round-trip."""

from __future__ import annotations

import json

import pytest

from shrinkscope.operators.briefing import BRIEFING_SECTIONS
from shrinkscope.plans import briefing_sql, briefings
from tests.conftest import _close, assert_same_rows, duck


CASES = {
    "stats_payload": briefing_sql.STATS_PAYLOAD_SQL,
    "location_stats_payload": briefing_sql.LOCATION_STATS_PAYLOAD_SQL,
    "view_stats_payload": briefing_sql.VIEW_STATS_PAYLOAD_SQL,
}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_payload_matches_sql(spark, small_dir, odd_dir, which, name):
    base = small_dir if which == "small" else odd_dir
    df = getattr(briefings, name)(spark, base)
    result = duck(base).execute(CASES[name])
    assert df.columns == [d[0] for d in result.description]
    assert_same_rows(df.collect(), result.fetchall())


def _as_plain(value):
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return {k: _as_plain(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_as_plain(v) for v in value]
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def test_payload_json_parses_to_the_record(spark, small_dir):
    record = briefings.stats_payload(spark, small_dir).collect()[0].asDict(recursive=True)
    document = json.loads(briefings.payload_json(spark, small_dir).collect()[0]["payload"])
    assert list(document) == list(record)
    assert _close(document, _as_plain(record))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_question_prompts_carry_scoped_statistics(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    rows = briefings.question_prompts(spark, base).collect()
    con = duck(base)
    expected = {r[0]: r for r in con.execute(briefing_sql.QUESTION_PAYLOAD_SQL).fetchall()}
    questions = dict(con.execute("SELECT question_id, question FROM questions").fetchall())
    assert sorted(r.question_id for r in rows) == sorted(expected)
    for r in rows:
        document = json.loads(r.payload_json)
        want = expected[r.question_id]
        fields = ["overview", "shrinkage", "value_variance_by_category", "shrinkage_by_location",
                  "accuracy_trend", "recurring_shortage_products", "largest_discrepancies"]
        assert _close(document, {f: _as_plain(v) for f, v in zip(fields, want[1:])})
        assert r.payload_json in r.prompt
        assert questions[r.question_id].strip() in r.prompt


def test_briefing_prompts_ask_for_four_sections(spark, small_dir):
    rows = briefings.briefing_prompts_by_location(spark, small_dir).collect()
    payloads = {r.location for r in briefings.location_stats_payload(spark, small_dir).collect()}
    assert {r.location for r in rows} == payloads
    for r in rows:
        assert r.payload_json in r.prompt
        json.loads(r.payload_json)
        positions = [r.prompt.index(s) for s in BRIEFING_SECTIONS]
        assert positions == sorted(positions)
