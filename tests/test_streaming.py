"""Streaming jobs on small made-up landings: restarts and replays double nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from shrinkscope.operators import dimensions, enrich
from shrinkscope.streaming import jobs
from tests.conftest import assert_same_rows

SCHEMA = (
    "file_id bigint, line_no int, sku string, product_name string, category string, "
    "location string, expected_qty string, counted_qty string, unit_cost string, "
    "count_date string, notes string, loaded_at timestamp"
)

# Made-up landed lines for the test, in three arrivals: a redelivered line,
# an unreadable count, a line without a shop, and a line landing late.
T0 = dt.datetime(2026, 6, 2)
ARRIVALS = [
    [(1, 1, "A", "p", "X", "W1", "100", "90", "10", "2026-06-01", None, T0),
     (1, 2, "B", "q", "X", "W1", "50", "n/a", "2", "2026-06-01", None, T0)],
    [(1, 1, "A", "p", "X", "W1", "100", "90", "10", "2026-06-01", None, T0),
     (2, 1, "C", "p", "Y", None, "10", "5", "1", "2026-06-01", None, T0)],
    [(3, 1, "D", "p", "Y", "W2", "200", "150", "1", "01/06/2026", "late", T0 + dt.timedelta(days=40))],
]


def _run(spark, start):
    run = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(run, "landing")
    os.makedirs(landing)
    for i, rows in enumerate(ARRIVALS):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(run, f"a{i}"))
        part = next(f for f in os.listdir(os.path.join(run, f"a{i}")) if f.endswith(".parquet"))
        os.link(os.path.join(run, f"a{i}", part), os.path.join(landing, f"{i:03d}.parquet"))
        stream = jobs.line_stream(spark, landing, spark.createDataFrame([], SCHEMA).schema, 1)
        queries = start(stream, run)
        for q in queries if isinstance(queries, tuple) else (queries,):
            q.processAllAvailable()
            q.stop()
    return run


def _all_lines(spark):
    return spark.createDataFrame([r for rows in ARRIVALS for r in rows], SCHEMA)


def test_landing_keeps_each_line_once_across_restarts(spark):
    run = _run(spark, lambda s, r: jobs.land_lines(s, os.path.join(r, "out"), os.path.join(r, "ck")))
    got = jobs.read_landed(spark, os.path.join(run, "out"))
    assert sorted((r.file_id, r.line_no) for r in got.collect()) == [(1, 1), (1, 2), (2, 1), (3, 1)]


def test_running_benchmark_equals_the_batch_report(spark):
    run = _run(spark, lambda s, r: jobs.maintain_benchmark_by_location(
        s, os.path.join(r, "out"), os.path.join(r, "ck")))
    got = jobs.read_benchmark_by_location(spark, os.path.join(run, "out"))
    want = dimensions.benchmark_by(enrich.enrich_lines(_all_lines(spark)), "location")
    assert_same_rows(got.collect(), want.collect())


def test_late_lines_go_aside(spark):
    run = _run(spark, lambda s, r: jobs.split_late_lines(
        s, os.path.join(r, "late"), os.path.join(r, "tot"), os.path.join(r, "ck")))
    late = spark.read.parquet(os.path.join(run, "late")).collect()
    assert [(r.file_id, r.notes) for r in late] == [(3, "late")]
    totals = [tuple(r) for r in jobs.read_on_time_totals(spark, os.path.join(run, "tot")).collect()]
    assert totals == [("W1", dt.date(2026, 6, 1), 3, -200.0, 2100.0)]


def test_lines_wait_for_their_upload_to_be_listed(spark):
    files = [(1, "a.csv", T0), (2, "b.csv", T0), (3, "c.csv", T0)]
    listed = iter([files[1:], files[1:], files])

    def start(stream, run):
        known = spark.createDataFrame(next(listed), "file_id bigint, file_name string, uploaded_at timestamp")
        return jobs.maintain_current_counts(
            stream, known, os.path.join(run, "state"), os.path.join(run, "current"), os.path.join(run, "ck")
        )

    got = jobs.read_current_counts(spark, os.path.join(_run(spark, start), "current"))
    assert sorted((r.file_id, r.line_no) for r in got.collect()) == [(1, 1), (1, 2), (2, 1), (3, 1)]


def test_a_running_query_reads_the_growing_manifest(spark):
    """All three arrivals are batches of one query; the first upload is listed during the last one."""
    files = [(1, "a.csv", T0), (2, "b.csv", T0), (3, "c.csv", T0)]
    listed = iter([files[1:], files[1:], files])
    run = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(run, "landing")
    for rows in ARRIVALS:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    query = jobs.maintain_current_counts(
        jobs.line_stream(spark, landing, spark.createDataFrame([], SCHEMA).schema, 1),
        lambda: spark.createDataFrame(next(listed), "file_id bigint, file_name string, uploaded_at timestamp"),
        os.path.join(run, "state"), os.path.join(run, "current"), os.path.join(run, "ck"),
    )
    query.processAllAvailable()
    query.stop()
    got = jobs.read_current_counts(spark, os.path.join(run, "current"))
    assert sorted((r.file_id, r.line_no) for r in got.collect()) == [(1, 1), (1, 2), (2, 1), (3, 1)]


def test_lateness_does_not_depend_on_the_time_zone(spark):
    line = spark.sql("select '2026-06-01' as count_date, 'W1' as location, timestamp'2026-06-14 20:00:00Z' as loaded_at")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert not line.select(jobs.late_condition(14)).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
