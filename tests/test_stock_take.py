"""The nightly run over small made-up uploads, stopped and repeated."""

from __future__ import annotations

import datetime as dt

import pytest

from shrinkscope.operators.enrich import enrich
from shrinkscope.operators.scorecard import location_scorecard
from shrinkscope.operators.stock_take import LANDED, LINE_COLUMNS, UPLOADS, refresh
from shrinkscope.session import shared_folder
from shrinkscope.sources.runs import Run, committed_runs
from shrinkscope.sources.tables import REQUIRED_COLUMNS
from tests.test_workbook_reader import tiny_workbook

HEADER = ",".join(REQUIRED_COLUMNS)


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, n, tzinfo=dt.timezone.utc)


def line(file_id: int, no: int, shop: str | None, counted: str) -> tuple:
    return file_id, no, "s", "Rump", "Beef", shop, "10", counted, "2.5", "2026-01-01", None


@pytest.fixture
def tables(spark):
    old = [line(1, 1, "A", "9"), line(1, 1, "A", "9"), line(1, 2, "B", "10"), line(2, 1, "A", "1"), line(3, 1, "Z", "1"), line(4, 1, None, "3")]
    landed = spark.createDataFrame([(*r, None) for r in old], LANDED)
    # Upload 5 corrects 1; 6 is equally new but rejected; 7 has no lines; 3 isn't listed.
    files = [(1, "a.csv", day(1)), (2, "b.csv", day(2)), (4, "d.csv", day(2)), (5, "a.csv", day(3)), (6, "b.csv", day(9)), (7, "b.csv", day(8))]
    bodies = {5: HEADER + "\ns,Rump,Beef,A,10,4,2.5,2026-01-01\n", 6: "sku,Shop\n1,2\n", 7: HEADER + "\n"}
    sheets = [(i, name, at, bodies[i]) for i, name, at in files if i in bodies]
    books = [(8, "e.xlsx", day(1), bytearray(tiny_workbook())), (9, "b.csv", day(9), bytearray(b"no workbook"))]
    return (
        landed, spark.createDataFrame(files, UPLOADS), spark.createDataFrame(sheets, UPLOADS + ", body string"),
        spark.createDataFrame(books, UPLOADS + ", body binary"),
    )


def test_a_night_counts_as_a_whole_or_not_at_all(spark, tables, monkeypatch):
    store = shared_folder(spark, "stock_take")
    current = [line(5, 1, "A", "4"), line(2, 1, "A", "1"), line(4, 1, None, "3")]
    current += [(8, 1, "S-1", "Rump", None, "Old Town", "12", "10.5", "9.75", "2026-01-01", None)]
    want = sorted(map(tuple, location_scorecard(enrich(spark.createDataFrame(current, LANDED.rsplit(",", 1)[0]))).collect()))

    write = Run.write
    for last in ("parsed_workbooks", "landed", "quarantined", "uploads", "current", "scores"):
        def stop(run, table, df, last=last):
            written = write(run, table, df)
            if table == last:
                raise InterruptedError(table)
            return written

        monkeypatch.setattr(Run, "write", stop)
        with pytest.raises(InterruptedError):
            refresh(spark, store, *tables)
        assert committed_runs(spark, store) == []
    monkeypatch.setattr(Run, "write", write)

    for night in (1, 2):
        assert sorted(map(tuple, refresh(spark, store, *tables).collect())) == want
        assert len(committed_runs(spark, store)) == night
        run = Run(spark, store)
        landed = run.committed("landed", LANDED).select(*LINE_COLUMNS)
        assert sorted(map(tuple, landed.collect())) == [current[0], current[3]]
        bad = run.committed("quarantined", "file_id long, missing_names string, found_names string").collect()
        assert {r.file_id: r.found_names for r in bad} == {6: "sku, Shop", 9: None} and len(bad) == 2
