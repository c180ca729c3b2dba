"""Large CSV sheets read in byte ranges: the rows are the same wherever the borders fall."""

from __future__ import annotations

import csv
import io

import pytest

from shrinkscope.sources.csv_history import read_csv_history, rejected_csv_history, split_text
from shrinkscope.sources.tables import REQUIRED_COLUMNS

COLUMNS = [*REQUIRED_COLUMNS, "notes"]
# Made-up values with quotes, commas and line breaks wherever they can stand.
VALUES = ['9" tray', 'a,"b"', '"', '""', "two\nlines", '\n\n"x"\n', ' pad ', 'é",\n"é', None, "NA", 'end"', '"\n', ",", "\r\n", "plain"]


def written(value: str | None) -> str:
    quoted = value and (any(c in value for c in ",\r\n") or value[0] == '"')
    return '"' + value.replace('"', '""') + '"' if quoted else value or ""


@pytest.fixture
def sheets(tmp_path):
    rows = [[VALUES[(i * 7 + k * (i + 1)) % len(VALUES)] for k in range(9)] for i in range(24)]
    order = [*COLUMNS[::-1], "Shelf"]
    lines = [",".join([*(written(v) for v in row[::-1]), "7"]) for row in rows[:12]]
    (tmp_path / "first.csv").write_text("\n".join(['﻿notes,' + ",".join(order[1:]), *lines]), newline="")
    lines = [",".join(map(written, row)) for row in rows[12:]]
    (tmp_path / "second.csv").write_text("\r\n".join([",".join(COLUMNS), "", *lines, ""]), newline="")
    (tmp_path / "third.csv").write_text("SKU,sku\n1,2\n")
    (tmp_path / "empty.csv").write_text("")
    return str(tmp_path), rows


@pytest.mark.parametrize("size", ["40", "1000", "128MB"])
def test_rows_are_the_same_for_any_range_size(spark, sheets, size):
    path, rows = sheets
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    for name in names:
        spark.conf.set(name, size)
    try:
        got = [tuple(r)[:9] for r in read_csv_history(spark, path).collect()]
        rejected = [tuple(r) for r in rejected_csv_history(spark, path).collect()]
    finally:
        for name, value in zip(names, before, strict=True):
            spark.conf.set(name, value)
    assert sorted(got, key=repr) == sorted(map(tuple, rows), key=repr)
    assert [r[0] for r in rejected] == ["third.csv"] and rejected[0][2] == "SKU, sku"


def test_lines_are_cut_as_a_csv_reader_does():
    text = 'a,"b\n""c""",d\n"x\n\ny"\nbare "quote\n"tail"'
    lines, is_open = split_text(text)
    assert not is_open and [next(csv.reader(io.StringIO(line))) for line in lines] == list(csv.reader(io.StringIO(text)))
    assert split_text('a\nb,"c\nd') == (["a", 'b,"c\nd'], True)
    assert split_text("") == ([""], False)


def test_lines_are_cut_once_and_not_dealt_by_sheet(spark, sheets):
    plan = read_csv_history(spark, sheets[0])._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
