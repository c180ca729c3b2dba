"""Lines that arrive again are found by their packed numbers, in one table and across batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from shrinkscope.operators.uploads import dedupe_lines, line_blocks
from shrinkscope.streaming.jobs import _Landing, _Parts, _read_batches


def made_up_lines(spark, *uploads):
    """Lines made up for these tests: for each upload its id and its first and last line number."""
    rows = [(i, n, f"{i}/{n}") for i, first, last in uploads for n in range(first, last + 1)]
    return spark.createDataFrame(rows, "file_id long, line_no int, notes string")


def test_an_upload_takes_few_rows_to_find_repeats(spark):
    lines = made_up_lines(spark, (1, 1, 250), (2, 1, 130), (2, 60, 60))
    blocks = line_blocks(lines.coalesce(1))
    assert blocks.count() == 8
    assert [r.file_id for r in blocks.where("rows > bit_count(seen)").collect()] == [2]
    assert dedupe_lines(lines).count() == 380


def test_each_line_lands_once_over_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(_Parts, "MERGE_AFTER", 2)
    landing = _Landing(f"{tmp_path}/lines", f"{tmp_path}/seen")
    batches = [[(1, 1, 70)], [(1, 60, 130), (2, 1, 3)], [(3, 1, 2), (3, 2, 2)], [(1, 1, 5)], [(2, 2, 4)], [(1, 129, 131)]]
    for number, uploads in enumerate(batches):
        for _ in range(1 + (number == 3)):  # one batch is replayed
            landing(made_up_lines(spark, *uploads), number)
    got = _read_batches(spark, f"{tmp_path}/lines")
    counts = got.groupBy("file_id").agg(F.count("*").alias("n"), F.countDistinct("line_no").alias("different"))
    assert {tuple(r) for r in counts.collect()} == {(1, 131, 131), (2, 4, 4), (3, 2, 2)}
    assert got.where("notes <> concat(file_id, '/', line_no)").count() == 0
    assert len(list((tmp_path / "seen" / "merged").iterdir())) > 0
