"""Reading CSV count sheets of any size with many tasks per sheet.

A line break inside a quoted field doesn't end a count line, and whether a break is
quoted depends on everything before it.  Each byte range of a sheet is therefore
followed twice, once as if it began outside a quoted field and once as if it
began inside.  One pass over these answers, a row for each range, tells how each
range truly begins; then all ranges are cut into count lines at the same time.

Fields follow the dialect of :mod:`shrinkscope.sources.csv_uploads`: a quote opens a
field only as its first character, so ``9" tray`` is plain text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shrinkscope.session import keep
from shrinkscope.sources.csv_uploads import OPTIONAL_COLUMNS, missing_names, split_fields
from shrinkscope.sources.tables import REQUIRED_COLUMNS

# A quoted field; its last quote is missing where the text ends inside it.
_QUOTED = re.compile(r'(?:^|(?<=[,\n]))"(?:[^"]++|"")*+("?)')

# Which part of a count line a piece of text is.
_END, _WHOLE, _BEGINNING = -1, 0, 1


def split_text(text: str) -> tuple[list[str], bool]:
    """Cut text that begins with a count line at the unquoted line breaks; also whether it ends inside a quoted field."""
    lines, at, unfinished, is_open = [], 0, "", False
    for field in _QUOTED.finditer(text):
        is_open = not field[1]
        if "\n" in field[0]:
            first, *more = text[at : field.start()].split("\n")
            if more:
                lines += [unfinished + first, *more[:-1]]
                first, unfinished = more[-1], ""
            unfinished += first + field[0]
            at = field.end()
    first, *more = text[at:].split("\n")
    return [*lines, unfinished + first, *more], is_open


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Runs of physical lines of one byte range: the range and their text."""
    for batch in batches:
        file, start, lines = batch.columns
        n = len(lines)
        same = pc.and_(pc.equal(file[1:], file[:-1]), pc.equal(start[1:], start[:-1])) if n else []
        borders = [0, *(np.flatnonzero(~np.asarray(same, bool)) + 1).tolist(), n]
        for at, end in pairwise(borders):
            if end > at:
                yield (file[at].as_py(), start[at].as_py()), lines[at:end]


def _ends_inside(line: str, inside: bool) -> bool:
    """Does a physical line end inside a quoted field, given whether it begins inside one?"""
    return split_text('"' + line if inside else line)[1]


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each range: does it end inside a quoted field if it begins outside, and if it begins inside one?"""
    for (file, start), runs in groupby(_ranges(batches), key=lambda r: r[0]):
        ends = [False, True]
        for _, lines in runs:
            for line in lines.to_pylist():
                known = {inside: _ends_inside(line, inside) for inside in set(ends)}
                ends = [known[inside] for inside in ends]
        yield pa.RecordBatch.from_pylist([{"file": file, "start": start, "from_outside": ends[0], "from_inside": ends[1]}])


def _turns(lines: DataFrame) -> dict[str, list[int]]:
    """By sheet, the ranges (their starts) that end inside a quoted field but begin outside, or the other way round.

    Few do.  Lines without a quote change nothing, so only the others are looked at.
    """
    quoted = lines.where(F.contains("value", F.lit('"')))
    followed = quoted.mapInArrow(_follow, "file string, start long, from_outside boolean, from_inside boolean")
    in_order = F.array_sort(F.collect_list(F.struct("start", "from_outside", "from_inside")))
    begin = F.struct(F.lit(False).alias("inside"), F.array().cast("array<bigint>").alias("starts"))

    def walk(so_far: Column, r: Column) -> Column:
        inside = F.when(so_far["inside"], r["from_inside"]).otherwise(r["from_outside"])
        turned = F.when(inside != so_far["inside"], F.array_append(so_far["starts"], r["start"]))
        return F.struct(inside.alias("inside"), F.coalesce(turned, so_far["starts"]).alias("starts"))

    sheets = followed.groupBy("file").agg(in_order.alias("ranges"))
    turns = sheets.select("file", F.aggregate("ranges", begin, walk)["starts"].alias("starts"))
    return {r.file: r.starts for r in turns.where(F.size("starts") > 0).collect()}


def _cut(lines: DataFrame) -> DataFrame:
    """Count lines (file, start, part, is_first, line); those that cross a range border come in parts.

    Most physical lines are count lines and are handed on as they come; only those
    with a quote are looked into.
    """
    turns = _turns(lines)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, runs in groupby(_ranges(batches), key=lambda r: r[0]):
            file, start = key
            inside = bisect_left(turns.get(file, []), start) % 2 == 1
            part, unfinished, begins_sheet, is_header = _END if inside else _WHOLE, [], start == 0, False
            for _, values in runs:
                alone, since = np.ones(len(values), bool), 0
                for i in np.flatnonzero(pc.match_substring(values, '"')).tolist():
                    was_inside, inside = inside, _ends_inside(values[i].as_py(), inside)
                    if inside and not was_inside:
                        since, is_header = i, begins_sheet and i == 0
                    elif was_inside and not inside:
                        alone[since : i + 1] = False
                        unfinished += values[since : i + 1].to_pylist()
                        yield _batch(key, part, is_header, pa.array(["\n".join(unfinished)]))
                        part, unfinished = _WHOLE, []
                if inside:
                    alone[since:] = False
                    unfinished += values[since:].to_pylist()
                yield _batch(key, _WHOLE, begins_sheet and bool(alone[0]), values.filter(pa.array(alone)))
                begins_sheet = False
            if inside:
                yield _batch(key, part or _BEGINNING, is_header, pa.array(["\n".join(unfinished)]))

    return lines.mapInArrow(cut, "file string, start long, part int, is_first boolean, line string")


def _batch(key: tuple[str, int], part: int, is_first: bool, lines: pa.Array) -> pa.RecordBatch:
    """Rows of one range, of which only the first can be the sheet's first count line."""
    n = len(lines)
    first = np.zeros(n, bool)
    first[:1] = is_first
    columns = [pa.repeat(pa.scalar(key[0], pa.string()), n), pa.repeat(pa.scalar(key[1], pa.int64()), n), pa.repeat(pa.scalar(part, pa.int32()), n), pa.array(first), lines]
    return pa.RecordBatch.from_arrays(columns, ["file", "start", "part", "is_first", "line"])


def _joined(parts: DataFrame) -> DataFrame:
    """Put lines that cross range borders together again: at most two parts for each range."""
    in_order = Window.partitionBy("file").orderBy("start", "part")
    numbered = parts.withColumn("number", F.count_if(F.col("part") == _BEGINNING).over(in_order))
    pieces = F.array_sort(F.collect_list(F.struct("start", "part", "line")))
    joined = numbered.groupBy("file", "number").agg(F.max("is_first").alias("is_first"), pieces.alias("pieces"))
    return joined.select("file", "is_first", F.array_join(F.transform("pieces", lambda p: p["line"]), "\n").alias("line"))


def _sheets(spark: SparkSession, paths: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """The fields of all count lines by file, and each file's header.

    Count lines are kept once they are cut, so that headers and lines in parts are found without cutting again.
    """
    text = spark.read.option("lineSep", "\n").text(paths)
    lines = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    cut = keep(_cut(lines), "csv_lines")
    whole = cut.where(F.col("part") == _WHOLE).select("file", "is_first", "line")
    lines = whole.unionByName(_joined(cut.where(F.col("part") != _WHOLE)))
    line = F.col("line")
    plain = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    fields = lines.select("file", "is_first", F.when(F.col("is_first"), F.ltrim(plain, F.lit("﻿"))).otherwise(plain).alias("line"))
    fields = fields.where("line <> ''").select("file", "is_first", split_fields(F.col("line")).alias("fields"))
    headers = fields.where("is_first").select("file", F.col("fields").alias("header"))
    return fields.where("not is_first").drop("is_first"), headers


def read_csv_history(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Count lines of all CSV sheets under ``paths``, each sheet read by as many tasks as it has byte ranges.

    Columns: the eight required ones and ``notes``, bound by each sheet's own header,
    as text exactly as written, empty fields being null; and ``source_label``, the
    file's name.  Blank lines are no count lines.  Sheets whose header lacks a
    required name are left out; ``rejected_csv_history`` lists them.  A sheet's range
    size is ``spark.sql.files.maxPartitionBytes``.
    """
    lines, headers = _sheets(spark, paths)
    names = (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)
    places = [F.nullif(F.array_position("header", F.lit(name)), F.lit(0)).cast("int").alias(f"_{name}") for name in names]
    valid = headers.where(F.size(missing_names(F.col("header"))) == 0).select("file", *places)
    bound = lines.join(F.broadcast(valid), "file")
    values = [F.try_element_at("fields", F.col(f"_{name}")).alias(name) for name in names]
    return bound.select(*values, F.element_at(F.split("file", "/"), -1).alias("source_label"))


def rejected_csv_history(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Sheets under ``paths`` that lack required columns: source_label, missing_names and found_names."""
    _, headers = _sheets(spark, paths)
    missing = missing_names(F.col("header"))
    return headers.where(F.size(missing) > 0).select(
        F.element_at(F.split("file", "/"), -1).alias("source_label"),
        F.array_join(missing, ", ").alias("missing_names"), F.array_join("header", ", ").alias("found_names"),
    )
