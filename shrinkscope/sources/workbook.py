"""Reading uploaded ``.xlsx`` workbooks into count lines.

A workbook is a zip of XML parts.  The first sheet is read with the first
row as header; values are bound to the required columns by header name, as
for CSV uploads, and kept as text.  Cells may be shared strings, inline
strings, numbers, booleans or dates (a number in a date style or an ISO
date, written ``yyyy-MM-dd``); missing cells are null.  A workbook that
cannot be read is reported, and the others are read all the same.

One workbook cannot be split, so each is parsed by one task, but
workbooks are parsed in parallel: the input has one row per workbook and
parsing runs in ``mapInPandas`` over Arrow batches.  A sheet is read and passed
on piece by piece, so a very long one needs no more memory than a short one
beyond the workbook itself and its shared texts.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkscope.sources.csv_uploads import OPTIONAL_COLUMNS
from shrinkscope.sources.tables import REQUIRED_COLUMNS

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}

# Built-in number formats that display dates.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 22}
_EPOCH, _EPOCH_1904 = dt.datetime(1899, 12, 30), dt.datetime(1904, 1, 1)

# What a workbook that is cut off, damaged or no workbook at all can raise.
_DAMAGE = (
    zipfile.BadZipFile, zlib.error, EOFError, KeyError, IndexError, ValueError, AttributeError,
    OverflowError, NotImplementedError, RuntimeError, ElementTree.ParseError,
)
UNREADABLE = "unreadable workbook"

OUTPUT_SCHEMA = (
    "file_id long, file_name string, line_no int, "
    + ", ".join(f"{c} string" for c in (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS))
    + ", missing string, found string"
)

# Lines that are passed on together.
_LINES_PER_BATCH = 10_000


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    return [_text(si) for si in _elements(z, "xl/sharedStrings.xml", "si")]


def _elements(z: zipfile.ZipFile, part: str, name: str) -> Iterator[ElementTree.Element]:
    """Elements of one kind in a part, each forgotten after its use."""
    above, tag = [], f"{{{_NS['m']}}}{name}"
    with z.open(part) as stream:
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start":
                above.append(element)
                continue
            above.pop()
            if element.tag == tag:
                yield element
                above[-1].clear()


def _text(node) -> str:
    """Plain or formatted text: its own part and its runs, without phonetic hints."""
    return "".join(t.text or "" for t in [*node.findall("m:t", _NS), *node.findall("m:r/m:t", _NS)])


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ElementTree.fromstring(z.read("xl/styles.xml"))
    custom = {
        int(f.get("numFmtId")): f.get("formatCode", "")
        for f in root.findall("m:numFmts/m:numFmt", _NS)
    }
    dated = set()
    xfs = root.find("m:cellXfs", _NS)
    for i, xf in enumerate(xfs.findall("m:xf", _NS) if xfs is not None else []):
        fmt = int(xf.get("numFmtId", "0"))
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", custom.get(fmt, "")).lower()
        if fmt in _DATE_FORMAT_IDS or ("d" in code and "y" in code):
            dated.add(i)
    return dated


def _epoch(book) -> dt.datetime:
    """Day 0 of the workbook's date numbers."""
    properties = book.find("m:workbookPr", _NS)
    from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
    return _EPOCH_1904 if from_1904 else _EPOCH


def _first_sheet_path(z: zipfile.ZipFile, book) -> str:
    first = book.find("m:sheets/m:sheet", _NS)
    rel_id = first.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    return "xl/worksheets/sheet1.xml"


def _cell_text(cell, strings: list[str], dated: set[int], epoch: dt.datetime) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find("m:is", _NS)
        return (_text(node) or None) if node is not None else None
    value = cell.find("m:v", _NS)
    if value is None or value.text is None:
        return None
    raw = value.text
    if kind == "s":
        return strings[int(raw)] or None
    if kind == "b":
        return "TRUE" if raw == "1" else "FALSE"
    if kind in ("str", "e"):
        return raw or None
    if kind == "d":
        return raw[:10]
    if int(cell.get("s", "0")) in dated:
        return (epoch + dt.timedelta(days=float(raw))).date().isoformat()
    number = float(raw)
    return str(int(number)) if number.is_integer() else raw


def first_sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Rows of the first sheet as lists of cell text (gaps filled with null), one at a time."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        dated = _date_styles(z)
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        epoch = _epoch(book)
        for row in _elements(z, _first_sheet_path(z, book), "row"):
            cells = {}
            for pos, cell in enumerate(row.findall("m:c", _NS)):
                ref = cell.get("r")
                cells[_column_index(ref) if ref else pos] = _cell_text(cell, strings, dated, epoch)
            width = max(cells) + 1 if cells else 0
            yield [cells.get(i) for i in range(width)]


_OUTPUT_COLUMNS = [f.split(" ")[0] for f in OUTPUT_SCHEMA.split(", ")]


def _frame(records: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(records, columns=_OUTPUT_COLUMNS)
    text = {c: object for c in _OUTPUT_COLUMNS if c not in ("file_id", "line_no")}
    frame = frame.astype(text)
    frame["file_id"] = pd.array(frame["file_id"], dtype="Int64")
    frame["line_no"] = pd.array(frame["line_no"], dtype="Int32")
    return frame.where(frame.notna(), None)


def _parse_one(content: bytes | None) -> Iterator[dict]:
    """The data lines of one workbook, or one record saying what is missing."""
    content = bytes(content or b"")
    try:  # A first reading finds damage anywhere in the sheet before any line is passed on.
        header = None
        for row in first_sheet_rows(content):
            header = row if header is None else header
    except _DAMAGE:
        yield {"missing": UNREADABLE}
        return
    header = header or []
    missing = [n for n in REQUIRED_COLUMNS if n not in header]
    if missing:
        yield {"missing": ", ".join(missing), "found": ", ".join(n for n in header if n is not None)}
        return
    index = {n: header.index(n) for n in (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS) if n in header}
    filled = (row for row in islice(first_sheet_rows(content), 1, None) if any(v is not None for v in row))
    for line_no, row in enumerate(filled, 1):
        yield {"line_no": line_no, **{n: row[i] for n, i in index.items() if i < len(row)}}


def _parse_batches(batches):
    for batch in batches:
        for file_id, file_name, content in batch.itertuples(index=False):
            upload = {"file_id": None if pd.isna(file_id) else int(file_id), "file_name": file_name}
            records = _parse_one(content)
            while some := list(islice(records, _LINES_PER_BATCH)):
                yield _frame([{**upload, **record} for record in some])


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Parse workbook uploads given as ``file_id``, ``file_name`` and ``body``, whatever their names end in.

    One row per data line of each valid workbook; one that lacks a required
    column or cannot be read gives one row with ``missing`` saying so, the names
    ``found`` and no line number.
    """
    columns = files.select(F.col("file_id").cast("long"), "file_name", "body")
    return columns.mapInPandas(_parse_batches, OUTPUT_SCHEMA)


def workbook_lines(files: DataFrame) -> DataFrame:
    """Count lines read from valid workbooks (text values, header-bound)."""
    return parse_workbooks(files).where(F.col("missing").isNull()).drop("missing", "found")
