"""Reading the numbers and dates of count sheets, which arrive as text.

Sheets are typed by hand, so quantities and costs come in as text such as
``12``, ``3.45`` or `` 7 `` but also ``n/a``, ``$12.50``, ``1,200`` or
``12d``.  Only plain decimal numbers are read; anything else becomes null
and the line stays in the table.  Spark's own string-to-double cast is too
lenient for this (it accepts ``NaN``, ``Infinity`` and Java suffixes such as
``12d``), so text is first checked against a decimal-number pattern and only
then cast.  All of it runs as JVM expressions inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent,
# surrounded by optional white space: 12, -3.5, .5, 1e3, " 7 ".
DECIMAL_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# ISO day, optionally followed by a time of day that is dropped.
ISO_DAY = r"^\s*(\d{4}-\d{2}-\d{2})(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?\s*$"

# Day-first day as written on some sheets: dd/MM/yyyy (day, month, year captured).
DAY_FIRST = r"^\s*(\d{2})/(\d{2})/(\d{4})\s*$"

_INF = float("inf")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_value(text: Column | str) -> Column:
    """Double value of trimmed decimal text; null for anything else (may be infinite)."""
    t = _as_col(text)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def finite(value: Column | str) -> Column:
    """The value when finite; null for values too large for a double (``1e400``)."""
    v = _as_col(value)
    return F.when(F.abs(v) < F.lit(_INF), v)


def parse_number(text: Column | str) -> Column:
    """Double value of trimmed decimal text; null for anything else, always finite.

    In wide projections prefer :func:`decimal_value` then :func:`finite` in
    two steps, so the pattern check and the cast run once per value.
    """
    return finite(decimal_value(text))


def parse_count_date(text: Column | str) -> Column:
    """Date of a count written ``yyyy-MM-dd`` (time dropped) or ``dd/MM/yyyy``.

    The shape is checked with a pattern and day-first text is rewritten as
    ``yyyy-MM-dd``; Spark's own string-to-date cast then rejects days that
    do not exist (``31/02/2025``).  ``TBC``, empty and other text is null.
    """
    t = _as_col(text)
    iso = F.regexp_extract(t, ISO_DAY, 1)
    day_first = F.regexp_replace(t, DAY_FIRST, "$3-$2-$1")
    day = F.when(iso != F.lit(""), iso).when(t.rlike(DAY_FIRST), day_first)
    return day.try_cast("date")
