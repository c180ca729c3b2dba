"""Formatting figures and naming columns for people reading reports.

Money is written with a dollar sign and thousands separators (a loss reads
``$-12.50``), percentages with a percent sign and counts with separators.
All formatting rounds half to even on the exact binary value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str, decimals: int = 2) -> Column:
    """``$1,234.50``; negatives read ``$-12.50``."""
    return F.concat(F.lit("$"), F.format_number(_as_col(c), decimals))


def percent(c: Column | str, decimals: int = 1) -> Column:
    """``12.5%``."""
    return F.concat(F.format_number(_as_col(c), decimals), F.lit("%"))


def count_text(c: Column | str) -> Column:
    """``12,345``."""
    return F.format_number(_as_col(c), 0)


def report_labels(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Rename a report's columns for readers; ``labels`` maps names to headings, others stay."""
    return df.withColumnsRenamed({k: v for k, v in labels.items() if k in df.columns})
