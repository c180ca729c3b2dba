"""Measure expressions used by several reports.

These encode the small arithmetic conventions every report shares: an
empty sum is zero, a percentage of zero is zero, status grades are read
from the unrounded percentage, and displayed or published figures round
half to even on the exact binary value of the double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grade thresholds (percent of stock value lost) and their reader actions.
DEFAULT_AMBER = 3.0
DEFAULT_RED = 5.0
STATUS_ACTIONS = {"green": "On target", "amber": "Watch", "red": "Investigate"}

# Trend classes of a loss series and the order reports list them in.
TREND_ORDER = ("worsening", "stable", "improving")

# A change in loss is "stable" when it is under this share of the first
# period's loss (at least of 1) or under this absolute amount.
STABLE_RELATIVE = 0.01
STABLE_ABSOLUTE = 5.0


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum0(c: Column | str) -> Column:
    """Sum that skips nulls and is 0.0 when nothing is summed."""
    return F.coalesce(F.sum(_as_col(c)), F.lit(0.0))


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator * 100``; 0 when either is null or the denominator is 0."""
    ratio = F.try_divide(_as_col(numerator), _as_col(denominator))
    return F.coalesce(ratio * F.lit(100.0), F.lit(0.0))


# Sums of decimals are exact in any order, but hold no double from 1e29.  Values from
# 2**60 are therefore divided by a power of 2**SCALE_BITS first and added up apart.
SCALE_BITS = 30
_LARGE = 2.0**60
_INFINITE = 42  # the scale of infinite products


def scale_of(c: Column | str) -> Column:
    """The scale at which a value can be added exactly: 0 below 2**60, and for null."""
    size = F.abs(_as_col(c))
    steps = (F.least(F.log2(size), F.lit(SCALE_BITS * (_INFINITE + 1.0))) - SCALE_BITS) / SCALE_BITS
    return F.when(size >= F.lit(_LARGE), F.floor(steps).cast("int")).otherwise(F.lit(0))


def at_scale(c: Column | str, scale: Column) -> Column:
    """A value divided by its scale's power of two, as a decimal of nine places."""
    v = _as_col(c)
    large = F.when(scale >= F.lit(_INFINITE), F.signum(v) * F.lit(2.0**SCALE_BITS)).otherwise(
        v * F.pow(F.lit(2.0), F.lit(-SCALE_BITS) * scale)
    )
    return F.when(scale == F.lit(0), v).otherwise(large).cast("decimal(38,9)")


def from_scale(total: Column, scale: Column) -> Column:
    """The double that a total at some scale stands for."""
    return total.cast("double") * F.pow(F.lit(2.0), F.lit(SCALE_BITS) * scale)


def whole(c: Column | str) -> Column:
    """Truncated toward zero; beyond the range of long integers, its end."""
    v = _as_col(c)
    return (
        F.when(v >= F.lit(2.0**63), F.lit((1 << 63) - 1))
        .when(v <= F.lit(-(2.0**63)), F.lit(-(1 << 63)))
        .otherwise(v.cast("long"))
    )


def status_band(
    pct_col: Column | str, amber: float = DEFAULT_AMBER, red: float = DEFAULT_RED
) -> Column:
    """``red`` at or above ``red``, ``amber`` at or above ``amber``, else ``green``."""
    p = _as_col(pct_col)
    return (
        F.when(p >= F.lit(red), F.lit("red"))
        .when(p >= F.lit(amber), F.lit("amber"))
        .otherwise(F.lit("green"))
    )


def status_action(status: Column | str) -> Column:
    """Reader action for a status grade."""
    s = _as_col(status)
    expr = None
    for grade, action in STATUS_ACTIONS.items():
        expr = (F.when if expr is None else expr.when)(s == F.lit(grade), F.lit(action))
    return expr


def trend_class(first: Column | str, change: Column | str) -> Column:
    """Classify a loss series from its first value and its end-to-end change."""
    f, c = _as_col(first), _as_col(change)
    stable = (F.abs(c) < F.lit(STABLE_RELATIVE) * F.greatest(F.lit(1.0), F.abs(f))) | (
        F.abs(c) < F.lit(STABLE_ABSOLUTE)
    )
    return (
        F.when(stable, F.lit("stable"))
        .when(c < F.lit(0.0), F.lit("worsening"))
        .otherwise(F.lit("improving"))
    )


def trend_rank(trend: Column | str) -> Column:
    """Sort position of a trend class: worsening, stable, improving."""
    t = _as_col(trend)
    return (
        F.when(t == F.lit(TREND_ORDER[0]), F.lit(0))
        .when(t == F.lit(TREND_ORDER[1]), F.lit(1))
        .otherwise(F.lit(2))
    )


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even on the exact binary value.

    ``format_number`` rounds the exact binary value half to even (2.675 is
    stored just below 2.675 and gives 2.67), whereas ``round`` and
    ``bround`` work from the shortest decimal spelling and give 2.68.
    """
    text = F.regexp_replace(F.format_number(_as_col(c), digits), ",", "")
    return text.try_cast("double")


def whole_dollars(c: Column | str) -> Column:
    """``$`` and the absolute amount in whole dollars with thousands separators."""
    return F.concat(F.lit("$"), F.format_number(F.abs(_as_col(c)), 0))


def loss_path(series: Column | str, separator: str = " → ") -> Column:
    """Readable loss path of a series, e.g. ``$50 → $0 → $1,400``."""
    return F.array_join(F.transform(_as_col(series), whole_dollars), separator)
