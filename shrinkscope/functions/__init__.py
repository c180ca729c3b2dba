"""Column expressions shared by the operators: text parsing and measures."""

from shrinkscope.functions.measures import (
    loss_path,
    pct,
    round_half_even,
    status_action,
    status_band,
    sum0,
    trend_class,
)
from shrinkscope.functions.parsing import decimal_value, finite, parse_count_date, parse_number

__all__ = [
    "decimal_value",
    "finite",
    "loss_path",
    "parse_count_date",
    "parse_number",
    "pct",
    "round_half_even",
    "status_action",
    "status_band",
    "sum0",
    "trend_class",
]
