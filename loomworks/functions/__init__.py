"""Column expressions shared by the jobs: dates, rounding, flags and text normal forms."""

from loomworks.functions.scalar import (
    days_between,
    fee_of,
    greatest_of,
    month_label,
    multiply_decimal,
    round_half_up,
    stamp_load_time,
)

__all__ = [
    "days_between",
    "fee_of",
    "greatest_of",
    "month_label",
    "multiply_decimal",
    "round_half_up",
    "stamp_load_time",
]
