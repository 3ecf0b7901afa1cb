"""Scalar column functions. All are built-in Spark expressions, so they stay in generated code."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rate of the platform fee taken from each customer's monthly spend.
FEE_RATE = Decimal("0.1")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(end, start) -> Column:
    """Whole days from ``start`` to ``end``; NULL if either is NULL; negative values are kept."""
    return F.datediff(_col(end), _col(start))


def month_label(date) -> Column:
    """Year and month of a date as ``yyyy-MM`` (``MM`` is the month; ``mm`` would be minutes)."""
    return F.date_format(_col(date), "yyyy-MM")


def greatest_of(*columns) -> Column:
    """Largest non-NULL value of the columns (NULL only if all are NULL)."""
    return F.greatest(*[_col(c) for c in columns])


def stamp_load_time(run_ts: dt.datetime | str) -> Column:
    """One fixed load timestamp per run, as a zone-free timestamp."""
    text = run_ts if isinstance(run_ts, str) else run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def multiply_decimal(value, rate: Decimal) -> Column:
    """Exact decimal product (a Python float would turn the result into a double)."""
    return _col(value) * F.lit(rate)


def round_half_up(value, scale: int) -> Column:
    """Round halves away from zero, as a decimal ``round`` does (``bround`` rounds to even)."""
    return F.round(_col(value), scale)


def fee_of(money, rate: Decimal = FEE_RATE) -> Column:
    """Platform fee: ``rate`` times the money, rounded once to a whole number, half away from zero."""
    return round_half_up(multiply_decimal(money, rate), 0).cast("bigint")
