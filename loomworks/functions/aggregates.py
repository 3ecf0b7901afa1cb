"""Aggregate expressions of the customer report, one per metric."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loomworks.functions.scalar import fee_of, round_half_up

# Report column for each of the four statuses counted (exact match: case and spaces matter).
STATUS_COLUMNS = {
    "count_order_created": "created",
    "count_order_in_progress": "in progress",
    "count_order_delivery": "delivery",
    "count_order_done": "done",
}


def customer_spend(price: str = "product_price") -> Column:
    """Sum of prices over orders of every status."""
    return F.sum(price)


def platform_fee(money: Column | str) -> Column:
    """10% of the spend, rounded once to a whole number, half away from zero."""
    return fee_of(money)


def order_count() -> Column:
    """Orders (facts) in the group; facts are unique, so no distinct is needed."""
    return F.count(F.lit(1))


def average_price(money: Column | str, count: Column | str) -> Column:
    """Money over count, rounded half up to cents. Money must keep its own scale (a
    ``decimal(25,2)`` sum): dividing keeps 15 decimals, so the cents round only once."""
    m = F.col(money) if isinstance(money, str) else money
    n = F.col(count) if isinstance(count, str) else count
    return round_half_up(m / n, 2)


def median_completion_days(days: str = "days") -> Column:
    """Exact interpolated median of completion days; NULLs skipped, NULL if none.

    Spark's percentile buffer counts each distinct value, so memory follows the number of distinct
    durations, not the number of orders.
    """
    return F.median(days)


def status_counts(status: str = "order_status") -> list[Column]:
    """One count per known status; a NULL or unknown status counts in none of them."""
    s = F.col(status)
    return [F.count_if(s == F.lit(value)).alias(name) for name, value in STATUS_COLUMNS.items()]


def not_done_count(status: str = "order_status") -> Column:
    """Orders whose status is known and not exactly 'done' (unknown statuses count, NULL does not)."""
    return F.count_if(F.col(status) != F.lit("done"))
