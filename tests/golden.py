"""A two-batch marketplace small enough to check by hand.

Customers Ann, Bob and Cy; craftsmen Kim and Lee; products Mug (ceramics, 25.00), Ring (jewelry,
45.00) and Scarf (textile, 100.00). Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from loomworks.schemas import SOURCE_SCHEMAS
from loomworks.sources.tables import SourceTables

D = dt.date
PEOPLE = {
    "Ann": ("Ann", "1 Elm Street", D(1990, 1, 1), "ann@example.com"),
    "Bob": ("Bob", "2 Oak Street", D(1985, 5, 5), "bob@example.com"),
    "Cy": ("Cy", "3 Ash Street", D(1970, 7, 7), "cy@example.com"),
    "Kim": ("Kim", "4 Kiln Lane", D(1960, 1, 1), "kim@example.com"),
    "Lee": ("Lee", "5 Loom Lane", D(1965, 2, 2), "lee@example.com"),
}
GOODS = {
    "Mug": ("Mug", "Glazed stoneware mug", "ceramics", Decimal("25.00")),
    "Ring": ("Ring", "Silver ring", "jewelry", Decimal("45.00")),
    "Scarf": ("Scarf", "Wool scarf", "textile", Decimal("100.00")),
}
# Source ids: each layout numbers people and products its own way.
WIDE_IDS = {"Ann": 1, "Bob": 2, "Kim": 11, "Lee": 12, "Mug": 21}
CAT_IDS = {"Lee": 31, "Scarf": 41, "Ann": 35}
NORM_IDS = {"Kim": 51, "Ann": 61, "Mug": 62}
EXT_IDS = {"Ann": 71, "Bob": 72, "Cy": 73, "Kim": 74, "Lee": 75, "Mug": 76, "Ring": 77}


def _order(oid, created, completed, status):
    return (oid, created, completed, status)


def _person(layout_ids, who):
    return (layout_ids[who], *PEOPLE[who])


def _good(layout_ids, what):
    return (layout_ids[what], *GOODS[what])


def sources(spark: SparkSession, batch: int) -> SourceTables:
    wide = [
        (*_order(1001, D(2022, 1, 5), D(2022, 1, 8), "done"), *_person(WIDE_IDS, "Kim"),
         *_good(WIDE_IDS, "Mug"), *_person(WIDE_IDS, "Ann")),
        (*_order(1005, D(2022, 1, 10), None, "cancelled"), *_person(WIDE_IDS, "Kim"),
         *_good(WIDE_IDS, "Mug"), *_person(WIDE_IDS, "Bob")),
    ]
    catalogue = [(*_person(CAT_IDS, "Lee"), *_good(CAT_IDS, "Scarf"))]
    cat_orders = [
        (*_order(2002, D(2022, 1, 20), D(2022, 1, 24), "done"), 41, 31, *_person(CAT_IDS, "Ann")),
    ]
    if batch == 1:
        norm_orders = [(*_order(4003, D(2022, 2, 2), None, "in progress"), *_good(NORM_IDS, "Mug"), 51, 61)]
    else:
        norm_orders = [(*_order(4003, D(2022, 2, 2), D(2022, 2, 12), "done"), *_good(NORM_IDS, "Mug"), 51, 61)]
        cat_orders += [
            (*_order(2007, D(2022, 3, 1), None, "delivery"), 41, 31, *_person(CAT_IDS, "Ann")),
            (*_order(2008, D(2022, 3, 2), None, None), 41, 31, *_person(CAT_IDS, "Ann")),
        ]
    ext_orders = [
        (*_order(3001, D(2022, 1, 5), D(2022, 1, 8), "done"), *_person(EXT_IDS, "Kim"),
         *_good(EXT_IDS, "Mug"), EXT_IDS["Ann"]),
        (*_order(3004, D(2022, 1, 31), None, "created"), *_person(EXT_IDS, "Lee"),
         *_good(EXT_IDS, "Ring"), EXT_IDS["Bob"]),
        # Refers to a customer id the bought site's customer table does not hold.
        (*_order(3006, D(2022, 1, 11), None, "created"), *_person(EXT_IDS, "Kim"),
         *_good(EXT_IDS, "Mug"), 79),
    ]
    if batch == 2:
        ext_orders.append(
            (*_order(3009, D(2022, 3, 15), D(2022, 3, 15), "done"), *_person(EXT_IDS, "Lee"),
             *_good(EXT_IDS, "Ring"), EXT_IDS["Cy"])
        )
    tables = {
        "wide_orders": wide,
        "catalogue": catalogue,
        "catalogue_orders": cat_orders,
        "norm_orders": norm_orders,
        "norm_craftsmen": [_person(NORM_IDS, "Kim")],
        "norm_customers": [_person(NORM_IDS, "Ann")],
        "ext_orders": ext_orders,
        "ext_customers": [_person(EXT_IDS, "Ann"), _person(EXT_IDS, "Bob"), _person(EXT_IDS, "Cy")],
    }
    return SourceTables(
        **{name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name]) for name, rows in tables.items()}
    )


def _row(cid, period, money, fee, n, avg, median, cat, maker, counts):
    return (cid, period, Decimal(money), fee, n, Decimal(avg),
            None if median is None else Decimal(median), cat, maker, *counts)


# (customer_id, period, spend, fee, orders, average, median, category, craftsman,
#  created, in progress, delivery, done, not done), with report ids in (period, customer) order.
EXPECTED_AFTER_BATCH1 = {
    1: _row(1, "2022-01", "125.00", 13, 2, "62.50", "3.5", "ceramics", "1", (0, 0, 0, 2, 0)),
    2: _row(2, "2022-01", "70.00", 7, 2, "35.00", None, "ceramics", "1", (1, 0, 0, 0, 2)),
    3: _row(1, "2022-02", "25.00", 3, 1, "25.00", None, "ceramics", "1", (0, 1, 0, 0, 1)),
}
EXPECTED_AFTER_BATCH2 = {
    1: _row(1, "2022-01", "125.00", 13, 2, "62.50", "3.5", "textile", "2", (0, 0, 0, 2, 0)),
    2: _row(2, "2022-01", "70.00", 7, 2, "35.00", None, "ceramics", "1", (1, 0, 0, 0, 2)),
    3: _row(1, "2022-02", "25.00", 3, 1, "25.00", "10.0", "textile", "2", (0, 0, 0, 1, 0)),
    4: _row(1, "2022-03", "200.00", 20, 2, "100.00", None, "textile", "2", (0, 0, 1, 0, 1)),
    5: _row(3, "2022-03", "45.00", 5, 1, "45.00", "0.0", "jewelry", "2", (0, 0, 0, 1, 0)),
}
COMPARED = [
    "customer_id", "report_period", "customer_money", "platform_money", "count_order",
    "avg_price_order", "median_time_order_completed", "top_product_category", "top_craftsman",
    "count_order_created", "count_order_in_progress", "count_order_delivery", "count_order_done",
    "count_order_not_done",
]
