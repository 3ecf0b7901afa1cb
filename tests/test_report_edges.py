"""Report rows at the edges: overflowing decimals, negative durations, NULL and unknown statuses.
All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from loomworks.plans.report import report_rows, split_quarantine

D = dt.date


def _frames(spark, facts, prices):
    f = spark.createDataFrame(
        facts,
        "order_id long, product_id long, craftsman_id long, customer_id long, order_created_date date, "
        "order_completion_date date, order_status string, load_dttm timestamp_ntz",
    )
    customers = spark.createDataFrame(
        [(1, "Ann", "1 Elm Street", D(1990, 1, 1), "ann@example.com"),
         (2, "Bob", None, D(1985, 5, 5), "bob@example.com"),
         (3, "Cy", "3 Ash Street", D(1970, 7, 7), "cy@example.com")],
        "customer_id long, customer_name string, customer_address string, customer_birthday date, "
        "customer_email string",
    )
    products = spark.createDataFrame(
        [(pid, f"p{pid}", "d", kind, price) for pid, kind, price in prices],
        "product_id long, product_name string, product_description string, product_type string, "
        "product_price decimal(15,2)",
    )
    return f, customers, products


def test_overflowing_and_missing_values_are_quarantined(spark):
    ts = dt.datetime(2024, 1, 1)
    facts = [
        (1, 1, 1, 1, D(2022, 1, 1), D(2022, 1, 3), "done", ts),
        (2, 2, 1, 2, D(2022, 1, 1), None, "created", ts),
        (3, 3, 1, 3, D(2022, 1, 1), None, "done", ts),
        (4, 3, 1, 3, D(2022, 1, 2), None, None, ts),
    ]
    prices = [(1, "ceramics", Decimal("10.00")), (2, "toys", Decimal("5.00")),
              (3, "glass", Decimal("6000000000000.00"))]
    valid, held = split_quarantine(report_rows(*_frames(spark, facts, prices)))
    assert [r["customer_id"] for r in valid.collect()] == [1]
    got = {r["customer_id"]: r for r in held.collect()}
    assert got[2]["violations"] == ["customer_address"]
    assert got[3]["violations"] == ["customer_money", "avg_price_order"]
    assert got[3]["customer_money"] is None and got[3]["avg_price_order"] is None  # do not fit
    assert got[3]["platform_money"] == 1200000000000
    assert got[3]["count_order_done"] == 1 and got[3]["count_order_not_done"] == 0


def test_negative_durations_enter_the_median_and_unknown_statuses_count_as_not_done(spark):
    ts = dt.datetime(2024, 1, 1)
    facts = [
        (1, 1, 1, 1, D(2022, 3, 10), D(2022, 3, 7), "done", ts),  # finished before it was created
        (2, 1, 2, 1, D(2022, 3, 11), D(2022, 3, 12), "Done", ts),
        (3, 1, 2, 1, D(2022, 3, 12), None, "cancelled", ts),
    ]
    valid, _ = split_quarantine(report_rows(*_frames(spark, facts, [(1, "ceramics", Decimal("12.50"))])))
    r = valid.collect()[0]
    assert r["median_time_order_completed"] == Decimal("-1.0")
    assert (r["count_order_done"], r["count_order_not_done"]) == (1, 2)
    assert r["customer_money"] == Decimal("37.50") and r["platform_money"] == 4
    assert r["avg_price_order"] == Decimal("12.50") and r["top_craftsman"] == "2"
