"""Facts kept by month, the facts each load lists as changed, and orders priced with what was charged."""

import os

import pytest
from pyspark.sql import functions as F

from loomworks.plans import jobs, pricing_sql
from loomworks.plans import report as rpt
from loomworks.plans import scenarios as sc
from loomworks.plans.warehouse import facts_by_month, load_batch, read_warehouse, warehouse_checks
from loomworks.schemas import REPORT_COLUMNS
from loomworks.sources.layouts import conformed_records
from loomworks.sources.tables import read_sources
from loomworks.sources.store import TableStore
from tests.compare import compare, duck_with_sources

AMOUNTS = ["wide_amounts", "catalogue_amounts", "norm_amounts", "ext_amounts"]


@pytest.fixture(params=["sf0.01", "odd"])
def exports(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def test_a_month_is_loaded_without_touching_others(spark, exports, scratch):
    tb = sc.two_batch_load(spark, exports)
    store = tb.store.fork(f"{scratch}/month-{os.path.basename(exports)}", upto=tb.batch1.seq)
    before = store.parts(tb.batch1.version, "f_order")
    records = conformed_records(read_sources(spark, exports), ["external"]).where("date_format(order_created_date, 'yyyy-MM') = '2023-12'")
    loaded = load_batch(store, records, sc.SECOND_RUN)
    after = store.parts(loaded.version, "f_order")
    assert {month for month, folder in after.folders.items() if before.folders.get(month) != folder} == {"2023-12"}
    rows = facts_by_month(loaded.warehouse, sc.SECOND_RUN, before.last_id).collect()
    old = {r.m: r.n for r in tb.batch1.warehouse.f_order.groupBy(F.date_format("order_created_date", "yyyy-MM").alias("m")).agg(F.count("*").alias("n")).collect()}
    for row in rows:
        assert row.facts_before == old.get(row.report_period, 0) and row.facts_after == row.facts_before + row.inserted
        if row.report_period != "2023-12":
            assert (row.inserted, row.changed, row.latest_load) == (0, 0, sc.FIRST_RUN)
    assert sum(row.inserted for row in rows) > 0
    assert warehouse_checks(loaded.warehouse).where("violations != 0").isEmpty()
    again = load_batch(store, records, sc.SECOND_RUN.replace(day=5))
    assert again.warehouse.f_order.exceptAll(loaded.warehouse.f_order).isEmpty()
    assert spark.read.parquet(f"{again.version}/changes").isEmpty()


def test_listed_changes_equal_those_found_by_joins(spark, exports):
    tb = sc.two_batch_load(spark, exports)
    wh = sc.batch_warehouse(tb, 2)
    found, mark = rpt.changed_customers(wh, sc.FIRST_RUN)
    joined = rpt.changed_facts(wh, sc.FIRST_RUN)
    assert mark == joined.agg(F.max("changed_at")).first()[0] == sc.SECOND_RUN
    assert sorted(found.collect()) == sorted(joined.select("customer_id").distinct().collect())
    assert rpt.changed_customers(wh, sc.SECOND_RUN)[1] == sc.SECOND_RUN


def test_an_empty_load_publishes_the_same_warehouse(spark, sf0001, scratch):
    first = sc.first_load(spark, sf0001)
    store = first.store.fork(f"{scratch}/nothing")
    none = load_batch(store, first.result.staging.limit(0), sc.SECOND_RUN).warehouse
    assert sorted(none.f_order.collect()) == sorted(first.warehouse.f_order.collect())
    empty = TableStore(spark, f"{scratch}/empty")
    load_batch(empty, first.result.staging.limit(0), sc.FIRST_RUN)
    assert read_warehouse(empty).f_order.isEmpty()
    assert load_batch(empty, first.result.staging, sc.FIRST_RUN).warehouse.f_order.count() == first.warehouse.f_order.count()


@pytest.mark.parametrize("name", ["load_priced_orders", "restate_report_money"])
def test_priced_orders_match_reference_sql(spark, exports, scratch, name):
    con = duck_with_sources(exports)
    for table in AMOUNTS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{exports}/{table}.parquet')")
    result = compare(getattr(jobs, name)(spark, exports), con, getattr(pricing_sql, name.upper() + "_SQL"), scratch)
    assert result["ok"], result


def test_restating_twice_changes_nothing_and_keeps_the_log(spark, sf0001, scratch):
    from loomworks.plans.pricing import paid_by_month, restate_money
    from loomworks.sources.tables import read_amounts

    reports = sc.built_report(spark, sf0001).fork(f"{scratch}/restated")
    before = rpt.report_store_state(reports)
    paid = paid_by_month(read_sources(spark, sf0001), sc.first_load(spark, sf0001).warehouse, read_amounts(spark, sf0001))
    restate_money(reports, paid)
    once = rpt.report_store_state(reports).report.select(*REPORT_COLUMNS).collect()
    restate_money(reports, paid)
    assert sorted(once) == sorted(rpt.report_store_state(reports).report.collect()) != sorted(before.report.collect())
    assert {row.id for row in once} == {row.id for row in before.report.collect()}
    assert rpt.load_log(reports).count() == 1
