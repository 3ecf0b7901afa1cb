import datetime as dt

from pyspark.sql import functions as F

from loomworks.plans.report import changed_facts, load_log, refresh_report, report_store_state
from loomworks.plans.warehouse import load_batch, read_warehouse
from loomworks.sources.layouts import conformed_records
from loomworks.sources.store import TableStore

from tests import golden

T1 = dt.datetime(2024, 1, 1, 10)
T2 = dt.datetime(2024, 1, 2, 10)


def _report(state):
    rows = state.report.select("id", *golden.COMPARED).collect()
    return {r["id"]: tuple(r[c] for c in golden.COMPARED) for r in rows}


def test_two_batches_load_and_refresh(spark, scratch):
    store = TableStore(spark, f"{scratch}/golden-warehouse")
    reports = TableStore(spark, f"{scratch}/golden-report")

    b1 = load_batch(store, conformed_records(golden.sources(spark, 1)), T1)
    assert b1.warehouse.d_customer.count() == 2  # Cy has no order yet
    assert b1.warehouse.f_order.count() == 5  # order 1 twice collapses; order 6 has no customer
    refresh_report(b1.warehouse, reports)
    assert _report(report_store_state(reports)) == golden.EXPECTED_AFTER_BATCH1

    b2 = load_batch(store, conformed_records(golden.sources(spark, 2)), T2)
    wh = read_warehouse(store)
    assert wh.d_customer.orderBy("customer_id").select("customer_name").collect()[2][0] == "Cy"
    # Only Ann (changed and new orders) and Cy (new) are recomputed; Bob's rows are untouched.
    mark = report_store_state(reports).mark
    affected = {r[0] for r in changed_facts(wh, mark).select("customer_id").distinct().collect()}
    assert affected == {1, 3}
    bob_stamps = {r[0] for r in wh.f_order.where("customer_id = 2").select("load_dttm").collect()}
    assert bob_stamps == {T1}

    refresh_report(wh, reports)
    assert _report(report_store_state(reports)) == golden.EXPECTED_AFTER_BATCH2
    marks = [r["load_dttm"] for r in load_log(reports).orderBy("id").collect()]
    assert marks == [T1, T2]
    assert report_store_state(reports).quarantine.count() == 0


def test_reloading_a_batch_changes_nothing(spark, scratch):
    store = TableStore(spark, f"{scratch}/golden-reload")
    load_batch(store, conformed_records(golden.sources(spark, 2)), T1)
    before = {n: read_warehouse(store).table(n).collect() for n in ["d_customer", "f_order"]}
    load_batch(store, conformed_records(golden.sources(spark, 2)), T2)
    after = {n: read_warehouse(store).table(n).collect() for n in ["d_customer", "f_order"]}
    assert sorted(before["f_order"]) == sorted(after["f_order"])
    assert sorted(before["d_customer"]) == sorted(after["d_customer"])


def test_restamp_always_stamps_every_matched_row(spark, scratch):
    store = TableStore(spark, f"{scratch}/golden-stamp-all")
    load_batch(store, conformed_records(golden.sources(spark, 2)), T1)
    load_batch(store, conformed_records(golden.sources(spark, 2)), T2, restamp="always")
    stamps = read_warehouse(store).f_order.select(F.collect_set("load_dttm")).collect()[0][0]
    assert stamps == [T2]


def test_run_ts_must_move_forward(spark, scratch):
    import pytest

    from loomworks.plans.warehouse import LoadRejected

    store = TableStore(spark, f"{scratch}/golden-clock")
    load_batch(store, conformed_records(golden.sources(spark, 1)), T2)
    with pytest.raises(LoadRejected):
        load_batch(store, conformed_records(golden.sources(spark, 2)), T1)


def test_a_changed_product_type_recomputes_every_buyer(spark, scratch):
    import dataclasses

    from loomworks.plans.report import report_rows, split_quarantine

    store = TableStore(spark, f"{scratch}/golden-type")
    reports = TableStore(spark, f"{scratch}/golden-type-report")
    load_batch(store, conformed_records(golden.sources(spark, 1)), T1)
    refresh_report(read_warehouse(store), reports)
    src = golden.sources(spark, 1)
    # The mug is recategorised in every layout that lists it.
    retype = F.when(F.col("product_name") == "Mug", F.lit("pottery")).otherwise(F.col("product_type"))
    src = dataclasses.replace(
        src,
        wide_orders=src.wide_orders.withColumn("product_type", retype),
        norm_orders=src.norm_orders.withColumn("product_type", retype),
        ext_orders=src.ext_orders.withColumn("product_type", retype),
    )
    load_batch(store, conformed_records(src), T2)
    wh = read_warehouse(store)
    mark = report_store_state(reports).mark
    affected = {r[0] for r in changed_facts(wh, mark).select("customer_id").distinct().collect()}
    assert affected == {1, 2}  # Ann and Bob both bought mugs
    refresh_report(wh, reports)
    got = report_store_state(reports).report
    favourites = {r[0]: r[1] for r in got.select("customer_id", "top_product_category").distinct().collect()}
    assert favourites == {1: "pottery", 2: "jewelry"}  # Bob ties ring and mug: the smaller name wins
    full, _ = split_quarantine(report_rows(wh.f_order, wh.d_customer, wh.d_product))
    cols = [c for c in golden.COMPARED]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, full.select(*cols).collect()))
