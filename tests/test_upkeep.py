"""Report upkeep, customer merging, and tracing of source rows, on whole exports."""

import pytest
from pyspark.sql import functions as F

from loomworks.plans import jobs
from loomworks.plans import report as rpt
from loomworks.plans import scenarios as sc
from loomworks.plans.analytics import craftsman_monthly_report
from loomworks.plans.craftsman_report import refresh_craftsman_report
from loomworks.plans.merging import merge_customers, same_customers
from loomworks.plans.warehouse import accepted_records, read_warehouse
from loomworks.schemas import FACT_KEY, REPORT_COLUMNS, REPORT_VALUE_COLUMNS
from loomworks.sources.layouts import conformed_records, layout_records
from loomworks.sources.store import TableStore
from loomworks.sources.tables import read_sources


@pytest.fixture(params=["sf0.001", "odd"])
def exports(request, sf0001, odd_dir):
    return sf0001 if request.param == "sf0.001" else odd_dir


def same_rows(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_craftsman_refresh_equals_a_full_build(spark, exports, scratch):
    tb = sc.two_batch_load(spark, exports)
    store = TableStore(spark, f"{scratch}/craftsmen-{exports[-4:]}")
    first = refresh_craftsman_report(sc.batch_warehouse(tb, 1), store)
    second = refresh_craftsman_report(sc.batch_warehouse(tb, 2), store)
    assert same_rows(second.drop("id"), craftsman_monthly_report(sc.batch_warehouse(tb, 2)))
    key = ["craftsman_id", "report_period"]
    assert first.select("id", *key).exceptAll(second.select("id", *key)).isEmpty()
    ids = second.agg(F.min("id"), F.max("id"), F.count_distinct("id"), F.count("*")).first()
    assert ids[0] == 1 and ids[1] == ids[2] == ids[3]
    assert same_rows(refresh_craftsman_report(sc.batch_warehouse(tb, 2), store), second)
    assert store.commits().count() == 3


def test_history_keeps_every_published_version(spark, exports):
    versions = jobs.report_history(spark, exports).cache()
    first = sc.batch1_report_state(spark, exports).report
    latest = jobs.refresh_report_incremental(spark, exports)
    assert same_rows(versions.where("refresh_id = 1").select(*REPORT_COLUMNS), first)
    assert same_rows(versions.where("replaced_by is null").select(*REPORT_COLUMNS), latest)
    assert versions.where("refresh_id = 3 or replaced_by = 3").isEmpty()
    assert not versions.where("replaced_by = 2").isEmpty()


def test_merged_customers_leave_facts_and_report(spark, sf001, scratch):
    loaded = sc.first_load(spark, sf001)
    warehouse = loaded.store.fork(f"{scratch}/merged")
    reports = sc.built_report(spark, sf001).fork(f"{scratch}/merged-report")
    merged = merge_customers(warehouse, reports, sc.SECOND_RUN)
    gone = same_customers(merged.d_customer).where("customer_id != survivor").cache()
    assert not gone.isEmpty()
    facts = merged.f_order
    assert facts.join(gone, "customer_id").isEmpty()
    assert facts.groupBy(*FACT_KEY).count().where("count > 1").isEmpty()
    assert facts.join(loaded.warehouse.f_order, "order_id", "left_anti").isEmpty()

    report = rpt.report_store_state(reports).report.select(*REPORT_VALUE_COLUMNS)
    full, _ = rpt.split_quarantine(rpt.report_rows(facts, merged.d_customer, merged.d_product))
    assert same_rows(report, full)

    again = merge_customers(warehouse, reports, sc.SECOND_RUN.replace(hour=11))
    assert same_rows(again.f_order, facts)
    assert same_rows(rpt.report_store_state(reports).report.select(*REPORT_VALUE_COLUMNS), report)


def test_set_up_keeps_an_existing_load_log(spark, sf0001):
    rows = jobs.refresh_report_incremental(spark, sf0001).count()
    assert {tuple(r) for r in jobs.set_up_report(spark, sf0001).collect()} == {
        (1, "report", "created", 0, 0),
        (1, "load_log", "created", 0, 0),
        (2, "report", "recreated", rows, 0),
        (2, "load_log", "refused", 2, 2),
    }


def test_report_checks_count_violations(spark, exports):
    checks = jobs.validate_report(spark, exports)
    assert checks.count() == 18 + 2 + 3
    assert checks.where("violations != 0 or rows_checked = 0").isEmpty()
    report = sc.batch1_report_state(spark, exports).report
    broken = report.unionByName(report.limit(1)).withColumn("customer_email", F.lit(None).cast("string"))
    log = spark.createDataFrame([(1, None), (1, None)], "id long, load_dttm timestamp_ntz")
    found = {(r.table_name, r.check_name): r.violations for r in rpt.report_checks(broken, log).collect()}
    assert found["report", "null_customer_email"] == report.count() + 1
    assert found["report", "duplicate_id"] == found["report", "duplicate_key"] == 1
    assert found["load_log", "null_load_dttm"] == 2 and found["load_log", "duplicate_id"] == 1


def test_lineage_reaches_every_fact_and_reject(spark, exports):
    lineage = jobs.order_lineage(spark, exports).cache()
    loaded = sc.first_load(spark, exports)
    src = read_sources(spark, exports)
    orders = {"wide": src.wide_orders, "catalogue": src.catalogue_orders, "normalised": src.norm_orders, "external": src.ext_orders}
    assert lineage.count() == sum(df.select("order_id").distinct().count() for df in orders.values())
    facts = lineage.select("layout", "order_id", F.explode("fact_ids").alias("fact"), "shares_fact")
    assert same_rows(facts.select("fact").distinct(), loaded.warehouse.f_order.select(F.col("order_id").alias("fact")))
    for layout in orders:
        records = layout_records(src, layout)
        accepted = accepted_records(records).select("order_id").distinct()
        mine = lineage.where(F.col("layout") == layout)
        assert same_rows(mine.where("outcome = 'loaded'").select("order_id"), accepted)
        with_records = records.select("order_id").distinct()
        assert same_rows(mine.where("outcome != 'orphaned'").select("order_id"), with_records)
    assert lineage.where("(outcome = 'loaded') != (size(fact_ids) > 0)").isEmpty()
    per_fact = {}
    for r in facts.collect():
        per_fact.setdefault(r.fact, set()).add((r.layout, r.order_id))
    shared = {order for group in per_fact.values() if len(group) > 1 for order in group}
    assert {(r.layout, r.order_id) for r in lineage.where("shares_fact").collect()} == shared


def test_source_ids_map_to_the_rows_with_their_keys(spark, exports):
    found = {tuple(r) for r in jobs.source_id_map(spark, exports).collect()}
    wh = sc.first_load(spark, exports).warehouse
    src = read_sources(spark, exports)
    tables = {
        "customer": (wh.d_customer, ["customer_name", "customer_email"]),
        "craftsman": (wh.d_craftsman, ["craftsman_name", "craftsman_email"]),
        "product": (wh.d_product, ["product_name", "product_description", "product_price"]),
    }
    expected = set()
    for entity, (table, key) in tables.items():
        ids = {tuple(r[c] for c in key): r[f"{entity}_id"] for r in table.collect()}
        for layout in ("wide", "catalogue", "normalised", "external"):
            for r in layout_records(src, layout).select(f"{entity}_id", *key).collect():
                if None not in tuple(r):
                    expected.add((entity, layout, r[0], ids[tuple(r)[1:]]))
    assert found == expected


def test_a_strict_merge_names_rows_matched_twice_and_loads_nothing(spark, exports):
    tb = sc.two_batch_load(spark, exports)
    refused = jobs.merge_refusals(spark, exports).collect()
    assert refused and all(r.source_rows > 1 for r in refused)
    wh = sc.batch_warehouse(tb, 1)
    records = conformed_records(read_sources(spark, exports)).collect()
    people = {}
    for r in records:
        if r.customer_name is not None and r.customer_email is not None:
            people.setdefault((r.customer_name, r.customer_email), set()).add((r.customer_address, r.customer_birthday))
    expected = {
        (r.customer_id, len(people[r.customer_name, r.customer_email]))
        for r in wh.d_customer.collect()
        if len(people[r.customer_name, r.customer_email]) > 1
    }
    assert {(r.id, r.source_rows) for r in refused if r.table_name == "d_customer"} == expected
    natural = {}
    for r in records:
        key = (r.product_name, r.product_description, r.product_price, r.craftsman_name, r.craftsman_email,
               r.customer_name, r.customer_email, r.order_created_date)
        if None not in key:
            natural[key] = natural.get(key, 0) + 1
    products = {r.product_id: (r.product_name, r.product_description, r.product_price) for r in wh.d_product.collect()}
    makers = {r.craftsman_id: (r.craftsman_name, r.craftsman_email) for r in wh.d_craftsman.collect()}
    buyers = {r.customer_id: (r.customer_name, r.customer_email) for r in wh.d_customer.collect()}
    facts = set()
    for r in wh.f_order.collect():
        n = natural[(*products[r.product_id], *makers[r.craftsman_id], *buyers[r.customer_id], r.order_created_date)]
        if n > 1:
            facts.add((r.order_id, n))
    assert {(r.id, r.source_rows) for r in refused if r.table_name == "f_order"} == facts


def test_late_customers_reach_their_orders(spark, exports, scratch):
    from loomworks.streaming import jobs as sj
    from loomworks.streaming.sources import table_stream

    expected = conformed_records(read_sources(spark, exports), ["external"])
    assert same_rows(jobs.stream_late_customers(spark, exports), expected)

    # Orders arrive first and their customers only in a second run from the same checkpoint.
    ws = f"{scratch}/late-{exports[-4:]}"
    src = read_sources(spark, exports)
    src.ext_customers.limit(0).write.parquet(f"{ws}/customers")
    src.ext_orders.repartition(3).write.parquet(f"{ws}/orders")

    def run():
        orders, customers = table_stream(spark, f"{ws}/orders", "ext_orders"), table_stream(spark, f"{ws}/customers", "ext_customers")
        return sj.append_stream(sj.late_customer_records(orders, customers), f"{ws}/out", f"{ws}/checkpoint")

    assert run().isEmpty()
    src.ext_customers.repartition(2).write.mode("append").parquet(f"{ws}/customers")
    assert same_rows(run(), expected)
