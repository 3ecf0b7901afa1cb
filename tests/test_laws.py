"""Properties every run must satisfy, checked on the sf0.01 exports."""

import math

from pyspark.sql import functions as F

from loomworks.plans import jobs, report as rpt, scenarios as sc
from loomworks.schemas import FACT_COLUMNS, REPORT_KEY, REPORT_VALUE_COLUMNS


def rows(df, cols=None):
    return sorted(map(tuple, (df.select(*cols) if cols else df).collect()), key=repr)


def full_build_values(spark, source_dir):
    wh = sc.batch_warehouse(sc.two_batch_load(spark, source_dir), 2)
    valid, _ = rpt.split_quarantine(rpt.report_rows(wh.f_order, wh.d_customer, wh.d_product))
    return valid


def test_incremental_refresh_equals_full_build_and_keeps_ids(spark, sf001):
    inc = jobs.refresh_report_incremental(spark, sf001)
    full = full_build_values(spark, sf001)
    assert rows(inc, REPORT_VALUE_COLUMNS) == rows(full, REPORT_VALUE_COLUMNS)
    before = sc.batch1_report_state(spark, sf001).report
    kept = before.select("id", *REPORT_KEY).join(inc.select(F.col("id").alias("id2"), *REPORT_KEY), REPORT_KEY)
    assert kept.where("id != id2").count() == 0
    assert kept.count() == before.count()
    top = before.agg(F.max("id")).collect()[0][0]
    new = inc.join(before.select(*REPORT_KEY), REPORT_KEY, "left_anti").orderBy("report_period", "customer_id")
    ids = [r[0] for r in new.select("id").collect()]
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_idle_refresh_and_restart_change_nothing(spark, sf001):
    inc = rows(jobs.refresh_report_incremental(spark, sf001))
    assert rows(jobs.refresh_report_unchanged(spark, sf001)) == inc
    assert rows(jobs.refresh_report_restart(spark, sf001)) == inc
    restarted = sc.report_after_restart(spark, sf001).store
    assert rpt.load_log(restarted).count() == 2
    log = [(r["id"], r["load_dttm"]) for r in jobs.report_load_log(spark, sf001).orderBy("id").collect()]
    assert log == [(1, sc.FIRST_RUN), (2, sc.SECOND_RUN), (3, sc.SECOND_RUN)]


def test_rebuild_after_reset_is_a_full_build(spark, sf001):
    rebuilt = jobs.rebuild_report_after_reset(spark, sf001)
    assert rows(rebuilt, REPORT_VALUE_COLUMNS) == rows(full_build_values(spark, sf001), REPORT_VALUE_COLUMNS)
    ordered = [r[0] for r in rebuilt.orderBy("report_period", "customer_id").select("id").collect()]
    assert ordered == list(range(1, len(ordered) + 1))


def test_reload_changes_nothing(spark, sf001):
    out = {r["table_name"]: r for r in jobs.reload_warehouse_unchanged(spark, sf001).collect()}
    first = sc.first_load(spark, sf001).warehouse
    for name, r in out.items():
        assert r["restamped"] == 0 and r["changed"] == 0
        assert r["row_count"] == first.table(name).count()


def test_restarted_load_equals_one_clean_load(spark, sf001):
    assert rows(jobs.load_warehouse_restart(spark, sf001)) == rows(jobs.load_warehouse(spark, sf001))


def test_second_batch_keeps_first_batch_facts(spark, sf001):
    tb = sc.two_batch_load(spark, sf001)
    b1 = sc.batch_warehouse(tb, 1).f_order
    b2 = jobs.integrate_acquired_site(spark, sf001)
    key = ["product_id", "craftsman_id", "customer_id", "order_created_date"]
    j = b1.select(*key, F.col("order_id").alias("old")).join(b2.select(*key, "order_id"), key)
    assert j.where("old != order_id").count() == 0 and j.count() == b1.count()
    untouched = b2.where(F.col("load_dttm") == F.lit(sc.FIRST_RUN))
    assert untouched.exceptAll(b1).count() == 0
    stamped_all = jobs.load_warehouse_stamp_all(spark, sf001)
    cols = [c for c in FACT_COLUMNS if c != "load_dttm"]
    assert rows(stamped_all, cols) == rows(b2, cols)


def test_report_and_quarantine_cover_every_customer_month_once(spark, sf001):
    rep = jobs.build_customer_report(spark, sf001)
    held = jobs.report_quarantine(spark, sf001)
    both = rep.select(*REPORT_KEY).unionByName(held.select(*REPORT_KEY))
    wh = sc.first_load(spark, sf001).warehouse
    months = wh.f_order.select("customer_id", F.date_format("order_created_date", "yyyy-MM").alias("report_period")).distinct()
    assert both.count() == months.count() == both.distinct().count()
    assert both.exceptAll(months).count() == 0


def test_reconciliation_laws(spark, sf001):
    for r in jobs.report_reconciliation(spark, sf001).collect():
        assert r["reported_orders"] == r["fact_orders"]
        assert r["reported_money"] == r["fact_money"]
        assert r["status_total"] + r["null_status"] == r["fact_orders"]


def test_platform_fee_rounding_law(spark, sf001):
    wh = sc.first_load(spark, sf001).warehouse
    active = wh.f_order.groupBy(F.date_format("order_created_date", "yyyy-MM").alias("report_period")).agg(
        F.count_distinct("customer_id").alias("n")
    )
    for r in jobs.platform_revenue_monthly(spark, sf001).join(active, "report_period").collect():
        assert abs(r["fee_reported"] - r["fee_exact"]) <= r["n"] / 2


def test_rejects_plus_facts_inputs_equal_records(spark, sf001):
    from loomworks.plans.warehouse import accepted_records

    staging = jobs.union_sources(spark, sf001)
    assert jobs.load_rejects(spark, sf001).count() + accepted_records(staging).count() == staging.count()
    assert jobs.load_warehouse(spark, sf001).count() <= staging.count()
    assert all(r["violations"] == 0 for r in jobs.validate_warehouse(spark, sf001).collect())


def test_funnel_and_cohort_laws(spark, sf001):
    for r in jobs.order_status_funnel(spark, sf001).collect():
        assert sum(r[c] for c in ["created", "in_progress", "delivery", "done", "other", "missing"]) == r["total"]
    for r in jobs.customer_cohort_retention(spark, sf001).where("month_offset = 0").collect():
        assert r["active"] == r["cohort_size"]


def test_changed_orders_are_after_the_mark(spark, sf001):
    mark = sc.batch1_report_state(spark, sf001).mark
    feed = jobs.changed_orders(spark, sf001)
    assert feed.count() > 0
    assert feed.where(F.col("changed_at") <= F.lit(mark)).count() == 0
    delta = jobs.report_delta_customers(spark, sf001)
    assert delta.count() == feed.select("customer_id").distinct().count()


def test_strict_load_reports_conflicts_and_writes_nothing(spark, sf001):
    out = jobs.load_warehouse_strict(spark, sf001)
    kinds = {r["kind"] for r in out.collect()}
    assert "fact" in kinds and out.where("variants < 2").count() == 0


def test_approximate_reports_meet_their_bounds(spark, sf001):
    wh = sc.first_load(spark, sf001).warehouse
    period = F.date_format("order_created_date", "yyyy-MM").alias("report_period")
    exact = {r[0]: r[1] for r in wh.f_order.groupBy(period).agg(F.count_distinct("customer_id")).collect()}
    for r in jobs.approx_distinct_customers_monthly(spark, sf001).collect():
        assert abs(r["customers_est"] - exact[r["report_period"]]) <= 0.05 * exact[r["report_period"]]
    days = wh.f_order.select(period, F.datediff("order_completion_date", "order_created_date").alias("d")).where("d is not null")
    values = {}
    for r in days.collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_completion_quantiles(spark, sf001).collect():
        v = sorted(values[r["report_period"]])
        n = len(v)
        assert r["n"] == n
        for p, q in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            assert q in v
            lo, hi = v.index(q), n - 1 - v[::-1].index(q)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
    counts = {r[0]: r[1] for r in wh.f_order.groupBy("product_id").count().collect()}
    total = sum(counts.values())
    twentieth = sorted(counts.values(), reverse=True)[19]
    top = {r["product_id"]: r["est_orders"] for r in jobs.approx_top_products(spark, sf001).collect()}
    assert len(top) <= 20
    for pid, est in top.items():
        assert abs(est - counts[pid]) <= 0.001 * total
    for pid, c in counts.items():
        if c > twentieth + 0.002 * total:
            assert pid in top


def test_sample_is_a_subset_within_its_error(spark, sf001):
    sample = jobs.sample_orders_by_month(spark, sf001)
    full = jobs.fact_order_enriched(spark, sf001)
    assert sample.exceptAll(full).count() == 0
    n = {r[0]: r[1] for r in full.groupBy("report_period").count().collect()}
    k = {r[0]: r[1] for r in sample.groupBy("report_period").count().collect()}
    for period, total in n.items():
        assert abs(k.get(period, 0) - 0.01 * total) <= 4 * math.sqrt(0.01 * 0.99 * total) + 1
    assert rows(jobs.sample_orders_by_month(spark, sf001)) == rows(sample)


def test_near_duplicates_are_closed_under_the_normal_form(spark, sf001):
    out = jobs.near_duplicate_customers(spark, sf001).collect()
    assert all(r["n_keys"] >= 2 and len(r["names"]) >= 1 for r in out)
    assert len({(r["norm_name"], r["norm_email"]) for r in out}) == len(out)


def test_refresh_changes_explain_the_difference(spark, sf001):
    from loomworks.schemas import REPORT_KEY

    changes = jobs.report_refresh_changes(spark, sf001)
    before = sc.batch1_report_state(spark, sf001).report
    after = jobs.refresh_report_incremental(spark, sf001)
    inserted = changes.where("change = 'inserted'").select(*REPORT_KEY)
    assert inserted.count() == after.select(*REPORT_KEY).exceptAll(before.select(*REPORT_KEY)).count()
    updated = changes.where("change = 'updated'").select(*REPORT_KEY).distinct()
    both = after.join(before.select(*REPORT_KEY), REPORT_KEY).select(*REPORT_VALUE_COLUMNS)
    differing = both.exceptAll(before.select(*REPORT_VALUE_COLUMNS)).select(*REPORT_KEY)
    assert updated.count() == differing.count()
    assert changes.where("change = 'updated' and column_name = 'customer_id'").count() == 0


def test_results_do_not_depend_on_partition_count(spark, sf001):
    wh = sc.first_load(spark, sf001).warehouse
    base = rows(rpt.report_rows(wh.f_order, wh.d_customer, wh.d_product))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = rows(rpt.report_rows(wh.f_order, wh.d_customer, wh.d_product))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == other
