"""Runnable jobs: each takes a session and the folder holding the source exports.

These are the entry points a scheduler calls. Each returns the
DataFrame it produced; tables it must write are published under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomworks.plans import report as rpt
from loomworks.plans import scenarios as sc
from loomworks.plans.report import REPORT
from loomworks.session import configure, workspace
from loomworks.sources.layouts import LAYOUTS, conformed_records
from loomworks.sources.store import TableStore
from loomworks.sources.tables import read_amounts, read_sources
from loomworks.operators.lineage import checkpointed


# ----------------------------------------------------------------------------------- loading


def union_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load's staging table: distinct conformed records of all four layouts (as written)."""
    return sc.first_load(spark, source_dir, fresh=True).result.staging


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact after the first full load of all four layouts."""
    return sc.first_load(spark, source_dir, fresh=True).warehouse.f_order


def load_dim_craftsman(spark: SparkSession, source_dir: str) -> DataFrame:
    return sc.first_load(spark, source_dir, fresh=True).warehouse.d_craftsman


def load_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return sc.first_load(spark, source_dir, fresh=True).warehouse.d_product


def load_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return sc.first_load(spark, source_dir, fresh=True).warehouse.d_customer


def load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records that cannot become facts, with the names of their missing columns."""
    return sc.first_load(spark, source_dir, fresh=True).result.rejects


def integrate_acquired_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact after batch 1 (old site) and batch 2 (all layouts, upserted)."""
    return sc.two_batch_load(spark, source_dir, fresh=True).batch2.warehouse.f_order


def load_warehouse_stamp_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``integrate_acquired_site`` but every matched row is restamped by its batch."""
    return sc.two_batch_load(spark, source_dir, restamp="always", fresh=True).batch2.warehouse.f_order


def take_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bought site's orders of December 2023 loaded after the old site: what that did to each month."""
    from loomworks.functions import month_label
    from loomworks.plans.warehouse import facts_by_month, load_batch

    tb = sc.two_batch_load(spark, source_dir)
    store = tb.store.fork(workspace(spark, "warehouse-month"), upto=tb.batch1.seq)
    records = conformed_records(read_sources(spark, source_dir), ["external"])
    batch = records.where(month_label("order_created_date") == "2023-12")
    before = store.parts(tb.batch1.version, "f_order").last_id
    return facts_by_month(load_batch(store, batch, sc.SECOND_RUN).warehouse, sc.SECOND_RUN, before)


def load_priced_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact with quantities and money, where a product keeps its id when its price changes."""
    from loomworks.plans.pricing import load_priced_warehouse

    configure(spark)
    store = TableStore(spark, workspace(spark, "warehouse-priced"))
    version = load_priced_warehouse(store, read_sources(spark, source_dir), read_amounts(spark, source_dir), sc.FIRST_RUN)
    return spark.read.parquet(f"{version}/f_order")


# ------------------------------------------------------------------------------------ report


def build_customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of the monthly customer report over the first load's warehouse."""
    return rpt.report_store_state(sc.built_report(spark, source_dir, fresh=True)).report


def report_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report rows of the full build that break the report's constraints."""
    return rpt.report_store_state(sc.built_report(spark, source_dir, fresh=True)).quarantine


def refresh_report_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    r = sc.report_after_batch2(spark, source_dir, fresh=True)
    return r.store.read("report", REPORT, r.version)


def refresh_report_unchanged(spark: SparkSession, source_dir: str) -> DataFrame:
    r = sc.report_after_idle_refresh(spark, source_dir, fresh=True)
    return r.store.read("report", REPORT, r.version)


def refresh_report_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    r = sc.report_after_restart(spark, source_dir, fresh=True)
    return r.store.read("report", REPORT, r.version)


def rebuild_report_after_reset(spark: SparkSession, source_dir: str) -> DataFrame:
    r = sc.report_after_reset(spark, source_dir, fresh=True)
    return r.store.read("report", REPORT, r.version)


def report_load_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load log after the first build, the batch-2 refresh and an idle refresh."""
    return rpt.load_log(sc.report_after_idle_refresh(spark, source_dir, fresh=True).store)


def changed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change feed of batch 2 against the mark logged by the batch-1 report."""
    tb = sc.two_batch_load(spark, source_dir)
    mark = sc.batch1_report_state(spark, source_dir).mark
    return rpt.changed_orders(sc.batch_warehouse(tb, 2), mark)


def report_delta_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers the batch-2 refresh recomputes, flagged new if they had no report row yet."""
    tb = sc.two_batch_load(spark, source_dir)
    state = sc.batch1_report_state(spark, source_dir)
    wh = sc.batch_warehouse(tb, 2)
    delta, _ = rpt.changed_customers(wh, state.mark)
    known = state.report.select("customer_id").unionByName(state.quarantine.select("customer_id"))
    known = known.distinct().withColumn("_known", F.lit(True))
    people = wh.d_customer.select("customer_id", "customer_name", "customer_email")
    return (
        delta.join(known, "customer_id", "left")
        .join(people, "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "customer_email",
            F.col("_known").isNull().alias("is_new"),
        )
    )


def report_monthly_favourites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Favourite category and craftsman counted within each month."""
    wh = sc.first_load(spark, source_dir).warehouse
    priced = rpt.priced_facts(wh.f_order, wh.d_product)
    favs = rpt.favourites(priced, ["customer_id"], scope="month")
    people = wh.d_customer.select("customer_id", "customer_name", "customer_email")
    return favs.join(people, "customer_id").select(
        "customer_id",
        "customer_name",
        "customer_email",
        "report_period",
        "top_product_category",
        F.col("top_craftsman_id").cast("string").alias("top_craftsman"),
    )


# -------------------------------------------------------------------------- load scenarios


def reload_warehouse_unchanged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the same sources a second time: nothing may be inserted, changed or restamped."""
    from functools import reduce

    from loomworks.plans.quality import table_changes
    from loomworks.plans.warehouse import WAREHOUSE_TABLES, load_batch

    first = sc.first_load(spark, source_dir)
    store = first.store.fork(workspace(spark, "warehouse-reload"))
    second = load_batch(store, first.result.staging, sc.SECOND_RUN).warehouse
    parts = [
        table_changes(first.warehouse.table(n), second.table(n), sc.SECOND_RUN).select(
            F.lit(n).alias("table_name"), "row_count", "restamped", "changed"
        )
        for n in WAREHOUSE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def load_warehouse_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """A load stopped after two of four tables, then rerun: the result equals one clean load."""
    from loomworks.plans.warehouse import StoppedRun, load_batch, read_warehouse

    configure(spark)
    store = TableStore(spark, workspace(spark, "warehouse-restart"))
    records = conformed_records(read_sources(spark, source_dir), LAYOUTS)
    try:
        load_batch(store, records, sc.FIRST_RUN, stop_after="d_product")
    except StoppedRun:
        pass
    if store.latest() is not None:
        raise RuntimeError("a stopped load must not publish")
    load_batch(store, records, sc.FIRST_RUN)
    return read_warehouse(store).f_order


def load_warehouse_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """A first load that refuses conflicting input and reports every conflicting key."""
    from loomworks.plans.quality import strict_conflicts
    from loomworks.plans.warehouse import empty_warehouse, load_batch, merge_dimension, Warehouse
    from loomworks.schemas import DIMENSIONS

    configure(spark)
    store = TableStore(spark, workspace(spark, "warehouse-strict"))
    records = checkpointed(conformed_records(read_sources(spark, source_dir), LAYOUTS))
    empty = empty_warehouse(spark)
    dims = {
        d.name: checkpointed(merge_dimension(empty.dimension(d), records, d, sc.FIRST_RUN))
        for d in DIMENSIONS
    }
    conflicts = checkpointed(strict_conflicts(records, Warehouse(**dims, f_order=empty.f_order)))
    if conflicts.isEmpty():
        load_batch(store, records, sc.FIRST_RUN)
    return conflicts


def dimension_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    from loomworks.plans.quality import dimension_changes as changes

    tb = sc.two_batch_load(spark, source_dir)
    return changes(sc.batch_warehouse(tb, 1), sc.batch_warehouse(tb, 2))


def validate_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    from loomworks.plans.warehouse import warehouse_checks

    return warehouse_checks(sc.first_load(spark, source_dir).warehouse)


# ---------------------------------------------------------------------------- source audits


def _src(spark, source_dir):
    configure(spark)
    return read_sources(spark, source_dir)


def _records(spark, source_dir):
    return sc.first_load(spark, source_dir).result.staging


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    from loomworks.plans import quality

    return quality.source_profile(_src(spark, source_dir))


def orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    from loomworks.plans import quality

    return quality.missing_partners(_src(spark, source_dir))


def source_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    from loomworks.plans import quality

    return quality.source_conflicts(_records(spark, source_dir))


def repriced_products(spark: SparkSession, source_dir: str) -> DataFrame:
    from loomworks.plans import quality

    return quality.repriced_products(_records(spark, source_dir))


def cross_source_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    from loomworks.plans import quality

    return quality.cross_source_customers(_src(spark, source_dir), _records(spark, source_dir))


def near_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    from loomworks.plans import quality

    return quality.near_duplicate_customers(_records(spark, source_dir))


def status_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    from loomworks.plans import quality

    return quality.status_profile(_records(spark, source_dir))


def completion_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    from loomworks.plans import quality

    return quality.completion_anomalies(sc.first_load(spark, source_dir).warehouse.f_order)


def fact_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    from loomworks.plans import quality

    first = sc.first_load(spark, source_dir)
    return quality.fact_key_conflicts(first.result.staging, first.warehouse)


# -------------------------------------------------------------------------------- analytics


def _wh(spark, source_dir):
    return sc.first_load(spark, source_dir).warehouse


def _analytic(name):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        from loomworks.plans import analytics

        return getattr(analytics, name)(_wh(spark, source_dir))

    job.__name__ = name
    return job


def fact_order_enriched(spark, source_dir):
    """Each fact with its product, craftsman and customer, for analysts and exports."""
    return _analytic("fact_order_enriched")(spark, source_dir)


def customer_lifetime_totals(spark, source_dir):
    return _analytic("customer_lifetime_totals")(spark, source_dir)


def craftsman_monthly_report(spark, source_dir):
    return _analytic("craftsman_monthly_report")(spark, source_dir)


def category_monthly_sales(spark, source_dir):
    return _analytic("category_monthly_sales")(spark, source_dir)


def platform_revenue_monthly(spark, source_dir):
    return _analytic("platform_revenue_monthly")(spark, source_dir)


def order_status_funnel(spark, source_dir):
    return _analytic("order_status_funnel")(spark, source_dir)


def customer_cohort_retention(spark, source_dir):
    return _analytic("customer_cohort_retention")(spark, source_dir)


def customer_rfm(spark, source_dir):
    return _analytic("customer_rfm")(spark, source_dir)


def category_affinity(spark, source_dir):
    return _analytic("category_affinity")(spark, source_dir)


def top_customers_by_month(spark, source_dir):
    return _analytic("top_customers_by_month")(spark, source_dir)


def top_craftsmen_by_revenue(spark, source_dir):
    return _analytic("top_craftsmen_by_revenue")(spark, source_dir)


def craftsman_completion_times(spark, source_dir):
    return _analytic("craftsman_completion_times")(spark, source_dir)


def category_pairs_copurchase(spark, source_dir):
    return _analytic("category_pairs_copurchase")(spark, source_dir)


def repeat_purchase_intervals(spark, source_dir):
    return _analytic("repeat_purchase_intervals")(spark, source_dir)


def customer_first_orders(spark, source_dir):
    return _analytic("customer_first_orders")(spark, source_dir)


def monthly_new_vs_returning(spark, source_dir):
    return _analytic("monthly_new_vs_returning")(spark, source_dir)


def craftsman_customer_concentration(spark, source_dir):
    return _analytic("craftsman_customer_concentration")(spark, source_dir)


def top_products_by_category(spark, source_dir):
    return _analytic("top_products_by_category")(spark, source_dir)


def daily_orders(spark, source_dir):
    return _analytic("daily_orders")(spark, source_dir)


def approx_distinct_customers_monthly(spark, source_dir):
    return _analytic("approx_distinct_customers_monthly")(spark, source_dir)


def approx_completion_quantiles(spark, source_dir):
    return _analytic("approx_completion_quantiles")(spark, source_dir)


def approx_top_products(spark, source_dir):
    return _analytic("approx_top_products")(spark, source_dir)


def sample_orders_by_month(spark, source_dir):
    """A reproducible 1% sample of enriched facts (fraction 0.01, seed 17)."""
    return _analytic("sample_orders_by_month")(spark, source_dir)


def report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    from loomworks.plans import analytics

    state = rpt.report_store_state(sc.built_report(spark, source_dir))
    return analytics.report_reconciliation(_wh(spark, source_dir), state.report, state.quarantine)


# -------------------------------------------------------------------------------- streaming


def _streams(spark, source_dir, layouts=LAYOUTS):
    from loomworks.streaming import sources as ss

    configure(spark)
    statics = read_sources(spark, source_dir)
    return ss.record_stream(ss.export_folder_streams(spark, source_dir, layouts), statics)


def stream_dedup_wide_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The old site's export streamed in, each distinct row emitted once."""
    from loomworks.streaming import jobs as sj
    from loomworks.streaming.sources import exported_table, table_stream

    configure(spark)
    ws = workspace(spark, "stream-dedup")
    stream = table_stream(spark, exported_table(source_dir, "wide_orders"), "wide_orders")
    return sj.dedup_stream(stream, f"{ws}/out", f"{ws}/checkpoint")


def stream_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running counts of distinct records per month and raw status over the order streams."""
    from loomworks.streaming import jobs as sj

    ws = workspace(spark, "stream-status")
    agg = sj.status_counts(_streams(spark, source_dir))
    return sj.running_aggregate(agg, TableStore(spark, f"{ws}/store"), "status_counts", f"{ws}/checkpoint")


def stream_customer_first_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and latest order date per customer key, revised as late rows stream in."""
    from loomworks.streaming import jobs as sj

    ws = workspace(spark, "stream-first-dates")
    agg = sj.customer_first_dates(_streams(spark, source_dir))
    return sj.running_aggregate(agg, TableStore(spark, f"{ws}/store"), "first_dates", f"{ws}/checkpoint")


def stream_orders_to_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuous warehouse load from the four order streams; facts by natural key."""
    import datetime as dt

    from loomworks.streaming import jobs as sj

    ws = workspace(spark, "stream-load")
    store = TableStore(spark, f"{ws}/warehouse")
    records = _streams(spark, source_dir)
    sj.load_stream(records, store, f"{ws}/checkpoint", clock=lambda e: sc.FIRST_RUN + dt.timedelta(seconds=e))
    return sj.facts_by_natural_key(store)


def stream_report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Old site loaded and reported; the bought site's orders then stream in, each micro-batch
    upserted into the warehouse and refreshed into the report."""
    import datetime as dt

    from loomworks.streaming import jobs as sj

    tb = sc.two_batch_load(spark, source_dir)
    ws = workspace(spark, "stream-refresh")
    warehouse = tb.store.fork(f"{ws}/warehouse", upto=tb.batch1.seq)
    report = sc.report_after_batch1(spark, source_dir).fork(f"{ws}/report")
    records = _streams(spark, source_dir, ["external"])
    sj.load_stream(
        records,
        warehouse,
        f"{ws}/checkpoint",
        clock=lambda e: sc.SECOND_RUN + dt.timedelta(seconds=e),
        report=report,
    )
    return rpt.report_store_state(report).report


# ---------------------------------------------------------------------------------- graphs


def resolve_customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source customers of all layouts linked into persons (connected components)."""
    from loomworks.plans import identity

    persons, _ = identity.resolve_identities(_src(spark, source_dir))
    return persons


def person_customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly customer report keyed by resolved person."""
    from loomworks.plans import identity

    return identity.person_customer_report(_src(spark, source_dir), _wh(spark, source_dir))


def product_popularity_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of products in the customer-product purchase graph."""
    from loomworks.plans import identity

    return identity.product_popularity_rank(_wh(spark, source_dir))


# ---------------------------------------------------------------------------------- models


def purchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score of each customer ordering in the quarter after 2023-07-01."""
    from loomworks.plans import models

    return models.purchase_propensity(_wh(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marketing segments from spend, frequency, recency and category mix."""
    from loomworks.plans import models

    return models.customer_segments(_wh(spark, source_dir))


def category_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories each customer has not bought yet, ranked for personalised offers."""
    from loomworks.plans import models

    return models.category_recommendations(_wh(spark, source_dir))


def completion_time_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted completion days of open orders."""
    from loomworks.plans import models

    return models.completion_time_model(_wh(spark, source_dir))


def report_refresh_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit of the batch-2 refresh: report rows inserted, removed or changed, per column."""
    before = sc.batch1_report_state(spark, source_dir).report
    return rpt.report_changes(before, refresh_report_incremental(spark, source_dir))


def restate_report_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published report after its money was restated with what buyers really paid."""
    from loomworks.plans.pricing import paid_by_month, restate_money

    wh = _wh(spark, source_dir)
    reports = sc.built_report(spark, source_dir).fork(workspace(spark, "report-restated"))
    restate_money(reports, paid_by_month(_src(spark, source_dir), wh, read_amounts(spark, source_dir)))
    return rpt.report_store_state(reports).report


# ------------------------------------------------------------------- upkeep and tracing


def validate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constraint checks on the refreshed report and its load log; all counts are zero."""
    store = sc.report_after_batch2(spark, source_dir, fresh=True).store
    return rpt.report_checks(rpt.report_store_state(store).report, rpt.load_log(store))


def set_up_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set-up on an empty store, and again after two refreshes, when the load log must survive."""
    tb = sc.two_batch_load(spark, source_dir)
    store = TableStore(spark, workspace(spark, "report-set-up"))
    rows = [(1, *outcome) for outcome in rpt.set_up_report(store)]
    for batch in (1, 2):
        rpt.refresh_report(sc.batch_warehouse(tb, batch), store)
    rows += [(2, *outcome) for outcome in rpt.set_up_report(store)]
    return spark.createDataFrame(rows, "run int, table_name string, outcome string, rows_before long, rows_after long")


def report_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of all customer-months over a first build, batch 2's refresh and an idle one."""
    from loomworks.plans.history import record_history, report_versions

    tb = sc.two_batch_load(spark, source_dir)
    reports = TableStore(spark, workspace(spark, "report-versions"))
    history = TableStore(spark, workspace(spark, "report-history"))
    for batch in (1, 2, 2):
        rpt.refresh_report(sc.batch_warehouse(tb, batch), reports)
        record_history(reports, history)
    return report_versions(history)


def craftsman_report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The craftsman report built after batch 1 and refreshed after batch 2."""
    from loomworks.plans.craftsman_report import refresh_craftsman_report

    tb = sc.two_batch_load(spark, source_dir)
    store = TableStore(spark, workspace(spark, "craftsman-report"))
    refresh_craftsman_report(sc.batch_warehouse(tb, 1), store)
    return refresh_craftsman_report(sc.batch_warehouse(tb, 2), store)


def merge_near_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact after customers who differ only in spelling were merged."""
    from loomworks.plans.merging import merge_customers

    warehouse = sc.first_load(spark, source_dir).store.fork(workspace(spark, "warehouse-merged"))
    reports = sc.built_report(spark, source_dir).fork(workspace(spark, "report-merged"))
    return merge_customers(warehouse, reports, sc.SECOND_RUN).f_order


def merge_refusals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse rows that several rows of batch 2 match; batch 2 is loaded only if there are none."""
    from loomworks.plans.tracing import rows_matched_twice
    from loomworks.plans.warehouse import load_batch, read_warehouse

    tb = sc.two_batch_load(spark, source_dir)
    store = tb.store.fork(workspace(spark, "warehouse-refusing"), upto=tb.batch1.seq)
    records = checkpointed(conformed_records(read_sources(spark, source_dir), LAYOUTS))
    refused = checkpointed(rows_matched_twice(records, read_warehouse(store)))
    if refused.isEmpty():
        load_batch(store, records, sc.SECOND_RUN)
    return refused


def order_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source order with its warehouse facts, or the reason it has none."""
    from loomworks.plans import tracing

    return tracing.order_lineage(_src(spark, source_dir), _wh(spark, source_dir))


def source_id_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sites' own customer, craftsman and product ids with their warehouse ids."""
    from loomworks.plans import tracing

    return tracing.source_id_map(_src(spark, source_dir), _wh(spark, source_dir))


def stream_late_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bought site's orders and customers as two streams, joined whichever comes first."""
    from loomworks.streaming import jobs as sj
    from loomworks.streaming.sources import exported_table, table_stream

    configure(spark)
    ws = workspace(spark, "stream-late-customers")
    orders, customers = (
        table_stream(spark, exported_table(source_dir, name), name) for name in ("ext_orders", "ext_customers")
    )
    return sj.append_stream(sj.late_customer_records(orders, customers), f"{ws}/out", f"{ws}/checkpoint")
