"""Physical plans of the core jobs: no cartesian products, no nested-loop joins, no Python in
the hot path, scans that read only the needed columns."""

import pytest

from loomworks.plans import jobs

HOT_JOBS = [
    "build_customer_report",
    "changed_orders",
    "fact_order_enriched",
    "customer_lifetime_totals",
    "craftsman_monthly_report",
    "category_pairs_copurchase",
    "top_customers_by_month",
    "top_craftsmen_by_revenue",
    "report_monthly_favourites",
    "daily_orders",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HOT_JOBS)
def test_plan_has_no_cartesian_product_or_python(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan, f"{name}: {forbidden}"


def test_report_reads_only_needed_fact_columns(spark, sf0001):
    from loomworks.plans import scenarios as sc
    from loomworks.plans.report import report_rows

    wh = sc.first_load(spark, sf0001).warehouse
    plan = plan_text(report_rows(wh.f_order, wh.d_customer, wh.d_product))
    assert "load_dttm" not in plan  # the stamp is never read by the report
    assert "HashAggregate" in plan and "partial" in plan.lower()


def test_global_top_n_is_bounded(spark, sf0001):
    plan = plan_text(jobs.top_craftsmen_by_revenue(spark, sf0001))
    assert "TakeOrderedAndProject" in plan or "Limit" in plan


@pytest.fixture
def no_automatic_broadcast(spark):
    """As with tables too large for Spark to broadcast them by itself."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_facts_meet_their_products_without_a_shuffle(spark, sf0001, no_automatic_broadcast):
    from loomworks.plans import scenarios as sc
    from loomworks.plans.analytics import category_affinity
    from loomworks.plans.report import report_rows

    wh = sc.first_load(spark, sf0001).warehouse
    for rows in (report_rows(wh.f_order, wh.d_customer, wh.d_product), category_affinity(wh)):
        assert "hashpartitioning(product_id" not in plan_text(rows)


def test_a_refresh_leaves_out_held_rows_without_shuffling_the_report(spark, no_automatic_broadcast):
    from loomworks.plans.report import cast_to_schema, merge_report
    from loomworks.schemas import QUARANTINE, REPORT

    report, quarantine = spark.createDataFrame([], REPORT), spark.createDataFrame([], QUARANTINE)
    affected = spark.createDataFrame([], "customer_id long")
    valid, held = cast_to_schema(report, REPORT), cast_to_schema(quarantine, QUARANTINE)
    merged, _ = merge_report(report, quarantine, valid, held, affected)
    joins = [line for line in merged._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftAnti" in line]
    assert "strategy=broadcast" in joins[0]


def test_a_load_lists_its_facts_without_a_shuffle_if_it_updated_no_dimension(spark, sf0001):
    from loomworks.plans import scenarios as sc
    from loomworks.plans.warehouse import changed_by_load

    wh = sc.first_load(spark, sf0001).warehouse
    changed = changed_by_load(wh, sc.FIRST_RUN, [], wh.f_order)
    assert "Exchange" not in plan_text(changed)
    assert changed.count() == wh.f_order.count()


def test_orders_meet_small_side_tables_without_a_shuffle(spark, sf0001, no_automatic_broadcast):
    from loomworks.plans.tracing import tagged_records
    from loomworks.sources.layouts import conformed_records
    from loomworks.sources.tables import read_sources

    src = read_sources(spark, sf0001)
    for rows in (conformed_records(src), tagged_records(src)):
        assert "SortMergeJoin" not in plan_text(rows)


def test_large_side_tables_are_shuffled_once_and_give_the_same_records(spark, sf0001, no_automatic_broadcast, monkeypatch):
    from loomworks.sources import layouts
    from loomworks.sources.tables import read_sources

    src = read_sources(spark, sf0001)
    expected = layouts.conformed_records(src)
    monkeypatch.setattr(layouts, "SMALL_SIDE_ROWS", 0)
    customers = layouts.side_tables(src)["ext_customers"]
    assert plan_text(layouts.source_external(src.ext_orders, customers)).count("Exchange hashpartitioning") == 2
    got = layouts.conformed_records(src)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_tracing_orders_does_not_shuffle_them_by_fact_again(spark, sf0001, no_automatic_broadcast):
    assert "hashpartitioning(fact_id" not in plan_text(jobs.order_lineage(spark, sf0001))
