"""What buyers really paid: order amounts in the warehouse, and in a report that used list prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomworks.functions import month_label, stamp_load_time
from loomworks.functions.aggregates import average_price, platform_fee
from loomworks.operators.constraints import violation_names
from loomworks.operators.keys import assign_surrogate_keys
from loomworks.operators.lineage import checkpointed
from loomworks.operators.upsert import update_from
from loomworks.plans.report import report_store_state
from loomworks.plans.tracing import order_lineage, tagged_records
from loomworks.plans.warehouse import Warehouse, merge_dimension
from loomworks.schemas import (
    CRAFTSMEN,
    CUSTOMERS,
    FACT_KEY,
    FACT_NATURAL_KEY,
    FACT_UPDATE,
    PRODUCT,
    RECORD_COLUMNS,
    REPORT_COLUMNS,
    REPORT_KEY,
    STAMP,
    Dimension,
)
from loomworks.sources.store import TableStore
from loomworks.sources.tables import SourceTables

# A product that keeps its id when its price changes.
NAMED_PRODUCTS = Dimension(
    "d_product", "product", PRODUCT, key=["product_name", "product_description"], update=["product_type", "product_price"]
)
DIMENSIONS = [CRAFTSMEN, NAMED_PRODUCTS, CUSTOMERS]
NATURAL_KEY = [c for c in FACT_NATURAL_KEY if c != "product_price"]
SOURCE_ORDER = ["layout", "source_order_id"]


def _paid(amounts: DataFrame) -> DataFrame:
    """``layout, source_order_id, quantity, paid`` of each charged order; ``paid`` is NULL if unknown."""
    return amounts.dropDuplicates(["layout", "order_id"]).select(
        "layout",
        F.col("order_id").alias("source_order_id"),
        "quantity",
        (F.col("quantity") * F.col("unit_price")).alias("paid"),
    )


def priced_facts(records: DataFrame, dims: dict[str, DataFrame], amounts: DataFrame) -> DataFrame:
    """One row per fact key with the money of its source orders.

    A source order that led to several facts counts in the first of them only, in the order of the fact
    key, so amounts add up to what was charged. ``records`` carry the ``layout`` they came from.
    """
    known = records.where(" and ".join(f"{c} is not null" for c in NATURAL_KEY))
    found = known.select("layout", F.col("order_id").alias("source_order_id"), *NATURAL_KEY, *FACT_UPDATE).distinct()
    for dim in DIMENSIONS:
        found = found.join(dims[dim.name].select(dim.id_col, *dim.key), dim.key)
    found = checkpointed(found.select(*SOURCE_ORDER, *FACT_KEY, *FACT_UPDATE))
    facts = found.groupBy(*FACT_KEY).agg(F.max(F.struct(*FACT_UPDATE)).alias("latest")).select(*FACT_KEY, "latest.*")
    owners = found.groupBy(*SOURCE_ORDER).agg(F.min(F.struct(*FACT_KEY)).alias("fact")).select(*SOURCE_ORDER, "fact.*")
    money = (
        owners.join(_paid(amounts), SOURCE_ORDER, "left")
        .groupBy(*FACT_KEY)
        .agg(
            F.count("*").alias("source_orders"),
            F.count_if(F.col("paid").isNull()).alias("unpriced_orders"),
            F.sum(F.when(F.col("paid").isNotNull(), F.col("quantity"))).alias("quantity"),
            F.sum("paid").cast("decimal(18,2)").alias("amount"),
        )
    )
    return facts.join(money, FACT_KEY, "left").fillna(0, ["source_orders", "unpriced_orders"])


def load_priced_warehouse(store: TableStore, src: SourceTables, amounts: DataFrame, run_ts: dt.datetime) -> str:
    """Load dimensions, facts with amounts and rejected records into a new version, and publish it."""
    version = store.new_version()
    records = store.write(version, "staging", tagged_records(src).select("layout", *RECORD_COLUMNS).distinct())
    dims = {}
    for dim in DIMENSIONS:
        empty = store.spark.createDataFrame([], dim.schema)
        dims[dim.name] = store.write(version, dim.name, merge_dimension(empty, records, dim, run_ts, target_empty=True))
    facts = assign_surrogate_keys(priced_facts(records, dims, amounts), "order_id", FACT_KEY)
    columns = ["order_id", *FACT_KEY, *FACT_UPDATE, "source_orders", "unpriced_orders", "quantity", "amount"]
    store.write(version, "f_order", facts.select(*columns, stamp_load_time(run_ts).alias(STAMP)))
    missing = violation_names([(c, F.col(c).isNull()) for c in NATURAL_KEY])
    store.write(version, "rejects", records.withColumn("missing", missing).where(F.size("missing") > 0))
    store.commit(version, kind="load", run_ts=run_ts, mark=run_ts)
    return version


def paid_by_month(src: SourceTables, wh: Warehouse, amounts: DataFrame) -> DataFrame:
    """``customer_id, report_period, customer_money``: what the source orders of each month's facts paid.

    Each source order belongs to the smallest of its facts; that fact's list price stands in where the
    amount is unknown.
    """
    orders = order_lineage(src, wh).where("outcome = 'loaded'")
    orders = orders.select("layout", F.col("order_id").alias("source_order_id"), F.col("fact_ids")[0].alias("order_id"))
    facts = wh.f_order.join(wh.d_product.select("product_id", "product_price"), "product_id")
    facts = facts.select("order_id", "customer_id", month_label("order_created_date").alias("report_period"), "product_price")
    money = F.sum(F.coalesce("paid", "product_price")).cast("decimal(25,2)").alias("customer_money")
    return orders.join(_paid(amounts), SOURCE_ORDER, "left").join(facts, "order_id").groupBy(*REPORT_KEY).agg(money)


def restate_money(reports: TableStore, paid: DataFrame) -> None:
    """Publish the report with ``paid`` as its customers' money, and all that follows from it.

    Only rows that ``paid`` names change; no row is added or removed, and the load log stays as it is.
    """
    state = report_store_state(reports)
    restated = state.report.select(*REPORT_KEY, "count_order").join(paid, REPORT_KEY)
    restated = restated.select(
        *REPORT_KEY,
        F.col("customer_money").cast("decimal(15,2)").alias("customer_money"),
        platform_fee("customer_money").alias("platform_money"),
        average_price("customer_money", "count_order").cast("decimal(10,2)").alias("avg_price_order"),
    )
    report = update_from(state.report, restated, REPORT_KEY, ["customer_money", "platform_money", "avg_price_order"])
    version = reports.new_version()
    reports.write(version, "report", report.select(*REPORT_COLUMNS))
    reports.write(version, "quarantine", state.quarantine)
    reports.commit(version, kind="restatement")
