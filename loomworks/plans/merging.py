"""Merging customers that differ only in how their name and email are written."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomworks.functions import month_label, stamp_load_time
from loomworks.functions.text import normal_form
from loomworks.operators.lineage import checkpointed
from loomworks.plans.report import refresh_report, remove_customers
from loomworks.plans.warehouse import Warehouse, read_warehouse, replace_facts
from loomworks.schemas import FACT_COLUMNS, FACT_KEY, FACT_UPDATE, STAMP
from loomworks.sources.store import TableStore


def same_customers(customers: DataFrame) -> DataFrame:
    """``customer_id, survivor`` of all customers who share their normal form with another.

    The survivor is the smallest id of the group, and is a row of it too.
    """
    normal = checkpointed(
        customers.select(
            "customer_id", normal_form("customer_name").alias("name"), normal_form("customer_email").alias("email")
        )
    )
    groups = normal.groupBy("name", "email").agg(F.min("customer_id").alias("survivor"), F.count(F.lit(1)).alias("n"))
    return normal.join(groups.where("n > 1"), ["name", "email"]).select("customer_id", "survivor")


def repoint_facts(facts: DataFrame, same: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Facts with each customer replaced by their survivor, one row per fact key.

    Facts that now share a key become one: it keeps the smallest order id and takes the greatest
    completion date and status. Only facts that changed are stamped ``run_ts``.
    """
    best = F.max(F.struct(*FACT_UPDATE))
    kept = F.min(F.struct("order_id", F.col("customer_id").alias("was"), *FACT_UPDATE, STAMP))
    merged = (
        facts.join(same, "customer_id")
        .groupBy("product_id", "craftsman_id", "survivor", "order_created_date")
        .agg(best.alias("best"), kept.alias("kept"))
    )
    unchanged = (F.col("kept.was") == F.col("survivor")) & F.struct(
        *[F.col(f"kept.{c}").alias(c) for c in FACT_UPDATE]
    ).eqNullSafe(F.col("best"))
    merged = merged.select(
        "kept.order_id",
        *[F.col("survivor").alias(c) if c == "customer_id" else F.col(c) for c in FACT_KEY],
        "best.*",
        F.when(unchanged, F.col(f"kept.{STAMP}")).otherwise(stamp_load_time(run_ts)).alias(STAMP),
    )
    others = facts.join(same, "customer_id", "left_anti")
    return others.select(*FACT_COLUMNS).unionByName(merged.select(*FACT_COLUMNS))


def merge_customers(warehouse: TableStore, reports: TableStore, run_ts: dt.datetime) -> Warehouse:
    """Publish the re-pointed facts, then bring the report in line with them.

    Merged customers leave the report, and the survivors' rows are computed anew. The customer
    dimension stays as it is, so a later load finds the same keys. Only months in which one of them
    ordered are written. Running this again changes nothing, also after a run that stopped half way.
    """
    wh = read_warehouse(warehouse)
    same = checkpointed(same_customers(wh.d_customer))
    months = wh.f_order.join(same, "customer_id", "left_semi").select(month_label("order_created_date").alias("month"))
    replace_facts(warehouse, [row.month for row in months.distinct().collect()], lambda facts: repoint_facts(facts, same, run_ts), run_ts)
    remove_customers(reports, same.where("customer_id != survivor").select("customer_id"))
    written = read_warehouse(warehouse)
    refresh_report(written, reports)
    return written
