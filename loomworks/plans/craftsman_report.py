"""The monthly craftsman report, kept up to date with a high-water mark of its own."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomworks.functions import stamp_load_time
from loomworks.operators.lineage import checkpointed
from loomworks.operators.upsert import upsert
from loomworks.plans.analytics import craftsman_monthly_report
from loomworks.plans.warehouse import Warehouse, latest_stamp
from loomworks.schemas import CRAFTSMAN_REPORT, STAMP
from loomworks.sources.store import TableStore

KEY = ["craftsman_id", "report_period"]


def changed_craftsmen(wh: Warehouse, mark) -> DataFrame:
    """Ids of craftsmen whose own row, facts or products were stamped after ``mark``."""
    later = F.col(STAMP) > stamp_load_time(mark)
    products = wh.d_product.where(later).select("product_id")
    return (
        wh.d_craftsman.where(later).select("craftsman_id")
        .unionByName(wh.f_order.where(later).select("craftsman_id"))
        .unionByName(wh.f_order.join(products, "product_id", "left_semi").select("craftsman_id"))
        .distinct()
    )


def refresh_craftsman_report(wh: Warehouse, store: TableStore) -> DataFrame:
    """Recompute the changed craftsmen from their full history and publish the report with its mark.

    Rows keep their ids; new ones are numbered after the largest, by month and craftsman. All other
    rows stay as they are. With nothing loaded since the last refresh, the report isn't rewritten.
    """
    last = store.latest()
    current = store.read("report", CRAFTSMAN_REPORT, last.version if last else None)
    stamp = latest_stamp(wh)
    if last and (stamp is None or stamp == last.mark):
        store.commit(last.version, kind="refresh", mark=last.mark)
        return current
    if last and last.mark:
        changed = checkpointed(changed_craftsmen(wh, last.mark))
        wh = dataclasses.replace(wh, f_order=wh.f_order.join(changed, "craftsman_id", "left_semi"))
    report = upsert(
        current,
        craftsman_monthly_report(wh),
        key=KEY,
        update=[c for c in CRAFTSMAN_REPORT.fieldNames() if c not in ("id", *KEY)],
        id_col="id",
        stamp_col=None,
        id_order=["report_period", "craftsman_id"],
        target_empty=last is None,
    )
    version = store.new_version()
    written = store.write(version, "report", report.select(*CRAFTSMAN_REPORT.fieldNames()))
    store.commit(version, kind="refresh", mark=stamp)
    return written
