"""Warehouse load: conformed order records into three dimensions and the order fact.

A load is an upsert by natural key. People are matched on exact (name, email), products on exact
(name, description, price); a fact is one (product, craftsman, customer, creation date). Records
that repeat a key with different attributes resolve to the greatest attribute tuple (NULLs lowest,
text bytewise), so a load never depends on row order. Matched rows keep their surrogate id; new
rows get ids after the current maximum in natural-key order. All four tables are written into an
unpublished version, validated, and only then published together.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from functools import reduce
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loomworks.functions import month_label, stamp_load_time
from loomworks.operators.constraints import check_constraints, null_rows, violated_checks, violation_names
from loomworks.operators.keys import ids_by_digest, key_digests, max_id
from loomworks.operators.lineage import checkpointed
from loomworks.operators.picks import pick_greatest
from loomworks.operators.upsert import upsert
from loomworks.schemas import (
    DIMENSIONS,
    FACT,
    FACT_KEY,
    FACT_NATURAL_KEY,
    FACT_UPDATE,
    RECORD,
    RECORD_COLUMNS,
    STAMP,
    Dimension,
)
from loomworks.sources.store import Parts, TableStore

WAREHOUSE_TABLES = ["d_craftsman", "d_product", "d_customer", "f_order"]
SCHEMAS = {d.name: d.schema for d in DIMENSIONS} | {"f_order": FACT}
FACT_IDS = ["order_id", "product_id", "craftsman_id", "customer_id"]


@dataclass
class Warehouse:
    d_craftsman: DataFrame
    d_product: DataFrame
    d_customer: DataFrame
    f_order: DataFrame
    #: Time of each load, and the folder with the facts that it changed (see :func:`changed_by_load`).
    changes: list[tuple[dt.datetime, str]] = field(default_factory=list)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def dimension(self, dim: Dimension) -> DataFrame:
        return getattr(self, dim.name)


class LoadRejected(RuntimeError):
    """The load found violations or conflicts and published nothing."""


def empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(**{n: spark.createDataFrame([], SCHEMAS[n]) for n in WAREHOUSE_TABLES})


def read_warehouse(store: TableStore, version: str | None = None) -> Warehouse:
    """The latest published warehouse of ``store`` (empty tables before the first load)."""
    # One lookup for all tables: a load may publish a new version between two reads.
    commits = store.commits().orderBy("seq").collect()
    if version is not None:
        commits = commits[: next(i for i, c in enumerate(commits) if c.version == version) + 1]
    if not commits:
        return empty_warehouse(store.spark)
    version = commits[-1].version
    dims = {d.name: store.read(d.name, d.schema, version) for d in DIMENSIONS}
    facts = store.read_folders(list(store.parts(version, "f_order").folders.values()), FACT)
    return Warehouse(**dims, f_order=facts, changes=[(c.run_ts, f"{c.version}/changes") for c in commits])


# ---------------------------------------------------------------------------------------------
# Pure DataFrame steps
# ---------------------------------------------------------------------------------------------


def accepted_records(records: DataFrame) -> DataFrame:
    """Records that can become facts: every natural key and the creation date present."""
    cond = F.lit(True)
    for c in FACT_NATURAL_KEY:
        cond = cond & F.col(c).isNotNull()
    return records.where(cond)


def load_rejects(records: DataFrame) -> DataFrame:
    """Records missing a natural key or the creation date, with the names of the NULL columns."""
    missing = violation_names([(c, F.col(c).isNull()) for c in FACT_NATURAL_KEY])
    # A plain condition on the columns lets the scan skip whole row groups without a NULL.
    return records.where(~_all_not_null(FACT_NATURAL_KEY)).withColumn("missing", missing)


def dimension_rows(records: DataFrame, dim: Dimension) -> DataFrame:
    """One row per natural key with all key columns present; attributes from the greatest tuple."""
    with_key = records.select(*dim.key, *dim.update).where(
        _all_not_null(dim.key)
    )
    return pick_greatest(with_key, dim.key, dim.update)


def _all_not_null(columns: list[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def resolve_keys(records: DataFrame, wh: Warehouse, extra: list[str] | None = None) -> DataFrame:
    """Replace natural keys by the dimensions' surrogate ids (inner joins), keeping ``extra`` columns.

    Records meet the dimensions by digests of their keys, so names and descriptions never travel with
    them, and a dimension is small enough to be sent to every executor for much longer.
    """
    extra = extra or []
    digests = {dim.kind: key_digests(dim.kind, dim.key) for dim in DIMENSIONS}
    found = accepted_records(records).select(
        *[c for pair in digests.values() for c in pair], "order_created_date", *FACT_UPDATE, *extra
    )
    for dim in DIMENSIONS:
        ids = ids_by_digest(wh.dimension(dim), dim.kind, dim.id_col, dim.key)
        found = found.join(ids, [f"_{dim.kind}_a", f"_{dim.kind}_b"])
    return found.select(*FACT_KEY, *FACT_UPDATE, *extra)


def fact_rows(records: DataFrame, wh: Warehouse) -> DataFrame:
    """The batch's facts with warehouse ids, one row per fact key."""
    return pick_greatest(resolve_keys(records, wh), FACT_KEY, FACT_UPDATE)


def merge_dimension(
    current: DataFrame,
    records: DataFrame,
    dim: Dimension,
    run_ts,
    restamp="changed",
    combine="replace",
    target_empty: bool = False,
    last_id: int | None = None,
) -> DataFrame:
    return upsert(
        current,
        dimension_rows(records, dim),
        key=dim.key,
        update=dim.update,
        id_col=dim.id_col,
        run_ts=run_ts,
        restamp=restamp,
        combine=combine,
        target_empty=target_empty,
        last_id=last_id,
    ).select(*dim.schema.fieldNames())


def merge_facts(
    current: DataFrame,
    facts: DataFrame,
    run_ts,
    restamp="changed",
    combine="replace",
    target_empty: bool = False,
    last_id: int | None = None,
) -> DataFrame:
    return upsert(
        current,
        facts,
        key=FACT_KEY,
        update=FACT_UPDATE,
        id_col="order_id",
        run_ts=run_ts,
        restamp=restamp,
        combine=combine,
        target_empty=target_empty,
        last_id=last_id,
    ).select(*FACT.fieldNames())


def warehouse_checks(wh: Warehouse) -> DataFrame:
    """Violation counts per table and check; a valid warehouse has only zeros."""
    nulls = [
        check_constraints(wh.dimension(dim), dim.name, not_null={"null_key": dim.key, "null_id": [dim.id_col]})
        for dim in DIMENSIONS
    ]
    required = {"null_id": ["order_id"], "null_created_date": ["order_created_date"]}
    nulls.append(check_constraints(wh.f_order, "f_order", not_null=required))
    return reduce(DataFrame.unionByName, [*nulls, repeated_keys(wh), unknown_ids(wh.f_order, wh)])


def repeated_keys(wh: Warehouse) -> DataFrame:
    """Rows beyond the first for each natural key and each id of the four tables."""
    keys = {dim.name: (dim.key, dim.id_col) for dim in DIMENSIONS} | {"f_order": (FACT_KEY, "order_id")}
    parts = [
        check_constraints(wh.table(name), name, unique={"duplicate_key": key, "duplicate_id": [id_col]})
        for name, (key, id_col) in keys.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def unknown_ids(facts: DataFrame, dims: Warehouse) -> DataFrame:
    """Facts that refer to a row that its dimension lacks."""
    references = {f"unknown_{dim.kind}": (dim.id_col, dims.dimension(dim), dim.id_col) for dim in DIMENSIONS}
    return check_constraints(facts, "f_order", references=references)


def latest_stamp(wh: Warehouse):
    """Latest load stamp over the four tables (None for an empty warehouse)."""
    stamps = [wh.table(n).select(F.col(STAMP).alias("m")) for n in WAREHOUSE_TABLES]
    return reduce(DataFrame.unionByName, stamps).agg(F.max("m")).collect()[0][0]


def changed_by_load(wh: Warehouse, run_ts: dt.datetime, updated: list[Dimension], written: DataFrame) -> DataFrame:
    """Ids of all facts whose own row, or whose customer, product or craftsman, a load changed.

    ``written`` are the months that the load wrote. Earlier facts are read only if the load updated rows
    of a dimension that existed before (``updated``), and then only their ids.
    """
    stamped = F.col(STAMP) == stamp_load_time(run_ts)
    parts = [written.where(stamped).select(*FACT_IDS)]
    for dim in updated:
        rows = wh.dimension(dim).where(stamped).select(dim.id_col)
        parts.append(wh.f_order.select(*FACT_IDS).join(rows, dim.id_col, "left_semi").select(*FACT_IDS))
    # A fact can be in several parts, but only once in each.
    return reduce(DataFrame.unionByName, parts).distinct() if updated else parts[0]


def facts_by_month(wh: Warehouse, run_ts: dt.datetime, last_id: int) -> DataFrame:
    """What the load at ``run_ts`` did to the facts of each month; ``last_id`` is the largest from before it."""
    loaded, new = F.col(STAMP) == stamp_load_time(run_ts), F.col("order_id") > last_id
    return wh.f_order.groupBy(month_label("order_created_date").alias("report_period")).agg(
        F.count_if(~new).alias("facts_before"),
        F.count_if(new).alias("inserted"),
        F.count_if(loaded & ~new).alias("changed"),
        F.count("*").alias("facts_after"),
        F.max(STAMP).alias("latest_load"),
    )


# ---------------------------------------------------------------------------------------------
# Orchestration: write, validate, publish
# ---------------------------------------------------------------------------------------------


class Written:
    """What a table's rows looked like while they were written, without another scan."""

    def __init__(self, table: str, id_col: str, required: dict[str, list[str]], run_ts: dt.datetime, last_id: int):
        self.table, self.required, self.seen = table, required, Observation()
        updated = (F.col(STAMP) == stamp_load_time(run_ts)) & (F.col(id_col) <= last_id)
        self.metrics = [
            F.max(id_col).alias("last_id"),
            F.max(STAMP).alias("stamp"),
            F.count_if(updated).alias("updated"),
            *(null_rows(columns).alias(check) for check, columns in required.items()),
        ]

    def watch(self, rows: DataFrame) -> DataFrame:
        return rows.observe(self.seen, *self.metrics)

    def violations(self) -> list[tuple[str, str, int]]:
        return [(self.table, check, self.seen.get[check]) for check in self.required if self.seen.get[check]]


def write_facts(
    store: TableStore, version: str, facts: DataFrame, months: list[str], before: Parts, seen: Written
) -> tuple[DataFrame, DataFrame]:
    """Write the given months of the fact table and take over all others.

    Returns the written months and the whole table.
    """
    month = month_label("order_created_date")
    new = store.write_parts(version, "f_order", seen.watch(facts), month, months) if months else {}
    last_id = max(before.last_id, (seen.seen.get["last_id"] or 0) if months else 0)
    parts = Parts(before.folders | new, last_id)
    store.list_parts(version, "f_order", parts)
    return store.read_folders(list(new.values()), FACT), store.read_folders(list(parts.folders.values()), FACT)


@dataclass
class LoadResult:
    warehouse: Warehouse
    rejects: DataFrame
    staging: DataFrame
    version: str
    seq: int


def load_batch(
    store: TableStore,
    records: DataFrame,
    run_ts: dt.datetime,
    restamp: str = "changed",
    combine: str = "replace",
    epoch: int | None = None,
    stream: str | None = None,
    stop_after: str | None = None,
) -> LoadResult:
    """Upsert one batch of order records into the warehouse published in ``store``.

    The run's tables go to a fresh version folder; they are validated and published together,
    so readers see either the previous warehouse or the new one. ``run_ts`` must be later than all
    earlier stamps; a micro-batch of a ``stream`` takes the next free one instead. ``stop_after`` names a table after
    which the run stops without publishing (used to exercise restarts).
    """
    last = store.latest()
    current = read_warehouse(store)
    stamp = last.mark if last else None
    if stamp is not None and run_ts <= stamp and stream is not None:
        run_ts = stamp + dt.timedelta(microseconds=1)
    if stamp is not None and run_ts <= stamp:
        raise LoadRejected(f"run_ts {run_ts} is not later than the warehouse's latest stamp {stamp}")
    version = store.new_version()
    staging = store.write(version, "staging", records.select(*RECORD_COLUMNS))

    # The rejects and the three dimensions are independent: their (small) jobs run side by side
    # from driver threads and share the cluster's cores.
    def merge(dim: Dimension) -> tuple[DataFrame, Written]:
        known = max_id(current.dimension(dim), dim.id_col) if last else 0
        seen = Written(dim.name, dim.id_col, {"null_key": dim.key, "null_id": [dim.id_col]}, run_ts, known)
        rows = merge_dimension(
            current.dimension(dim), staging, dim, run_ts, restamp, combine, target_empty=not last, last_id=known
        )
        return store.write(version, dim.name, seen.watch(rows)), seen

    with ThreadPoolExecutor(max_workers=len(DIMENSIONS) + 1) as pool:
        rejects_job = pool.submit(lambda: store.write(version, "rejects", load_rejects(staging)))
        dim_jobs = {dim.name: pool.submit(merge, dim) for dim in DIMENSIONS}
        merged = {name: job.result() for name, job in dim_jobs.items()}
        rejects = rejects_job.result()
    if stop_after in merged:
        raise _Stopped(stop_after)
    seen = {name: watched for name, (_, watched) in merged.items()}
    dims = Warehouse(**{name: rows for name, (rows, _) in merged.items()}, f_order=current.f_order)

    facts = checkpointed(fact_rows(staging, dims))
    months = [row.month for row in facts.select(month_label("order_created_date").alias("month")).distinct().collect()]
    before = store.parts(last.version, "f_order") if last else Parts()
    held = [before.folders[month] for month in months if month in before.folders]
    required = {"null_id": ["order_id"], "null_created_date": ["order_created_date"]}
    seen["f_order"] = Written("f_order", "order_id", required, run_ts, before.last_id)
    rows = merge_facts(
        store.read_folders(held, FACT), facts, run_ts, restamp, combine, target_empty=not held, last_id=before.last_id
    )
    written, all_facts = write_facts(store, version, rows, months, before, seen["f_order"])
    wh = dataclasses.replace(dims, f_order=all_facts)

    watched = [s for s in seen.values() if s.table != "f_order" or months]
    bad = [violation for s in watched for violation in s.violations()]
    # Rows with earlier stamps were checked by the load that wrote them.
    new = lambda df: df.where(F.col(STAMP) == stamp_load_time(run_ts))
    touched = Warehouse(**{d.name: new(dims.dimension(d)) for d in DIMENSIONS}, f_order=new(written))
    updated = [dim for dim in DIMENSIONS if seen[dim.name].seen.get["updated"]]
    with ThreadPoolExecutor(max_workers=2) as pool:
        changes = pool.submit(lambda: store.write(version, "changes", changed_by_load(wh, run_ts, updated, written)))
        bad += violated_checks(repeated_keys(touched).unionByName(unknown_ids(touched.f_order, dims)))
        changes.result()
    if bad:
        raise LoadRejected(f"warehouse constraints violated: {bad}")
    if stop_after == "f_order":
        raise _Stopped("f_order")
    stamps = [stamp, *(s.seen.get["stamp"] for s in watched)]
    latest = max((s for s in stamps if s is not None), default=None)
    seq = store.commit(version, kind="load", run_ts=run_ts, mark=latest, epoch=epoch, stream=stream)
    return LoadResult(read_warehouse(store, version), rejects, staging, version, seq)


def replace_facts(
    store: TableStore, months: list[str], change: Callable[[DataFrame], DataFrame], run_ts: dt.datetime
) -> None:
    """Publish the warehouse with ``change`` applied to the facts of some months; all else stays.

    ``change`` must keep each of these months from becoming empty, and stamp what it changes.
    """
    last, wh, version = store.latest(), read_warehouse(store), store.new_version()
    before = store.parts(last.version, "f_order")
    held = store.read_folders([before.folders[month] for month in months], FACT)
    seen = Written("f_order", "order_id", {}, run_ts, before.last_id)
    written, _ = write_facts(store, version, change(held), months, before, seen)
    for dim in DIMENSIONS:
        store.write(version, dim.name, wh.dimension(dim))
    store.write(version, "changes", changed_by_load(wh, run_ts, [], written))
    store.commit(version, kind="merge", run_ts=run_ts, mark=max(last.mark, seen.seen.get["stamp"]) if months else last.mark)


class _Stopped(RuntimeError):
    """Raised by ``stop_after``: the run ended before publishing."""


StoppedRun = _Stopped
