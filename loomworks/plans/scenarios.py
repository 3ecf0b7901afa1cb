"""Load and refresh runs over one folder of source exports, shared by the jobs that read them.

A job such as "customer RFM" reads the warehouse of the first load; a job such as "dimension
changes" reads the warehouse after both batches. Jobs whose purpose is a load or a refresh do that
run anew on each call (``fresh``). Others read the latest such run of the session, which is kept in
published, immutable versions, as long as no file of the source exports has changed since. Runs that
change a store work on a fork of it, never on the shared copy.
"""

from __future__ import annotations

import datetime as dt
import threading
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loomworks.plans.report import refresh_report, report_store_state, reset_report
from loomworks.plans.warehouse import LoadResult, Warehouse, load_batch, read_warehouse
from loomworks.schemas import SOURCE_SCHEMAS
from loomworks.session import configure, workspace
from loomworks.sources.layouts import LAYOUTS, OLD_SITE_LAYOUTS, conformed_records
from loomworks.sources.store import TableStore
from loomworks.sources.tables import read_sources

# Load times of the two batches: the old site's export, then all layouts including the bought site.
FIRST_RUN = dt.datetime(2024, 1, 3, 10, 0, 0)
SECOND_RUN = dt.datetime(2024, 1, 4, 10, 0, 0)

_LOCK = threading.RLock()
_MEMO: dict = {}


def _files_state(spark: SparkSession, source_dir: str) -> tuple:
    """Changes whenever a file of the source exports is added, removed or replaced."""
    paths = [f"{source_dir.rstrip('/')}/{name}.parquet" for name in SOURCE_SCHEMAS]
    # Only these columns: the files themselves aren't read.
    files = spark.read.format("binaryFile").load(paths).select("path", "modificationTime", "length")
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first())


def _memo(spark: SparkSession, key: tuple, build, fresh: bool = False):
    full = (spark.sparkContext.applicationId, *key, _files_state(spark, key[1]))
    with _LOCK:
        if fresh or full not in _MEMO:
            _MEMO[full] = build()
        return _MEMO[full]


@dataclass
class Loaded:
    store: TableStore
    result: LoadResult

    @property
    def warehouse(self) -> Warehouse:
        return self.result.warehouse


def first_load(spark: SparkSession, source_dir: str, fresh: bool = False) -> Loaded:
    """All four layouts loaded into an empty warehouse at ``FIRST_RUN``."""

    def build():
        configure(spark)
        store = TableStore(spark, workspace(spark, "warehouse"))
        records = conformed_records(read_sources(spark, source_dir), LAYOUTS)
        return Loaded(store, load_batch(store, records, FIRST_RUN))

    return _memo(spark, ("first_load", source_dir), build, fresh)


@dataclass
class TwoBatches:
    store: TableStore
    batch1: LoadResult
    batch2: LoadResult


def two_batch_load(spark: SparkSession, source_dir: str, restamp: str = "changed", fresh: bool = False) -> TwoBatches:
    """Batch 1: the old site's three layouts at ``FIRST_RUN``; batch 2: all four at ``SECOND_RUN``."""

    def build():
        configure(spark)
        store = TableStore(spark, workspace(spark, f"warehouse-2b-{restamp}"))
        src = read_sources(spark, source_dir)
        b1 = load_batch(store, conformed_records(src, OLD_SITE_LAYOUTS), FIRST_RUN, restamp=restamp)
        b2 = load_batch(store, conformed_records(src, LAYOUTS), SECOND_RUN, restamp=restamp)
        return TwoBatches(store, b1, b2)

    return _memo(spark, ("two_batch", source_dir, restamp), build, fresh)


def batch_warehouse(tb: TwoBatches, batch: int) -> Warehouse:
    return read_warehouse(tb.store, (tb.batch1 if batch == 1 else tb.batch2).version)


def built_report(spark: SparkSession, source_dir: str, fresh: bool = False) -> TableStore:
    """Report store after a full build over the first load's warehouse."""

    def build():
        loaded = first_load(spark, source_dir)
        store = TableStore(spark, workspace(spark, "report"))
        refresh_report(loaded.warehouse, store)
        return store

    return _memo(spark, ("built_report", source_dir), build, fresh)


def report_after_batch1(spark: SparkSession, source_dir: str) -> TableStore:
    """Report store built over batch 1's warehouse (one logged refresh)."""

    def build():
        tb = two_batch_load(spark, source_dir)
        store = TableStore(spark, workspace(spark, "report-b1"))
        refresh_report(batch_warehouse(tb, 1), store)
        return store

    return _memo(spark, ("report_b1", source_dir), build)


@dataclass
class Refreshed:
    store: TableStore
    version: str


def report_after_batch2(spark: SparkSession, source_dir: str, fresh: bool = False) -> Refreshed:
    """A fork of the batch-1 report store, refreshed after batch 2 (two logged refreshes)."""

    def build():
        tb = two_batch_load(spark, source_dir)
        store = report_after_batch1(spark, source_dir).fork(workspace(spark, "report-b2"))
        refresh_report(batch_warehouse(tb, 2), store)
        return Refreshed(store, store.latest().version)

    return _memo(spark, ("report_b2", source_dir), build, fresh)


def report_after_idle_refresh(spark: SparkSession, source_dir: str, fresh: bool = False) -> Refreshed:
    """A fork of the batch-2 report, refreshed again with nothing loaded (three logged refreshes)."""

    def build():
        tb = two_batch_load(spark, source_dir)
        store = report_after_batch2(spark, source_dir).store.fork(workspace(spark, "report-idle"))
        refresh_report(batch_warehouse(tb, 2), store)
        return Refreshed(store, store.latest().version)

    return _memo(spark, ("report_idle", source_dir), build, fresh)


def report_after_reset(spark: SparkSession, source_dir: str, fresh: bool = False) -> Refreshed:
    """A fork of the batch-2 report, emptied with its log kept, then refreshed again."""

    def build():
        tb = two_batch_load(spark, source_dir)
        store = report_after_batch2(spark, source_dir).store.fork(workspace(spark, "report-reset"))
        reset_report(store)
        refresh_report(batch_warehouse(tb, 2), store)
        return Refreshed(store, store.latest().version)

    return _memo(spark, ("report_reset", source_dir), build, fresh)


def report_after_restart(spark: SparkSession, source_dir: str, fresh: bool = False) -> Refreshed:
    """A fork of the batch-1 report whose batch-2 refresh stops before logging, then reruns."""

    def build():
        tb = two_batch_load(spark, source_dir)
        store = report_after_batch1(spark, source_dir).fork(workspace(spark, "report-restart"))
        refresh_report(batch_warehouse(tb, 2), store, stop_before_log=True)
        refresh_report(batch_warehouse(tb, 2), store)
        return Refreshed(store, store.latest().version)

    return _memo(spark, ("report_restart", source_dir), build, fresh)


def batch1_report_state(spark: SparkSession, source_dir: str):
    return report_store_state(report_after_batch1(spark, source_dir))
