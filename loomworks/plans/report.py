"""Monthly customer report: spend, platform fee, order counts, completion time and favourites.

One row per customer and month (``report_period``, ``yyyy-MM`` of the order's creation date) with
facts. Money is the product's price. Favourites are counted over the customer's whole history
(``scope='customer'``) or within the month (``scope='month'``); NULL counts as a category and ties
go to the smallest value, NULL last. Rows that would break the report's declared constraints are
held apart in a quarantine table instead of failing the run.

A refresh recomputes, from full history, only the customers whose facts or dimension rows were
stamped after the high-water mark, upserts their rows on (customer_id, report_period), and logs
the new mark only after the report is published.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomworks.functions import days_between, greatest_of, month_label, stamp_load_time
from loomworks.functions.aggregates import (
    STATUS_COLUMNS,
    average_price,
    customer_spend,
    median_completion_days,
    not_done_count,
    order_count,
    platform_fee,
    status_counts,
)
from loomworks.operators.constraints import check_constraints, violated_checks, violation_names
from loomworks.operators.keys import assign_surrogate_keys, broadcast_if_small
from loomworks.operators.picks import top_value
from loomworks.operators.upsert import upsert
from loomworks.plans.warehouse import Warehouse
from loomworks.schemas import (
    KNOWN_STATUSES,
    QUARANTINE,
    REPORT,
    REPORT_COLUMNS,
    REPORT_KEY,
    REPORT_VALUE_COLUMNS,
    STAMP,
)
from loomworks.sources.store import TableStore
from loomworks.operators.lineage import checkpointed

# A report never looks further back than this when nothing was logged yet.
FLOOR_MARK = dt.datetime(1900, 1, 1)

# Largest values the report's decimal columns can hold; larger rows go to quarantine.
MONEY_LIMIT = Decimal(10) ** 13
AVG_LIMIT = Decimal(10) ** 8

assert list(STATUS_COLUMNS.values()) == KNOWN_STATUSES


# ---------------------------------------------------------------------------------------------
# Metrics
# ---------------------------------------------------------------------------------------------


def priced_facts(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Facts with their product's price and type, completion days and report period."""
    p = products.select("product_id", "product_price", "product_type")
    return facts.join(broadcast_if_small(p, products.count()), "product_id").select(
        *[F.col(c) for c in facts.columns],
        "product_price",
        "product_type",
        days_between("order_completion_date", "order_created_date").alias("days"),
        month_label("order_created_date").alias("report_period"),
    )


def metric_columns(price: str = "product_price") -> list[Column]:
    """Aggregates of one report row: spend, fee, count, average, median days, status counts.

    The median is Spark's exact interpolated percentile; its buffer counts distinct day values,
    so a busy customer's month needs memory for its distinct durations, not for its orders.
    """
    money = customer_spend(price)
    count = order_count()
    return [
        money.alias("customer_money"),
        platform_fee(money).alias("platform_money"),
        count.alias("count_order"),
        average_price(money, count).alias("avg_price_order"),
        median_completion_days("days").alias("median_days"),
        *status_counts("order_status"),
        not_done_count("order_status").alias("count_order_not_done"),
    ]


def favourites(priced: DataFrame, group: list[str], scope: str = "customer") -> DataFrame:
    """Favourite category and craftsman per ``group`` (whole history) or per group and month."""
    if scope not in ("customer", "month"):
        raise ValueError("scope must be 'customer' or 'month'")
    keys = group + (["report_period"] if scope == "month" else [])
    category = top_value(priced, keys, "product_type", "top_product_category")
    craftsman = top_value(priced, keys, "craftsman_id", "top_craftsman_id")
    return category.join(craftsman, keys)


def report_rows(
    facts: DataFrame, customers: DataFrame, products: DataFrame, scope: str = "customer"
) -> DataFrame:
    """Computed report rows (no id) with unrounded decimals and a ``violations`` array.

    Most customers buy a product once, so counting facts per product would not make them fewer: each
    fact takes its price and category where it is read, and one aggregate gives all figures of a month.
    Customer attributes are joined to the aggregated rows, so the busy customer's orders never pass
    through a join on the customer. Every aggregate combines map-side.
    """
    if scope not in ("customer", "month"):
        raise ValueError("scope must be 'customer' or 'month'")
    f = priced_facts(facts, products)
    counts = f.groupBy("customer_id", "report_period").agg(
        order_count().alias("count_order"),
        median_completion_days("days").alias("median_days"),
        *status_counts("order_status"),
        not_done_count("order_status").alias("count_order_not_done"),
        customer_spend().cast("decimal(25,2)").alias("customer_money"),
    )
    fav_keys = ["customer_id"] + (["report_period"] if scope == "month" else [])
    category = top_value(f, fav_keys, "product_type", "top_product_category")
    craftsman = top_value(f, fav_keys, "craftsman_id", "top_craftsman_id")
    people = customers.select(
        "customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email"
    )
    rows = (
        counts.join(category, fav_keys)
        .join(craftsman, fav_keys)
        .join(people, "customer_id")
        .withColumn("platform_money", platform_fee("customer_money"))
        .withColumn("avg_price_order", average_price("customer_money", "count_order"))
    )
    checks = [
        ("customer_address", F.col("customer_address").isNull()),
        ("customer_birthday", F.col("customer_birthday").isNull()),
        ("customer_money", F.col("customer_money") >= F.lit(MONEY_LIMIT)),
        ("avg_price_order", F.col("avg_price_order") >= F.lit(AVG_LIMIT)),
        ("top_product_category", F.col("top_product_category").isNull()),
    ]
    return rows.select(
        "customer_id",
        "customer_name",
        "customer_address",
        "customer_birthday",
        "customer_email",
        "customer_money",
        "platform_money",
        "count_order",
        "avg_price_order",
        F.round("median_days", 1).alias("median_time_order_completed"),
        "top_product_category",
        F.col("top_craftsman_id").cast("string").alias("top_craftsman"),
        *STATUS_COLUMNS,
        "count_order_not_done",
        "report_period",
        violation_names(checks).alias("violations"),
    )


def cast_to_schema(rows: DataFrame, schema, safe: bool = False) -> DataFrame:
    """Select and cast ``rows`` to ``schema`` (without ``id``); ``safe`` turns overflow into NULL."""
    cols = []
    for f in schema.fields:
        if f.name in ("id", "violations"):
            continue
        c = F.col(f.name)
        cols.append((c.try_cast(f.dataType) if safe else c.cast(f.dataType)).alias(f.name))
    return rows.select(*cols, *(["violations"] if "violations" in schema.fieldNames() else []))


def split_quarantine(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows typed as the report, without id; quarantined rows with their violations)."""
    valid = cast_to_schema(rows.where(F.size("violations") == 0), REPORT, safe=False)
    held = cast_to_schema(rows.where(F.size("violations") > 0), QUARANTINE, safe=True)
    return valid, held


def number_report(valid: DataFrame, start_after: int = 0) -> DataFrame:
    """Report ids in (report_period, customer_id) order after ``start_after``."""
    return assign_surrogate_keys(
        valid, "id", ["report_period", "customer_id"], start_after=start_after
    ).select(*REPORT_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Change detection
# ---------------------------------------------------------------------------------------------


def changed_facts(wh: Warehouse, mark: dt.datetime) -> DataFrame:
    """Facts whose own row or whose customer, product or craftsman row is stamped after ``mark``.

    Each dimension is filtered by its own stamp first (pushed into the scan), so the joins see only
    changed dimension rows; an OR across the four tables would block that. ``changed_at`` is the
    latest of the four stamps.
    """
    m = F.lit(mark.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    changed = {}
    for name, id_col in (
        ("d_customer", "customer_id"),
        ("d_product", "product_id"),
        ("d_craftsman", "craftsman_id"),
    ):
        changed[id_col] = (
            wh.table(name).where(F.col(STAMP) > m).select(id_col, F.col(STAMP).alias(f"_{id_col}_ts"))
        )
    f = wh.f_order
    for id_col, df in changed.items():
        f = f.join(df, id_col, "left")
    stamps = [F.col(STAMP)] + [F.col(f"_{c}_ts") for c in changed]
    hit = (F.col(STAMP) > m)
    for c in changed:
        hit = hit | F.col(f"_{c}_ts").isNotNull()
    return f.where(hit).withColumn("changed_at", greatest_of(*stamps)).drop(
        *[f"_{c}_ts" for c in changed]
    )


def changed_customers(wh: Warehouse, mark: dt.datetime) -> tuple[DataFrame, dt.datetime]:
    """Customers of all facts that loads after ``mark`` changed, and the new mark.

    Each load lists the facts it changed, so neither facts nor dimensions are read. The new mark is the
    time of the last load that changed a fact, or ``mark`` itself if none did.
    """
    spark = wh.f_order.sparkSession
    folders = {run_ts: path for run_ts, path in wh.changes if run_ts > mark}
    read = lambda paths: spark.read.schema("customer_id long").parquet(*paths)
    for run_ts in sorted(folders, reverse=True):
        if not read([folders[run_ts]]).isEmpty():
            return read([path for ts, path in folders.items() if ts <= run_ts]).distinct(), run_ts
    return spark.createDataFrame([], "customer_id long"), mark


def changed_orders(wh: Warehouse, mark: dt.datetime) -> DataFrame:
    """Change feed: the changed facts with their product's price and type."""
    delta = changed_facts(wh, mark)
    products = wh.d_product.select("product_id", "product_price", "product_type")
    return delta.join(products, "product_id").select(
        "order_id",
        "customer_id",
        "product_id",
        "craftsman_id",
        "order_created_date",
        "order_completion_date",
        "order_status",
        "product_price",
        "product_type",
        "changed_at",
    )


# ---------------------------------------------------------------------------------------------
# Report tables: build, refresh, log
# ---------------------------------------------------------------------------------------------


@dataclass
class ReportState:
    report: DataFrame
    quarantine: DataFrame
    mark: dt.datetime
    version: str | None


def report_store_state(store: TableStore) -> ReportState:
    """The published report, quarantine and the last logged mark."""
    spark = store.spark
    refreshes = store.commits().where(F.col("kind") == "refresh")
    marks = refreshes.orderBy(F.col("seq").desc()).limit(1).collect()
    mark = marks[0].mark if marks else FLOOR_MARK
    latest = store.latest()
    if latest is None:
        return ReportState(
            spark.createDataFrame([], REPORT), spark.createDataFrame([], QUARANTINE), mark, None
        )
    return ReportState(
        store.read("report", REPORT, latest.version),
        store.read("quarantine", QUARANTINE, latest.version),
        mark,
        latest.version,
    )


def load_log(store: TableStore) -> DataFrame:
    """One row per refresh: id 1, 2, ... in run order and the mark it logged."""
    from pyspark.sql import Window

    refreshes = store.commits().where(F.col("kind") == "refresh")
    # The log holds one row per refresh run; a window over it is a window over a handful of rows.
    w = Window.orderBy("seq")
    return refreshes.select(
        F.row_number().over(w).cast("long").alias("id"), F.col("mark").alias(STAMP)
    )


def reset_report(store: TableStore) -> None:
    """Recreate the report (and its quarantine) empty; the load log keeps its marks."""
    spark = store.spark
    version = store.new_version()
    store.write(version, "report", spark.createDataFrame([], REPORT))
    store.write(version, "quarantine", spark.createDataFrame([], QUARANTINE))
    store.commit(version, kind="reset")


class LoadLogExists(RuntimeError):
    """A load log can't be created where there is one already."""


def create_load_log(store: TableStore) -> None:
    """Start an empty load log; an existing one is left as it is and raises an error."""
    if not store.commits().where(F.col("kind").isin("log", "refresh")).isEmpty():
        raise LoadLogExists(f"{store.root} has a load log")
    store.commit(store.latest().version, kind="log")


def set_up_report(store: TableStore) -> list[tuple[str, str, int, int]]:
    """Create the report anew and empty, then its load log unless there is one.

    Returns ``(table, outcome, rows before, rows after)`` for both. The outcome is ``created``,
    ``recreated``, or ``refused`` for a log that was there before.
    """
    existed = store.latest() is not None
    before = report_store_state(store).report.count()
    logged = load_log(store).count()
    reset_report(store)
    try:
        create_load_log(store)
        log_outcome = "created"
    except LoadLogExists:
        log_outcome = "refused"
    return [
        ("report", "recreated" if existed else "created", before, report_store_state(store).report.count()),
        ("load_log", log_outcome, logged, load_log(store).count()),
    ]


def remove_customers(store: TableStore, customers: DataFrame) -> None:
    """Publish the report and its quarantine without the rows of ``customers``; the log stays."""
    state = report_store_state(store)
    version = store.new_version()
    store.write(version, "report", state.report.join(customers, "customer_id", "left_anti").select(*REPORT_COLUMNS))
    held = state.quarantine.join(customers, "customer_id", "left_anti").select(*QUARANTINE.fieldNames())
    store.write(version, "quarantine", held)
    store.commit(version, kind="removal")


def report_checks(report: DataFrame, log: DataFrame) -> DataFrame:
    """Violations of the report's and the load log's constraints, with the rows each check read."""
    required = [f.name for f in REPORT.fields if not f.nullable]
    checks = check_constraints(
        report,
        "report",
        not_null={f"null_{c}": [c] for c in required},
        unique={"duplicate_id": ["id"], "duplicate_key": REPORT_KEY},
    ).unionByName(
        check_constraints(
            log, "load_log", not_null={"null_id": ["id"], f"null_{STAMP}": [STAMP]}, unique={"duplicate_id": ["id"]}
        )
    )
    rows = F.count(F.lit(1)).alias("rows_checked")
    sizes = report.agg(rows).withColumn("table_name", F.lit("report")).unionByName(
        log.agg(rows).withColumn("table_name", F.lit("load_log"))
    )
    return checks.join(sizes, "table_name").select("table_name", "check_name", "rows_checked", "violations")


def merge_report(
    report: DataFrame, quarantine: DataFrame, valid: DataFrame, held: DataFrame, affected: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply recomputed rows of ``affected`` customers to the report and its quarantine.

    Rows are upserted on (customer_id, report_period): a matched row keeps its id and takes the
    new values; a new row gets an id after the current maximum, in (report_period, customer_id)
    order. A recomputed month that now breaks a constraint moves to the quarantine.
    """
    merged = upsert(
        report,
        valid,
        key=REPORT_KEY,
        update=[c for c in REPORT_VALUE_COLUMNS if c not in REPORT_KEY],
        id_col="id",
        stamp_col=None,
        id_order=["report_period", "customer_id"],
    )
    # Few rows are held as a rule: then the whole report needn't be shuffled again to leave them out.
    leaving = broadcast_if_small(held.select(*REPORT_KEY), held.count())
    next_report = merged.join(leaving, REPORT_KEY, "left_anti").select(*REPORT_COLUMNS)
    next_quarantine = quarantine.join(affected, "customer_id", "left_anti").unionByName(held)
    return next_report, next_quarantine


class ReportRejected(RuntimeError):
    """A refresh gave a report or log that breaks its constraints, and published nothing."""


@dataclass
class RefreshResult:
    report: DataFrame
    quarantine: DataFrame
    mark: dt.datetime
    affected: DataFrame | None
    full_build: bool


def refresh_report(
    wh: Warehouse,
    store: TableStore,
    scope: str = "customer",
    epoch: int | None = None,
    stream: str | None = None,
    stop_before_log: bool = False,
) -> RefreshResult:
    """Bring the report in ``store`` up to date with ``wh`` and log the new mark.

    An empty report is a full build (nothing older than the mark is missed). Otherwise only the
    customers with changed facts are recomputed, from their full history, and upserted on
    (customer_id, report_period): other rows, and the ids of existing rows, stay as they were. New
    rows get ids after the previous maximum in (report_period, customer_id) order. With nothing
    changed, the report is left as it is and the previous mark is logged again.
    """
    state = report_store_state(store)
    full = state.report.isEmpty()
    affected, new_mark = changed_customers(wh, FLOOR_MARK if full else state.mark)
    if full:
        affected, new_mark = None, max(new_mark, state.mark)
    elif new_mark == state.mark:
        if not stop_before_log:
            _log(store, state.version, new_mark, epoch, stream)
        return RefreshResult(state.report, state.quarantine, new_mark, affected, False)

    version = store.new_version()
    if full:
        rows = report_rows(wh.f_order, wh.d_customer, wh.d_product, scope)
        rows = checkpointed(rows)
        valid, held = split_quarantine(rows)
        report = number_report(valid)
        quarantine = held
    else:
        affected = checkpointed(affected)
        facts = wh.f_order.join(affected, "customer_id", "left_semi")
        rows = checkpointed(report_rows(facts, wh.d_customer, wh.d_product, scope))
        valid, held = split_quarantine(rows)
        report, quarantine = merge_report(state.report, state.quarantine, valid, held, affected)
    report = store.write(version, "report", report)
    quarantine = store.write(version, "quarantine", quarantine)
    log = load_log(store)
    entry = log.agg((F.count(F.lit(1)) + 1).alias("id"), stamp_load_time(new_mark).alias(STAMP))
    bad = violated_checks(report_checks(report, log.unionByName(entry)))
    if bad:
        raise ReportRejected(f"report constraints violated: {bad}")
    if not stop_before_log:
        _log(store, version, new_mark, epoch, stream)
    return RefreshResult(report, quarantine, new_mark, affected, full)


def _log(store: TableStore, version: str | None, mark: dt.datetime, epoch: int | None, stream: str | None) -> int:
    if version is None:
        version = store.new_version()
        store.write(version, "report", store.spark.createDataFrame([], REPORT))
        store.write(version, "quarantine", store.spark.createDataFrame([], QUARANTINE))
    return store.commit(version, kind="refresh", mark=mark, epoch=epoch, stream=stream)


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What a refresh did to the report: inserted rows, removed rows, and changed values.

    One row per inserted or removed customer-month (``column_name`` NULL) and one per changed
    column of an updated customer-month, with old and new values as text (NULLs kept).
    """
    key = REPORT_KEY
    values = [c for c in REPORT_VALUE_COLUMNS if c not in key]
    old = before.select(*key, *[F.col(c).alias(f"o_{c}") for c in values], F.lit(True).alias("_old"))
    new = after.select(*key, *[F.col(c).alias(f"n_{c}") for c in values], F.lit(True).alias("_new"))
    j = old.join(new, key, "full_outer")
    changes = F.array_compact(
        F.array(
            *[
                F.when(
                    F.col("_old").isNotNull()
                    & F.col("_new").isNotNull()
                    & ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")),
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"o_{c}").cast("string").alias("old_value"),
                        F.col(f"n_{c}").cast("string").alias("new_value"),
                    ),
                )
                for c in values
            ]
        )
    )
    updated = j.where(F.col("_old").isNotNull() & F.col("_new").isNotNull()).select(
        *key, F.explode(changes).alias("c")
    ).select(*key, F.lit("updated").alias("change"), "c.column_name", "c.old_value", "c.new_value")
    none = F.lit(None).cast("string")
    inserted = j.where(F.col("_old").isNull()).select(
        *key, F.lit("inserted").alias("change"), none.alias("column_name"), none.alias("old_value"), none.alias("new_value")
    )
    removed = j.where(F.col("_new").isNull()).select(
        *key, F.lit("removed").alias("change"), none.alias("column_name"), none.alias("old_value"), none.alias("new_value")
    )
    return updated.unionByName(inserted).unionByName(removed)
