"""Streaming jobs. Each runs until the available input is consumed (``availableNow``), keeps its
progress in a checkpoint under ``spark.checkpoint.dir`` and can be restarted at any time: the file
sink and the epoch-stamped table stores make replays of a micro-batch harmless.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomworks.functions import month_label
from loomworks.plans.report import refresh_report
from loomworks.plans.warehouse import load_batch, read_warehouse
from loomworks.schemas import RECORD_COLUMNS
from loomworks.sources.store import TableStore

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) rather than the JVM heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def dedup_stream(stream: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Emit each distinct row once, when first seen (all columns compared, NULLs equal).

    The file sink commits each micro-batch atomically through its metadata log, so a restart
    neither loses nor repeats rows.
    """
    return append_stream(stream.dropDuplicates(), output, checkpoint)


def late_customer_records(orders: DataFrame, customers: DataFrame, salts: int = 8) -> DataFrame:
    """Distinct order records from streams of orders and of their customers, in any order of arrival.

    Both sides are kept as state without a time limit, so an order waits for its customer however
    late they come. A busy customer's orders are spread over ``salts`` state partitions; each
    customer is kept once in all of them.
    """
    known = F.col("customer_id").isNotNull()
    orders = orders.where(known).dropDuplicates()
    customers = customers.where(known).dropDuplicates()
    salt = F.pmod(F.xxhash64("order_id", "product_id", "order_created_date"), F.lit(salts)).cast("int")
    return (
        orders.withColumn("salt", salt)
        .join(customers.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))), ["customer_id", "salt"])
        .select(*RECORD_COLUMNS)
    )


def append_stream(stream: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Append a stream's rows to Parquet files, each micro-batch exactly once, and read them back."""
    _use_rocksdb(stream.sparkSession)
    _run(stream.writeStream.format("parquet").option("path", output), checkpoint)
    return stream.sparkSession.read.schema(stream.schema).parquet(output)


def publish_complete(store: TableStore, name: str, stream: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink that publishes each micro-batch's complete result as a version."""

    def sink(batch: DataFrame, epoch: int) -> None:
        if store.has_epoch(stream, epoch):
            return
        version = store.new_version()
        store.write(version, name, batch)
        store.commit(version, kind="stream", epoch=epoch, stream=stream)

    return sink


def running_aggregate(
    aggregated: DataFrame, store: TableStore, name: str, checkpoint: str
) -> DataFrame:
    """Run a streaming aggregation in complete mode and return its final published table."""
    _use_rocksdb(aggregated.sparkSession)
    sink = publish_complete(store, name, checkpoint)
    _run(aggregated.writeStream.outputMode("complete").foreachBatch(sink), checkpoint)
    return store.read(name, aggregated.schema)


def status_counts(records: DataFrame) -> DataFrame:
    """Counts of distinct records per month and raw status (NULLs as their own values)."""
    return (
        records.dropDuplicates(RECORD_COLUMNS)
        .withColumn("report_period", month_label("order_created_date"))
        .groupBy("report_period", "order_status")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def customer_first_dates(records: DataFrame) -> DataFrame:
    """First and latest creation date and distinct-record count per exact customer key."""
    keyed = records.dropDuplicates(RECORD_COLUMNS).where(
        F.col("customer_name").isNotNull()
        & F.col("customer_email").isNotNull()
        & F.col("order_created_date").isNotNull()
    )
    return keyed.groupBy("customer_name", "customer_email").agg(
        F.min("order_created_date").alias("first_order_date"),
        F.max("order_created_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("records"),
    )


def load_stream(
    records: DataFrame,
    warehouse: TableStore,
    checkpoint: str,
    clock: Callable[[int], dt.datetime],
    report: TableStore | None = None,
) -> None:
    """Upsert each micro-batch of records into the warehouse, then refresh the report if given.

    Attributes and statuses merge as the greatest tuple (``combine='greatest'``), so the result
    does not depend on how the input is split or ordered, and re-applying a record changes
    nothing. Each store records the micro-batch it published, by checkpoint and number; a replayed
    batch skips the steps already done. So several streams may feed one warehouse, and a lost
    checkpoint costs time, not rows.
    """

    def sink(batch: DataFrame, epoch: int) -> None:
        if not warehouse.has_epoch(checkpoint, epoch):
            load_batch(
                warehouse, batch.distinct(), clock(epoch), combine="greatest", epoch=epoch, stream=checkpoint
            )
        if report is not None and not report.has_epoch(checkpoint, epoch):
            refresh_report(read_warehouse(warehouse), report, epoch=epoch, stream=checkpoint)

    _run(records.writeStream.foreachBatch(sink), checkpoint)


def facts_by_natural_key(store: TableStore) -> DataFrame:
    """The published facts described by their dimensions' natural keys (ids left out)."""
    wh = read_warehouse(store)
    return (
        wh.f_order.join(wh.d_customer.select("customer_id", "customer_name", "customer_email"), "customer_id")
        .join(wh.d_craftsman.select("craftsman_id", "craftsman_name", "craftsman_email"), "craftsman_id")
        .join(
            wh.d_product.select("product_id", "product_name", "product_description", "product_price"),
            "product_id",
        )
        .select(
            "customer_name",
            "customer_email",
            "craftsman_name",
            "craftsman_email",
            "product_name",
            "product_description",
            "product_price",
            "order_created_date",
            "order_completion_date",
            "order_status",
        )
    )
