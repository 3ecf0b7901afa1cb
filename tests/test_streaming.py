"""Streaming jobs over exports split into several files, compared with their batch results."""

import os

from pyspark.sql import functions as F

from loomworks.plans import jobs, scenarios as sc
from loomworks.plans.warehouse import load_batch
from loomworks.schemas import RECORD_COLUMNS, SOURCE_SCHEMAS
from loomworks.sources.layouts import LAYOUTS, ORDER_TABLE, conformed_records
from loomworks.sources.store import TableStore
from loomworks.sources.tables import read_sources
from loomworks.streaming import jobs as sj
from loomworks.streaming.sources import exported_table, record_stream, table_stream


def split_into_files(df, folder, parts, seed=7):
    """Write ``df`` as ``parts`` separate Parquet files (one micro-batch each), rows shuffled."""
    chunks = df.randomSplit([1.0] * parts, seed)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(f"{folder}/part{i}")
        for f in os.listdir(f"{folder}/part{i}"):
            if f.endswith(".parquet"):
                os.rename(f"{folder}/part{i}/{f}", f"{folder}/chunk{i}.parquet")


def test_dedup_stream_emits_each_row_once_across_restarts(spark, sf0001, scratch):
    wide = spark.read.parquet(f"{sf0001}/wide_orders.parquet")
    src = f"{scratch}/stream-dedup/in"
    split_into_files(wide, src, 3)
    # The same rows again in a later file: re-exports that must not be emitted twice.
    wide.limit(50).coalesce(1).write.parquet(f"{scratch}/stream-dedup/again")
    stream = table_stream(spark, src, "wide_orders", max_files_per_trigger=1)
    out, ckpt = f"{scratch}/stream-dedup/out", f"{scratch}/stream-dedup/ckpt"
    first = sj.dedup_stream(stream, out, ckpt)
    assert first.count() == wide.distinct().count()
    for f in os.listdir(f"{scratch}/stream-dedup/again"):
        if f.endswith(".parquet"):
            os.rename(f"{scratch}/stream-dedup/again/{f}", f"{src}/late.parquet")
    restarted = sj.dedup_stream(table_stream(spark, src, "wide_orders", max_files_per_trigger=1), out, ckpt)
    assert restarted.count() == wide.distinct().count()
    assert restarted.exceptAll(wide.distinct()).count() == 0


def _chunked_streams(spark, source_dir, folder, layouts=LAYOUTS):
    streams = {}
    for lay in layouts:
        table = ORDER_TABLE[lay]
        df = spark.read.parquet(f"{source_dir}/{table}.parquet")
        split_into_files(df, f"{folder}/{table}", 3)
        streams[lay] = table_stream(spark, f"{folder}/{table}", table, max_files_per_trigger=1)
    return record_stream(streams, read_sources(spark, source_dir))


def test_stream_load_equals_batch_load(spark, sf0001, scratch):
    import datetime as dt

    store = TableStore(spark, f"{scratch}/stream-load/warehouse")
    records = _chunked_streams(spark, sf0001, f"{scratch}/stream-load/in")
    sj.load_stream(records, store, f"{scratch}/stream-load/ckpt", clock=lambda e: sc.FIRST_RUN + dt.timedelta(seconds=e))
    streamed = sj.facts_by_natural_key(store)
    batch_store = sc.first_load(spark, sf0001).store
    batch = sj.facts_by_natural_key(batch_store)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_stream_aggregates_equal_batch_aggregates(spark, sf0001, scratch):
    records = _chunked_streams(spark, sf0001, f"{scratch}/stream-agg/in")
    counts = sj.running_aggregate(
        sj.status_counts(records), TableStore(spark, f"{scratch}/stream-agg/s"), "counts", f"{scratch}/stream-agg/c1"
    )
    staging = jobs.union_sources(spark, sf0001)
    expected = staging.groupBy(F.date_format("order_created_date", "yyyy-MM").alias("report_period"), "order_status").agg(
        F.count(F.lit(1)).alias("records")
    )
    assert counts.exceptAll(expected).count() == 0 and expected.exceptAll(counts).count() == 0
    records2 = _chunked_streams(spark, sf0001, f"{scratch}/stream-agg/in2")
    firsts = sj.running_aggregate(
        sj.customer_first_dates(records2), TableStore(spark, f"{scratch}/stream-agg/s2"), "firsts", f"{scratch}/stream-agg/c2"
    )
    keyed = staging.where("customer_name is not null and customer_email is not null and order_created_date is not null")
    expected2 = keyed.groupBy("customer_name", "customer_email").agg(
        F.min("order_created_date").alias("first_order_date"),
        F.max("order_created_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("records"),
    )
    assert firsts.exceptAll(expected2).count() == 0 and expected2.exceptAll(firsts).count() == 0
    assert set(RECORD_COLUMNS) <= set(staging.columns)


def test_streamed_report_equals_a_full_build(spark, sf0001):
    from loomworks.schemas import REPORT_VALUE_COLUMNS

    streamed = jobs.stream_report_refresh(spark, sf0001)
    full = jobs.build_customer_report(spark, sf0001)
    cols = [c for c in REPORT_VALUE_COLUMNS if c not in ("customer_id", "top_craftsman")]
    assert streamed.select(*cols).exceptAll(full.select(*cols)).count() == 0
    assert full.select(*cols).exceptAll(streamed.select(*cols)).count() == 0


def test_streams_with_checkpoints_of_their_own_feed_one_warehouse(spark, sf0001, scratch):
    import datetime as dt

    base = f"{scratch}/two-streams"
    store, statics = TableStore(spark, f"{base}/warehouse"), read_sources(spark, sf0001)
    for layout in ("wide", "external"):
        stream = table_stream(spark, exported_table(sf0001, ORDER_TABLE[layout]), ORDER_TABLE[layout])
        sj.load_stream(
            record_stream({layout: stream}, statics), store, f"{base}/{layout}", clock=lambda e: sc.FIRST_RUN + dt.timedelta(seconds=e)
        )
    batch = TableStore(spark, f"{base}/batch")
    load_batch(batch, conformed_records(statics, ["wide", "external"]), sc.FIRST_RUN)
    streamed, expected = sj.facts_by_natural_key(store), sj.facts_by_natural_key(batch)
    assert streamed.count() == expected.count() > 0
    assert streamed.exceptAll(expected).isEmpty()


def test_jobs_stream_tables_stored_as_folders_of_parts(spark, sf0001, scratch):
    folder = f"{scratch}/parts"
    for table in SOURCE_SCHEMAS:
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    for job in (jobs.stream_dedup_wide_orders, jobs.stream_status_counts):
        parts, single = job(spark, folder), job(spark, sf0001)
        assert parts.count() == single.count() > 0
        assert parts.exceptAll(single).isEmpty()


def test_stream_load_resumes_and_replays_change_nothing(spark, sf0001, scratch):
    import datetime as dt

    base = f"{scratch}/stream-resume"
    statics = read_sources(spark, sf0001)
    wide = spark.read.parquet(f"{sf0001}/wide_orders.parquet")
    split_into_files(wide, f"{base}/staged", 3)
    os.makedirs(f"{base}/in")
    # Only the first two files have arrived when the job first runs.
    for i in (0, 1):
        os.rename(f"{base}/staged/chunk{i}.parquet", f"{base}/in/chunk{i}.parquet")

    def run(checkpoint):
        stream = table_stream(spark, f"{base}/in", "wide_orders", max_files_per_trigger=1)
        records = record_stream({"wide": stream}, statics)
        sj.load_stream(records, store, checkpoint, clock=lambda e: sc.FIRST_RUN + dt.timedelta(seconds=e))

    store = TableStore(spark, f"{base}/warehouse")
    run(f"{base}/ckpt")
    first_epochs = store.commits().count()
    os.rename(f"{base}/staged/chunk2.parquet", f"{base}/in/chunk2.parquet")
    run(f"{base}/ckpt")  # resumes: only the new file is read
    assert store.commits().count() == first_epochs + 1
    result = sorted(map(tuple, sj.facts_by_natural_key(store).collect()), key=repr)

    # With a lost checkpoint everything is loaded again, which leaves the facts as they are.
    run(f"{base}/ckpt-replay")
    assert store.commits().count() > first_epochs + 1
    assert sorted(map(tuple, sj.facts_by_natural_key(store).collect()), key=repr) == result

    batch_store = TableStore(spark, f"{base}/batch")
    load_batch(batch_store, conformed_records(statics, ["wide"]), sc.FIRST_RUN)
    assert sorted(map(tuple, sj.facts_by_natural_key(batch_store).collect()), key=repr) == result
