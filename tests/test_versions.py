"""Runs over exports that change, and versions of the warehouse that readers see."""

import os

from loomworks.plans import jobs
from loomworks.plans import scenarios as sc
from loomworks.plans.warehouse import WAREHOUSE_TABLES, load_batch, read_warehouse
from loomworks.schemas import SOURCE_SCHEMAS
from loomworks.sources.layouts import conformed_records
from loomworks.sources.store import TableStore
from loomworks.sources.tables import read_sources


def test_jobs_see_exports_that_were_replaced(spark, sf0001, scratch):
    folder = f"{scratch}/replaced"
    for table in SOURCE_SCHEMAS:
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    before = jobs.daily_orders(spark, folder).agg({"orders": "sum"}).first()[0]
    half = spark.read.parquet(f"{sf0001}/wide_orders.parquet").where("order_id % 2 = 0")
    half.write.mode("overwrite").parquet(f"{folder}/wide_orders.parquet")
    spark.catalog.refreshByPath(folder)
    after = jobs.daily_orders(spark, folder).agg({"orders": "sum"}).first()[0]
    expected = conformed_records(read_sources(spark, folder)).count()
    assert after < before
    assert jobs.union_sources(spark, folder).count() == expected


def test_every_load_publishes_all_tables_as_one_version(spark, sf0001, scratch):
    store = TableStore(spark, f"{scratch}/versions")
    records = conformed_records(read_sources(spark, sf0001), ["wide"])
    first = load_batch(store, records, sc.FIRST_RUN)
    again = load_batch(store, records, sc.SECOND_RUN)
    for name in WAREHOUSE_TABLES:
        assert os.path.isdir(f"{again.version}/{name}".removeprefix("file:"))
        assert again.warehouse.table(name).exceptAll(first.warehouse.table(name)).isEmpty()


def test_readers_never_mix_versions(spark, sf0001, scratch, monkeypatch):
    store = TableStore(spark, f"{scratch}/mixed")
    records = conformed_records(read_sources(spark, sf0001), ["wide"])
    first = load_batch(store, records, sc.FIRST_RUN)
    read = store.read

    def read_while_loading(name, schema, version=None):
        monkeypatch.setattr(store, "read", read)
        out = read(name, schema, version)
        load_batch(store, conformed_records(read_sources(spark, sf0001)), sc.SECOND_RUN)
        return out

    monkeypatch.setattr(store, "read", read_while_loading)
    seen = read_warehouse(store)
    for name in WAREHOUSE_TABLES:
        assert seen.table(name).count() == first.warehouse.table(name).count()
