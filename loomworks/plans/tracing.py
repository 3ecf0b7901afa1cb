"""Where source rows end up in the warehouse: ids, orders, and rows a strict merge would refuse."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomworks.plans.warehouse import Warehouse, accepted_records, resolve_keys
from loomworks.schemas import DIMENSIONS, FACT_KEY, FACT_NATURAL_KEY
from loomworks.sources.layouts import LAYOUTS, ORDER_TABLE, layout_records, side_tables
from loomworks.sources.tables import SourceTables


def tagged_records(src: SourceTables) -> DataFrame:
    """Order records of all layouts with their layout's name; repeats of orders are kept."""
    src = replace(src, **side_tables(src))
    return reduce(
        DataFrame.unionByName,
        [layout_records(src, layout).withColumn("layout", F.lit(layout)) for layout in LAYOUTS],
    )


def _present(columns: list[str]) -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def source_id_map(src: SourceTables, wh: Warehouse) -> DataFrame:
    """The layouts' own customer, craftsman and product ids with their warehouse ids.

    Ids are made distinct before they meet a dimension, so a busy customer is one row in the join.
    """
    records = tagged_records(src)
    parts = []
    for dim in DIMENSIONS:
        used = records.where(_present([dim.id_col, *dim.key])).select(
            "layout", F.col(dim.id_col).alias("source_id"), *dim.key
        )
        rows = wh.dimension(dim).select(*dim.key, F.col(dim.id_col).alias("warehouse_id"))
        parts.append(
            used.distinct().join(rows, dim.key).select(F.lit(dim.kind).alias("entity"), "layout", "source_id", "warehouse_id")
        )
    return reduce(DataFrame.unionByName, parts)


def order_lineage(src: SourceTables, wh: Warehouse) -> DataFrame:
    """Each source order with the facts it led to, or why it has none.

    ``outcome`` is ``loaded``, ``rejected`` (all its records lack a key) or ``orphaned`` (it has no
    records, since a side table lacks its partner). ``shares_fact`` tells whether another order led
    to one of its facts too. An order is one ``order_id`` within one layout.
    """
    order = ["layout", "order_id"]
    orders = reduce(
        DataFrame.unionByName,
        [src.table(ORDER_TABLE[layout]).select(F.lit(layout).alias("layout"), "order_id") for layout in LAYOUTS],
    )
    records = tagged_records(src)
    facts = wh.f_order.select(*FACT_KEY, F.col("order_id").alias("fact_id"))
    # The join brings all orders of a fact together, so neither repeats nor shared facts need another shuffle.
    links = resolve_keys(records, wh, order).join(facts, FACT_KEY).select(*FACT_KEY, *order, "fact_id").distinct()
    shared = F.count(F.lit(1)).over(Window.partitionBy(*FACT_KEY)) > 1

    def level(df: DataFrame, reached: int) -> DataFrame:
        return df.select(*order, F.lit(reached).alias("reached"))

    steps = level(orders, 0).unionByName(level(records, 1)).unionByName(
        links.select(*order, F.lit(2).alias("reached"), "fact_id", shared.alias("shared")),
        allowMissingColumns=True,
    )
    return steps.groupBy(*order).agg(
        F.element_at(F.array(*map(F.lit, ("orphaned", "rejected", "loaded"))), F.max("reached") + 1).alias("outcome"),
        F.array_sort(F.collect_set("fact_id")).alias("fact_ids"),
        F.coalesce(F.bool_or("shared"), F.lit(False)).alias("shares_fact"),
    )


def rows_matched_twice(records: DataFrame, wh: Warehouse) -> DataFrame:
    """Warehouse rows that several source rows of a batch match: ``table_name, id, source_rows``.

    A dimension's source rows are its distinct keys with attributes; a fact's are all records with
    its key. Keys that the warehouse lacks aren't judged.
    """
    parts = []
    for dim in DIMENSIONS:
        rows = records.where(_present(dim.key)).select(*dim.key, *dim.update).distinct()
        repeated = rows.groupBy(*dim.key).agg(F.count(F.lit(1)).alias("source_rows")).where("source_rows > 1")
        parts.append(
            wh.dimension(dim).join(repeated, dim.key).select(
                F.lit(dim.name).alias("table_name"), F.col(dim.id_col).alias("id"), "source_rows"
            )
        )
    per_key = accepted_records(records).groupBy(*FACT_NATURAL_KEY).agg(F.count(F.lit(1)).alias("source_rows"))
    repeated = per_key.where("source_rows > 1")
    for dim in DIMENSIONS:
        repeated = repeated.join(wh.dimension(dim).select(dim.id_col, *dim.key), dim.key)
    parts.append(
        wh.f_order.join(repeated.select(*FACT_KEY, "source_rows"), FACT_KEY).select(
            F.lit("f_order").alias("table_name"), F.col("order_id").alias("id"), "source_rows"
        )
    )
    return reduce(DataFrame.unionByName, parts)
