"""Conform the four source layouts to the 19-column order record and take their distinct union.

Each layout has its own id space. Source ids only take part in the layout's own joins and in the
union's duplicate test; the warehouse matches people and products by natural key later.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomworks.operators.keys import SMALL_TABLE_ROWS
from loomworks.operators.lineage import checkpointed
from loomworks.schemas import CRAFTSMAN, CUSTOMER, ORDER, PRODUCT, RECORD, RECORD_COLUMNS, SOURCE_SCHEMAS
from loomworks.sources.tables import SourceTables

LAYOUTS = ["wide", "catalogue", "normalised", "external"]
OLD_SITE_LAYOUTS = ["wide", "catalogue", "normalised"]

# Order tables of each layout, for streaming reads and profiles.
ORDER_TABLE = {
    "wide": "wide_orders",
    "catalogue": "catalogue_orders",
    "normalised": "norm_orders",
    "external": "ext_orders",
}

# Side tables, with the columns by which orders refer to them.
SIDE_TABLES = {
    "catalogue": ["product_id", "craftsman_id"],
    "norm_craftsmen": ["craftsman_id"],
    "norm_customers": ["customer_id"],
    "ext_customers": ["customer_id"],
}

# A side table with names and addresses goes to every executor up to this many rows (about 400 bytes a row).
SMALL_SIDE_ROWS = SMALL_TABLE_ROWS // 4


def _names(group) -> list[str]:
    return [f.name for f in group]


def _conform(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RECORD.fields])


def source_wide(wide: DataFrame) -> DataFrame:
    """The old site's export already holds one order per row with everything inline."""
    return _conform(wide)


def source_two_table(catalogue: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders refer to a catalogue row by both product and craftsman id (inner join).

    Craftsman and product columns come from the catalogue, order and customer from the order.
    A catalogue pair listed twice yields the order twice, once per catalogue row.
    """
    cat = catalogue.select(*_names(CRAFTSMAN), *_names(PRODUCT))
    o = orders.select(*_names(ORDER), "product_id", "craftsman_id", *_names(CUSTOMER))
    return _conform(o.join(cat, ["product_id", "craftsman_id"], "inner"))


def source_normalized(orders: DataFrame, craftsmen: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders carry the product inline; craftsman and customer come from their side tables.

    Customers come first: they are many, so orders are shuffled to meet them, and that costs less before the
    craftsmen's names and addresses are added.
    """
    o = orders.select(*_names(ORDER), *_names(PRODUCT), "craftsman_id", "customer_id")
    return _conform(
        o.join(customers.select(*_names(CUSTOMER)), "customer_id", "inner").join(
            craftsmen.select(*_names(CRAFTSMAN)), "craftsman_id", "inner"
        )
    )


def source_external(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The bought site's orders carry product and craftsman inline; customers are a side table."""
    o = orders.select(*_names(ORDER), *_names(CRAFTSMAN), *_names(PRODUCT), "customer_id")
    return _conform(o.join(customers.select(*_names(CUSTOMER)), "customer_id", "inner"))


def layout_records(src: SourceTables, layout: str) -> DataFrame:
    """Order records of one layout, before the union removes repeats."""
    if layout == "wide":
        return source_wide(src.wide_orders)
    if layout == "catalogue":
        return source_two_table(src.catalogue, src.catalogue_orders)
    if layout == "normalised":
        return source_normalized(src.norm_orders, src.norm_craftsmen, src.norm_customers)
    if layout == "external":
        return source_external(src.ext_orders, src.ext_customers)
    raise ValueError(f"unknown layout {layout!r}")


def side_tables(src: SourceTables) -> dict[str, DataFrame]:
    """The side tables without repeats: small ones marked for broadcast, others dealt by the key orders refer to.

    Removing repeats and joining then share one shuffle.
    """
    sides = {}
    for name, key in SIDE_TABLES.items():
        rows = src.table(name).select(*SOURCE_SCHEMAS[name].fieldNames())
        small = rows.count() <= SMALL_SIDE_ROWS
        sides[name] = F.broadcast(rows.distinct()) if small else rows.repartition(*key).distinct()
    return sides


def union_sources(*records: DataFrame) -> DataFrame:
    """Distinct union: rows collapse only if all 19 columns agree (NULLs equal), source ids included."""
    return reduce(DataFrame.unionByName, [r.select(*RECORD_COLUMNS) for r in records]).distinct()


def conformed_records(src: SourceTables, layouts=LAYOUTS) -> DataFrame:
    """The load's staging records: the distinct union of the chosen layouts.

    Without the repeats of the side tables, two records can only be equal if they come from different
    order rows with one ``order_id``. So only the records of such orders are compared; all others stay
    where they are.
    """
    tables = [ORDER_TABLE[layout] for layout in layouts]
    ids = reduce(DataFrame.unionByName, [src.table(name).select("order_id") for name in tables])
    shared = checkpointed(
        ids.groupBy("order_id").count().where("count > 1").select(F.col("order_id").alias("_shared"))
    )
    if shared.count() > SMALL_TABLE_ROWS:
        return union_sources(*[layout_records(src, layout) for layout in layouts])
    sides = side_tables(src)

    def records(join: str) -> list[DataFrame]:
        match = F.col("order_id").eqNullSafe(F.col("_shared"))
        orders = {name: src.table(name).join(F.broadcast(shared), match, join) for name in tables}
        return [layout_records(replace(src, **sides, **orders), layout) for layout in layouts]

    return reduce(DataFrame.unionByName, records("left_anti"), union_sources(*records("left_semi")))
