"""Scans of the source exports with fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomworks.schemas import AMOUNT, SOURCE_SCHEMAS


def scan_table(spark: SparkSession, location: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, with a declared schema when one is given (no inference at scale)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(location)


@dataclass
class SourceTables:
    """The eight source exports of the marketplace and of the bought site."""

    wide_orders: DataFrame
    catalogue: DataFrame
    catalogue_orders: DataFrame
    norm_orders: DataFrame
    norm_craftsmen: DataFrame
    norm_customers: DataFrame
    ext_orders: DataFrame
    ext_customers: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_sources(spark: SparkSession, directory: str) -> SourceTables:
    """Scan the eight exports found as ``<name>.parquet`` in ``directory``."""
    base = directory.rstrip("/")
    frames = {
        name: scan_table(spark, f"{base}/{name}.parquet", schema)
        for name, schema in SOURCE_SCHEMAS.items()
    }
    return SourceTables(**frames)


#: The table with the amounts of each layout's orders.
AMOUNT_TABLE = {
    "wide": "wide_amounts",
    "catalogue": "catalogue_amounts",
    "normalised": "norm_amounts",
    "external": "ext_amounts",
}


def read_amounts(spark: SparkSession, directory: str) -> DataFrame:
    """``layout, order_id, quantity, unit_price`` of all layouts, as exported (repeats included)."""
    base = directory.rstrip("/")
    parts = [
        scan_table(spark, f"{base}/{name}.parquet", AMOUNT).select(F.lit(layout).alias("layout"), *AMOUNT.fieldNames())
        for layout, name in AMOUNT_TABLE.items()
    ]
    return reduce(DataFrame.unionByName, parts)
