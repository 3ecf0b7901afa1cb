"""Order exports read as streams, side tables kept static, conformed to order records."""

from __future__ import annotations

import dataclasses
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from loomworks.schemas import RECORD_COLUMNS, SOURCE_SCHEMAS
from loomworks.sources.layouts import LAYOUTS, ORDER_TABLE, layout_records
from loomworks.sources.tables import SourceTables


def table_stream(
    spark: SparkSession,
    location: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``table`` arriving in folder ``location``."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(location)


def exported_table(folder: str, table: str) -> str:
    """Where to stream ``<table>.parquet`` in ``folder`` from, be it one file or a folder of parts.

    A stream takes a single file only by way of a pattern; this one matches nothing else.
    """
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def export_folder_streams(
    spark: SparkSession, folder: str, layouts=LAYOUTS
) -> dict[str, DataFrame]:
    """Streams of the layouts' order tables found as ``<table>.parquet`` in ``folder``."""
    return {
        lay: table_stream(spark, exported_table(folder, ORDER_TABLE[lay]), ORDER_TABLE[lay])
        for lay in layouts
    }


def record_stream(streams: dict[str, DataFrame], statics: SourceTables) -> DataFrame:
    """Conformed records of streamed order tables joined to the static side tables.

    Stream-static inner joins keep no state; repeats across layouts or batches are left to the
    consumer (a deduplicating operator, or an upsert that is idempotent).
    """
    parts = []
    for layout, stream in streams.items():
        src = dataclasses.replace(statics, **{ORDER_TABLE[layout]: stream})
        parts.append(layout_records(src, layout))
    return reduce(DataFrame.unionByName, parts).select(*RECORD_COLUMNS)
