"""Stable surrogate keys without a single-task global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from loomworks.operators.lineage import checkpointed


def assign_surrogate_keys(
    rows: DataFrame,
    id_col: str,
    order_by: list,
    start_after: int = 0,
) -> DataFrame:
    """Number ``rows`` ``start_after + 1, start_after + 2, ...`` in ascending ``order_by``.

    ``order_by`` must be unique over ``rows``. A global ``row_number()`` would pull every row into
    one task; instead the rows are range-partitioned on the order (adaptive execution merges small
    partitions), sorted within each partition and checkpointed (so
    boundaries and order cannot move on recomputation), numbered within their partition, and
    shifted by the row count of all earlier partitions. Only one count per partition reaches the
    driver, and that small table is broadcast back. The result equals a global rank.
    """
    cols: list[Column] = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = checkpointed(rows.repartitionByRange(*cols).sortWithinPartitions(*cols))
    indexed = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    counts = sorted(
        (r["_part"], r["count"]) for r in indexed.groupBy("_part").count().collect()
    )
    offsets, running = [], start_after
    for part, count in counts:
        offsets.append((part, running))
        running += count
    spark = rows.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, start_after)], "_part int, _offset long")
    numbered = indexed.join(F.broadcast(offset_df), "_part").withColumn(
        id_col, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("long")
    )
    return numbered.drop("_part", "_local", "_offset")


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest id in use, 0 for an empty table (one scalar reaches the driver)."""
    value = df.agg(F.max(id_col)).collect()[0][0]
    return int(value) if value is not None else 0


# A table of ids with up to this many rows goes to every executor (about 100 bytes a row) instead of being shuffled.
SMALL_TABLE_ROWS = 2_000_000


def broadcast_if_small(table: DataFrame, rows: int | None = None) -> DataFrame:
    """``table``, marked for broadcast if it has few enough rows (``rows``, if they are known already)."""
    return F.broadcast(table) if (table.count() if rows is None else rows) <= SMALL_TABLE_ROWS else table


def key_digests(name: str, key: list[str]) -> list[Column]:
    """A 128-bit digest of a natural key without NULLs, as two columns named after ``name``."""
    return [F.xxhash64(*key).alias(f"_{name}_a"), F.xxhash64(F.lit(name), *key).alias(f"_{name}_b")]


def ids_by_digest(table: DataFrame, name: str, id_col: str, key: list[str]) -> DataFrame:
    """Each row's id with the digest of its natural key, marked for broadcast if the table is small."""
    return broadcast_if_small(table.select(id_col, *key_digests(name, key)), table.count())
