"""Even shards of a corpus by sampled splitters.

Records are ordered by a hash of their text, which keeps copies together. A sample weighted by size
gives splitters for many more ranges than shards; ranges that turn out too full, such as one text
with many copies, are subdivided. Exact sizes of all ranges then decide which shard takes which.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomworks.llm.text import read_table
from loomworks.operators.lineage import checkpointed
from loomworks.session import checkpoint_root

RANGES_PER_SHARD = 256
SAMPLES_PER_RANGE = 8
# Share of a shard's size from which a range is subdivided.
OVERFULL = 1 / 16


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards of nearly equal size in bytes.

    Returns ``doc_id, size, text_crc32, shard, slot``. The size is that of the text in UTF-8 plus
    8; a null text counts as empty. Slots number a shard's rows from 0 without gaps. Equal texts
    share a shard unless they fill a sixteenth of one. Repeated rows each get a slot of their own.
    Only ranges' sizes and a sample of keys reach the driver, some thousands for each shard.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = checkpointed(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(body) + 8).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            F.xxhash64(body).alias("key"),
            F.xxhash64(body, F.col(doc_id)).alias("tie"),
        )
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    wanted = shards * RANGES_PER_SHARD
    drawn = (F.shiftrightunsigned("tie", 33) / float(1 << 31)) * total < F.col("size") * (wanted * SAMPLES_PER_RANGE)
    sample = np.sort(np.array([r.key for r in rows.where(drawn).select("key").collect()], np.int64))
    splitters = np.unique(sample[np.linspace(0, len(sample), wanted, endpoint=False).astype(int)[1:]]) if len(sample) else sample

    def ranged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(range=np.searchsorted(splitters, batch["key"].to_numpy(), "right"))

    placed = checkpointed(rows.mapInPandas(ranged, f"{_ddl(rows)}, range int"))
    sizes = placed.groupBy("range").agg(F.sum("size").alias("bytes")).collect()
    most = OVERFULL * total / shards
    parts = [(r.range, math.ceil(r.bytes / most)) for r in sizes if r.bytes > most]
    cuts = spark.createDataFrame(parts, "range int, parts int")
    # At most twice as many pieces as ranges, so these tables are small at any corpus size.
    pieces = placed.join(F.broadcast(cuts), "range", "left").withColumn(
        "part", F.coalesce(F.pmod("tie", F.col("parts")).cast("int"), F.lit(0))
    )
    counted = pieces.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    takers = [(0, shard, 0) for shard in range(shards)]
    plan = []
    for piece in sorted(counted, key=lambda r: (-r.bytes, r.range, r.part)):
        filled, shard, n = heapq.heappop(takers)
        plan.append((piece.range, piece.part, shard, n))
        heapq.heappush(takers, (filled + piece.bytes, shard, n + piece.n))
    where = spark.createDataFrame(plan, "range int, part int, shard int, first long")
    order = Window.partitionBy("range", "part").orderBy("key", "tie", "doc_id")
    return pieces.join(F.broadcast(where), ["range", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.row_number().over(order) - 1).alias("slot")
    )


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in 24 shards of nearly equal bytes."""
    return assign_shards(read_table(spark, folder, "documents"), 24).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )
