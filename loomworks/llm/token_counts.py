"""Token counts of documents in flat token files, which have no index.

Such a file is nothing but ids of fixed width, with an end-of-document id after each document.
Blocks of it are searched for that id independently of each other. A prefix scan over the blocks
then joins documents that run across their boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomworks.llm.files import file_size, read_part

BLOCK_BYTES = 8 << 20


def count_tokens(files: DataFrame, end_id: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path, position, n_tokens`` for each document in the files named by ``path``.

    Positions count from 0 within a file. Ids are little-endian unsigned integers of ``width``
    bytes; ``end_id`` ends a document and isn't counted. Ids after the last one form a document of
    their own. Empty documents count 0 tokens and an empty file has no documents. A file named
    twice is read once; one that ends within an id raises an error.
    """
    block = max(1, block_bytes // width) * width

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [file_size(path) for path in batch["path"].to_pylist()]
            if any(size % width for size in sizes):
                raise ValueError(f"a token file's size must be a multiple of {width}")
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(sizes, pa.int64())], ["path", "size"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, size, at in zip(*(batch[name].to_pylist() for name in ("path", "size", "at"))):
                ids = np.frombuffer(read_part(path, at, min(block, size - at)), f"<u{width}")
                ends = np.flatnonzero(ids == end_id)
                if at + block >= size and ids[-1] != end_id:
                    ends = np.append(ends, len(ids))
                ends = ends + at // width
                rows.append((path, at, len(ends), *((ends[0], ends[-1]) if len(ends) else (None, None)), np.diff(ends) - 1))
            path, at, n, first, last, inner = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(path, pa.string()), *(pa.array(x, pa.int64()) for x in (at, n, first, last)), pa.array(inner, pa.list_(pa.int64()))],
                ["path", "at", "n", "first", "last", "inner"],
            )

    blocks = (
        files.select("path")
        .where("path is not null")
        .distinct()
        .mapInArrow(sized, "path string, size long")
        .where("size > 0")
        .select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(block).cast("long"))).alias("at"))
        .repartition("path", "at")
        .mapInArrow(searched, "path string, at long, n long, first long, last long, inner array<long>")
    )
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    stitched = blocks.select(
        "path",
        "inner",
        "first",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"),
    ).where("first is not null")
    counts = F.concat(F.array(F.col("first") - F.col("previous") - 1), "inner")
    return stitched.select("path", "documents", F.posexplode(counts).alias("i", "n_tokens")).select(
        "path", (F.col("documents") + F.col("i")).alias("position"), "n_tokens"
    )
