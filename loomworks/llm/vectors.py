"""Comparing a set of query vectors with all rows of a table, in blocks of bounded size.

Every block of queries meets every block of rows in a task of its own. Blocks are dealt by a hash of
the id, so they stay even however often one vector or label occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows and queries of a block on average, and queries that a task compares at once.
ROW_BLOCK = 4096
QUERY_BLOCK = 4096
QUERIES_AT_ONCE = 256
# Inner products of larger components might not be exact.
LARGEST_COMPONENT = 1 << 21


def usable_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``id, vector`` (and all other columns) of rows that have both, with finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    others = [F.col(c) for c in rows.columns if c not in (vec_id, vector, "id", "vector")]
    return rows.where(F.col(vec_id).isNotNull() & finite).select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"), *others)


def as_integers(column: pa.Array | pa.ChunkedArray, scale: int, width: int = 0) -> np.ndarray:
    """``floor(scale * x)`` of each component as a matrix; shorter vectors are filled with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(scale * pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64))
    if len(values) and np.abs(values).max() > LARGEST_COMPONENT:
        raise ValueError(f"components above {LARGEST_COMPONENT / scale} can't be scored exactly")
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))))
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(sizes)), sizes), place] = values
    return out


def both_as_integers(queries: pa.Table, rows: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of two tables as matrices of one width."""
    ours = as_integers(queries["vector"], scale)
    theirs = as_integers(rows["vector"], scale, ours.shape[1])
    return np.pad(ours, ((0, 0), (0, theirs.shape[1] - ours.shape[1]))), theirs


def query_slices(n: int) -> Iterator[slice]:
    for start in range(0, n, QUERIES_AT_ONCE):
        yield slice(start, min(start + QUERIES_AT_ONCE, n))


def in_blocks(queries: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare`` applied to each block of ``queries`` with each block of ``rows``."""
    n_queries, n_rows = (-(-df.count() // size) or 1 for df, size in ((queries, QUERY_BLOCK), (rows, ROW_BLOCK)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("query_block", own(n_queries)).withColumn("row_block", every(n_rows))
    held = rows.withColumn("row_block", own(n_rows)).withColumn("query_block", every(n_queries))
    keys = ["query_block", "row_block"]
    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(compare, schema)


def best_first(owner: np.ndarray, score: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of each owner's ``n`` highest scores in order; ties go to the smaller id."""
    order = np.lexsort((ids, -score, owner))
    sorted_owner = owner[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_owner, sorted_owner)
    return order[rank < n]
