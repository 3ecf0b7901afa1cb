"""Exact search for the highest inner products, with a uniform threshold in three phases.

A score is a sum over groups of components, and each group ranks the rows of a block in a list of its
own. First, the heads of all lists are gathered; the k-th best score among them is a safe cutoff for
the query. A row that reaches it has at least the cutoff's even share in one of its lists. So in the
second phase, every list gives up its entries from that share on, and in the third, the scores of
those that can still reach the cutoff are resolved exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomworks.llm.vectors import best_first, both_as_integers, in_blocks, query_slices, usable_vectors
from loomworks.operators.lineage import checkpointed
from loomworks.operators.picks import top_n_per_group
from loomworks.session import checkpoint_root

# More lists make each entry's share smaller, so that more entries reach it.
LISTS = 2


def _lists(ours: np.ndarray, theirs: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The components of both sides, dealt into groups."""
    return [(ours[:, i::LISTS], theirs[:, i::LISTS]) for i in range(LISTS)]


def _heads(k: int, scale: int):
    """Phase one: for each query, the k best scores among the heads of a block's lists."""

    def gathered(queries: pa.Table, rows: pa.Table) -> pa.Table:
        ours, theirs = both_as_integers(queries, rows, scale)
        own, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
        best = []
        for part in query_slices(len(ours) if len(ids) else 0):
            others = own[part, None] != ids
            partial = [a @ b.T for a, b in _lists(ours[part], theirs)]
            head = np.zeros(others.shape, bool)
            for scores in partial:
                top = np.argpartition(np.where(others, -scores, np.inf), min(k, len(ids)) - 1, axis=1)[:, :k]
                np.put_along_axis(head, top, True, axis=1)
            total = np.where(head & others, sum(partial), -np.inf)
            best += [row[np.isfinite(row)].astype(np.int64) for row in -np.sort(-total, axis=1)[:, :k]]
        return pa.table(
            {
                "id": queries["id"] if best else queries["id"].slice(0, 0),
                "copy": queries["copy"] if best else queries["copy"].slice(0, 0),
                "best": pa.array(best, pa.list_(pa.int64())),
            }
        )

    return gathered


def _resolved(k: int, scale: int):
    """Phases two and three: a block's entries above the cutoff's share, then their exact scores."""

    def resolved(queries: pa.Table, rows: pa.Table) -> pa.Table:
        ours, theirs = both_as_integers(queries, rows, scale)
        own, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
        cutoff = queries["cutoff"].to_numpy(zero_copy_only=False).astype(np.float64)
        cutoff = np.where(np.isnan(cutoff), -np.inf, cutoff)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for part in query_slices(len(ours) if len(ids) else 0):
            least = cutoff[part, None]
            able = np.zeros((len(least), len(ids)), bool)
            groups = _lists(ours[part], theirs)
            for i, (a, b) in enumerate(groups):
                scores = a @ b.T
                # The other groups add no more than the product of their lengths.
                rest = sum(np.outer(*(np.linalg.norm(x, axis=1) for x in pair)) for j, pair in enumerate(groups) if j != i)
                able |= (scores * LISTS >= least) & (scores + rest * (1 + 1e-9) + 1e-6 >= least)
            query, row = np.nonzero(able & (own[part, None] != ids))
            for start in range(0, len(query), 1 << 16):
                q, r = query[start : start + (1 << 16)], row[start : start + (1 << 16)]
                score = np.einsum("ij,ij->i", ours[part][q], theirs[r])
                enough = score >= cutoff[part][q]
                found.append((q[enough] + part.start, r[enough], score[enough]))
        query, row, score = (np.concatenate(x) for x in zip(*found))
        best = best_first(query, score, ids[row], k)
        return pa.table(
            {
                "id": queries["id"].take(pa.array(query[best])),
                "copy": queries["copy"].take(pa.array(query[best])),
                "vec_id": pa.array(ids[row[best]], pa.int64()),
                "score": pa.array(score[best].astype(np.int64)),
            }
        )

    return resolved


def top_k(rows: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner products for each query: ``query_id, rank, vec_id, score``.

    Components count as ``floor(scale * x)``, so that scores are whole numbers and the same on every
    machine. Ties go to the smaller id, and there are fewer rows if fewer exist. No query finds rows
    with its own id. Shorter vectors count as filled up with zeros. Rows take no part, on either side,
    if they have no id, no vector, or a component that is null or not finite. A row that is repeated is
    found as often as it is there, but a repeated query counts once. Other columns are ignored.
    """
    checkpoint_root(rows.sparkSession)
    held = checkpointed(usable_vectors(rows.select(vec_id, vector), vec_id, vector))
    # Queries may share an id but not a vector.
    asked = usable_vectors(queries.select(vec_id, vector), vec_id, vector).withColumn("copy", F.xxhash64("vector"))
    asked = checkpointed(asked.dropDuplicates(["id", "copy"]))
    heads = in_blocks(asked, held, _heads(k, scale), "id long, copy long, best array<long>")
    best = F.sort_array(F.flatten(F.collect_list("best")), asc=False)
    cutoffs = heads.groupBy("id", "copy").agg(F.get(best, F.lit(k - 1)).alias("cutoff"))
    asked = checkpointed(asked.join(cutoffs, ["id", "copy"], "left"))
    found = in_blocks(asked, held, _resolved(k, scale), "id long, copy long, vec_id long, score long")
    ranked = top_n_per_group(found, ["id", "copy"], [F.desc("score"), "vec_id"], k)
    return ranked.select(F.col("id").alias("query_id"), "rank", "vec_id", "score")


def nearest_vectors(spark, folder: str) -> DataFrame:
    """The 20 nearest rows for every twentieth row of the ``embeddings``."""
    rows = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return top_k(rows, rows.where("vec_id % 20 = 0"))
