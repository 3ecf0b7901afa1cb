"""Graph algorithms as iterated DataFrame joins: connected components and weighted PageRank.

Vertices are ``long`` ids and edges ``(src, dst)`` rows. Every few iterations the state is written
with a reliable checkpoint, which cuts the growing lineage and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from loomworks.operators.lineage import checkpointed


def star_edges(members: DataFrame, group: list[str], node: str = "node") -> DataFrame:
    """Link every member of a group to the group's smallest member.

    This connects the group with one edge per member instead of one per pair, so a very large
    group costs linear, not quadratic, work.
    """
    keyed = members.select(*group, node).where(
        F.col(node).isNotNull() & _all([F.col(g).isNotNull() for g in group])
    )
    hub = keyed.groupBy(*group).agg(F.min(node).alias("dst"))
    return keyed.join(hub, group).select(F.col(node).alias("src"), "dst").where(F.col("src") != F.col("dst"))


def _all(conds):
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component: ``(node, component)``.

    Each round takes the minimum label over a node's neighbours, then jumps pointers (a node
    adopts its label's label), which halves path lengths. Labels only ever fall, so
    it ends, when no label changes.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = checkpointed(both.distinct())
    labels = checkpointed(nodes.select("node", F.col("node").alias("label")))
    while True:
        via_edges = both.join(labels.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.min("label").alias("nlabel"))
        step = labels.join(via_edges, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("nlabel", "label")).alias("label")
        )
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = checkpointed(step.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("grand", "label")).alias("label"), "old"
        ))
        labels = jumped.select("node", "label")
        if jumped.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")


def undirected_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    check_every: int = 5,
    max_iter: int = 2000,
) -> DataFrame:
    """Stationary PageRank ``(node, rank)`` of an undirected weighted graph; ranks sum to 1.

    ``edges`` lists each undirected edge once as ``src, dst, weight``. A walker moves to a
    neighbour in proportion to edge weight and teleports uniformly with probability
    ``1 - damping``; an isolated node always teleports. Iteration stops once the ranks change by
    less than ``tol`` in total (L1 norm).

    The fixed point is that of the usual power iteration, reached with Chebyshev semi-iteration:
    a random walk on an undirected graph has a real spectrum, so the iteration matrix's eigenvalues
    lie in [-damping, damping], and the Chebyshev recurrence contracts the error by about
    ``damping / (1 + sqrt(1 - damping**2))`` per step (0.56 instead of 0.85), a third of the steps.

    The nodes without out-edges are exactly the isolated ones; they all hold the same rank, which
    follows a scalar recurrence, so the mass they hand out enters each step as a literal.
    """
    spark = nodes.sparkSession
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node long, rank double")
    both = edges.select("src", "dst", "weight").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    both = both.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out_w = both.groupBy("src").agg(F.sum("weight").alias("w_out"))
    trans = checkpointed(both.join(out_w, "src").select(
        "src", "dst", (F.col("weight") / F.col("w_out")).alias("p")
    ))
    linked = out_w.select("src").withColumnRenamed("src", "node").distinct()
    isolated = n - linked.count()
    start = 1.0 / n
    state = checkpointed(nodes.select("node", F.lit(start).alias("rank"), F.lit(start).alias("prev")))
    iso, iso_prev = start, start
    base = (1.0 - damping) / n
    rho2 = damping * damping
    omega = 1.0
    steps = 0

    def step(s: DataFrame, w: float, dangling_share: float) -> DataFrame:
        contrib = trans.join(s.select(F.col("node").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        plain = F.lit(base + dangling_share) + F.lit(damping) * F.coalesce("c", F.lit(0.0))
        return s.join(contrib, "node", "left").select(
            "node",
            (F.lit(w) * (plain - F.col("prev")) + F.col("prev")).alias("rank"),
            F.col("rank").alias("prev"),
        )

    def advance(s: DataFrame) -> DataFrame:
        nonlocal iso, iso_prev, omega, steps
        omega = 1.0 if steps == 0 else (1.0 / (1.0 - rho2 / 2.0) if steps == 1 else 1.0 / (1.0 - rho2 * omega / 4.0))
        share = damping * isolated * iso / n
        iso, iso_prev = omega * (base + share - iso_prev) + iso_prev, iso
        steps += 1
        return step(s, omega, share)

    while steps < max_iter:
        for _ in range(check_every):
            state = advance(state)
        state = checkpointed(state)
        delta = state.agg(F.sum(F.abs(F.col("rank") - F.col("prev")))).collect()[0][0]
        if delta < tol:
            return state.select("node", "rank")
    raise RuntimeError(f"ranks still change by {delta} after {max_iter} steps")
