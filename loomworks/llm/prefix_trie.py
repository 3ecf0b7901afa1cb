"""The trie of conversation beginnings: which turns many conversations share, and what a cache saves.

A node is a distinct sequence of first turns. Its children go on with one more turn. An Euler tour
enters and leaves each node once, children in order; so the sums over a subtree are differences of
sums along the tour. The tour is a linked list of arcs over all tasks, and is ranked in three steps:
blocks of neighbouring arcs are contracted within a task, the few links that lead from block to block
by pointer jumping, and every arc then adds what comes after its block.

No step brings a conversation, the children of a node or the copies of a conversation into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomworks.operators.keys import assign_surrogate_keys
from loomworks.operators.lineage import checkpointed
from loomworks.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
# A beginning's hash is a polynomial in its turns' digests, so that a conversation can be hashed in parts.
PRIME = (1 << 127) - 1
BASE = 0x5851F42D4C957F2D14057B7EF767814F
EMPTY = bytes(16)
# Arcs that one task contracts at once.
ARC_BLOCK = 1 << 16
# Characters of a piece of a list of ids.
PIECE = 1 << 20
SUMS = ["arcs", "leaves", "saved"]


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with their ``position`` in the conversation, from 1, and hashes of all turns up to them.

    Turns go by ``turn``, null first; null roles and texts become empty. Equal turn numbers are ordered
    by a digest of role and text, so that the order never depends on how rows are stored. ``prefix``
    covers the turns up to this one, ``parent`` those before it. Rows without a ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    order = ["conv_id", "turn", "digest"]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"), role.alias("role"), text.alias("text")
    )
    # Written once: its partitions then keep their places and their order.
    rows = checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order))

    def steps(batches: Iterator[pa.RecordBatch], before: tuple[int | None, int, int]):
        """For each batch, the state after each of its rows: conversation, position and hash."""
        conv, position, value = before
        for batch in batches:
            states = []
            for own, turn in zip(batch["conv_id"].to_pylist(), batch["digest"].to_pylist()):
                if own != conv:
                    conv, position, value = own, 0, 0
                earlier, value = value, (value * BASE + int.from_bytes(turn, "big") + 1) % PRIME
                position += 1
                states.append((position, earlier, value))
            yield batch, conv, states

    def summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch, conv, states in steps(batches, (None, 0, 0)):
            if states:
                first = batch["conv_id"][0].as_py() if first is None else first
                last = conv, *states[-1]
        if last:
            row = {"part": TaskContext.get().partitionId(), "first": first, "last": last[0], "n": last[1], "value": last[3].to_bytes(16, "big")}
            yield pa.RecordBatch.from_pylist([row])

    # One row for each partition: the conversation it ends in, and the state that the next one begins with.
    ends = rows.select("conv_id", "digest").mapInArrow(summed_up, "part long, first long, last long, n long, value binary")
    carried, state = {}, (None, 0, 0)
    for end in sorted(ends.collect(), key=lambda row: row["part"]):
        carried[end["part"]] = state
        value, n = int.from_bytes(end["value"], "big"), end["n"]
        if end["first"] == end["last"] == state[0]:
            value, n = (state[2] * pow(BASE, n, PRIME) + value) % PRIME, n + state[1]
        state = end["last"], n, value

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, states in steps(batches, carried.get(TaskContext.get().partitionId(), (None, 0, 0))):
            position, parent, prefix = zip(*states) if states else ((), (), ())
            hashes = [pa.array([value.to_bytes(16, "big") for value in values], pa.binary()) for values in (parent, prefix)]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(position, pa.int64()), *hashes, batch["role"], batch["text"]],
                ["conv_id", "position", "parent", "prefix", "role", "text"],
            )

    return rows.mapInArrow(placed, "conv_id long, position long, parent binary, prefix binary, role string, text string")


def _nodes(paths: DataFrame, conversations: DataFrame) -> DataFrame:
    """Distinct beginnings, each named by its depth and the smallest conversation with it."""
    found = checkpointed(
        paths.groupBy("depth", "prefix").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("parent").alias("parent"), F.min("words").alias("words")
        )
    )
    least, n = conversations.agg(F.min("conv_id"), F.count("*")).first()
    if n == 0:
        return found.withColumn("parent_conv_id", F.col("conv_id")).drop("parent")
    spark = paths.sparkSession
    # First turns have the root as their parent, which needs no join.
    firsts = found.where("depth = 1").withColumn("parent_conv_id", F.lit(least).cast("long"))
    named = found.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    later = found.where("depth > 1").join(named.hint("merge"), ["depth", "parent"])
    root = spark.createDataFrame(
        [(0, EMPTY, least, n, 0, None)], "depth long, prefix binary, conv_id long, n_convs long, words long, parent_conv_id long"
    )
    return firsts.unionByName(later).drop("parent").unionByName(root)


def _tour(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``nodes`` with a number and their children, and the arcs of the tour.

    Node ``v`` is entered by arc ``2v`` and left by ``2v + 1``. Numbers follow the smallest conversation,
    then depth, so that most arcs lead to a neighbour.
    """
    numbered = assign_surrogate_keys(nodes, "node", ["conv_id", "depth"])
    siblings = checkpointed(assign_surrogate_keys(numbered, "place", ["parent_conv_id", "depth", "conv_id"]))
    following = siblings.select((F.col("place") - 1).alias("place"), "parent_conv_id", "depth", F.col("node").alias("next"))
    # Adjacent places hold siblings if they have one parent.
    same = F.col("s.parent_conv_id").eqNullSafe(F.col("f.parent_conv_id")) & (F.col("s.depth") == F.col("f.depth"))
    joined = siblings.alias("s").join(following.alias("f"), "place", "left").select("s.*", F.when(same, F.col("next")).alias("next"))
    children = siblings.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n_children")
    )
    whole = checkpointed(joined.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    up = whole.where("n_children > 0").select(F.col("last").alias("node"), F.col("node").alias("above"))
    enter = F.struct(
        (F.col("node") * 2).alias("arc"),
        F.coalesce(F.col("first") * 2, F.col("node") * 2 + 1).alias("next"),
        F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    leave = F.struct(
        (F.col("node") * 2 + 1).alias("arc"),
        F.coalesce(F.col("next") * 2, F.col("above") * 2 + 1).alias("next"),
        F.lit(0).cast("long").alias("leaves"),
        F.lit(0).cast("long").alias("saved"),
    )
    arcs = whole.join(up, "node", "left").select(F.inline(F.array(enter, leave))).withColumn("arcs", F.lit(1).cast("long"))
    return whole.drop("place", "next", "first", "last"), arcs


def _contracted(block: pa.Table) -> pa.Table:
    """For each arc of a block, the first arc outside that follows, and the sums up to it."""
    block = block.sort_by("arc")
    arc = block["arc"].to_numpy()
    to = block["next"].fill_null(-1).to_numpy().copy()
    sums = np.stack([block[name].to_numpy() for name in SUMS])
    while True:
        at = np.minimum(np.searchsorted(arc, to), len(arc) - 1)
        inside = np.flatnonzero(arc[at] == to)
        if not len(inside):
            break
        at = at[inside]
        added, further = sums[:, at], to[at]
        sums[:, inside] += added
        to[inside] = further
    return pa.table({"arc": arc, "next": pa.array(to, mask=to < 0), **dict(zip(SUMS, sums))})


def sums_to_the_end(arcs: DataFrame, block: int = ARC_BLOCK) -> DataFrame:
    """For each ``arc`` of a list linked by ``next``, the sums of ``arcs``, ``leaves`` and ``saved`` from it on."""
    schema = "arc long, next long, " + ", ".join(f"{name} long" for name in SUMS)
    within = checkpointed(arcs.groupBy(F.floor(F.col("arc") / block)).applyInArrow(_contracted, schema))

    def carried_on(rows: DataFrame, later: DataFrame) -> DataFrame:
        """``rows`` with the sums from their next arc on, as far as ``later`` has them."""
        later = later.select(F.col("arc").alias("next"), F.col("next").alias("further"), *(F.col(name).alias(f"later_{name}") for name in SUMS))
        added = [(F.col(name) + F.coalesce(f"later_{name}", F.lit(0))).alias(name) for name in SUMS]
        return rows.join(later.hint("merge"), "next", "left").select("arc", F.col("further").alias("next"), *added)

    # Each block is entered at few arcs; each round doubles the blocks that their links pass over.
    heads = checkpointed(within.join(within.select(F.col("next").alias("arc")).distinct(), "arc", "left_semi"))
    while not heads.where("next is not null").isEmpty():
        heads = checkpointed(carried_on(heads, heads))
    return carried_on(within, heads).drop("next")


@dataclass
class Trie:
    #: One row for each node; see :func:`conversation_trie`.
    nodes: DataFrame
    #: ``conv_id, depth, prefix``: the node at which each conversation ends.
    ends: DataFrame


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered and compared as by :func:`ordered_turns`. ``conversations`` names all ``conv_id``
    that count, if some have no turns; those end at the root. Without any conversation there are no nodes.

    A node has ``conv_id`` (its smallest conversation) and ``depth``, which name it, ``prefix`` (a hash
    that names it, too), ``parent_conv_id``, ``n_convs``, ``n_children``, and for its subtree
    ``n_leaves`` and ``saved_tokens``: the words of turns that need not be processed again when each
    distinct beginning is processed once. ``entered`` and ``left`` are its places in the tour, so a node
    lies below another if its places lie between the other's.
    """
    checkpoint_root(turns.sparkSession)
    words = F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")
    paths = checkpointed(ordered_turns(turns).select("conv_id", F.col("position").alias("depth"), "parent", "prefix", words))
    named = paths.select("conv_id")
    if conversations is not None:
        named = named.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")))
    ends = named.distinct().join(paths.groupBy("conv_id").agg(F.max(F.struct("depth", "prefix")).alias("end")), "conv_id", "left")
    ends = checkpointed(
        ends.select("conv_id", F.coalesce("end.depth", F.lit(0)).alias("depth"), F.coalesce("end.prefix", F.lit(EMPTY)).alias("prefix"))
    )
    nodes, arcs = _tour(_nodes(paths, ends))
    after = sums_to_the_end(arcs)
    # From entering a node to leaving it, the sums fall by those of its subtree.
    entering = F.col("arc") % 2 == 0
    value = lambda name, when: F.max(F.when(when, F.col(name)))
    subtree = after.groupBy(F.floor(F.col("arc") / 2).alias("node")).agg(
        *((value(name, entering) - value(name, ~entering)).alias(name) for name in ("leaves", "saved")),
        value("arcs", entering).alias("from_enter"),
        value("arcs", ~entering).alias("from_leave"),
    )
    total = 2 * nodes.count() + 1
    return Trie(
        nodes.join(subtree, "node").select(
            "conv_id",
            "depth",
            "prefix",
            "parent_conv_id",
            "n_convs",
            "n_children",
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"),
            (F.lit(total) - F.col("from_enter")).alias("entered"),
            (F.lit(total) - F.col("from_leave")).alias("left"),
        ),
        ends,
    )


def id_list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 (``ends_sha256``) of the ascending, comma-joined ids of the conversations that end at a node.

    Ids are joined piece by piece where they lie; the task that hashes a node's list only sees a piece at
    a time.
    """
    order = ["depth", "prefix", "conv_id"]
    sorted_ends = ends.repartitionByRange(*order).sortWithinPartitions(*order)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["depth", "prefix", "conv_id", "piece"]
        node, first, ids, size = None, None, [], 0
        flushed = lambda: pa.RecordBatch.from_pydict(dict(zip(names, ([node[0]], [node[1]], [first], [",".join(ids)]))))
        for batch in batches:
            for depth, prefix, conv in zip(*(batch[name].to_pylist() for name in order)):
                if node != (depth, prefix) or size > PIECE:
                    if ids:
                        yield flushed()
                    node, first, ids, size = (depth, prefix), conv, [], 0
                ids.append(str(conv))
                size += len(ids[-1]) + 1
        if ids:
            yield flushed()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["depth", "prefix", "ends_sha256"]
        node, state = None, None
        for batch in batches:
            out = []
            for depth, prefix, piece in zip(*(batch[name].to_pylist() for name in ("depth", "prefix", "piece"))):
                if node != (depth, prefix):
                    if node:
                        out.append((*node, state.hexdigest()))
                    node, state = (depth, prefix), hashlib.sha256()
                else:
                    state.update(b",")
                state.update(piece.encode())
            if out:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*out)))))
        if node:
            yield pa.RecordBatch.from_pydict(dict(zip(names, ([node[0]], [node[1]], [state.hexdigest()]))))

    pieces = sorted_ends.mapInArrow(joined, "depth long, prefix binary, conv_id long, piece string")
    return pieces.repartition("depth", "prefix").sortWithinPartitions(*order).mapInArrow(hashed, "depth long, prefix binary, ends_sha256 string")


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`conversation_trie`, with a digest of the conversations that end at each."""
    trie = conversation_trie(turns, conversations)
    none = hashlib.sha256().hexdigest()
    return trie.nodes.join(id_list_digests(trie.ends), ["depth", "prefix"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
        "entered",
        "left",
    )
