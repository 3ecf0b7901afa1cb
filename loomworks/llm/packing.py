"""Packing of documents into training sequences of fixed length, with a certificate.

Documents are dealt out in parts of bounded size, and each part is packed by best fit decreasing.
Dual-feasible functions give a lower bound on the sequences that a part needs. Where the packing
meets the bound it is optimal and final. Parts that may have used too many exchange the documents
of their unfilled sequences with one another and are packed again, as long as that saves some.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomworks.llm.encoding import encoder, tokenizer_path
from loomworks.llm.text import read_table, small_batches
from loomworks.operators.lineage import checkpointed
from loomworks.session import checkpoint_root

# Pieces that one task packs together.
PART = 100_000
DEALT = "__part"


def cut_documents(
    docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Token ids of every document and an end id, cut into pieces of at most ``length``.

    Returns ``doc_id, piece, start, length, ids_crc32, ids`` (little-endian unsigned 32-bit). Only
    the first piece of a longer document may be shorter than ``length``. A null text is empty and
    gives the end id alone. Select what is needed: ids that are not used are not kept.
    """
    small_batches(docs.sparkSession)
    kind = docs.schema[doc_id].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at, ids in enumerate(encoder(tokenizer).encode_all(batch["text"].to_pylist())):
                ids += end
                n = len(ids) // 4
                stops = range((n - 1) % length + 1, n + 1, length)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - length)
                    own = ids[4 * start : 4 * stop]
                    rows.append((at, piece, start, stop - start, zlib.crc32(own), own))
            at, piece, start, size, crc, ids = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc"].take(pa.array(at, pa.int64())),
                    pa.array(piece, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, size, crc)),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
            )

    return docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids binary"
    )


def fewest_sequences(counts: np.ndarray) -> int:
    """Lower bound on the sequences for pieces of which ``counts[n]`` have length ``n``.

    The longest length is that of a sequence. For each e up to its half, this dual-feasible function
    keeps a length, but takes those under e as 0 and those over the full length less e as full.
    """
    full = len(counts) - 1
    number = np.concatenate([np.cumsum(counts[::-1])[::-1], [0]])  # pieces of at least this length
    tokens = np.concatenate([np.cumsum((counts * np.arange(full + 1))[::-1])[::-1], [0]])
    e = np.arange(full // 2 + 1)
    needed = number[full - e + 1] * full + tokens[e] - tokens[full - e + 1]
    return int(-(-needed.max() // full))


def best_fit(lengths: np.ndarray, full: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, place in it, and room left in that sequence for each piece, longest first."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms: list[int] = []
    open_by_room: list[list[int]] = [[] for _ in range(full + 1)]
    has_room = 0  # bit n is set where a sequence has room for exactly n more
    for at, size in zip(order.tolist(), lengths[order].tolist()):
        fitting = has_room >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_by_room[room].pop()
            if not open_by_room[room]:
                has_room ^= 1 << room
        else:
            room, chosen = full, len(rooms)
            rooms.append(full)
        sequence[at], offset[at] = chosen, full - room
        left = rooms[chosen] = room - size
        if left:
            open_by_room[left].append(chosen)
            has_room |= 1 << left
    return sequence, offset, np.array(rooms, np.int64)[sequence]


def _packed(pieces: DataFrame, full: int, attempt: int) -> DataFrame:
    """Best-fit packing of each part; ``spare`` is how many sequences over its bound a part took."""
    parts = max(1, -(-pieces.count() // PART))
    columns = [name for name in pieces.columns if name not in ("sequence_id", "offset", "room", "spare", DEALT)]

    def pack(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        sequence, offset, room = best_fit(lengths, full)
        spare = int(sequence.max()) + 1 - fewest_sequences(np.bincount(lengths, minlength=full + 1))
        first = ((attempt << 24) + group[DEALT][0].as_py()) << 20
        out = group.select(columns)
        for name, values in (("sequence_id", first + sequence), ("offset", offset), ("room", room), ("spare", np.full(len(lengths), spare))):
            out = out.append_column(name, pa.array(values, pa.int64()))
        return out

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.select(columns).dtypes)
    # By all columns, so that rows without an id spread too. Maps have no hash.
    hashed = [f"`{name}`" for name, kind in pieces.select(*columns).dtypes if "map<" not in kind]
    dealt = pieces.select(*columns, F.pmod(F.xxhash64(*hashed, F.lit(attempt)), F.lit(parts)).cast("int").alias(DEALT))
    return checkpointed(
        dealt.groupBy(DEALT).applyInArrow(pack, f"{schema}, sequence_id long, offset long, room long, spare long")
    )


def pack_pieces(pieces: DataFrame, full: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id, piece, length``, any other columns).

    No sequence exceeds ``full`` tokens and its pieces leave no gaps. Lengths must be from 1 to
    ``full``. Repeated rows are packed as often as they come.
    """
    checkpoint_root(pieces.sparkSession)
    placed = _packed(pieces, full, 0)
    for attempt in count(1):
        loose = (F.col("spare") > 0) & (F.col("room") > 0)
        unfilled = placed.where(loose)
        before = unfilled.select("sequence_id").distinct().count()
        if not before:
            break
        again = _packed(unfilled, full, attempt)
        if again.select("sequence_id").distinct().count() >= before:
            break
        placed = placed.where(~loose).unionByName(again)
    return placed.drop("room", "spare")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each whole sequence, from packed pieces that still have their ``ids``."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(inside.alias("pieces")).select(
        "sequence_id", F.expr("aggregate(pieces, X'', (all, x) -> concat(all, x.ids))").alias("ids")
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document goes, in sequences of 2048 tokens."""
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")
    return pack_pieces(checkpointed(cut_documents(docs, path).drop("ids")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packing of all ``documents``."""
    return pack_documents(read_table(spark, folder, "documents"))
