"""Hard negatives for contrastive training: rows of other labels that score almost like the positives.

Each vector is stored with four one-bit codes. A code holds the signs of the vector after a random
rotation, together with its alignment: their inner product. The next code does the same for what this
one leaves over. Counts of common bits with the query's bit planes then estimate a score, and what the
codes left over bounds the error by Cauchy-Schwarz. Only rows whose interval allows them to matter are
scored with their whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomworks.llm.vectors import as_integers, best_first, in_blocks, query_slices, usable_vectors
from loomworks.operators.lineage import checkpointed
from loomworks.operators.picks import top_n_per_group
from loomworks.session import checkpoint_root

CODES = 4
# Bits to which a query's rotated components are rounded.
PLANES = 7
WORD = 64
# Covers the rounding of floating-point sums, relative to the lengths of both vectors.
ROUNDING = 1e-6


def _rotations(width: int) -> list[np.ndarray]:
    """For each code, the product of all random rotations so far."""
    random, out = np.random.default_rng(29), [np.eye(width)]
    for _ in range(CODES):
        out.append(out[-1] @ np.linalg.qr(random.normal(size=(width, width)))[0])
    return out[1:]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes as words of 64 signs, and their alignments followed by the length of what is left over."""
    left, width = vectors.astype(np.float64), vectors.shape[1]
    codes, aligned = [], []
    for rotation in _rotations(width):
        signs = left @ rotation >= 0
        code = np.where(signs, 1.0, -1.0) @ rotation.T / np.sqrt(width)
        aligned.append((left * code).sum(axis=1))
        left = left - aligned[-1][:, None] * code
        codes.append(np.packbits(signs, axis=1).view(np.uint64))
    return np.stack(codes, axis=1), np.stack([*aligned, np.linalg.norm(left, axis=1)], axis=1)


def score_bounds(queries: np.ndarray, codes: np.ndarray, aligned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimates of all inner products, and the most by which each can be wrong."""
    width, lengths = queries.shape[1], np.linalg.norm(queries, axis=1)
    estimate = np.zeros((len(queries), len(codes)))
    error = np.outer(lengths, aligned[:, CODES])
    for i, rotation in enumerate(_rotations(width)):
        turned = queries @ rotation
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**PLANES - 1), 1e-12)
        levels = np.rint((turned - low) / step).astype(np.uint8)
        common = np.zeros(estimate.shape)
        for plane in range(PLANES):
            bits = np.packbits((levels >> plane) & 1, axis=1).view(np.uint64)
            for word in range(width // WORD):
                common += np.bitwise_count(bits[:, None, word] & codes[:, i, word]) * float(1 << plane)
        rounded = low + step * levels
        ones = np.bitwise_count(codes[:, i]).sum(axis=1)
        product = (2 * (low * ones + step * common) - rounded.sum(axis=1, keepdims=True)) / np.sqrt(width)
        estimate += product * aligned[:, i]
        error += np.outer(np.linalg.norm(turned - rounded, axis=1), np.abs(aligned[:, i]))
    return estimate, error + ROUNDING * np.outer(lengths, np.abs(aligned).sum(axis=1)) + ROUNDING


def _coded(rows: DataFrame, scale: int, width: int) -> DataFrame:
    """``rows`` with whole-number vectors and their codes."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_integers(batch["vector"], scale, width)
            codes, aligned = encode(vectors)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    batch["label"],
                    pa.array([x.tobytes() for x in vectors.astype(np.int32)], pa.binary()),
                    pa.array([x.tobytes() for x in codes], pa.binary()),
                    pa.array(list(aligned), pa.list_(pa.float64())),
                ],
                ["id", "label", "vector", "codes", "aligned"],
            )

    kind = rows.schema["label"].dataType.simpleString()
    return rows.select("id", "label", "vector").mapInArrow(coded, f"id long, label {kind}, vector binary, codes binary, aligned array<double>")


def _matrix(column: pa.ChunkedArray, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


class _Block:
    """A block of anchors and a block of rows."""

    def __init__(self, anchors: pa.Table, rows: pa.Table, width: int):
        self.anchors = _matrix(anchors["vector"], np.int32, width).astype(np.float64)
        self.vectors = _matrix(rows["vector"], np.int32, width).astype(np.float64)
        self.codes = _matrix(rows["codes"], np.uint64, CODES, width // WORD)
        self.aligned = np.array(rows["aligned"].to_pylist()).reshape(-1, CODES + 1)
        self.anchor_ids, self.ids = anchors["id"].to_numpy(), rows["id"].to_numpy()
        labels = pa.concat_arrays([*anchors["label"].chunks, *rows["label"].chunks]).dictionary_encode()
        codes = labels.indices.to_numpy() if len(labels) else np.zeros(0, int)
        self.anchor_labels, self.labels = codes[: len(anchors)], codes[len(anchors) :]

    def slices(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Some anchors, whether each row has the label of each, and their lowest and highest scores."""
        for part in query_slices(len(self.anchors) if len(self.ids) else 0):
            estimate, error = score_bounds(self.anchors[part], self.codes, self.aligned)
            yield part, self.anchor_labels[part, None] == self.labels, estimate - error, estimate + error

    def scores(self, anchor: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Exact scores of pairs."""
        parts = [slice(i, i + (1 << 16)) for i in range(0, len(anchor), 1 << 16)]
        return np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", self.anchors[anchor[p]], self.vectors[row[p]]) for p in parts)])


def _positives(n: int, width: int):
    """The ``n`` best rows of each anchor's label within a block."""

    def best(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        block, found = _Block(anchors, rows, width), [np.zeros((2, 0), int)]
        for part, same, low, high in block.slices():
            same = same & (block.anchor_ids[part, None] != block.ids)
            # At least n rows score no less than this, if there are as many.
            sure = -np.partition(np.where(same, -low, np.inf), min(n, low.shape[1]) - 1, axis=1)[:, min(n, low.shape[1]) - 1]
            found.append(np.stack(np.nonzero(same & (high >= sure[:, None]))) + [[part.start], [0]])
        anchor, row = np.concatenate(found, axis=1)
        score = block.scores(anchor, row)
        first = best_first(anchor, score, block.ids[row], n)
        return pa.table(
            {
                "id": anchors["id"].take(pa.array(anchor[first])),
                "copy": anchors["copy"].take(pa.array(anchor[first])),
                "positive_id": pa.array(block.ids[row[first]], pa.int64()),
                "positive_score": pa.array(score[first].astype(np.int64)),
            }
        )

    return best


def _negatives(n: int, width: int, low_percent: int, high_percent: int):
    """The ``n`` best rows of other labels whose scores lie in the range that each positive allows."""

    def best(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        block = _Block(anchors, rows, width)
        positives = anchors["positives"].to_pylist()
        scores = [np.array([p["positive_score"] for p in each], np.int64) for each in positives]
        out = {name: [] for name in ("at", "positive_id", "positive_score", "row", "score")}
        for part, same, low, high in block.slices():
            least = np.array([min(low_percent * s) for s in scores[part]])[:, None]
            most = np.array([max(high_percent * s) for s in scores[part]])[:, None]
            anchor, row = np.nonzero(~same & (100 * high >= least) & (100 * low <= most))
            exact = block.scores(anchor + part.start, row).astype(np.int64)
            bounds = np.searchsorted(anchor, np.arange(part.stop - part.start + 1))
            for i, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:])):
                near, score = row[start:stop], exact[start:stop]
                order = np.lexsort((block.ids[near], -score))
                near, score = near[order], score[order]
                for positive in positives[part.start + i]:
                    limit = positive["positive_score"]
                    fits = np.flatnonzero((low_percent * limit <= 100 * score) & (100 * score <= high_percent * limit))[:n]
                    out["at"] += [part.start + i] * len(fits)
                    out["positive_id"] += [positive["positive_id"]] * len(fits)
                    out["positive_score"] += [limit] * len(fits)
                    out["row"] += near[fits].tolist()
                    out["score"] += score[fits].tolist()
        at = pa.array(out["at"], pa.int64())
        return pa.table(
            {
                "id": anchors["id"].take(at),
                "copy": anchors["copy"].take(at),
                "positive_id": pa.array(out["positive_id"], pa.int64()),
                "positive_score": pa.array(out["positive_score"], pa.int64()),
                "negative_id": pa.array(block.ids[np.array(out["row"], int)], pa.int64()),
                "negative_score": pa.array(out["score"], pa.int64()),
            }
        )

    return best


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    range_percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For each of an anchor's best positives, the best rows of other labels that score almost as high.

    A score is the inner product of the components as ``floor(scale * x)``. An anchor's positives are
    its best rows with the same label; a negative has another label, and between ``range_percent`` of
    the positive's score. Ties go to the smaller id; where fewer rows qualify, fewer come back.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Rows without
    an id, label or vector, or with a component that is null or not finite, take no part. No row is a
    positive for its own id. Repeated rows are found as often as they are there, but a repeated anchor
    counts once, and so does a repeated positive. Shorter vectors count as filled up with zeros.
    """
    checkpoint_root(rows.sparkSession)
    usable = lambda df: usable_vectors(df.select(vec_id, vector, F.col(label).alias("label")), vec_id, vector).where("label is not null")
    held = usable(rows)
    longest = held.select(F.size("vector").alias("n")).unionByName(usable(anchors).select(F.size("vector").alias("n")))
    width = WORD * max(1, -(-(longest.agg(F.max("n")).first()[0] or 0) // WORD))
    held = checkpointed(_coded(held, scale, width))
    asked = _coded(usable(anchors), scale, width).select("id", "label", "vector", F.xxhash64("vector", "label").alias("copy"))
    asked = checkpointed(asked.dropDuplicates(["id", "copy"]))

    found = in_blocks(asked, held, _positives(positives, width), "id long, copy long, positive_id long, positive_score long")
    chosen = top_n_per_group(found, ["id", "copy"], [F.desc("positive_score"), "positive_id"], positives)
    each = chosen.groupBy("id", "copy").agg(F.collect_set(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = checkpointed(asked.join(each, ["id", "copy"]))

    schema = "id long, copy long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = in_blocks(asked, held, _negatives(negatives, width, *range_percent), schema)
    key = ["id", "copy", "positive_id", "positive_score"]
    ranked = top_n_per_group(found, key, [F.desc("negative_score"), "negative_id"], negatives)
    return ranked.select(F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
