"""A quality score for documents: kernel ridge regression on text statistics, then calibration.

Random Fourier features approximate a Gaussian kernel over the standardised statistics of a text.
The ridge weights solve normal equations, whose sums Spark adds up partition by partition, so any
number of labelled rows may be used. Isotonic regression over a fine histogram of the training
scores turns the output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomworks.llm.statistics import STATISTICS, document_statistics
from loomworks.llm.text import read_table
from loomworks.operators.lineage import checkpointed
from loomworks.session import checkpoint_root

WAVES = 256
# Width of the kernel in standard deviations of the inputs.
WIDTH = 4.0
RIDGE = 1e-3
CALIBRATION_BINS = 400
THRESHOLD = 0.7


def _ratios(batch: pa.RecordBatch) -> np.ndarray:
    """Inputs of the model: sizes on a log scale and shares, a row for each text."""
    n = {name: batch[name].to_numpy(zero_copy_only=False).astype(float) for name in STATISTICS}
    words, chars, lines = (np.maximum(n[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    mean = n["word_chars"] / words
    columns = [
        np.log1p(n["n_words"]),
        np.log1p(mean),
        np.log1p(np.maximum(n["word_bytes_squared"] / words - mean**2, 0)),
        np.log1p(n["n_words"] / lines),
        np.sqrt(n["n_repeat_words"] / words),
        np.sqrt(n["n_dup_lines"] / lines),
        np.log1p(n["n_distinct_words"]) - np.log1p(n["n_words"]),
        *(np.sqrt(n[k] / chars) for k in ("n_symbols", "n_capitals", "n_digits", "n_marks", "n_shouts", "n_bars")),
    ]
    return np.stack(columns, axis=1)


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    # Scores at which the calibrated probability is known, and that probability.
    knots: np.ndarray
    levels: np.ndarray

    def waves(self, inputs: np.ndarray) -> np.ndarray:
        """Random Fourier features, and a constant."""
        random = np.random.default_rng(7)
        size = inputs.shape[1]
        turns = random.normal(size=(size, WAVES)) / (WIDTH * np.sqrt(size) / 2)
        shift = random.uniform(0, 2 * np.pi, WAVES)
        # Far-out texts stay within the range that training saw.
        scaled = np.clip((inputs - self.centre) / self.spread, -8, 8)
        return np.hstack([np.cos(scaled @ turns + shift) * np.sqrt(2 / WAVES), np.ones((len(inputs), 1))])

    def raw(self, inputs: np.ndarray) -> np.ndarray:
        return self.waves(inputs) @ self.weights

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(inputs), self.knots, self.levels)


def _summed(rows: DataFrame, terms) -> np.ndarray:
    """Sum over all rows of the matrix that ``terms`` makes of a batch, added up on the executors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((terms(batch) for batch in batches if batch.num_rows), 0.0)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["row", "sums"]
            )

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch["row"].to_pylist(), batch["sums"]):
                totals[row] = totals.get(row, 0.0) + sums.values.to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(totals, pa.int32()), pa.array(list(totals.values()), pa.list_(pa.float64()))], ["row", "sums"]
        )

    schema = "row int, sums array<double>"
    found = rows.mapInArrow(partial, schema).repartition(8, "row").mapInArrow(merged, schema).collect()
    return np.array([row.sums for row in sorted(found)])


def isotonic(positive: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Rates that never fall from one bin to the next and fit the counts best (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for p, n in zip(positive, total):
        blocks.append([p, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            p, n, width = blocks.pop()
            blocks[-1] = [blocks[-1][0] + p, blocks[-1][1] + n, blocks[-1][2] + width]
    return np.concatenate([np.full(width, p / n) for p, n, width in blocks])


def fit(labelled: DataFrame) -> QualityModel:
    """Fit to text statistics with a ``label`` of 0 or 1; without rows every score is 0.5."""
    columns = [*STATISTICS, "label"]
    rows = labelled.where(F.col("label").isin(0, 1)).select(*columns)
    label = lambda batch: batch["label"].to_numpy(zero_copy_only=False).astype(float)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = _ratios(batch)
        return np.stack([np.full(x.shape[1], float(len(x))), x.sum(0), (x**2).sum(0)])

    sums = _summed(rows, moments)
    if not len(sums):
        size = 13
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(WAVES + 1), np.zeros(1), np.full(1, 0.5))
    n, centre = sums[0][0], sums[1] / sums[0]
    spread = np.sqrt(np.maximum(sums[2] / sums[0] - centre**2, 1e-4))
    model = QualityModel(centre, spread, np.zeros(WAVES + 1), np.zeros(1), np.zeros(1))

    def products(batch: pa.RecordBatch) -> np.ndarray:
        waves = model.waves(_ratios(batch))
        return waves.T @ np.column_stack([waves, label(batch)])

    equations = _summed(rows, products)
    model.weights = np.linalg.solve(equations[:, :-1] + RIDGE * n * np.eye(WAVES + 1) / WAVES, equations[:, -1])
    edges = np.linspace(-0.5, 1.5, CALIBRATION_BINS + 1)

    def histogram(batch: pa.RecordBatch) -> np.ndarray:
        bins = np.clip(np.searchsorted(edges, model.raw(_ratios(batch))) - 1, 0, CALIBRATION_BINS - 1)
        return np.stack([np.bincount(bins, weights, CALIBRATION_BINS) for weights in (label(batch), None)])

    positive, total = _summed(rows, histogram)
    seen = np.flatnonzero(total)
    model.knots = ((edges[1:] + edges[:-1]) / 2)[seen]
    # A level set alone would tie most documents; the small slope keeps the order of raw scores.
    rates = isotonic(positive[seen], total[seen])
    model.levels = np.clip(0.99 * rates + 0.01 * np.linspace(0, 1, len(seen)), 0, 1)
    return model


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for each document.

    The model learns ``label`` from documents in ``labels`` (``doc_id, label``) that are not
    ``held_out``, and sees nothing but the text. Null texts count as empty and get a score too.
    Rows with another label than 0 or 1 are not learnt from; a document labelled twice counts
    twice. ``predicted`` is 1 from a score of 0.7.
    """
    checkpoint_root(docs.sparkSession)
    counted = checkpointed(document_statistics(docs).withColumn("held_out", held_out))
    model = fit(counted.where(~F.col("held_out")).join(labels.select("doc_id", "label"), "doc_id"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(_ratios(batch)) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(scored, f"doc_id {kind}, held_out boolean, score double, predicted int")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores for all ``documents``, learnt from three quarters of the ``labels``."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return score_documents(read_table(spark, folder, "documents"), labels, held_out)
