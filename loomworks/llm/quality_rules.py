"""Rejection of documents whose statistics lie far outside what is usual for their kind.

Each language and source has its own centre and covariance of the transformed statistics, estimated
by minimum covariance determinant: from the three quarters of its documents that lie closest
together, found by concentration steps. Junk thus can't widen the limits that it is judged by. The
estimate over all documents has a part in each, which fades as a group grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log1p
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomworks.llm.statistics import document_statistics
from loomworks.llm.text import ROW, numbered, read_table
from loomworks.operators.lineage import checkpointed
from loomworks.session import checkpoint_root

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Transformed statistics, and the least standard deviation that each is given. In most groups
#: over half of all documents have no symbol or repeated line at all; without a least deviation
#: the first such character would then be infinitely far out.
FEATURES = {
    "log(word_chars / n_words)": 0.12,
    "sqrt(n_symbols / word_chars)": 0.06,
    # Bars are symbols too, but much rarer in prose than the others.
    "sqrt(n_bars / word_chars)": 0.025,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.12,
    "sqrt(n_capitals / word_chars)": 0.08,
}
# Share of each group that the estimate rests on.
SUPPORT = 0.75
# In each group's estimate, the one over all documents counts for this many of its own.
SHARED_WEIGHT = 100
# Share of regular documents that the cut-off would reject if they were normally distributed.
TAIL = 1e-9
# Concentration ends when no group's determinant falls by a larger share.
LEAST_FALL = 0.01


def chi_square_quantile(p: float, freedom: int) -> float:
    """By the Wilson-Hilferty approximation."""
    k = 2 / (9 * freedom)
    return freedom * (1 - k + NormalDist().inv_cdf(p) * k**0.5) ** 3


def _x(i: int) -> Column:
    return F.col("x")[i]


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre``."""
    size = len(FEATURES)
    off = [_x(i) - F.col("centre")[i] for i in range(size)]
    return sum((off[i] * off[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size)), F.lit(0.0))


def _inverse(covariance: np.ndarray) -> tuple[np.ndarray, float]:
    """Inverse and logarithm of the determinant, after adding the least variances."""
    full = covariance.reshape(len(FEATURES), -1) + np.diag(np.square(list(FEATURES.values())))
    return np.linalg.inv(full).ravel(), np.linalg.slogdet(full)[1]


def _estimates(rows: DataFrame, scale: float) -> DataFrame:
    """Size, centre and covariance (times ``scale``, row by row) of each ``group``, with its inverse."""
    size = len(FEATURES)
    sums = rows.groupBy("group").agg(
        F.count("*").alias("n"),
        F.array(*(F.avg(_x(i)) for i in range(size))).alias("centre"),
        F.array(*(F.covar_pop(_x(i), _x(j)) * scale for i in range(size) for j in range(size))).alias("covariance"),
    )

    def inverted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_inverse(c) for c in batch["covariance"]]
            yield batch.assign(inverse=[x for x, _ in found], log_det=[x for _, x in found])

    return sums.mapInPandas(
        inverted, "group string, n long, centre array<double>, covariance array<double>, inverse array<double>, log_det double"
    )


def robust_estimates(rows: DataFrame) -> DataFrame:
    """``n, centre, covariance, inverse, log_det`` for each ``group`` of the vectors ``x``, one row for each."""
    size = len(FEATURES)
    start = rows.groupBy("group").agg(*(F.percentile_approx(_x(i), 0.5, 1000).alias(f"m{i}") for i in range(size)))
    # The first distances only rank documents, in units of the least deviations.
    units = [1 / least**2 if i == j else 0.0 for i, least in enumerate(FEATURES.values()) for j in range(size)]
    # Models and limits are tables of their own, so that Spark knows their sizes and needn't bring a large
    # group into one task.
    model = checkpointed(
        start.select(
            "group",
            F.array(*(f"m{i}" for i in range(size))).alias("centre"),
            F.array(*map(F.lit, units)).alias("inverse"),
            F.lit(float("inf")).alias("log_det"),
        )
    )
    # Makes the covariance of the closest share consistent for normal data.
    scale = SUPPORT / _share_within(chi_square_quantile(SUPPORT, size), size + 2)
    least = model.select("group", "log_det")
    while True:
        far = rows.join(model.select("group", "centre", "inverse"), "group").select("group", "x", _distance().alias("d"))
        limits = checkpointed(far.groupBy("group").agg(F.percentile_approx("d", SUPPORT, 1000).alias("limit")))
        closer = checkpointed(_estimates(far.join(limits, "group").where("d <= limit"), scale))
        # Against the least so far, as limits are approximate and determinants may rise again.
        now = closer.select("group", F.col("log_det").alias("now"))
        falls = now.join(least, "group").where(F.col("now") < F.col("log_det") + log1p(-LEAST_FALL))
        if falls.isEmpty():
            return closer
        model = closer
        least = checkpointed(now.join(least, "group").select("group", F.least("now", "log_det").alias("log_det")))


def _with_shared_part(models: DataFrame) -> DataFrame:
    """``group, centre, inverse`` of each model, drawn towards that of the group ``all`` by its size."""
    shared = models.where(F.col("group") == "all").select(F.col("centre").alias("centre0"), F.col("covariance").alias("covariance0"))

    def drawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = (batch["n"] / (batch["n"] + SHARED_WEIGHT)).to_numpy()
            mixed = lambda name: [w * a + (1 - w) * b for w, a, b in zip(own, batch[name], batch[f"{name}0"])]
            inverse = [_inverse(c)[0] for c in mixed("covariance")]
            yield pd.DataFrame({"group": batch["group"], "centre": mixed("centre"), "inverse": inverse})

    both = models.select("group", "n", "centre", "covariance").join(F.broadcast(shared))  # one row
    return both.mapInPandas(drawn, "group string, centre array<double>, inverse array<double>")


def _share_within(value: float, freedom: int) -> float:
    """Chi-square distribution function, by the same approximation."""
    k = 2 / (9 * freedom)
    return NormalDist().cdf(((value / freedom) ** (1 / 3) - 1 + k) / k**0.5)


def judge_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", kind: tuple[str, ...] = ("lang", "source")
) -> DataFrame:
    """Statistics and verdict for each document: ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rules with fewer than 20 words, or with over 30 % of its words in
    repeated runs; null and empty texts do. Of the others, those go whose squared Mahalanobis
    distance from their group's robust centre exceeds the cut-off. Null is a group value like any
    other. Rows are judged one by one, so repeated rows get the same verdict.
    """
    checkpoint_root(docs.sparkSession)
    counted = document_statistics(docs, text, (doc_id, *kind))
    rate = lambda name: F.coalesce(F.expr(name.replace("/ ", "/ nullif(").replace(")", ", 0))", 1)), F.lit(0.0))
    judged = checkpointed(
        counted.select(
            "*",
            F.to_json(F.struct(*kind)).alias("group"),
            F.array(*(rate(name) for name in FEATURES)).alias("x"),
            ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).alias("base_failed"),
        )
    )
    regular = judged.where(~F.col("base_failed")).select("group", "x")
    pooled = regular.withColumn("group", F.lit("all"))
    models = checkpointed(_with_shared_part(robust_estimates(regular.unionByName(pooled))))
    overall = models.where(F.col("group") == "all").select(F.col("centre").alias("c0"), F.col("inverse").alias("i0"))
    cut = chi_square_quantile(1 - TAIL, len(FEATURES))
    return (
        judged.join(models, "group", "left")
        .join(F.broadcast(overall), how="left")  # one row
        .withColumns({"centre": F.coalesce("centre", "c0"), "inverse": F.coalesce("inverse", "i0")})
        .withColumn("distance", _distance())
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cut))
        .drop("group", "x", "centre", "inverse", "c0", "i0")
    )


def drop_rejected(docs: DataFrame) -> DataFrame:
    """The documents that :func:`judge_documents` keeps, with all their columns."""
    rows = numbered(docs)
    rejected = judge_documents(rows, ROW).where(~F.coalesce("kept", F.lit(False))).select(ROW)
    return rows.join(rejected, ROW, "left_anti").select(*docs.columns)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Base statistics and verdict for each of the ``documents``."""
    return judge_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
