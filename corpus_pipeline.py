"""Cleaning of a corpus and packing into training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result is written as Parquet
and read again as the next one's ``docs``, so a lost executor or a restart costs one stage at most.
All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomworks.llm.decontaminate import drop_contaminated
from loomworks.llm.line_dedup import drop_repeated_lines
from loomworks.llm.near_dedup import drop_near_duplicates
from loomworks.llm.packing import pack_documents
from loomworks.llm.quality_rules import drop_rejected
from loomworks.llm.text import read_table
from loomworks.session import workspace


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose statistics are usual for their language and source."""
    return drop_rejected(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that also stand in others."""
    return drop_repeated_lines(docs, counts=False)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, which share 80 percent of their shingles or more."""
    return drop_near_duplicates(docs, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` table in ``folder``."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents and their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = workspace(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
