"""Cutting lineage with reliable checkpoints computed once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and return it with its lineage cut.

    A reliable checkpoint writes the data in a job of its own; persisting first makes that job
    read the computed partitions instead of evaluating the plan a second time. The cached copy is
    released once the checkpoint files exist, so executors lost afterwards cost nothing.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
