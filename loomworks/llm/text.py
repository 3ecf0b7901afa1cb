"""Reading documents in small Arrow batches, and splitting their texts into words with numpy.

A word is a run of characters outside ``[\\x20\\x09-\\x0D]``; letters A-Z count as a-z. Words are
never built as Python objects: one pass over the bytes of a batch yields a 64-bit hash per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomworks.session import workspace

# Texts run to megabytes, so batches are kept short; a batch holds whole rows only.
ROWS_PER_BATCH = 1000
# Bytes of text that one numpy pass handles; its temporary arrays take about 40 times as much.
SLICE_BYTES = 1 << 20

#: The column that tells rows apart, whatever their ids are.
ROW = "__row"

WHITE_SPACE = b" \t\n\x0b\x0c\r"
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(WHITE_SPACE)] = True
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32

BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def small_batches(spark: SparkSession) -> None:
    """Bound the rows that Spark hands to Python at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<name>.parquet`` in ``folder``, to be read in small batches."""
    small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number in :data:`ROW` for each row, written once so that it never changes."""
    path = workspace(docs.sparkSession, "rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(32))
    values = values * _SPREAD
    return values ^ (values >> np.uint64(29))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each begins; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most ``limit`` bytes of text, or one longer row."""
    _, offsets = text_bytes(column)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, min(stop, len(column))
        start = stop


@dataclass
class Words:
    """Words of several texts in order; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray  # uint64
    first: np.ndarray
    begin: np.ndarray  # byte positions in the concatenated texts
    end: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> Words:
    """Find and hash the words of texts given as by :func:`text_bytes`."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none)
    inside = ~IS_SPACE[data]
    breaks = np.zeros(len(data) + 1, bool)  # a word never runs on into the next text
    breaks[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | breaks[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | breaks[1:-1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(begin, offsets)
    if not len(begin):
        return Words(np.zeros(0, np.uint64), first, begin, end)
    # Word hash: a polynomial in the bytes, each weighted by its place in the word.
    length = end - begin
    weights = np.cumprod(np.full(int(length.max()), BASE, np.uint64))
    at = np.flatnonzero(inside)
    starts = np.concatenate([[0], np.cumsum(length)[:-1]])
    place = np.arange(len(at)) - np.repeat(starts, length)
    sums = np.add.reduceat(((LOWER[data[at]] if fold_case else data[at].astype(np.uint64)) + np.uint64(1)) * weights[place], starts)
    return Words(mix(sums), first, begin, end)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within one text, and the word each run starts at."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * BASE + words.hashes[i : i + n]
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    whole = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix(total[whole]), whole
