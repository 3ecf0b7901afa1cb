"""Counts that describe a document's text, for rules and models of its quality."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomworks.llm.text import IS_SPACE, WHITE_SPACE, mix, slices, small_batches, text_bytes, windows, words_of

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
#: What is counted in each text; all are whole numbers.
STATISTICS = [
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",
    "n_dup_lines",  # lines with a word that equal an earlier one
    "n_repeat_words",  # words in runs of eight that occur twice or more, the first included
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_marks",
    "n_shouts",
    "n_bars",
    "n_distinct_words",
    "word_bytes_squared",
]


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_CLASSES = {
    "n_symbols": _table(SYMBOLS),
    "n_capitals": _table(bytes(range(65, 91))),
    "n_digits": _table(b"0123456789"),
    "n_marks": _table(b".,;:?'\"-()"),
    "n_shouts": _table(b"!"),
    "n_bars": _table(b"|"),
}


def _distinct(groups: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Distinct values in each of ``n`` groups."""
    _, first = np.unique(values ^ mix(groups.astype(np.uint64) + np.uint64(1)), return_index=True)
    return np.bincount(groups[first], minlength=n)


def count_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """All of :data:`STATISTICS` for each text; null counts as empty."""
    data, offsets = text_bytes(column)
    n = len(column)
    words = words_of(data, offsets, fold_case=False)
    text = np.repeat(np.arange(n), np.diff(words.first))
    per_text = lambda at: np.diff(np.searchsorted(at, offsets))
    out = {name: per_text(np.flatnonzero(table[data])) for name, table in _CLASSES.items()}
    out["n_words"] = np.diff(words.first)
    out["word_chars"] = per_text(np.flatnonzero(~IS_SPACE[data] & ((data & 0xC0) != 0x80)))
    out["n_distinct_words"] = _distinct(text, words.hashes, n)
    out["word_bytes_squared"] = np.bincount(text, (words.end - words.begin) ** 2, minlength=n).astype(np.int64)

    runs, at = windows(words, REPEAT_WINDOW)
    # A run counts within its own text only.
    own = runs ^ mix(text[at].astype(np.uint64) + np.uint64(1)) if len(at) else runs
    _, which, times = np.unique(own, return_inverse=True, return_counts=True)
    again = at[times[which] > 1] if len(at) else at
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + REPEAT_WINDOW, -1)
    out["n_repeat_words"] = np.bincount(text, np.cumsum(edges)[:-1] > 0, minlength=n).astype(np.int64)

    raw = data.tobytes()
    lines = [raw[a:b].split(b"\n") for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    out["n_lines"] = np.array([len(x) for x in lines], np.int64)
    shown = [[y for y in x if y.strip(WHITE_SPACE)] for x in lines]
    out["n_dup_lines"] = np.array([len(x) - len(set(x)) for x in shown], np.int64)
    return out


def document_statistics(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and :data:`STATISTICS` of every whole text, null counted as empty."""
    small_batches(docs.sparkSession)
    rows = docs.select(*keep, F.col(text).alias("__text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["__text"]):
                part = batch.slice(start, stop - start)
                found = count_texts(part["__text"])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(pa.array(found[name].astype(np.int64)) for name in STATISTICS)],
                    [*keep, *STATISTICS],
                )

    schema = docs.select(*keep, *(F.lit(0).cast("long").alias(name) for name in STATISTICS)).schema
    return rows.mapInArrow(counted, schema)
