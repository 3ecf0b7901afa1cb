"""Documents that contain a benchmark passage, also with small changes.

A passage of m characters that occurs with at most k edits shares m - q + 1 - kq of its q-grams
with the text (q-gram lemma), all within k diagonals, a diagonal being the distance between the
places in the text and in the passage. So shared q-grams are counted in overlapping bands of
diagonals, and a banded alignment verifies the regions that reach the count.

Characters are bytes here, with A-Z as a-z and white space as blanks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomworks.llm.text import IS_SPACE, LOWER, read_table, slices, small_batches, text_bytes

Q = 8
# Edits for each character of a passage.
EDIT_RATE = 0.08
# Shorter passages are found without edits only: a few would turn them into other phrases.
MIN_CHARS = 40
# Least distance of bands. They are twice as wide, so every run of as many diagonals is within one.
BAND = 64
# Passages are matched in blocks of this size, which bounds what is broadcast.
BLOCK_BYTES = 4 << 20

_PLAIN = LOWER.astype(np.uint8)
_PLAIN[IS_SPACE] = 32
_FILTER_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(data) - Q + 1, "<u8", np.ascontiguousarray(data), strides=(1,))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * _SPREAD) >> np.uint64(64 - _FILTER_BITS)


@dataclass
class Passages:
    """Benchmark passages and where each of their q-grams stands."""

    ids: list
    texts: list[bytes]

    def __post_init__(self):
        own = [_PLAIN[np.frombuffer(t, np.uint8)] for t in self.texts]
        self.texts = [t.tobytes() for t in own]
        grams = [_grams(t) for t in own]
        item = np.repeat(np.arange(len(own)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else item
        every = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first, self.times = np.unique(every[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[_slot(self.grams)] = True
        length = np.array([len(t) for t in self.texts], np.int64)
        # Never more edits than leave one q-gram to find.
        self.edits = np.minimum((length * EDIT_RATE).astype(np.int64), (length - Q) // Q)
        self.edits[length < MIN_CHARS] = 0
        self.needed = length - Q + 1 - self.edits * Q
        self.band = np.maximum(BAND, 2 * self.edits + 1)
        # Added to diagonals, so that no band has a number below 0.
        self.shift = length + self.band
        self.tiny = np.flatnonzero((length > 0) & (length < Q)).tolist()


def align(passage: bytes, region: bytes, edits: int) -> tuple[int, int] | None:
    """Fewest edits with which ``passage`` occurs in ``region``, and where it then ends."""
    if (at := region.find(passage)) >= 0:
        return 0, at + len(passage)
    a, b = np.frombuffer(passage, np.uint8), np.frombuffer(region, np.uint8)
    # Column d of row i compares the passage's i-th character with the region's (i + d - edits)-th.
    width = max(len(b) - len(a), 0) + 2 * edits + 1
    padded = np.concatenate([np.zeros(edits + 1, np.uint8), b, np.zeros(len(a) + width, np.uint8)])
    step, far = np.arange(width), len(a) + edits + 1
    row = np.where((step >= edits) & (step - edits <= len(b)), 0, far)
    for i, character in enumerate(a, 1):
        row_above = np.append(row[1:], far) + 1
        row = np.minimum(row + (padded[i + step] != character), row_above)
        row = np.minimum.accumulate(row - step) + step
        row[(i + step - edits < 0) | (i + step - edits > len(b))] = far
    best = int(row.argmin())
    return (int(row[best]), len(a) + best - edits) if row[best] <= edits else None


def matches(data: np.ndarray, offsets: np.ndarray, passages: Passages) -> list[tuple[int, int, int, int]]:
    """Text number, passage number, edits and end (a byte of the text) of each passage that occurs."""
    plain = _PLAIN[data]
    grams = _grams(plain)
    at = np.flatnonzero(passages.known[_slot(grams)])
    found = np.searchsorted(passages.grams, grams[at])
    real = passages.grams[np.minimum(found, len(passages.grams) - 1)] == grams[at]
    at, found = at[real], found[real]
    text = np.searchsorted(offsets, at, "right") - 1
    inside = at + Q <= offsets[text + 1]
    at, found, text = at[inside], found[inside], text[inside]

    # One row for each place that a shared q-gram has in a passage.
    times = passages.times[found]
    entry = np.repeat(passages.first[found] - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
    at, text, item, place = np.repeat(at, times), np.repeat(text, times), passages.item[entry], passages.place[entry]
    # Only where a text shares enough with a passage at all can a band of it do so.
    pair = text * len(passages.ids) + item
    enough = np.bincount(pair, minlength=1)[pair] >= passages.needed[item]
    at, text, item, place, pair = at[enough], text[enough], item[enough], place[enough], pair[enough]
    band = (at - offsets[text] - place + passages.shift[item]) // passages.band[item]
    keys, which = np.unique(np.concatenate([pair << 32 | band, pair << 32 | (band - 1)]), return_inverse=True)
    # Each q-gram of a passage counts once in a band, however often the text repeats it.
    longest = max(map(len, passages.texts), default=0) + 1
    counts = np.bincount(np.unique(which * longest + np.tile(place, 2)) // longest, minlength=len(keys))
    best: dict[tuple[int, int], tuple[int, int]] = {}
    raw, known = plain.tobytes(), {}
    for key in keys[counts >= passages.needed[(keys >> 32) % len(passages.ids)]].tolist():
        number, item = divmod(key >> 32, len(passages.ids))
        edits, size = int(passages.edits[item]), len(passages.texts[item])
        width = int(passages.band[item])
        start = (key & 0xFFFFFFFF) * width - int(passages.shift[item]) - edits
        low, high = max(start, 0), start + 2 * width + size + 2 * edits
        region = raw[offsets[number] + low : min(offsets[number] + high, offsets[number + 1])]
        if (item, region) not in known:
            known[item, region] = align(passages.texts[item], region, edits)
        if hit := known[item, region]:
            best[number, item] = min(best.get((number, item), (1 << 30, 0)), (hit[0], low + hit[1]))
    # Passages without a whole q-gram.
    for item in passages.tiny:
        for number, (start, stop) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            if (found_at := raw.find(passages.texts[item], start, stop)) >= 0:
                best[number, item] = 0, found_at - start + len(passages.texts[item])
    return [(number, item, edits, end) for (number, item), (edits, end) in best.items()]


def find_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, item_id, edits, end`` for each benchmark passage that a document contains.

    ``benchmark`` has ``item_id`` and ``text``. A passage may differ by 8 edits in 100 bytes, one of
    fewer than 40 bytes by none; ``end`` is the byte of the text after its best occurrence. Null and
    empty texts contain nothing, and blank passages are in no text. Repeated rows of either table
    each give their own.
    """
    spark = docs.sparkSession
    small_batches(spark)
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    schema = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, edits int, end long"
    out = None
    for shared in _shared_blocks(benchmark):
        one = rows.mapInArrow(_searcher(shared, benchmark.schema["item_id"].dataType), schema)
        out = one if out is None else out.unionByName(one)
    return spark.createDataFrame([], schema) if out is None else out


def _shared_blocks(benchmark: DataFrame) -> Iterator:
    """Broadcast ids and texts of all passages that aren't blank, in blocks."""
    items = benchmark.select("item_id", "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        if own:
            yield benchmark.sparkSession.sparkContext.broadcast(([r.item_id for r in own], [r.text.encode() for r in own]))


def _searcher(shared, item_type):
    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(item_type)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(*shared.value)
        for batch in batches:
            found = []
            for start, stop in slices(batch["text"]):
                part = matches(*text_bytes(batch["text"].slice(start, stop - start)), passages)
                found += [(start + number, item, edits, end) for number, item, edits, end in part]
            number, item, edits, end = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc"].take(pa.array(number, pa.int64())),
                    pa.array([passages.ids[i] for i in item], kind),
                    pa.array(edits, pa.int32()),
                    pa.array(end, pa.int64()),
                ],
                ["doc_id", "item_id", "edits", "end"],
            )

    return search


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark passage, with all their columns."""
    small_batches(docs.sparkSession)
    for shared in _shared_blocks(benchmark):
        docs = docs.mapInArrow(_cleaner(shared), docs.schema)
    return docs


def _cleaner(shared):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(*shared.value)
        for batch in batches:
            stays = np.ones(len(batch), bool)
            for start, stop in slices(batch["text"]):
                part = matches(*text_bytes(batch["text"].slice(start, stop - start)), passages)
                stays[np.array([start + number for number, *_ in part], np.int64)] = False
            yield batch.filter(pa.array(stays))

    return clean


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in the ``documents``."""
    return find_passages(read_table(spark, folder, "documents"), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
