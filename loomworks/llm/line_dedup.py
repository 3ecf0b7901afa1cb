"""Removal of lines that repeat across documents, found with a pair of Bloom filters.

A first scan hashes every line into two fixed-size filters, one for hashes seen once and one for
hashes seen twice. The second filter has no false negatives, so a second scan shuffles only lines
that it suspects, as digests; counts over these decide exactly. A filter too small for the corpus
lets more lines through to the exact count, and never changes a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomworks.llm.text import BASE, IS_SPACE, LOWER, WHITE_SPACE, mix, read_table, slices, small_batches, text_bytes
from loomworks.operators.lineage import checkpointed
from loomworks.session import checkpoint_root

# Each filter takes 2**27 bits, 16 MB, at any corpus size; this bounds what is broadcast.
FILTER_BITS = 27
SEGMENT_BITS = 21


def line_keys(data: np.ndarray, offsets: np.ndarray, min_chars: int) -> tuple[np.ndarray, ...]:
    """Text number, hash, start and end of each line whose key has ``min_chars`` code points."""
    breaks = np.flatnonzero(data == 10)
    begin = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([offsets[1:], breaks]))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
    shown = np.flatnonzero(~IS_SPACE[data])
    low, high = np.searchsorted(shown, begin), np.searchsorted(shown, end)
    text, low, high = text[low < high], low[low < high], high[low < high]
    begin, end = shown[low], shown[high - 1] + 1
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long_enough = chars[end] - chars[begin] >= min_chars
    text, begin, end = text[long_enough], begin[long_enough], end[long_enough]
    if not len(text):
        return text, np.zeros(0, np.uint64), begin, end
    length = end - begin
    starts = np.concatenate([[0], np.cumsum(length)[:-1]])
    place = np.arange(int(length.sum())) - np.repeat(starts, length)
    weights = np.cumprod(np.full(int(length.max()), BASE, np.uint64))
    values = (LOWER[data[place + np.repeat(begin, length)]] + np.uint64(1)) * weights[place]
    return text, mix(np.add.reduceat(values, starts)), begin, end


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << FILTER_BITS) - 1)
    return (hashes & mask).astype(np.int64), (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _is_set(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> 3] >> (7 - (at & 7))) & 1


def _digest(line: bytes) -> bytes:
    return hashlib.blake2b(line.strip(WHITE_SPACE).lower(), digest_size=16).digest()


def _filter_of_repeats(texts: DataFrame, min_chars: int) -> bytes:
    """The twice-seen filter over all lines; a line counts once for each document."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for start, stop in slices(batch["text"]):
                text, hashes, _, _ = line_keys(*text_bytes(batch["text"].slice(start, stop - start)), min_chars)
                order = np.lexsort((hashes, text))
                text, hashes = text[order], hashes[order]
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
                found += _bits(hashes[new])
            bits = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
            segments, first = np.unique(bits >> SEGMENT_BITS, return_index=True)
            parts = np.split((bits & ((1 << SEGMENT_BITS) - 1)).astype("<u4"), first[1:]) if len(segments) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(segments.astype(np.int32)), pa.array([p.tobytes() for p in parts], pa.binary())],
                ["segment", "bits"],
            )

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, bits in zip(batch["segment"].to_pylist(), batch["bits"].to_pylist()):
                once, twice = seen.setdefault(segment, (np.zeros(1 << SEGMENT_BITS, bool), np.zeros(1 << SEGMENT_BITS, bool)))
                at = np.frombuffer(bits, "<u4")
                twice[at[once[at]]] = True
                twice[at[1:][at[1:] == at[:-1]]] = True
                once[at] = True
        for segment, (_, twice) in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())],
                ["segment", "bits"],
            )

    rows = (
        texts.select("text")
        .mapInArrow(places, "segment int, bits binary")
        .repartition(1 << (FILTER_BITS - SEGMENT_BITS), "segment")
        .mapInArrow(merged, "segment int, bits binary")
        .collect()
    )
    whole = np.zeros((1 << (FILTER_BITS - SEGMENT_BITS), (1 << SEGMENT_BITS) // 8), np.uint8)
    for row in rows:
        whole[row.segment] = np.frombuffer(row.bits, np.uint8)
    return whole.tobytes()


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
    counts: bool = True,
) -> DataFrame:
    """Drop lines found in ``min_docs`` documents or more, except in the largest ``doc_id``.

    Lines are what ``\\n`` separates. They count as equal if they are so without white space at
    either end and with A-Z as a-z; those of fewer than ``min_chars`` code points always stay.

    Returns the columns of ``docs``, with the lines that stay in ``text``, and ``n_lines`` (before)
    and ``n_dropped``, which replace columns of these names; without ``counts``, only the columns of
    ``docs``. Null and empty texts have one empty line and stay as they are. Rows that repeat a ``doc_id`` count as one document; rows without
    one lose nothing and count for nothing.
    """
    spark = docs.sparkSession
    small_batches(spark)
    checkpoint_root(spark)
    texts = docs.where(F.col(doc_id).isNotNull() & (F.length(text) >= min_chars)).select(
        F.col(doc_id).alias("doc"), F.col(text).alias("text")
    )
    repeats = spark.sparkContext.broadcast(_filter_of_repeats(texts, min_chars))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(repeats.value, np.uint8)
        for batch in batches:
            for start, stop in slices(batch["text"]):
                data, offsets = text_bytes(batch["text"].slice(start, stop - start))
                number, hashes, begin, end = line_keys(data, offsets, min_chars)
                one, two = _bits(hashes)
                found = np.flatnonzero(_is_set(bits, one) & _is_set(bits, two))
                raw = data.tobytes()
                pairs = {(n, _digest(raw[b:e])) for n, b, e in zip(number[found].tolist(), begin[found].tolist(), end[found].tolist())}
                ids = batch["doc"].slice(start, stop - start)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([n for n, _ in pairs], pa.int64())), pa.array([d for _, d in pairs], pa.binary())],
                    ["doc", "line"],
                )

    doc_type = texts.schema["doc"].dataType.simpleString()
    suspected = checkpointed(texts.mapInArrow(suspects, f"doc {doc_type}, line binary"))
    # distinct(): a document may come in several rows of one doc_id.
    # Its own table, so that the join below shuffles both sides and Spark can split a frequent line.
    repeated = checkpointed(
        suspected.distinct()
        .groupBy("line")
        .agg(F.count("*").alias("n"), F.max("doc").alias("keeper"))
        .where(F.col("n") >= min_docs)
    )
    drops = (
        suspected.join(repeated, "line")
        .where(F.col("doc") != F.col("keeper"))
        .groupBy(F.col("doc").alias("__doc"))
        .agg(F.collect_set("line").alias("__lines"))
    )
    added = ["n_lines", "n_dropped"] if counts else []
    kept = docs.drop(*added, "__doc", "__lines")
    columns = kept.columns
    place = columns.index(text)

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, out, n_lines, n_dropped = batch.column(place), [], [], []
            for body, lines in zip(texts, batch.column(len(columns))):
                body, dropped = body.as_py(), 0
                n_lines.append((body or "").count("\n") + 1)
                if lines.is_valid and body is not None:
                    gone = set(lines.as_py())
                    each = body.encode().split(b"\n")
                    # Short lines have no digest in the set: only long ones were suspected.
                    stay = [x for x in each if _digest(x) not in gone]
                    body, dropped = b"\n".join(stay).decode(), len(each) - len(stay)
                out.append(body)
                n_dropped.append(dropped)
            arrays = batch.columns[: len(columns)]
            arrays[place] = pa.array(out, texts.type)
            more = [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays([*arrays, *more[: len(added)]], [*columns, *added])

    schema = kept.withColumns({name: F.lit(0).cast("long") for name in added}).schema
    return kept.join(drops, kept[doc_id] == drops["__doc"], "left").select(*(kept[c] for c in columns), "__lines").mapInArrow(
        rewritten, schema
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and dropped, and a digest of the rest, for each of the ``documents``."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )
