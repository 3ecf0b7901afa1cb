"""Token ids of a corpus as compressed binary files, in document order.

Each file holds whole documents: the coded ids, then the document ids with their lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomworks.llm.encoding import encoder, tokenizer_path
from loomworks.llm.files import new_file, read_part, write_file
from loomworks.llm.text import read_table, small_batches
from loomworks.llm.token_codec import BLOCK, compress, decompress
from loomworks.operators.lineage import checkpointed
from loomworks.session import workspace

# A file is closed once it has this many ids. All of its blocks are coded side by side.
FILE_IDS = 2048 * BLOCK
# Bytes of batches that are encoded together, so that words they share are looked up once.
BATCH_BYTES = 12 << 20


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of several batches at a time."""
    some: list[pa.RecordBatch] = []
    for batch in batches:
        some.append(batch)
        if sum(x.nbytes for x in some) >= BATCH_BYTES:
            yield pa.Table.from_batches(some)
            some = []
    if some:
        yield pa.Table.from_batches(some)


def _packed_file(ids: np.ndarray, documents: pa.Table) -> bytes:
    body, sink = compress(ids), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema) as out:
        out.write_table(documents)
    return len(body).to_bytes(8, "little") + body + sink.getvalue().to_pybytes()


def read_file(content: bytes) -> tuple[np.ndarray, pa.Table]:
    """All ids of a file, and its documents with the number of ids of each, in order."""
    end = 8 + int.from_bytes(content[:8], "little")
    return decompress(content[8:end]), pa.ipc.open_stream(content[end:]).read_all()


def _id_type(path: str) -> pa.DataType:
    """The type of the document ids in a file, whose token ids aren't read."""
    coded = int.from_bytes(read_part(path, 0, 8), "little")
    return pa.ipc.open_stream(read_part(path, 8 + coded)).schema.field("doc_id").type


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode whole texts, each followed by ``end_id``, and write them in ascending ``doc_id`` order.

    Returns a row for each file: ``path``, ``start`` (ids in the files before it) and ``n_ids``. Null
    texts are empty. Rows without an id come first; those that share one stay together.
    """
    small_batches(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        names: list[pa.Array] = []

        def close() -> pa.RecordBatch:
            sizes = pa.array([len(x) // 4 for x in ids], pa.int64())
            whole = np.frombuffer(b"".join(ids), "<u4")
            path = new_file(folder, ".tokens")
            write_file(path, _packed_file(whole, pa.table({"doc_id": pa.chunked_array(names), "n_tokens": sizes})))
            row = {"path": [path], "part": [part], "number": [number], "n_ids": [len(whole)]}
            ids.clear()
            names.clear()
            return pa.RecordBatch.from_pydict(row)

        for rows in _joined(batches):
            if rows.num_rows:
                ids += [x + end for x in encoder(tokenizer).encode_all(rows["text"].to_pylist())]
                names += rows["doc"].chunks
            if sum(map(len, ids)) >= 4 * FILE_IDS:
                yield close()
                number += 1
        if ids:
            yield close()

    in_order = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).repartitionByRange("doc").sortWithinPartitions("doc")
    files = checkpointed(in_order.mapInArrow(written, "path string, part long, number long, n_ids long"))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids")


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in ``files``, and its ``ids`` if wanted.

    ``files`` is what :func:`write_token_files` returned. ``start`` counts the ids of all documents
    before; ids are little-endian unsigned 32-bit integers. A damaged block raises an error.
    """
    count = files.count()
    first = files.select("path").first()
    kind = _id_type(first.path) if first else pa.int64()
    from pyspark.sql.pandas.types import from_arrow_type

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                ids, table = read_file(read_part(path))
                sizes = table["n_tokens"].to_numpy()
                ends = np.cumsum(sizes)
                raw = memoryview(ids.astype("<u4", copy=False).tobytes())
                own = [raw[4 * (end - size) : 4 * end] for end, size in zip(ends.tolist(), sizes.tolist())]
                columns = {
                    "doc_id": table["doc_id"].combine_chunks(),
                    "start": pa.array(start + ends - sizes),
                    "n_tokens": pa.array(sizes),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in own], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array([bytes(x) for x in own], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {from_arrow_type(kind).simpleString()}, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    return files.repartition(max(count, 1)).mapInArrow(documents, schema)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of each of the ``documents`` in token files, read back from them."""
    files = write_token_files(
        read_table(spark, folder, "documents"), workspace(spark, "tokens"), tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    return read_token_files(files, with_ids=False)
