"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

Each document is a set of five-word shingles, and has a signature of 32 smallest hash values. Every
pair of a coordinate and its value is a token, under which documents are posted. Similar documents
agree on most coordinates. So tokens that only one document has are dropped, documents left with
too few have no partner, and the others need posting under their rarest few tokens only: one that
agrees with such a document often enough shares one of those (prefix filter).

Copies of one set are represented by one document. Documents joined by postings form families,
mostly small, within which full sets are compared exactly, in blocks of bounded size. A block gives
back one link for each document that it joins to others, not all pairs. All blocks of a family hold
the same few anchors, which mostly join them into one group; only documents outside the largest
group are then compared with other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomworks.llm.text import ROW, mix, numbered, read_table, slices, small_batches, text_bytes, windows, words_of
from loomworks.operators.graph import connected_components, star_edges
from loomworks.operators.lineage import checkpointed
from loomworks.session import checkpoint_root

SHINGLE_WORDS = 5
COORDINATES = 32
# Share of the pairs just similar enough that may agree on too few coordinates to be compared.
MISSED = 1 / 50_000
# Documents of a family that one task compares with as many others, and shingles it takes at once.
BLOCK = 1024
MATRIX_COLUMNS = 4096
# Documents of a large family that are compared with all others, on average.
ANCHORS = 16

_random = np.random.default_rng(11)
_FACTORS = (_random.integers(0, 1 << 64, COORDINATES, np.uint64) | np.uint64(1))[:, None]
_SHIFTS = _random.integers(0, 1 << 64, COORDINATES, np.uint64)[:, None]


def least_matches(percent: int) -> int:
    """Coordinates on which two sets with a similarity of ``percent`` agree, but for a share of ``MISSED``.

    That share is larger below 29 percent, where some pairs agree on no coordinate at all.
    """
    p, fewer = percent / 100, 0.0
    for n in range(COORDINATES):
        fewer += comb(COORDINATES, n) * p**n * (1 - p) ** (COORDINATES - n)
        if fewer > MISSED:
            return max(n, 1)
    return COORDINATES


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for start, stop in slices(column):
        words = words_of(*text_bytes(column.slice(start, stop - start)))
        hashes, at = windows(words, SHINGLE_WORDS)
        bounds = np.searchsorted(at, words.first)
        for i in range(stop - start):
            own = words.hashes[words.first[i] : words.first[i + 1]]
            if len(own) >= SHINGLE_WORDS:
                yield np.unique(hashes[bounds[i] : bounds[i + 1]])
            elif len(own):
                total = np.uint64(len(own))
                for value in own:
                    total = mix(np.array([total]) + value)[0]
                yield np.array([total])
            else:
                yield own


def signature(shingles: np.ndarray) -> np.ndarray:
    """A token for each coordinate: its smallest hash value, mixed with its number.

    Values have 64 bits. The minima of large sets lie close to 0, so with 32 bits unrelated documents
    would often agree by chance, and a large corpus would become one family.
    """
    low = np.full(COORDINATES, 0xFFFFFFFFFFFFFFFF, np.uint64)
    for part in range(0, len(shingles), 2048):
        low = np.minimum(low, ((shingles[part : part + 2048] ^ _SHIFTS) * _FACTORS).min(axis=1))
    return mix(low ^ _SHIFTS[:, 0]).view(np.int64)


def _signed(texts: DataFrame, kind: str) -> DataFrame:
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, tokens = [], [], []
            for shingles in shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                # Two independent sums name a set; its size is a third.
                sums = [int(shingles.sum()), int(mix(shingles ^ np.uint64(0x5BD1E995)).sum())]
                prints.append(np.array(sums, np.uint64).tobytes() if len(shingles) else None)
                tokens.append(signature(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(tokens, pa.list_(pa.int64()))],
                ["doc", "n_shingles", "print", "tokens"],
            )

    return texts.mapInArrow(signed, f"doc {kind}, n_shingles long, print binary, tokens array<long>")


def _with_sets(rows: DataFrame) -> DataFrame:
    """``rows`` with the sorted ``shingles`` of each document in place of its ``text``."""
    names = [name for name in rows.columns if name != "text"]

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles.tobytes() for shingles in shingle_sets(batch["text"])]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(found, pa.binary())], [*names, "shingles"])

    schema = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in names)
    return rows.mapInArrow(sets, f"{schema}, shingles binary")


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each two sets, by a product of membership matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    # Shingles of one document only never count here, but they do in its size.
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + MATRIX_COLUMNS]))
        member = np.zeros((len(sets), MATRIX_COLUMNS), np.float32)
        member[owner[part], column[part] - low] = 1
        shared += member @ member.T
    return shared


def _links(docs: list, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """A link from each document to the smallest id of its group of similar ones.

    Direct links keep the paths short that are followed when the groups of all blocks are joined.
    """
    shared, sizes = _shared_counts(sets), np.array([len(x) for x in sets], np.float64)
    similar = 100.0 * shared >= percent * (sizes[:, None] + sizes - shared)
    apart = np.ones(len(docs), bool)
    out = []
    for first in range(len(docs)):
        if not apart[first]:
            continue
        apart[first] = False
        group = [first]
        for at in group:
            new = np.flatnonzero(similar[at] & apart)
            apart[new] = False
            group += new.tolist()
        smallest = min(docs[i] for i in group)
        out += [(docs[i], smallest) for i in group if docs[i] != smallest]
    return out


def _compared(sets: DataFrame, places: Column, percent: int) -> DataFrame:
    """Links ``src, dst`` that join all similar documents of a ``family`` that share one of their ``places``."""

    def compared(group: pa.Table) -> pa.Table:
        shingles = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
        links = _links(group["doc"].to_pylist(), shingles, percent)
        kinds = group.schema.field("doc").type
        return pa.table({"src": pa.array([a for a, _ in links], kinds), "dst": pa.array([b for _, b in links], kinds)})

    kind = sets.schema["doc"].dataType.simpleString()
    return (
        sets.select("doc", "shingles", "family", F.explode(places).alias("place"))
        .groupBy("family", "place")
        .applyInArrow(compared, f"src {kind}, dst {kind}")
    )


def _numbers(n: str) -> Column:
    return F.sequence(F.lit(0), F.col(n) - 1)


def _own(n: str) -> Column:
    return F.pmod(F.xxhash64("doc"), F.col(n)).cast("int")


def _groups_within(nodes: DataFrame, texts: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """``node, component`` by the similarity of full sets, from families ``doc, family, blocks``.

    Every document meets its own block and the anchors. Whoever is not in the family's largest
    group after that meets all blocks, so no two similar documents stay apart.
    """
    anchor = F.pmod(F.xxhash64("doc", F.lit("anchor")), F.col("blocks") * BLOCK) < ANCHORS
    places = F.when(anchor, _numbers("blocks")).otherwise(F.array(_own("blocks")))
    groups = connected_components(nodes, _compared(_with_sets(texts.join(families, "doc")), places, percent))

    large = families.where("blocks > 1").join(groups.withColumnRenamed("node", "doc"), "doc")
    sizes = large.groupBy("family", "component").agg(F.count("*").alias("n"))
    apart = checkpointed(
        sizes.groupBy("family")
        .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), (F.sum("n") - F.max("n")).alias("n"))
        .where("n > 0")
        .select("family", "largest", F.ceil(F.col("n") / BLOCK).cast("int").alias("others"))
    )
    if apart.isEmpty():
        return groups
    outside = (F.col("component") != F.col("largest")).alias("outside")
    rows = checkpointed(large.join(apart, "family").select("doc", "family", "blocks", "others", outside)).hint("merge")
    pair = lambda block, other: F.struct(block.alias("block"), other.alias("other"))
    met = F.transform(_numbers("others"), lambda other: pair(_own("blocks"), other))
    meets = F.transform(_numbers("blocks"), lambda block: pair(block, _own("others")))
    places = F.when(F.col("outside"), F.array_union(met, meets)).otherwise(met)
    links = _compared(_with_sets(texts.join(rows, "doc")), places, percent)
    known = groups.select(F.col("node").alias("src"), F.col("component").alias("dst"))
    return connected_components(nodes, known.unionByName(links))


def near_duplicates(docs: DataFrame, percent: int = 85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    Words are runs of visible characters with A-Z as a-z, and a document is its set of distinct
    five-word shingles; one of fewer words is a single shingle. Groups are the connected
    components of all links.

    Returns ``doc_id, n_shingles, component_id`` (the smallest id of the group) and ``kept`` (the
    document with that id). Null, empty and blank texts have no shingles and stay alone. Rows that
    repeat a ``doc_id`` come back as often, each with the size of its own text; rows without an id
    are kept, with no group.
    """
    spark = docs.sparkSession
    small_batches(spark)
    checkpoint_root(spark)
    matches = least_matches(percent)
    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    signed = checkpointed(_signed(texts, kind))
    named = signed.where("print is not null and doc is not null")
    classes = named.groupBy("print", "n_shingles").agg(F.min("doc").alias("first"), F.min_by("tokens", "doc").alias("tokens"))
    classes = checkpointed(classes)

    tokens = classes.select(F.col("first").alias("doc"), F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    # A document that shares fewer tokens than a match needs has no partner.
    linked = checkpointed(
        tokens.join(shared, "token")
        .groupBy("doc")
        .agg(F.array_sort(F.collect_list(F.struct("n", "token"))).alias("by_rarity"))
        .where(F.size("by_rarity") >= matches)
        .select("doc", F.transform("by_rarity", lambda x: x["token"]).alias("tokens"))
    )
    prefix = F.slice("tokens", F.lit(1), F.size("tokens") - matches + 1)
    postings = checkpointed(linked.select(F.col("doc").alias("node"), F.explode(prefix).alias("token")))
    nodes = linked.select(F.col("doc").alias("node"))
    families = connected_components(nodes, star_edges(postings, ["token"])).select(
        F.col("node").alias("doc"), F.col("component").alias("family")
    )
    several = (
        families.groupBy("family").agg(F.count("*").alias("n")).where("n > 1")
        .select("family", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    # The families grow with the corpus: a plan that broadcasts them while they are few would not hold.
    families = checkpointed(families.join(several, "family")).hint("merge")
    groups = _groups_within(nodes, texts, families, percent).withColumnRenamed("node", "first")

    named = classes.select("print", "n_shingles", "first").join(groups, "first", "left")
    component = F.coalesce("component", "first", "doc")
    return (
        signed.select("doc", "n_shingles", "print")
        .join(named, ["print", "n_shingles"], "left")
        .select(
            F.col("doc").alias("doc_id"),
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each group of :func:`near_duplicates`, with all columns: that with the smallest id.

    Rows are told apart even where they share an id or have none.
    """
    rows = numbered(docs)
    found = near_duplicates(rows, percent, ROW).where(~F.col("kept"))
    copies = checkpointed(found.select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group")))
    members = copies.unionByName(copies.select(F.col("group").alias(ROW), "group").distinct())
    # Ids come before none.
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", ROW)
    named = members.join(rows.select(ROW, "doc_id"), ROW)
    first = named.groupBy("group").agg(F.min(order).alias("first")).select(F.col(f"first.{ROW}").alias(ROW))
    gone = members.join(first, ROW, "left_anti").select(ROW)
    return rows.join(gone, ROW, "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each of the ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents"))
