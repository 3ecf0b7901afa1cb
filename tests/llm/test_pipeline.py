"""The cleaning pipeline: each stage on odd documents, and all of them in turn."""

import pytest

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, prose

PASSAGE = prose(40, 77)
NOTICE = "All rights reserved by the weavers of the market"
# Clean pages, an exact and a near copy, a shared notice, a benchmark passage and junk, all made up.
CLEAN = [f"{prose(150, i)}\n{NOTICE}" for i in range(40)]
COPIES = [CLEAN[3], f"{CLEAN[4]} once more"]
LEAK = f"{prose(100, 500)} {PASSAGE} {prose(100, 501)}"
TEXTS = [*CLEAN, *COPIES, LEAK, "buy now " * 60, *ODD_TEXTS]


@pytest.fixture(scope="module")
def folder(spark, scratch):
    path = f"{scratch}/corpus"
    documents(spark, TEXTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(0, PASSAGE), (1, None)], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_takes_odd_rows_and_none(spark, folder, name, stage):
    clash = {c: ["clash"] * len(TEXTS) for c in ("kept", "n_lines", "item_id", "piece", "family", "doc")}
    docs = documents(spark, TEXTS, **clash)
    nameless = docs.limit(3).selectExpr("cast(null as long) doc_id", *docs.columns[1:])
    for rows in (docs, docs.unionByName(docs.limit(5)).unionByName(nameless), docs.limit(0)):
        out = stage(spark, rows, folder)
        if name != "packing":
            assert out.columns == docs.columns
        assert out.count() <= rows.count() or name == "packing"
        assert not out.isEmpty() or rows.isEmpty()


def test_copies_with_four_fifths_in_common_go(spark, folder):
    words = prose(150, 600).split()
    changed = lambda places: " ".join("new" if i in places else word for i, word in enumerate(words))
    # Three changed words leave 131 of 161 shingles in common, four leave 126 of 166.
    texts = [changed(()), changed((30, 60, 90)), prose(150, 601)]
    assert {r.doc_id for r in corpus_pipeline.near_dedup(spark, documents(spark, texts), folder).collect()} == {0, 2}
    texts[1] = changed((30, 60, 90, 120))
    assert corpus_pipeline.near_dedup(spark, documents(spark, texts), folder).count() == 3


def test_rows_are_judged_by_themselves_whatever_their_ids(spark, folder):
    good = [prose(100, i) for i in range(700, 703)]
    cases = [(corpus_pipeline.quality_rules, "buy now " * 60), (corpus_pipeline.near_dedup, good[0]), (corpus_pipeline.decontamination, LEAK)]
    for stage, bad in cases:
        rows = [(1, good[0]), (2, good[1]), (2, bad), (None, good[2]), (None, bad)]
        docs = spark.createDataFrame([(i, text, "en", "web") for i, text in rows], "doc_id long, text string, lang string, source string")
        assert sorted(r.text for r in stage(spark, docs, folder).collect()) == sorted(good), stage.__name__


def test_pipeline_keeps_clean_documents_and_packs_them_whole(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    left = {r.doc_id for r in packed}
    assert len(left & {3, 40}) == len(left & {4, 41}) == 1
    # Of the odd texts, only the long one has enough words.
    assert left - {3, 4, 40, 41} == set(range(40)) - {3, 4} | {len(TEXTS) - 1}
    filled = {}
    for r in packed:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in filled.values():
        ends = [0, *(at + n for at, n in sorted(pieces))]
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048
