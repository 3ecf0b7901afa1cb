"""Line and near-duplicate removal against brute force."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomworks.llm.line_dedup import drop_repeated_lines
from loomworks.llm.near_dedup import drop_near_duplicates, least_matches, near_duplicates, signature
from tests.llm.rows import ODD_TEXTS, documents, prose


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def lines_that_stay(docs):
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(doc)
    gone = lambda doc, line: len(holders.get(key(line), ())) >= 3 and max(holders[key(line)]) != doc
    return {doc: "\n".join(x for x in (text or "").split("\n") if not gone(doc, x)) for doc, text in docs}


def test_repeated_lines_stay_in_the_last_document_only(spark):
    shared = ["Sign up for our newsletter today", "  SIGN UP for our newsletter today\t", "Ünïcode line of twenty cp", "short"]
    texts = [f"{prose(8, i)}\n{shared[i % 4]}\n{shared[(i + 1) % 4]}\n{shared[i % 4]}" for i in range(12)] + ODD_TEXTS
    docs = documents(spark, texts, n_lines=["clash"] * len(texts))
    got = drop_repeated_lines(docs).collect()
    expected = lines_that_stay(list(enumerate(texts)))
    assert {r.doc_id: r.text or "" for r in got} == expected
    assert all(r.n_lines == (texts[r.doc_id] or "").count("\n") + 1 for r in got)
    assert sum(r.n_dropped for r in got) > 10


def test_line_dedup_of_no_rows_and_repeated_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
    docs = documents(spark, ["the very same line in here"] * 2)
    twice = docs.unionByName(docs)
    assert {r.text for r in drop_repeated_lines(twice).collect()} == {"the very same line in here"}


def test_line_dedup_of_a_null_text_that_shares_its_id(spark):
    line = "this line stands in all of them"
    rows = [(1, line), (1, None), (2, line), (3, line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_lines", F.lit(77))
    got = drop_repeated_lines(docs, counts=False).collect()
    assert sorted(got, key=str) == sorted([(1, "", 77), (1, None, 77), (2, "", 77), (3, line, 77)], key=str)


def groups(docs, percent):
    sets = {}
    for doc, text in docs:
        words = [w for w in re.split("[\x20\x09-\x0d]+", ascii_lower(text or "")) if w]
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    label = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = sorted((label[a], label[b]))[::-1]
                label = {doc: new if at == old else at for doc, at in label.items()}
    return {doc: (len(sets[doc]), label[doc]) for doc in sets}


@pytest.mark.parametrize("anchors", [0, 2])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, anchors):
    monkeypatch.setattr("loomworks.llm.near_dedup.BLOCK", 8)  # so that families fill several blocks
    monkeypatch.setattr("loomworks.llm.near_dedup.ANCHORS", anchors)
    texts = list(ODD_TEXTS)
    for seed in range(12):
        words = prose(120, seed).split()
        texts.append(" ".join(words))
        for copy in range(seed * 2):
            changed = words.copy()
            for at in range(copy % 7):
                changed[(copy * 13 + at * 29) % 120] = f"new{copy}x{at}"
            texts.append(" ".join(changed).upper() if copy % 3 else " ".join(changed))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == groups(list(enumerate(texts)), 85)
    kept = {r.doc_id for r in drop_near_duplicates(documents(spark, texts, kept=["clash"] * len(texts))).collect()}
    assert kept == {group for _, group in got.values()}


def test_fewer_matches_are_asked_of_less_similar_sets():
    assert [least_matches(percent) for percent in (100, 85, 80, 50, 10)] == [32, 18, 15, 5, 1]


def test_near_dedup_of_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_signatures_of_large_unrelated_sets_never_agree():
    random = np.random.default_rng(2)
    tokens = np.concatenate([signature(random.integers(0, 1 << 64, 20_000, np.uint64)) for _ in range(2_000)])
    assert len(np.unique(tokens)) == len(tokens)
