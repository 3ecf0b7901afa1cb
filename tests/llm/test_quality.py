"""Quality rules and scores, even shards, and benchmark passages."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from loomworks.llm.decontaminate import align, drop_contaminated, find_passages
from loomworks.llm.quality_model import isotonic, score_documents
from loomworks.llm.quality_rules import drop_rejected, judge_documents
from loomworks.llm.sharding import assign_shards
from tests.llm.rows import ODD_TEXTS, documents, prose


def junk(seed):
    return " ".join(f"{w}{'#*$%'[seed % 4] * 3}" for w in prose(80, seed).split())


def test_junk_goes_and_clean_documents_stay(spark):
    clean = [prose(60 + i % 50, i) for i in range(300)]
    texts = clean + [junk(i) for i in range(30)] + ["buy now " * 60] + ODD_TEXTS[:10]
    got = {r.doc_id: r for r in judge_documents(documents(spark, texts, kept=["clash"] * len(texts)).drop("kept")).collect()}
    assert len(got) == len(texts)
    assert all(got[i].kept for i in range(300))
    assert not any(got[i].kept for i in range(300, len(texts)))
    assert got[330].base_failed and not got[300].base_failed
    assert {r.doc_id for r in drop_rejected(documents(spark, texts)).collect()} == set(range(300))


def test_texts_full_of_bars_go_and_a_small_table_stays(spark):
    clean = [prose(60 + i % 50, i) for i in range(300)]
    barred = [re.sub(r"(\S+ \S+) ", r"\1 | ", prose(80, i)) for i in range(30)]
    table = f"{prose(150, 400)}\n| {prose(1, 401)} | {prose(1, 402)} |\n| {prose(1, 403)} | {prose(1, 404)} |"
    kept = {r.doc_id for r in drop_rejected(documents(spark, [*clean, table, *barred])).collect()}
    assert kept == set(range(301))


def test_limits_change_smoothly_as_a_group_grows(spark):
    texts = [prose(60 + i % 50, i) for i in range(400)]

    def distance(small: int) -> float:
        docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") < small, "small").otherwise("large"))
        return judge_documents(docs).where("doc_id = 0").first().distance

    found = [distance(n) for n in (1, 2, 199, 200)]
    assert np.isclose(found[0], found[1], rtol=0.1) and np.isclose(found[2], found[3], rtol=0.1)


def test_rules_on_no_rows(spark):
    assert judge_documents(documents(spark, [])).collect() == []


def test_scores_tell_held_out_junk_from_prose(spark):
    texts = [junk(i) if i % 4 == 0 else prose(40 + i % 90, i) for i in range(400)] + ODD_TEXTS
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("label"))
    got = score_documents(docs, labels, F.col("doc_id") % 5 == 3).collect()
    assert len(got) == len(texts) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 400]
    assert np.mean([r.predicted == (r.doc_id % 4 != 0) for r in held]) > 0.97


def test_scores_without_labels_are_even(spark):
    got = score_documents(documents(spark, ["a b", None]), spark.createDataFrame([], "doc_id long, label int"), F.lit(False))
    assert [r.score for r in got.collect()] == [0.5, 0.5]


def test_isotonic_rates_never_fall():
    rates = isotonic(np.array([0, 3, 1, 2, 5]), np.array([4, 4, 4, 4, 5]))
    assert rates.tolist() == [0, 0.5, 0.5, 0.5, 1]


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    texts = [prose(random.Random(i).randrange(1, 200), i % 1500) for i in range(2000)] + ["copy of a page"] * 40 + ODD_TEXTS[:10]
    rows = assign_shards(documents(spark, texts), 6).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shards = [[r for r in rows if r.shard == shard] for shard in range(6)]
    sizes = [sum(r.size for r in s) for s in shards]
    assert max(sizes) - min(sizes) < 0.01 * max(sizes)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards)
    assert len({r.shard for r in rows if texts[r.doc_id] == "copy of a page"}) == 1
    assert assign_shards(documents(spark, []), 6).collect() == []


def test_passages_are_found_with_edits_and_clean_documents_stay(spark):
    passages = [prose(n, 900 + n) for n in (12, 30, 60)]
    benchmark = spark.createDataFrame([(i, p) for i, p in enumerate(passages)] + [(3, None), (4, "short"), (5, "")], "item_id int, text string")
    edited = passages[1][:50] + "XY" + passages[1][53:100] + passages[1][101:]
    texts = [
        f"{prose(300, 1)} {passages[0]} {prose(20, 2)}",
        f"{edited} {prose(50, 3)}",
        passages[2].upper().replace(" ", "\n"),
        prose(3000, 4),
        "the the the " * 500,
        passages[2][: len(passages[2]) // 2],
        *ODD_TEXTS,
    ]
    docs = documents(spark, texts, item_id=["clash"] * len(texts))
    found = {(r.doc_id, r.item_id): r.edits for r in find_passages(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2)}
    assert found[0, 0] == found[2, 2] == 0 < found[1, 1] <= 4
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == set(range(3, len(texts)))


def test_long_passages_may_have_more_edits_and_short_ones_none(spark):
    long, short = prose(900, 910), "weaver of the last lamp"
    places = range(40, len(long) - 40, 50)
    dropped = "".join(c for i, c in enumerate(long) if i not in places)
    benchmark = spark.createDataFrame([(0, long), (1, short), (2, "q7z"), (3, " \n")], "item_id int, text string")
    texts = [f"{prose(50, 1)} {dropped} {prose(50, 2)}", f"{prose(50, 3)} {short}.", short.replace("last", "lost"), "a Q7Z b", "q7", "z"]
    found = {(r.doc_id, r.item_id): (r.edits, r.end) for r in find_passages(documents(spark, texts), benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (3, 2)}
    assert 31 < found[0, 0][0] <= len(places) and found[3, 2] == (0, 5)


def test_banded_alignment_matches_the_full_table():
    rng = random.Random(5)
    for _ in range(200):
        a = bytes(rng.choice(b"abc") for _ in range(12))
        b = bytes(rng.choice(b"abc") for _ in range(rng.randrange(8, 30)))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            above, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(above[j - 1] + (x != y), above[j] + 1, row[-1] + 1))
        got = align(a, b, 3)
        assert (got[0] if got else None) == (min(row) if min(row) <= 3 else None)
