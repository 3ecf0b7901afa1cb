"""Vector search and hard negatives against brute force over small made-up tables."""

import numpy as np
import pytest

from loomworks.llm import hard_negatives as hn
from loomworks.llm import vectors
from loomworks.llm.topk_search import top_k

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, id string, copy string"


@pytest.fixture(scope="module")
def rows():
    """Random unit vectors, many copies of one, ties, short and unusable vectors, columns with clashing names."""
    random = np.random.default_rng(5)
    points = random.normal(size=(300, 40))
    points[100:160] = points[7]
    points = (points / np.linalg.norm(points, axis=1)[:, None]).astype(np.float32)
    found = [(i, points[i].tolist(), int(random.integers(0, 4)), "x", "y", "z") for i in range(300)]
    found += [found[5], found[20]]
    found += [(400, found[1][1][:9], 1, None, None, None), (410, [], 1, None, None, None)]
    bad = [None, [float("nan")] * 40, [float("inf")] * 40, [None] + [0.5] * 39]
    found += [(420 + i, vector, 1, None, None, None) for i, vector in enumerate(bad)]
    return found + [(None, [0.1] * 40, 1, None, None, None), (430, [0.1] * 40, None, None, None, None)]


def usable(rows, scale, labelled=False):
    out = []
    for row in rows:
        known = row[0] is not None and row[1] is not None and all(x is not None and np.isfinite(x) for x in row[1])
        if known and (row[2] is not None or not labelled):
            whole = np.floor(scale * np.pad(np.array(row[1], float), (0, 40 - len(row[1]))))
            out.append((row[0], whole, row[2]))
    return out


def ranked(scored, n):
    return sorted(scored, key=lambda x: (-x[1], x[0]))[:n]


def score(a, b):
    return int(a[1] @ b[1])


@pytest.mark.parametrize("block", [4096, 50])
def test_top_k_equals_brute_force(spark, rows, monkeypatch, block):
    monkeypatch.setattr(vectors, "ROW_BLOCK", block)
    monkeypatch.setattr(vectors, "QUERY_BLOCK", block)
    df = spark.createDataFrame(rows, SCHEMA)
    held = usable(rows, 64)
    want = []
    for query in {x[0]: x for x in held if x[0] % 5 == 0}.values():
        best = ranked([(x[0], score(query, x)) for x in held if x[0] != query[0]], 7)
        want += [(query[0], i, *x) for i, x in enumerate(best, 1)]
    got = [tuple(row) for row in top_k(df, df.where("vec_id % 5 = 0"), k=7).collect()]
    assert sorted(got) == sorted(want)


def test_top_k_of_few_or_no_rows(spark, rows):
    df = spark.createDataFrame(rows[:3], SCHEMA)
    assert top_k(df, df).count() == 6
    assert top_k(df.limit(0), df).count() == top_k(df, df.limit(0)).count() == 0


def test_components_too_large_for_exact_scores_are_refused(spark):
    df = spark.createDataFrame([(1, [1e30]), (2, [1.0])], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="can't be scored exactly"):
        top_k(df, df).collect()


@pytest.mark.parametrize("block", [4096, 50])
def test_hard_negatives_equal_brute_force(spark, rows, monkeypatch, block):
    monkeypatch.setattr(vectors, "ROW_BLOCK", block)
    df = spark.createDataFrame(rows, SCHEMA)
    held = usable(rows, 256, labelled=True)
    want = set()
    for anchor in [x for x in held if x[0] % 10 == 0]:
        scored = [(x[0], score(anchor, x), x[2]) for x in held if x[0] != anchor[0]]
        for positive in ranked([x for x in scored if x[2] == anchor[2]], 5):
            limit = positive[1]
            near = [x for x in scored if x[2] != anchor[2] and 80 * limit <= 100 * x[1] <= 100 * limit]
            want |= {(anchor[0], positive[0], i, x[0], limit, x[1]) for i, x in enumerate(ranked(near, 5), 1)}
    got = [tuple(row) for row in hn.hard_negatives(df, df.where("vec_id % 10 = 0")).collect()]
    assert len(want) > 50 and sorted(got) == sorted(want)


def test_hard_negatives_of_no_rows(spark, rows):
    df = spark.createDataFrame(rows[:3], SCHEMA)
    assert hn.hard_negatives(df.limit(0), df.limit(0)).count() == hn.hard_negatives(df, df.limit(0)).count() == 0


def test_score_bounds_hold_and_are_narrow():
    random = np.random.default_rng(3)
    points = np.floor(256 * random.normal(size=(500, 64)) / 8)
    codes, aligned = hn.encode(points)
    estimate, error = hn.score_bounds(points[:50], codes, aligned)
    exact = points[:50] @ points.T
    assert (np.abs(exact - estimate) <= error).all()
    # An interval covers about a fifth of the range from nought to the score of equal vectors.
    assert np.median(error) < 0.15 * np.median(np.diag(points @ points.T))
