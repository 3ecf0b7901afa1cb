"""The conversation trie against a dictionary of all beginnings."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from loomworks.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, prefix string, depth int"


def turn_order(row):
    digest = hashlib.md5(f"{len(row[2] or '')} {row[2] or ''}{row[3] or ''}".encode()).digest()
    return row[1] is not None, row[1] or 0, digest


def brute_force(rows, turnless=()):
    turns = defaultdict(list)
    for row in sorted((r for r in rows if r[0] is not None), key=turn_order):
        turns[row[0]].append((row[2] or "", row[3] or ""))
    paths = {conv: tuple(path) for conv, path in turns.items()} | {conv: () for conv in turnless}
    members = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, saved = Counter(path[:-1] for path in members if path), Counter(), Counter()
    for path, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(convs) - 1) * words
            leaves[path[:depth]] += children[path] == 0
    out = []
    for path, convs in members.items():
        ending = ",".join(str(conv) for conv in convs if paths[conv] == path)
        parent = members[path[:-1]][0] if path else None
        out.append((convs[0], len(path), parent, len(convs), children[path], leaves[path], saved[path], hashlib.sha256(ending.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up turns: shared beginnings, a conversation of 150 turns, copies, nulls, repeated rows and turn numbers."""
    out = [(1, i, "user", f"long {i % 3}", None, None) for i in range(150)]
    for conv in range(2, 40):
        out += [(conv, i, "user" if i % 2 else None, f"a b c {conv % (i + 1)}", "x", 1) for i in range(conv % 6)]
    out += [(conv, 0, "user", "the same", None, None) for conv in range(100, 160)]
    out += [(200, None, "user", "first", None, None), (200, 0, "user", None, None, None), (200, 0, "user", "", None, None)]
    return out + [out[3], (None, 0, "user", "nobody's", None, None)]


@pytest.mark.parametrize("block", [trie.ARC_BLOCK, 8])
def test_nodes_equal_brute_force(spark, rows, monkeypatch, block):
    monkeypatch.setattr(trie.sums_to_the_end, "__defaults__", (block,))
    monkeypatch.setattr(trie, "PIECE", 20)
    turnless = [500, 501]
    everyone = spark.createDataFrame([(r[0],) for r in rows] + [(i,) for i in turnless], "conv_id long")
    got = trie.trie_digests(spark.createDataFrame(rows, SCHEMA).repartition(6), everyone).collect()
    assert sorted((tuple(row)[:8] for row in got), key=str) == brute_force(rows, turnless)
    # A node's places in the tour enclose those of its subtree.
    assert sorted(place for row in got for place in row[8:]) == list(range(1, 2 * len(got) + 1))
    root = next(row for row in got if row.depth == 0)
    assert (root.entered, root.left) == (1, 2 * len(got))


def test_empty_and_turnless(spark, rows):
    none = spark.createDataFrame([], SCHEMA)
    assert trie.trie_digests(none).count() == 0
    alone = trie.trie_digests(none, spark.createDataFrame([(3,), (2,)], "conv_id long")).collect()
    assert [tuple(row)[:8] for row in alone] == brute_force([], [2, 3])


def test_positions_do_not_depend_on_partitions(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    one, many = (sorted(map(tuple, trie.ordered_turns(df.repartition(n)).collect()), key=str) for n in (1, 7))
    assert one == many
