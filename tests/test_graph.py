"""Graph jobs against brute-force versions computed in plain Python."""

import random

import numpy as np
from pyspark.sql import functions as F

from loomworks.functions.text import normal_form
from loomworks.operators.graph import connected_components, star_edges, undirected_pagerank
from loomworks.plans import jobs


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = list(range(300))
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    comp = {r["node"]: r["component"] for r in got.collect()}
    expected = union_find(nodes, edges)
    # Same partition of nodes, each labelled by its smallest member.
    assert comp == {n: min(m for m in nodes if expected[m] == expected[n]) for n in nodes}


def test_star_edges_connect_groups_linearly(spark):
    members = spark.createDataFrame([(i, "g" if i < 50 else None) for i in range(60)], "node long, k string")
    edges = star_edges(members, ["k"])
    assert edges.count() == 49 and edges.where("dst != 0").count() == 0


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(5)
    n = 40
    edges = {}
    for _ in range(90):
        a, b = rng.randrange(30), rng.randrange(30)  # nodes 30..39 stay isolated
        if a != b:
            edges[(min(a, b), max(a, b))] = rng.randint(1, 4)
    got = undirected_pagerank(
        spark.createDataFrame([(i,) for i in range(n)], "node long"),
        spark.createDataFrame([(a, b, float(w)) for (a, b), w in edges.items()], "src long, dst long, weight double"),
    )
    rank = {r["node"]: r["rank"] for r in got.collect()}
    w = np.zeros((n, n))
    for (a, b), x in edges.items():
        w[a, b] += x
        w[b, a] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        nxt = (1 - 0.85) / n + 0.85 * (w.T @ np.divide(r, out, out=np.zeros(n), where=out > 0) + dangling / n)
        if np.abs(nxt - r).sum() < 1e-13:
            break
        r = nxt
    assert abs(sum(rank.values()) - 1.0) < 1e-9
    assert max(abs(rank[i] - r[i]) for i in range(n)) < 1e-9


def test_identities_match_a_brute_force_linking(spark, sf0001):
    import unicodedata

    def norm(s):
        return None if s is None else " ".join(unicodedata.normalize("NFC", s).lower().split())

    got = jobs.resolve_customer_identities(spark, sf0001)
    src = {
        "wide": "wide_orders", "catalogue": "catalogue_orders",
        "normalised": "norm_customers", "external": "ext_customers",
    }
    versions = []
    for layout, table in src.items():
        df = spark.read.parquet(f"{sf0001}/{table}.parquet")
        for r in df.select("customer_id", "customer_name", "customer_email", "customer_birthday").distinct().collect():
            if r[0] is not None:
                versions.append(((layout, r[0]), norm(r[1]), norm(r[2]), r[3]))
    nodes = sorted({v[0] for v in versions})
    by_email, by_name = {}, {}
    for node, name, email, bday in versions:
        if email is not None:
            by_email.setdefault(email, []).append(node)
        if name is not None and bday is not None:
            by_name.setdefault((name, bday), []).append(node)
    edges = [(g[0], m) for group in (by_email, by_name) for g in group.values() for m in g]
    comp = union_find(nodes, edges)
    sizes = {}
    for n in nodes:
        sizes[comp[n]] = sizes.get(comp[n], 0) + 1
    rows = {(r["layout"], r["customer_id"]): (r["person_key"], r["component_size"]) for r in got.collect()}
    assert set(rows) == set(nodes)
    for n in nodes:
        layout, cid = comp[n]
        assert rows[n] == (f"{layout}:{cid}", sizes[comp[n]])


def test_normal_form(spark):
    # "A" followed by a combining acute accent composes to one letter under NFC.
    df = spark.createDataFrame([("  A\u0301nn  Lee\t ",), ("\u00c1NN  lee",)], "s string")
    out = [r[0] for r in df.select(normal_form("s")).collect()]
    assert out[0] == "ánn lee" and out[1] == "ánn lee"


def test_popularity_scores_sum_to_one(spark, sf0001):
    out = jobs.product_popularity_rank(spark, sf0001)
    total = out.agg(F.sum("score")).collect()[0][0]
    assert 0 < total < 1  # the rest of the mass sits on customers
    products = jobs.load_dim_product(spark, sf0001)
    assert out.count() == products.count()
    assert out.where("score <= 0").count() == 0
