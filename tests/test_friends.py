import random

import pytest
from pyspark.sql import functions as F

from kestrel.operators import graph as g
from kestrel.operators.components import NotConvergedError, connected_components
from kestrel.operators.pagerank import pagerank
from kestrel.plans import friends as plans
from kestrel.plans import friends_sql as sql
from tests.oracle import assert_same

# Seven-vertex friend graph used throughout the graph tests.
SMALL = [(1, 2), (1, 3), (1, 4), (2, 3), (2, 5), (3, 4), (3, 5), (3, 6), (3, 7)]


def small_graph(spark):
    return spark.createDataFrame(SMALL, "src long, dst long")


def test_common_friends_small(spark):
    e = small_graph(spark)
    pairs = {(r.a, r.b): r.n for r in g.common_friends_pairs(e).collect()}
    assert len(pairs) == 19 and (3, 6) not in pairs and (3, 7) not in pairs
    assert all(pairs[p] == 2 for p in [(1, 3), (1, 5), (2, 3), (2, 4)])
    assert sum(1 for v in pairs.values() if v == 1) == 15
    assert g.two_hop_paths(e).count() == 46
    assert g.common_friends_ordered(e).count() == 38
    of1 = {r.c: r.n for r in g.common_friends_of(e, 1).collect()}
    assert of1 == {1: 3, 2: 1, 3: 2, 4: 1, 5: 2, 6: 1, 7: 1}


def test_triangles_small(spark):
    e = small_graph(spark)
    assert sorted(tuple(r) for r in g.list_triangles(e).collect()) == [(1, 2, 3), (1, 3, 4), (2, 3, 5)]
    per = {r.id: r.n for r in g.triangle_membership(g.list_triangles(e)).collect()}
    assert per == {1: 2, 2: 2, 3: 3, 4: 1, 5: 1}


def test_wedge_salting_changes_nothing(spark):
    # Made-up star with a hub of degree 300 plus a ring, so the hub is split into salt buckets.
    edges = [(0, i) for i in range(1, 301)] + [(i, i + 1) for i in range(1, 300)]
    e = spark.createDataFrame(edges, "src long, dst long")
    salted = g.wedges(e, block=25).groupBy("a", "c").count()
    plain = g.wedges(e, block=10_000).groupBy("a", "c").count()
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain).isEmpty()


def test_components_small(spark):
    v = spark.range(1, 8).select(F.col("id"))
    e = spark.createDataFrame([(1, 2), (1, 4), (3, 5), (3, 6), (3, 7)], "src long, dst long")
    labels = {r.id: r.component for r in connected_components(v, e).collect()}
    assert labels == {1: 1, 2: 1, 4: 1, 3: 3, 5: 3, 6: 3, 7: 3}
    ranks = {r.id: round(r.rank, 6) for r in pagerank(v, e, 0.2, 5).collect()}
    assert ranks == {1: 0.2, 3: 0.2, 2: 0.28, 4: 0.28, 5: 0.253333, 6: 0.253333, 7: 0.253333}


def test_components_long_path_and_round_limit(spark):
    n = 200
    v = spark.range(0, n).select("id")
    e = spark.createDataFrame([(i, i + 1) for i in range(n - 1)], "src long, dst long")
    assert {r.component for r in connected_components(v, e).collect()} == {0}
    with pytest.raises(NotConvergedError):
        connected_components(v, e, max_rounds=1)


def test_string_ids_use_string_order(spark):
    v = spark.createDataFrame([("9",), ("10",), ("5",)], "id string")
    e = spark.createDataFrame([("9", "10")], "src string, dst string")
    labels = {r.id: r.component for r in connected_components(v, e).collect()}
    assert labels == {"9": "10", "10": "10", "5": "5"}


@pytest.mark.parametrize("name", [
    "load_friend_graph", "canonical_friend_edges", "symmetric_friend_edges", "friend_adjacency",
    "friend_edges_with_members", "two_hop_paths", "common_friends_of", "common_friends_ordered",
    "common_friends_pairs", "friend_suggestions", "list_triangles", "match_triangles",
    "triangle_membership", "triangle_count", "approx_triangle_total", "min_neighbor",
    "friend_components", "friend_pagerank", "friends_in_university", "friend_degree_tail",
    "friend_clustering_coefficient",
])
def test_friend_query_matches_sql(spark, odd, name):
    assert_same(getattr(plans, name)(spark, odd), odd, getattr(sql, f"{name.upper()}_SQL"))


def test_clustering_small(spark):
    e = small_graph(spark)
    got = {r.id: r.coefficient for r in g.clustering_coefficient(e, g.list_triangles(e)).collect()}
    assert got[1] == 2 / 3 and got[3] == 3 / 15 and got[6] is None


def test_hot_paths_change_nothing(spark, monkeypatch):
    # Made-up hub graph: with a tiny threshold every vertex takes the broadcast path.
    from kestrel.operators import relational
    edges = [(0, i) for i in range(1, 60)] + [(i, i + 1) for i in range(1, 59)] + [(5, 9), (7, 30)]
    e = spark.createDataFrame(edges, "src long, dst long")
    v = spark.range(0, 60).select("id")
    before_tri = sorted(tuple(r) for r in g.list_triangles(e).collect())
    before_pr = {r.id: round(r.rank, 9) for r in pagerank(v, e).collect()}
    real = relational.hot_keys
    monkeypatch.setattr(g, "hot_keys", lambda c, k, n, **kw: real(c, k, n, min_count=1, max_keys=10**9))
    import kestrel.operators.pagerank as pr
    monkeypatch.setattr(pr, "hot_keys", lambda c, k, n, **kw: real(c, k, n, min_count=1, max_keys=10**9))
    assert sorted(tuple(r) for r in g.list_triangles(e).collect()) == before_tri
    assert {r.id: round(r.rank, 9) for r in pr.pagerank(v, e).collect()} == before_pr


def test_components_hub(spark):
    # Made-up graph: a hub joined to every vertex of a chain, plus a separate chain.
    import kestrel.operators.components as cc
    edges = [(100, i) for i in range(1, 40)] + [(i, i + 1) for i in range(1, 39)] + [(200, 201), (201, 202)]
    e = spark.createDataFrame(edges, "src long, dst long")
    v = spark.createDataFrame([(x,) for x in list(range(1, 40)) + [100, 200, 201, 202, 300]], "id long")
    labels = {r.id: r.component for r in cc.connected_components(v, e).collect()}
    assert {labels[x] for x in list(range(1, 40)) + [100]} == {1}
    assert {labels[x] for x in (200, 201, 202)} == {200} and labels[300] == 300


def test_members_in_no_triangle_can_have_null(spark, sf001):
    zero = {r.id: r.n for r in plans.triangle_count(spark, sf001).collect()}
    null = {r.id: r.n for r in plans.triangle_count(spark, sf001, absent=None).collect()}
    assert 0 in zero.values() and null == {i: n or None for i, n in zero.items()}


def test_pairs_are_counted_by_as_many_tasks_as_their_number_needs(spark, monkeypatch):
    # Made-up star: 200 edges, but 19 900 pairs with a common friend.
    monkeypatch.setattr(g, "PAIRS_PER_TASK", 500, raising=False)
    star = spark.range(1, 201).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    sizes = [r["count"] for r in g.common_friends_pairs(star).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 19_900 and max(sizes) < 1_000


def test_suggestions_form_no_pairs_through_hubs(spark, monkeypatch):
    # Made-up graph: twelve hubs, some linked, over a sparse random graph.
    rng = random.Random(3)
    edges = {(rng.randrange(12), rng.randrange(12, 300)) for _ in range(900)} | {(0, 1), (1, 5), (2, 3)}
    edges |= {tuple(sorted(rng.sample(range(12, 300), 2))) for _ in range(250)}
    near = {i: set() for i in range(300)}
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    want = []
    for a in near:
        common = [(-len(near[a] & near[c]), c) for c in near if c != a and c not in near[a] and near[a] & near[c]]
        want += [(a, i + 1, c, -n) for i, (n, c) in enumerate(sorted(common)[:5])]
    middles = []
    real = g.neighbour_pairs
    monkeypatch.setattr(g, "neighbour_pairs", lambda sym, block: middles.append(sym) or real(sym, block), raising=False)
    got = g.friend_suggestions(spark.createDataFrame(sorted(edges), "src long, dst long"), 5, block=20)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert middles[0].where("src < 12").select("src").distinct().count() == 12 - g.HUBS
