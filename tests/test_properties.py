"""Operators against brute-force versions on small random inputs."""

import math
from collections import defaultdict
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.operators import calls as ops
from kestrel.operators import graph as g
from kestrel.operators.components import connected_components

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
small_edges = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=0, max_size=40)


def union_find(n_vertices, edges):
    parent = list(range(n_vertices))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in range(n_vertices):
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


@SETTINGS
@given(small_edges)
def test_components_match_union_find(spark, edges):
    v = spark.range(0, 13).select("id")
    e = spark.createDataFrame(edges or [(0, 0)], "src long, dst long")
    got = {r.id: r.component for r in connected_components(v, e).collect()}
    assert got == union_find(13, edges)


@SETTINGS
@given(small_edges)
def test_triangles_match_brute_force(spark, edges):
    und = {(min(a, b), max(a, b)) for a, b in edges if a != b}
    want = sorted(t for t in combinations(range(13), 3)
                  if {(t[0], t[1]), (t[0], t[2]), (t[1], t[2])} <= und)
    canonical = spark.createDataFrame(sorted(und) or [(0, 1)], "src long, dst long")
    if not und:
        canonical = canonical.where("src < 0")
    got = sorted(tuple(r) for r in g.list_triangles(canonical).collect())
    assert got == want
    per = {r.id: r.n for r in g.triangle_membership(g.list_triangles(canonical)).collect()}
    assert sum(per.values()) == 3 * len(want)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7)), min_size=1, max_size=60))
def test_callee_links_match_per_caller_count(spark, pairs):
    rows = [(i, f"{a:02d}", f"{b:02d}") for i, (a, b) in enumerate(pairs)]
    calls = spark.createDataFrame(rows, "serv_id long, calling_nbr string, called_nbr string")
    got = {r.id: r.links for r in ops.callee_links(calls).collect()}
    want = {}
    for a in {r[1] for r in rows}:
        callees = {r[2] for r in rows if r[1] == a}
        want[a] = sum(1 for r in rows if r[1] in callees and r[2] in callees)
    assert got == want


def test_repartitioning_changes_nothing(spark):
    pairs = [(i % 17, (i * 7) % 23) for i in range(400)]
    rows = [(i, str(a), str(b)) for i, (a, b) in enumerate(pairs)]
    calls = spark.createDataFrame(rows, "serv_id long, calling_nbr string, called_nbr string")
    a = ops.caller_score(calls)
    b = ops.caller_score(calls.repartition(13, "called_nbr"))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_callee_links_with_a_busy_number(spark):
    # Made-up calls: number 00 calls and is called by 150 others, who also call each other in a ring.
    rows, k = [], 0
    for i in range(1, 151):
        for a, b in [("00", f"{i:03d}"), (f"{i:03d}", "00"), (f"{i:03d}", f"{i % 150 + 1:03d}")]:
            rows.append((k, a, b))
            k += 1
    rows.append((k, "00", "00"))
    calls = spark.createDataFrame(rows, "serv_id long, calling_nbr string, called_nbr string")
    got = {r.id: r.links for r in ops.callee_links(calls).collect()}
    out = defaultdict(set)
    for _, a, b in rows:
        out[a].add(b)
    want = {a: sum(1 for _, x, y in rows if x in out[a] and y in out[a]) for a in out}
    assert got == want
    assert got["00"] == len(rows)


@SETTINGS
@given(small_edges)
def test_pagerank_matches_plain_iteration(spark, edges):
    from kestrel.operators.pagerank import pagerank

    pairs = sorted(set(edges))
    v = spark.range(0, 13).select("id")
    e = spark.createDataFrame(pairs or [(0, 0)], "src long, dst long")
    if not pairs:
        e = e.where("src < 0")
    out = defaultdict(int)
    for a, _ in pairs:
        out[a] += 1
    rank = {x: 1.0 for x in range(13)}
    for _ in range(5):
        nxt = {x: 0.0 for x in range(13)}
        for a, b in pairs:
            nxt[b] += rank[a] / out[a]
        rank = {x: 0.2 + 0.8 * s for x, s in nxt.items()}
    got = {r.id: r.rank for r in pagerank(v, e).collect()}
    assert all(abs(got[x] - rank[x]) < 1e-9 for x in range(13))


@SETTINGS
@given(small_edges)
def test_common_friend_pairs_match_brute_force(spark, edges):
    und = {(min(a, b), max(a, b)) for a, b in edges if a != b}
    nbrs = defaultdict(set)
    for a, b in und:
        nbrs[a].add(b)
        nbrs[b].add(a)
    want = {(a, c): len(nbrs[a] & nbrs[c]) for a, c in combinations(range(13), 2) if nbrs[a] & nbrs[c]}
    canonical = spark.createDataFrame(sorted(und) or [(0, 1)], "src long, dst long")
    if not und:
        canonical = canonical.where("src < 0")
    got = {(r.a, r.b): r.n for r in g.common_friends_pairs(canonical).collect()}
    assert got == want


@SETTINGS
@given(st.lists(st.integers(1, 60), min_size=1, max_size=30))
def test_degree_tail_matches_counting(spark, counts):
    made = spark.createDataFrame([(str(i), n) for i, n in enumerate(counts)], "id string, n long")
    got = {r.t: r.callers for r in ops.degree_tail(made, step=7, stop=50).collect()}
    assert got == {t: sum(1 for n in counts if n > t) for t in range(0, 50, 7)}


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 40), st.floats(0, 100, allow_nan=False)), min_size=1, max_size=30,
                unique_by=lambda r: r[0]))
def test_daily_return_matches_previous_calendar_day(spark, days):
    import datetime as dt

    from kestrel.operators import timeseries as ts

    start = dt.date(2014, 2, 20)
    rows = [("S", start + dt.timedelta(days=d), c) for d, c in days]
    prices = spark.createDataFrame(rows, "symbol string, date date, close double")
    by_day = {start + dt.timedelta(days=d): c for d, c in days}
    want = {}
    for day, c in by_day.items():
        prev = by_day.get(day - dt.timedelta(days=1))
        if prev is not None:
            want[day] = None if prev == 0 else (c / prev - 1) * 100
    got = {r.date: r.return_pct for r in ts.daily_return(prices).collect()}
    assert got.keys() == want.keys()
    # Closes near zero give infinite returns, which are equal but have no difference.
    assert all(got[k] == want[k] or math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-9) for k in want)
