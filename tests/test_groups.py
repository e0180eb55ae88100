"""Groups, distances and backbones of graphs, and similar sets, against brute-force versions."""

import random
from collections import defaultdict
from itertools import combinations

from kestrel.operators import similar
from kestrel.operators.forest import strongest_links
from kestrel.operators.traversal import hops_from, mutual_reach
from kestrel.plans import calls, friends
from tests.oracle import duck
from tests.test_properties import union_find


def side_by_side(graphs):
    """All graphs in one, each with ids of its own, so that a job runs once for all."""
    return [(100 * i + a, 100 * i + b) for i, edges in enumerate(graphs) for a, b in edges]


def random_graphs(seed, vertices, most):
    rng = random.Random(seed)
    return [[(rng.randrange(vertices), rng.randrange(vertices)) for _ in range(rng.randint(1, most))] for _ in range(20)]


def undirected(edges):
    return {(min(e), max(e)) for e in edges if e[0] != e[1]}


def groups_of(edges):
    """(id, smallest id of its group) of every vertex with an edge."""
    ids = sorted({v for e in edges for v in e})
    found = union_find(len(ids), [(ids.index(a), ids.index(b)) for a, b in edges])
    return {v: ids[found[i]] for i, v in enumerate(ids)}


def tight(edges):
    core = undirected(edges)
    while True:
        near = defaultdict(set)
        for a, b in core:
            near[a].add(b)
            near[b].add(a)
        kept = {(a, b) for a, b in core if len(near[a] & near[b]) >= 2}
        if kept == core:
            return {(v, group, len(near[v])) for v, group in groups_of(core).items()}
        core = kept


# Two circles of four, and a strip of triangles on one of them that unravels from its free end.
CASCADE = [*combinations(range(4), 2), *combinations(range(20, 24), 2), (3, 4), (2, 4), (4, 5), (3, 5), (5, 6), (4, 6), (6, 7), (5, 7)]


def distances(ids, edges, landmarks):
    near = defaultdict(set)
    for a, b in undirected(edges):
        near[a].add(b)
        near[b].add(a)
    found = set()
    for start in set(landmarks) & set(ids):
        seen, level, n = {start}, {start}, 0
        while level:
            found |= {(v, start, n) for v in level}
            level = {w for v in level for w in near[v]} - seen
            seen |= level
            n += 1
    return found


def test_hops(spark):
    edges = side_by_side([[(i, i + 1) for i in range(25)], *random_graphs(2, 12, 20)])
    e = spark.createDataFrame(sorted(undirected(edges)), "src long, dst long")
    landmarks = [*range(0, 2000, 100), 3, 9999]
    got = [tuple(r) for r in hops_from(spark.range(3000), e, landmarks).collect()]
    assert len(got) == len(set(got)) and set(got) == distances(range(3000), edges, landmarks)


def mutual(ids, edges):
    reach, changed = {v: {v} for v in ids}, True
    while changed:
        changed = False
        for a, b in edges:
            changed |= not reach[b] <= reach[a]
            reach[a] |= reach[b]
    return {v: min(w for w in reach[v] if v in reach[w]) for v in ids}


# A ring of three that leads to a ring of two, which leads to a chain.
RINGS = [(2, 0), (0, 1), (1, 2), (1, 4), (4, 3), (3, 4), (3, 5), (5, 6), (6, 7), (7, 7)]


def test_mutual_reach(spark):
    edges = side_by_side([RINGS, [(i, (i + 1) % 11) for i in range(11)], *random_graphs(3, 11, 25)])
    e = spark.createDataFrame(edges, "src long, dst long")
    assert {r.id: r.group_id for r in mutual_reach(spark.range(2300), e).collect()} == mutual(range(2300), edges)


def kruskal(links):
    """The links that union-find keeps, from the strongest on."""
    parent, kept = {}, set()

    def top(v):
        while v in parent:
            v = parent[v]
        return v

    for a, b, n in sorted(links, key=lambda x: (-x[2], x[0], x[1])):
        if top(a) != top(b):
            parent[top(a)] = top(b)
            kept.add((a, b, n))
    return kept


def test_strongest_links(spark):
    rng = random.Random(4)
    links = [(a, b, rng.randint(1, 4)) for a, b in sorted(undirected(side_by_side(random_graphs(4, 12, 40))))]
    got = [tuple(r) for r in strongest_links(spark.createDataFrame(links, "a long, b long, n long")).collect()]
    assert len(got) == len(set(got)) and set(got) == kruskal(links)
    assert strongest_links(spark.createDataFrame([], "a long, b long, n long")).collect() == []


def test_strongest_links_take_few_jobs(spark):
    # One chain whose links get stronger along the way, so that all choices follow each other.
    links = [(i, i + 1, i) for i in range(64)]
    spark.sparkContext.setJobGroup("chain", "strongest links of a chain")
    try:
        assert {tuple(r) for r in strongest_links(spark.createDataFrame(links, "a long, b long, n long")).collect()} == set(links)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= 40


def similar_pairs(sets, threshold, least):
    found = set()
    for a, b in combinations(sorted(k for k, v in sets.items() if len(v) >= least), 2):
        common = len(sets[a] & sets[b])
        if common / len(sets[a] | sets[b]) >= threshold:
            found.add((a, b, common, common / len(sets[a] | sets[b])))
    return found


def test_similar_sets(spark):
    rng = random.Random(5)
    # Ten items of which three are common are just similar enough.
    sets = {0: {1, 2, 3, 4, 5, 6}, 1: {1, 2, 3, 7, 8, 9, 10}, 2: {1, 2, 3}, 3: {1, 2}}
    sets |= {i: {0} | {min(int(rng.expovariate(0.1)), 60) for _ in range(rng.randint(0, 12))} for i in range(4, 120)}
    pairs = spark.createDataFrame([(k, x) for k, v in sets.items() for x in v], "id long, item long")
    want = similar_pairs(sets, 0.3, 3)
    assert (0, 1, 3, 0.3) in want
    assert {tuple(r) for r in similar.similar_sets(pairs, 0.3, 3).collect()} == want
    parts, similar.PART_ITEMS = similar.PART_ITEMS, 4
    try:  # large sets in several rows
        assert {tuple(r) for r in similar.similar_sets(pairs, 0.3, 3).collect()} == want
    finally:
        similar.PART_ITEMS = parts


def friend_edges(odd):
    con = duck(odd)
    members = [r[0] for r in con.execute("SELECT member_id FROM members").fetchall()]
    known = set(members)
    return members, [e for e in con.execute("SELECT src, dst FROM friendships WHERE dst IS NOT NULL").fetchall() if set(e) <= known]


def test_friend_jobs(spark, odd):
    members, edges = friend_edges(odd)
    assert {tuple(r) for r in friends.tight_friend_groups(spark, odd).collect()} == tight(edges)
    assert {tuple(r) for r in friends.friend_hops(spark, odd).collect()} == distances(members, edges, [1, 2, 3, 4, 5])


def test_call_jobs(spark, odd):
    rows = duck(odd).execute("""SELECT calling_nbr, called_nbr, count(DISTINCT serv_id) FROM call_records
        WHERE calling_nbr IS NOT NULL AND called_nbr IS NOT NULL GROUP BY 1, 2""").fetchall()
    ids = sorted({v for a, b, _ in rows for v in (a, b)})
    assert {r.id: r.group_id for r in calls.mutual_reach_groups(spark, odd).collect()} == mutual(ids, [r[:2] for r in rows])
    both_ways = defaultdict(int)
    for a, b, n in rows:
        if a != b:
            both_ways[min(a, b), max(a, b)] += n
    got = {tuple(r) for r in calls.strongest_call_links(spark, odd).collect()}
    assert got == kruskal([(a, b, n) for (a, b), n in both_ways.items()])
