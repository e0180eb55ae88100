"""Graph operators over edge DataFrames: cleaning, wedges, common friends and triangles.

Graphs are plain DataFrames: vertices with an ``id`` column and edges with ``src`` and
``dst`` of the same type. Undirected graphs come in two forms: canonical (one row per
pair, ``src < dst``) and symmetric (both directions).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import high_end, low_end
from kestrel.operators.relational import hot_keys, join_hot_keys, top_k, top_k_per_group
from kestrel.session import cut_lineage

# A middle vertex with more neighbours than this has its wedges split over several tasks.
WEDGE_BLOCK = 2_000
# Pairs of neighbours that one task forms or counts.
PAIRS_PER_TASK = 2_000_000
# Hubs whose friends are told apart by the set of hubs they know; every set may meet every other.
HUBS = 8


def canonical_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected pairs once each, smaller id first; NULL ends and loops dropped."""
    return (
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
        .select(low_end(src, dst).alias("src"), high_end(src, dst).alias("dst"))
        .distinct()
    )


def symmetric_edges(canonical: DataFrame) -> DataFrame:
    """Both directions of every canonical pair."""
    return canonical.select("src", "dst").unionByName(
        canonical.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def restrict_to_vertices(edges: DataFrame, vertices: DataFrame, id_col: str = "id",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """Edge rows, as given, whose two ends are both vertices (repeats stay)."""
    ids = vertices.select(F.col(id_col).alias("__vid"))
    return (edges.join(ids, F.col(src) == F.col("__vid"), "left_semi")
            .join(ids, F.col(dst) == F.col("__vid"), "left_semi"))


def friend_graph(members: DataFrame, friendships: DataFrame) -> DataFrame:
    """Canonical friend edges between members: either direction, repeats and loops ignored."""
    ids = members.select(F.col("member_id").alias("id"))
    return canonical_edges(restrict_to_vertices(friendships.select("src", "dst"), ids))


def adjacency(canonical: DataFrame) -> DataFrame:
    """(id, neighbors): each vertex with an edge and its sorted distinct neighbours."""
    return (symmetric_edges(canonical).groupBy(F.col("src").alias("id"))
            .agg(F.array_sort(F.collect_list("dst")).alias("neighbors")))


def min_neighbor(canonical: DataFrame) -> DataFrame:
    """(id, min_nbr, degree) ignoring direction."""
    return (symmetric_edges(canonical).groupBy(F.col("src").alias("id"))
            .agg(F.min("dst").alias("min_nbr"), F.count("*").alias("degree")))


def degrees(canonical: DataFrame) -> DataFrame:
    """(id, degree) for every vertex with at least one edge."""
    ends = canonical.select(F.col("src").alias("id")).unionByName(canonical.select(F.col("dst").alias("id")))
    return ends.groupBy("id").agg(F.count("*").alias("degree"))


def degree_tail(vertex_ids: DataFrame, canonical: DataFrame) -> DataFrame:
    """(d, members): for every degree value d that occurs, the vertices with degree >= d.

    The histogram has at most 2 * sqrt(edges) rows (distinct degrees sum to at most twice
    the edge count), so the running sum runs over a small single partition.
    """
    deg = (vertex_ids.select("id").join(degrees(canonical), "id", "left")
           .select(F.coalesce("degree", F.lit(0)).cast("bigint").alias("d")))
    hist = deg.groupBy("d").agg(F.count("*").alias("k"))
    w = Window.orderBy(F.col("d").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.select("d", F.sum("k").over(w).cast("bigint").alias("members"))


def salted_sides(sym: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """Left and right sides of a self-join on the middle vertex ``b``.

    A middle with degree d gets ceil(d / block) salt buckets. Left rows go to one bucket by
    a hash of the neighbour; right rows are copied to every bucket of their middle. Each
    task then pairs at most ``block`` left rows with the middle's neighbours, instead of one
    task pairing all d x d. Every middle above ``block`` is split, however many there are: their
    counts are materialised and joined like any table, so Spark broadcasts them if they are few
    and splits a hub's rows over tasks if not.
    """
    counts = sym.groupBy(F.col("src").alias("b")).agg(F.count("*").alias("deg"))
    hot = cut_lineage(counts.where(F.col("deg") > F.lit(block))
                      .select("b", F.ceil(F.col("deg") / F.lit(block)).cast("int").alias("buckets")))
    with_b = (sym.select(F.col("src").alias("b"), F.col("dst").alias("x"))
              .join(hot, "b", "left")
              .withColumn("buckets", F.coalesce("buckets", F.lit(1))))
    left = with_b.select("b", F.col("x").alias("a"),
                         F.pmod(F.xxhash64("x"), F.col("buckets")).cast("int").alias("salt"))
    right = with_b.select("b", F.col("x").alias("c"),
                          F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("salt"))
    return left, right


def neighbour_pairs(sym: DataFrame, block: int = WEDGE_BLOCK) -> tuple[DataFrame, int]:
    """(a, b, c), a < c, once for every two neighbours a and c of each b, and how many tasks suit their number.

    The neighbours of a middle with degree d are dealt into ceil(d / block) parts by a hash, and
    every two parts meet by themselves, so no task pairs all d x d. The number of tasks follows the
    number of pairs, as that of the edges says little about the work and memory they need.
    """
    counts = cut_lineage(sym.groupBy(F.col("src").alias("b")).agg(F.count("*").alias("deg")))
    pairs = counts.agg(F.sum(F.col("deg") * (F.col("deg") - 1.0) / 2)).first()[0] or 0
    tasks = max(sym.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / PAIRS_PER_TASK))
    hot = counts.where(F.col("deg") > F.lit(block)).select("b", F.ceil(F.col("deg") / F.lit(block)).cast("int").alias("parts"))
    dealt = (sym.select(F.col("src").alias("b"), F.col("dst").alias("x")).join(hot, "b", "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("x"), F.col("parts")).cast("int")))
    left = dealt.select("b", F.col("part").alias("i"), F.explode(F.sequence("part", F.col("parts") - 1)).alias("j"), F.col("x").alias("one"))
    right = dealt.select("b", F.explode(F.sequence(F.lit(0), "part")).alias("i"), F.col("part").alias("j"), F.col("x").alias("other"))
    met = (left.repartition(tasks, "b", "i", "j").join(right.repartition(tasks, "b", "i", "j"), ["b", "i", "j"])
           .where((F.col("i") < F.col("j")) | (F.col("one") < F.col("other"))))
    return met.select(F.least("one", "other").alias("a"), "b", F.greatest("one", "other").alias("c")), tasks


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Every row of ``pairs`` also with ``a`` and ``c`` exchanged."""
    rest = [c for c in pairs.columns if c not in ("a", "c")]
    way = lambda a, c: F.struct(F.col(a).alias("a"), F.col(c).alias("c"))
    return pairs.select(F.explode(F.array(way("a", "c"), way("c", "a"))).alias("way"), *rest).select("way.a", *rest, "way.c")


def wedges(canonical: DataFrame, condition: Column | None = None,
           block: int = WEDGE_BLOCK) -> DataFrame:
    """Paths (a, b, c) with a-b and b-c edges and a != c, each direction separately.

    Only those that meet ``condition`` (over columns a, b, c), if given.
    """
    paths = _both_ways(neighbour_pairs(symmetric_edges(canonical), block)[0])
    return paths.where(condition) if condition is not None else paths


def _common_counts(sym: DataFrame) -> DataFrame:
    """(a, c, n), a < c: how many vertices have both as neighbours."""
    pairs, tasks = neighbour_pairs(sym)
    return pairs.select("a", "c").repartition(tasks, "a", "c").groupBy("a", "c").agg(F.count("*").alias("n"))


def two_hop_paths(canonical: DataFrame) -> DataFrame:
    """(a, b, c): all friend-of-friend paths with a != c."""
    return wedges(canonical)


def common_friends_ordered(canonical: DataFrame) -> DataFrame:
    """(a, c, n) for ordered pairs a != c sharing n >= 1 neighbours."""
    return _both_ways(_common_counts(symmetric_edges(canonical))).select("a", "c", "n")


def common_friends_pairs(canonical: DataFrame) -> DataFrame:
    """(a, b, n) for unordered pairs a < b sharing n >= 1 neighbours."""
    return _common_counts(symmetric_edges(canonical)).withColumnRenamed("c", "b")


def common_friends_in_groups(canonical: DataFrame, groups: DataFrame) -> DataFrame:
    """(a, c, n) as ``common_friends_ordered``, for pairs of one group of ``groups`` (id, group) only.

    Neighbours meet by common friend and group, so pairs of different groups are never formed.
    """
    members = groups.select(F.col("id").alias("dst"), "group").dropna()
    by_group = symmetric_edges(canonical).join(members, "dst").select(F.struct("src", "group").alias("src"), "dst")
    return _both_ways(_common_counts(cut_lineage(by_group))).select("a", "c", "n")


def common_friends_of(canonical: DataFrame, vertex) -> DataFrame:
    """(a, c, n): neighbours shared by ``vertex`` and each c two steps away, itself included
    (its own count is its degree)."""
    sym = symmetric_edges(canonical)
    first = sym.where(F.col("src") == F.lit(vertex)).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    second = sym.select(F.col("src").alias("b"), F.col("dst").alias("c"))
    return first.join(second, "b").groupBy("a", "c").agg(F.count("*").alias("n"))


def _best(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(candidates, ["a"], [F.col("n").desc(), F.col("c").asc()], k)


def _not_linked(pairs: DataFrame, sym: DataFrame) -> DataFrame:
    return pairs.join(sym, (pairs.a == sym.src) & (pairs.c == sym.dst), "left_anti")


def _suggested_by_hubs(known: DataFrame, sym: DataFrame, hubs: list, k: int, block: int) -> DataFrame:
    """(a, c, n): for each vertex the first ``k`` or more non-neighbours by the hubs that both know.

    ``known`` has id, hubs (a bit for each hub that is a neighbour) and degree. Vertices that know the
    same hubs have the same ranking of all others. Of it a vertex with degree d needs k + d + 1 rows,
    as at most d + 1 of them are itself or its neighbours. The few with more than ``block`` neighbours
    take all others that know a hub of theirs.
    """
    longest = k + block + 1
    others = top_k_per_group(known.select("hubs", F.col("id").alias("c")), ["hubs"], [F.col("c").asc()], longest).drop("rank")
    meeting = F.filter(F.sequence(F.lit(1), F.lit((1 << len(hubs)) - 1)), lambda own: own.bitwiseAND(F.col("hubs")) != 0)
    shared = F.bit_count(F.col("own").bitwiseAND(F.col("hubs"))).cast("long")
    ranked = top_k_per_group(others.withColumn("own", F.explode(meeting)).withColumn("n", shared),
                             ["own"], [F.col("n").desc(), F.col("c").asc()], longest)
    ranking = ranked.groupBy("own").agg(F.array_sort(F.collect_list(F.struct("rank", "c", "n"))).alias("ranking"))
    usual = known.where(F.col("degree") <= block).join(ranking, F.col("hubs") == F.col("own")).select(
        F.col("id").alias("a"), F.explode(F.slice("ranking", F.lit(1), (F.col("degree") + k + 1).cast("int"))).alias("r")).select("a", "r.c", "r.n")
    by_hub = known.select("id", "hubs", "degree", F.explode(F.array(*[F.lit(1 << i) for i in range(len(hubs))])).alias("hub")).where(
        F.col("hubs").bitwiseAND(F.col("hub")) != 0)
    busy = by_hub.where(F.col("degree") > block).select(F.col("id").alias("a"), F.col("hubs").alias("own"), "hub")
    rest = busy.join(by_hub.select(F.col("id").alias("c"), "hubs", "hub"), "hub").select("a", "c", shared.alias("n"))
    return _not_linked(usual.unionByName(rest).where("a != c"), sym)


def _suggested_by_anyone(canonical: DataFrame, k: int, block: int) -> DataFrame:
    """(a, c, n): the top ``k`` non-neighbours c of each a by shared neighbours n.

    The largest hubs join nearly everyone with everyone, so pairs are formed only through the other
    vertices; each pair then adds the hubs that both know. Pairs that only hubs join come from
    rankings by known hubs. A pair missing or counted too low there, or left out here, has ``k``
    better ones before it, so the best of both are the best of all.
    """
    sym = symmetric_edges(canonical)
    degree = cut_lineage(degrees(canonical))
    hubs = [r.id for r in top_k(degree.where(F.col("degree") > block), [F.col("degree").desc(), F.col("id").asc()], HUBS).collect()]
    bit = F.lit(0)
    for i, hub in enumerate(hubs):
        bit = F.when(F.col("src") == F.lit(hub), F.lit(1 << i)).otherwise(bit)
    known = cut_lineage(sym.where(F.col("src").isin(hubs)).groupBy(F.col("dst").alias("id")).agg(F.bit_or(bit).alias("hubs")).join(degree, "id"))
    pairs, tasks = neighbour_pairs(sym.where(~F.col("src").isin(hubs)), block)
    met = pairs.select("a", "c", F.lit(1).alias("one")).unionByName(canonical.select(F.col("src").alias("a"), F.col("dst").alias("c"), F.lit(None).cast("int").alias("one")))
    counts = met.repartition(tasks, "a", "c").groupBy("a", "c").agg(F.count("*").alias("n"), F.count("one").alias("ones")).where("n = ones").drop("ones")
    if not hubs:
        return _best(_both_ways(counts), k)
    for end in ("a", "c"):
        counts = counts.join(known.select(F.col("id").alias(end), F.col("hubs").alias(f"{end}_hubs")), end, "left")
    both = F.coalesce(F.bit_count(F.col("a_hubs").bitwiseAND(F.col("c_hubs"))), F.lit(0))
    near = _best(_both_ways(counts.select("a", "c", (F.col("n") + both).alias("n"))), k).select("a", "c", "n")
    found = near.unionByName(_best(_suggested_by_hubs(known, sym, hubs, k, block).distinct(), k).select("a", "c", "n"))
    return _best(found.groupBy("a", "c").agg(F.max("n").alias("n")), k)


def friend_suggestions(canonical: DataFrame, k: int = 5, groups: DataFrame | None = None, block: int = WEDGE_BLOCK) -> DataFrame:
    """(member_id, rank, suggested_id, common): top ``k`` non-neighbours by shared neighbours,
    ties to the smaller id. With ``groups`` (id, group) only members of one group are suggested
    to each other. Vertices with more than ``block`` neighbours may count as hubs."""
    if groups is None:
        top = _suggested_by_anyone(canonical, k, block)
    else:
        top = _best(_not_linked(common_friends_in_groups(canonical, groups), symmetric_edges(canonical)), k)
    return top.select(F.col("a").alias("member_id"), F.col("rank").cast("int"),
                      F.col("c").alias("suggested_id"), F.col("n").alias("common"))


def degree_oriented(undirected: DataFrame, swap: list[tuple[str, str]] = ()) -> DataFrame:
    """Orient each canonical edge from the end with the smaller (degree, id) to the larger.

    Returns (lo, hi, hi_deg, ...payload). Payload column pairs in ``swap`` describe the two
    directions of an edge and are exchanged when the edge is flipped. Under this orientation
    no vertex has more than sqrt(2 * edges) out-edges, which bounds triangle listing at
    O(edges^1.5) even around hubs.
    """
    deg = cut_lineage(degrees(undirected.select("src", "dst")))
    # Hub degrees join through a bounded broadcast, so a hub's edges never meet in one task.
    hot = hot_keys(deg, "id", "degree")
    du = deg.select(F.col("id").alias("src"), F.col("degree").alias("d_src"))
    dv = deg.select(F.col("id").alias("dst"), F.col("degree").alias("d_dst"))
    e = join_hot_keys(undirected, du, "src", hot.withColumnRenamed("id", "src"))
    e = join_hot_keys(e, dv, "dst", hot.withColumnRenamed("id", "dst"))
    forward = (F.col("d_src") < F.col("d_dst")) | ((F.col("d_src") == F.col("d_dst")) & (F.col("src") < F.col("dst")))
    cols = [F.when(forward, F.col("src")).otherwise(F.col("dst")).alias("lo"),
            F.when(forward, F.col("dst")).otherwise(F.col("src")).alias("hi"),
            F.when(forward, F.col("d_dst")).otherwise(F.col("d_src")).alias("hi_deg")]
    for one, other in swap:
        cols.append(F.when(forward, F.col(one)).otherwise(F.col(other)).alias(one))
        cols.append(F.when(forward, F.col(other)).otherwise(F.col(one)).alias(other))
    return e.select(*cols)


def oriented_triangles(oriented: DataFrame, payload: list[str] = ()) -> DataFrame:
    """Each triangle once as (v, u, w), v the lowest-ranked vertex, with edge payloads.

    Payload columns come back suffixed ``_vu``, ``_vw`` and ``_uw`` for the three edges, in
    the edge's own lo-to-hi direction.
    """
    p = list(payload)
    # The oriented edges feed three sides of the join: materialise them once.
    oriented = cut_lineage(oriented)
    e1 = oriented.select(F.col("lo").alias("v"), F.col("hi").alias("u"), F.col("hi_deg").alias("du"),
                         *[F.col(c).alias(f"{c}_vu") for c in p])
    e2 = oriented.select(F.col("lo").alias("v"), F.col("hi").alias("w"), F.col("hi_deg").alias("dw"),
                         *[F.col(c).alias(f"{c}_vw") for c in p])
    e3 = oriented.select(F.col("lo").alias("u"), F.col("hi").alias("w"),
                         *[F.col(c).alias(f"{c}_uw") for c in p])
    ranked = (F.col("du") < F.col("dw")) | ((F.col("du") == F.col("dw")) & (F.col("u") < F.col("w")))
    open_wedges = e1.join(e2, "v").where(ranked)
    return open_wedges.join(e3, ["u", "w"]).drop("du", "dw")


def list_triangles(canonical: DataFrame) -> DataFrame:
    """(a, b, c): every triangle once with a < b < c."""
    t = oriented_triangles(degree_oriented(canonical))
    s = F.array_sort(F.array("v", "u", "w"))
    return t.select(s[0].alias("a"), s[1].alias("b"), s[2].alias("c"))


def triangle_membership(triangles: DataFrame) -> DataFrame:
    """(id, n): triangles per vertex, for vertices in at least one."""
    return (triangles.select(F.explode(F.array("a", "b", "c")).alias("id"))
            .groupBy("id").agg(F.count("*").alias("n")))


def triangle_total(canonical: DataFrame) -> DataFrame:
    """(triangles_est): the number of triangles, counted exactly."""
    return list_triangles(canonical).agg(F.count("*").cast("double").alias("triangles_est"))


def match_directed_triangles(edges: DataFrame, canonical: DataFrame) -> DataFrame:
    """(a, b, c) once per combination of rows a->b, b->c and a->c with a < b < c.

    The undirected triangles of ``canonical`` are listed first, so hubs cost no more than in
    ``list_triangles``; the directed row multiplicities then replicate each match.
    """
    mult = edges.groupBy("src", "dst").agg(F.count("*").alias("m"))
    tri = list_triangles(canonical)
    ab = mult.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("m").alias("m_ab"))
    bc = mult.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.col("m").alias("m_bc"))
    ac = mult.select(F.col("src").alias("a"), F.col("dst").alias("c"), F.col("m").alias("m_ac"))
    hit = tri.join(ab, ["a", "b"]).join(bc, ["b", "c"]).join(ac, ["a", "c"])
    times = F.col("m_ab") * F.col("m_bc") * F.col("m_ac")
    return hit.select("a", "b", "c", F.explode(F.array_repeat(F.lit(1), times.cast("int"))).alias("_")).drop("_")


def induced_edges(edges: DataFrame, ids: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Edge rows whose two ends are in ``ids`` (column ``id``); repeats stay."""
    return restrict_to_vertices(edges, ids, "id", src, dst)



def clustering_coefficient(canonical: DataFrame, triangles: DataFrame) -> DataFrame:
    """(id, degree, triangles, coefficient): the share of a vertex's neighbour pairs that are
    themselves linked, for vertices with at least one edge; NULL below two neighbours."""
    per = triangle_membership(triangles).withColumnRenamed("n", "triangles")
    deg = degrees(canonical)
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    return (deg.join(per, "id", "left")
            .select("id", "degree", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))
            .withColumn("coefficient", F.when(F.col("degree") >= 2, F.col("triangles") / pairs)))
