"""Friend-graph jobs over ``members.parquet`` and ``friendships.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators import graph as g
from kestrel.operators.components import connected_components
from kestrel.operators.pagerank import pagerank
from kestrel.operators.traversal import hops_from
from kestrel.operators.truss import tight_groups
from kestrel.session import cut_lineage, run_dir, table_path, write_table

MEMBER_SCHEMA = T.StructType([
    T.StructField("member_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()), T.StructField("gender", T.StringType()),
    T.StructField("university", T.StringType()), T.StructField("joined_at", T.TimestampNTZType()),
])
FRIENDSHIP_SCHEMA = T.StructType([
    T.StructField("src", T.LongType()), T.StructField("dst", T.LongType()),
    T.StructField("relationship", T.StringType()), T.StructField("created_at", T.TimestampNTZType()),
])

SUGGESTIONS = 5
SEED_MEMBER = 1
CELEBRITIES = [1, 2, 3, 4, 5]
UNIVERSITY = "Northvale University"


def read_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(MEMBER_SCHEMA).parquet(table_path(source_dir, "members"))


def read_friendships(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(FRIENDSHIP_SCHEMA).parquet(table_path(source_dir, "friendships"))


def _graph(spark: SparkSession, source_dir: str) -> DataFrame:
    return g.friend_graph(read_members(spark, source_dir), read_friendships(spark, source_dir))


def load_friend_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine unusable friendship rows with a reason, write the vertex and edge tables,
    return the canonical edges."""
    members = read_members(spark, source_dir)
    rows = read_friendships(spark, source_dir)
    ids = members.select(F.col("member_id").alias("__id"), F.lit(True).alias("__known"))
    known_src = ids.select(F.col("__id").alias("src"), F.col("__known").alias("src_known"))
    known_dst = ids.select(F.col("__id").alias("dst"), F.col("__known").alias("dst_known"))
    tagged = rows.join(known_src, "src", "left").join(known_dst, "dst", "left")
    reason = (F.when(F.col("dst").isNull(), F.lit("null_dst"))
              .when(F.col("src") == F.col("dst"), F.lit("loop"))
              .when(F.col("src_known").isNull() | F.col("dst_known").isNull(), F.lit("unknown_member")))
    tagged = tagged.withColumn("reason", reason).select("src", "dst", "relationship", "created_at", "reason")
    out = run_dir(spark, "load_friend_graph")
    write_table(tagged.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    write_table(members, f"{out}/vertices")
    good = tagged.where(F.col("reason").isNull())
    return write_table(g.canonical_edges(good), f"{out}/edges")


def canonical_friend_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical undirected edges from the raw rows alone."""
    return g.canonical_edges(read_friendships(spark, source_dir))


def symmetric_friend_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both directions of every raw undirected pair."""
    return g.symmetric_edges(g.canonical_edges(read_friendships(spark, source_dir)))


def friend_adjacency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member's sorted distinct friends."""
    return g.adjacency(_graph(spark, source_dir))


def friend_edges_with_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Friendship rows between members with both ends' name and university."""
    m = read_members(spark, source_dir)
    rows = read_friendships(spark, source_dir)
    s = m.select(F.col("member_id").alias("src"), F.col("name").alias("src_name"),
                 F.col("university").alias("src_university"))
    d = m.select(F.col("member_id").alias("dst"), F.col("name").alias("dst_name"),
                 F.col("university").alias("dst_university"))
    return rows.join(s, "src").join(d, "dst").select(
        "src", "dst", "relationship", "src_name", "src_university", "dst_name", "dst_university")


def two_hop_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """All friend-of-friend paths a, b, c with a != c."""
    return g.two_hop_paths(cut_lineage(_graph(spark, source_dir)))


def common_friends_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Common-friend counts between member 1 and everyone two steps away, itself included."""
    return g.common_friends_of(_graph(spark, source_dir), SEED_MEMBER)


def common_friends_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Common-friend counts for ordered pairs."""
    return g.common_friends_ordered(cut_lineage(_graph(spark, source_dir)))


def common_friends_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole common-friends job over unordered pairs, hubs counted in full."""
    return g.common_friends_pairs(cut_lineage(_graph(spark, source_dir)))


def friend_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five non-friends per member with the most friends in common."""
    return g.friend_suggestions(cut_lineage(_graph(spark, source_dir)), SUGGESTIONS)


def list_triangles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every triangle once, a < b < c."""
    return g.list_triangles(_graph(spark, source_dir))


def match_triangles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Directed pattern a->b, b->c, a->c over member rows as given, with member names."""
    members = read_members(spark, source_dir)
    ids = members.select(F.col("member_id").alias("id"))
    rows = cut_lineage(g.restrict_to_vertices(read_friendships(spark, source_dir).select("src", "dst"), ids))
    hits = g.match_directed_triangles(rows, g.canonical_edges(rows))
    names = members.select(F.col("member_id"), F.col("name"))
    for v in ("a", "b", "c"):
        hits = hits.join(names.withColumnRenamed("member_id", v).withColumnRenamed("name", f"{v}_name"), v)
    return hits.select("a", "b", "c", "a_name", "b_name", "c_name")


def triangle_membership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Triangles per member, for members in at least one."""
    return g.triangle_membership(g.list_triangles(_graph(spark, source_dir)))


def triangle_count(spark: SparkSession, source_dir: str, absent: int | None = 0) -> DataFrame:
    """Every member with its attributes and triangle count; ``absent`` for members in no triangle."""
    members = read_members(spark, source_dir)
    per = g.triangle_membership(g.list_triangles(_graph(spark, source_dir)))
    return (members.select(F.col("member_id").alias("id"), "name", "age", "gender", "university")
            .join(per, "id", "left").withColumn("n", F.coalesce("n", F.lit(absent)).cast("bigint")))


def approx_triangle_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total triangles (the exact count meets any stated error bound)."""
    return g.triangle_total(_graph(spark, source_dir))


def min_neighbor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member's smallest friend and friend count."""
    return g.min_neighbor(_graph(spark, source_dir))


def friend_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Component label (smallest member id) of every member."""
    members = read_members(spark, source_dir).select(F.col("member_id").alias("id"))
    return connected_components(members, _graph(spark, source_dir))


def friend_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five rounds of PageRank with every friendship followed both ways."""
    members = read_members(spark, source_dir).select(F.col("member_id").alias("id"))
    return pagerank(members, g.symmetric_edges(_graph(spark, source_dir)), 0.2, 5)


def friends_in_university(spark: SparkSession, source_dir: str) -> DataFrame:
    """Friendship rows among the members of one university, as stored."""
    members = read_members(spark, source_dir)
    ids = members.where(F.col("university") == F.lit(UNIVERSITY)).select(F.col("member_id").alias("id"))
    return g.induced_edges(read_friendships(spark, source_dir), ids)


def friend_degree_tail(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each occurring friend count d, the members with at least d friends."""
    members = read_members(spark, source_dir).select(F.col("member_id").alias("id"))
    return g.degree_tail(members, _graph(spark, source_dir))


def friend_clustering_coefficient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Local clustering coefficient of every member with a friend."""
    graph = cut_lineage(_graph(spark, source_dir))
    return g.clustering_coefficient(graph, g.list_triangles(graph))


def friend_suggestions_by_university(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five non-friends of the same university with the most friends in common."""
    groups = read_members(spark, source_dir).select(F.col("member_id").alias("id"), F.col("university").alias("group"))
    return g.friend_suggestions(cut_lineage(_graph(spark, source_dir)), SUGGESTIONS, groups.dropna())


def tight_friend_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Circles held together by friendships that each have two common friends inside the circle."""
    return tight_groups(_graph(spark, source_dir))


def friend_hops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Degrees of separation between every member and the celebrities."""
    members = read_members(spark, source_dir).select(F.col("member_id").alias("id"))
    return hops_from(members, _graph(spark, source_dir), CELEBRITIES)
