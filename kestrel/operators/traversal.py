"""Reachability: distances from chosen vertices, and groups that reach each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.graph import symmetric_edges
from kestrel.session import cut_lineage, run_dir, write_table


def hops_from(vertices: DataFrame, canonical: DataFrame, landmarks: list) -> DataFrame:
    """(id, landmark, hops): the fewest edges between each vertex and each of ``landmarks``.

    Pairs that no chain of edges connects are absent, as is a landmark that is not in
    ``vertices`` (column ``id``). A breadth-first search from all landmarks at once: each round
    joins only the vertices reached last to their neighbours. Those neighbours are at most one
    step nearer to the landmark or farther from it, so comparing them with the last two levels
    finds the new ones. Every level is written once, to a folder of its own.
    """
    spark, out = vertices.sparkSession, run_dir(vertices.sparkSession, "hops")
    edges = cut_lineage(symmetric_edges(canonical))
    level = vertices.where(F.col("id").isin(landmarks)).select("id", F.col("id").alias("landmark")).distinct()
    level, before, hops = write_table(level, f"{out}/hops=0"), None, 0
    while not level.isEmpty():
        hops += 1
        near = level.join(edges, F.col("id") == F.col("src")).select(F.col("dst").alias("id"), "landmark").distinct()
        seen = level if before is None else level.unionByName(before)
        level, before = write_table(near.join(seen, ["id", "landmark"], "left_anti"), f"{out}/hops={hops}"), level
    kind = vertices.schema["id"].dataType.simpleString()
    return spark.read.schema(f"id {kind}, landmark {kind}, hops int").parquet(out)


def _on_rings(edges: DataFrame) -> DataFrame:
    """``edges`` without many of those that can't lie on a ring, as nothing leads to their start or on
    from their end. Repeated while a tenth of them goes."""
    n = edges.count()
    while True:
        reached, leading = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
        edges = cut_lineage(edges.join(reached, "src", "left_semi").join(leading, "dst", "left_semi"))
        before, n = n, edges.count()
        if n >= 0.9 * before:
            return edges


def _ends_of_chains(edges: DataFrame) -> DataFrame:
    """(id, first, last): the smallest ids that reach each vertex and that it reaches, itself included."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    ends = cut_lineage(ids.select("id", F.col("id").alias("first"), F.col("id").alias("last"), F.lit(True).alias("new")))
    none = F.lit(None).cast(ids.schema["id"].dataType)
    while not (new := ends.where("new")).isEmpty():  # only what changed is passed on
        ahead = edges.join(new, F.col("src") == F.col("id")).select(F.col("dst").alias("id"), "first", none.alias("last"))
        back = edges.join(new, F.col("dst") == F.col("id")).select(F.col("src").alias("id"), none.alias("first"), "last")
        told = ahead.unionByName(back).groupBy("id").agg(F.min("first").alias("f"), F.min("last").alias("l"))
        smaller = F.coalesce(F.col("f") < F.col("first"), F.lit(False)) | F.coalesce(F.col("l") < F.col("last"), F.lit(False))
        ends = cut_lineage(ends.join(told, "id", "left").select(
            "id", F.least("first", "f").alias("first"), F.least("last", "l").alias("last"), smaller.alias("new")))
    return ends.drop("new")


def mutual_reach(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, group_id): the smallest vertex that each vertex reaches and is reached from along ``edges``.

    ``edges`` lead from ``src`` to ``dst``; loops and repeats change nothing. A vertex on no ring
    labels itself. Each round passes the smallest ids along the edges in both directions. A vertex
    whose two ids are one belongs to that id's group. Vertices of one group always have the same
    two ids, so edges between others are cut before the next round.
    """
    spark, out, rounds = vertices.sparkSession, run_dir(vertices.sparkSession, "mutual-reach"), 0
    edges = _on_rings(cut_lineage(edges.where("src != dst").select("src", "dst").distinct()))
    kind = vertices.schema["id"].dataType.simpleString()
    write_table(spark.createDataFrame([], f"id {kind}, group_id {kind}"), f"{out}/{rounds}")
    while not edges.isEmpty():
        rounds += 1
        ends = _ends_of_chains(edges)
        write_table(ends.where("first = last").select("id", F.col("first").alias("group_id")), f"{out}/{rounds}")
        open_ends = ends.where("first != last")
        for end in ("src", "dst"):
            edges = edges.join(open_ends.select(F.col("id").alias(end), F.struct("first", "last").alias(f"of_{end}")), end)
        edges = _on_rings(cut_lineage(edges.where("of_src = of_dst").select("src", "dst")))
    groups = spark.read.parquet(*[f"{out}/{i}" for i in range(rounds + 1)])
    return vertices.select("id").distinct().join(groups, "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))
