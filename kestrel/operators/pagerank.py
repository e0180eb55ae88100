"""Fixed-iteration PageRank as rounds of join and grouped sum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.relational import hot_keys, join_hot_keys
from kestrel.session import cut_lineage


def pagerank(vertices: DataFrame, edges: DataFrame, reset: float = 0.2, iterations: int = 5) -> DataFrame:
    """(id, rank): start at 1; each round r(v) = reset + (1 - reset) * sum r(u) / outdeg(u)
    over edges u -> v, from the previous ranks. No normalisation; sinks pass nothing on.

    ``edges`` must be distinct (src, dst) pairs; the out-degree weight is joined onto them
    once, and each round's ranks are checkpointed.
    """
    e = edges.select("src", "dst")
    out = cut_lineage(e.groupBy("src").agg(F.count("*").alias("outdeg")))
    weighted = cut_lineage(e.join(out, "src").select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("w")))
    # Numbers with very many out-edges get their rank through a bounded broadcast each round.
    hot = hot_keys(out, "src", "outdeg")
    ids = vertices.select("id").distinct()
    ranks = ids.select("id", F.lit(1.0).alias("rank"))
    for _ in range(iterations):
        joined = join_hot_keys(weighted, ranks.withColumnRenamed("id", "src"), "src", hot)
        contrib = joined.groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("s"))
        ranks = (ids.join(contrib, ids.id == contrib.dst, "left")
                 .select("id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("s", F.lit(0.0))).alias("rank")))
        ranks = cut_lineage(ranks)
    return ranks
