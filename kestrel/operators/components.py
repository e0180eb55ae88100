"""Connected components by alternating large-star and small-star rounds.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is
a grouped minimum and a join, so it scales with the edge count. A star centre may end up
adjacent to a large share of all vertices. The minima are therefore materialised before the
join: with no aggregate between its shuffles and itself, adaptive execution can split such a
centre's rows over tasks. The edge set shrinks to one star per component, centred on the
component's smallest id. Every round is checkpointed in the shared checkpoint folder, which
keeps the lineage short and survives executor loss; a session that sets
``spark.cleaner.referenceTracking.cleanCheckpoints`` frees the data of earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import high_end, low_end
from kestrel.session import cut_lineage

MAX_ROUNDS = 60


class NotConvergedError(RuntimeError):
    """Raised instead of returning partial labels."""


def _large_star(e: DataFrame) -> DataFrame:
    # Link every larger neighbour of u to the smallest member of u's closed neighbourhood.
    sym = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    m = cut_lineage(sym.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")))
    out = sym.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    return out.select(high_end("x", "y").alias("hi"), low_end("x", "y").alias("lo")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # Link u and its smaller neighbours to the smallest of them.
    m = cut_lineage(e.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m")))
    joined = e.join(m, e.hi == m.u)
    spokes = joined.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("x"), F.col("m").alias("y"))
    centre = m.select(F.col("u").alias("x"), F.col("m").alias("y"))
    out = spokes.unionByName(centre)
    return out.select(high_end("x", "y").alias("hi"), low_end("x", "y").alias("lo")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(id, component): the smallest id of each vertex's component, ignoring direction.

    ``vertices`` has ``id``; ``edges`` has ``src`` and ``dst`` of the same type. Loops and
    NULL ends add nothing; a vertex without edges labels itself. Raises
    ``NotConvergedError`` if the edge set is still changing after ``max_rounds``.
    """
    e = (edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
         .select(high_end("src", "dst").alias("hi"), low_end("src", "dst").alias("lo")).distinct())
    e = cut_lineage(e)
    previous_count = e.count()
    for _ in range(max_rounds):
        nxt = cut_lineage(_small_star(cut_lineage(_large_star(e))))
        count = nxt.count()
        if count == previous_count and nxt.join(e, ["hi", "lo"], "left_anti").isEmpty():
            labels = nxt.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
            return (vertices.select("id").distinct().join(labels, "id", "left")
                    .select("id", F.coalesce("component", "id").alias("component")))
        e, previous_count = nxt, count
    raise NotConvergedError(f"components did not converge within {max_rounds} rounds")
