"""The backbone of a weighted graph: its strongest links without rings (Borůvka's method)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions import high_end, low_end
from kestrel.operators.relational import observe_metrics
from kestrel.session import cut_lineage


def _cut_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """``df`` materialised, and its rows that meet ``condition``, counted on the way."""
    observed, seen = observe_metrics(df, "rows", n=F.count_if(condition))
    return cut_lineage(observed), seen.get["n"]


def _tops(up: DataFrame, open_chains: int) -> DataFrame:
    """(id, up): the top of each chain of ``up`` (id, up, ended). Halves the chains each round; ``ended`` if ``up`` is the top."""
    while open_chains:
        above = up.select(F.col("id").alias("up"), F.col("up").alias("top"), "ended")
        up, open_chains = _cut_and_count(up.select("id", "up").join(above, "up").select("id", F.col("top").alias("up"), "ended"), ~F.col("ended"))
    return up.select("id", "up")


def strongest_links(links: DataFrame) -> DataFrame:
    """(a, b, n): the links that stay if each one is dropped whose ends a chain of stronger ones connects.

    ``links`` has one row for each pair a < b; larger ``n`` is stronger, ties go to the smaller a,
    then b. In each round every group of connected vertices keeps its strongest link to another
    group, and groups so linked become one. That at least halves their number. Of several links between two
    groups only the strongest goes on, so a busy vertex soon has few.
    """
    rank = F.struct((-F.col("n")).alias("weakness"), "a", "b")
    kept = [links.select("a", "b", "n").limit(0)]
    open_links, left = _cut_and_count(links.select(rank.alias("link"), F.col("a").alias("low"), F.col("b").alias("high")), F.lit(True))
    while left:
        ends = open_links.select("link", F.explode(F.array(F.struct(F.col("low").alias("id"), F.col("high").alias("up")),
                                                           F.struct(F.col("high").alias("id"), F.col("low").alias("up")))).alias("e"))
        best = cut_lineage(ends.groupBy("e.id").agg(F.min(F.struct("link", "e.up")).alias("best")).select("id", "best.*"))
        # Two groups that chose each other would go round in a ring: the smaller id is the top, and its row has their link.
        other = best.select(F.col("id").alias("up"), F.col("up").alias("back"))
        mutual = F.col("back") == F.col("id")
        up, open_chains = _cut_and_count(best.join(other, "up").select(
            "id", F.when(mutual, low_end("id", "up")).otherwise(F.col("back")).alias("up"), mutual.alias("ended"),
            F.when(~mutual | (F.col("id") < F.col("up")), F.col("link")).alias("link")), ~F.col("ended"))
        kept.append(up.where("link IS NOT NULL").select("link.a", "link.b", (-F.col("link.weakness")).alias("n")))
        tops = _tops(up, open_chains)
        for end in ("low", "high"):
            open_links = open_links.join(tops.select(F.col("id").alias(end), F.col("up").alias(f"{end}_top")), end)
        between = open_links.where("low_top != high_top").groupBy(low_end("low_top", "high_top").alias("low"), high_end("low_top", "high_top").alias("high"))
        open_links, left = _cut_and_count(between.agg(F.min("link").alias("link")), F.lit(True))
    return reduce(DataFrame.unionByName, kept)
