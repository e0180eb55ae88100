"""Pairs of similar sets, found exactly by prefix and length filters.

Two sets of a certain similarity share so many items that, with the items of each set ordered
from the rarest in the data to the commonest, they already share one among the first few. Only
sets that do, and whose sizes allow the similarity, are compared in full. What very many sets
hold comes last in that order, so it brings hardly any pairs together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.graph import WEDGE_BLOCK, salted_sides
from kestrel.operators.relational import hot_keys, join_hot_keys
from kestrel.session import cut_lineage

PART_ITEMS = 10_000  # a larger set is kept in several rows
_SLACK = 1e-9  # for products that should be whole numbers


def _parts(size: Column) -> Column:
    """The number of rows of a set, a power of two. A part of a set then lies within one part of any smaller set."""
    return F.pow(F.lit(2), F.greatest(F.ceil(F.log2(size / PART_ITEMS)), F.lit(0))).cast("long")


def _sets(pairs: DataFrame, least_size: int) -> DataFrame:
    """(id, size, part, items): the items that several sets hold, rarest first."""
    sizes = cut_lineage(pairs.groupBy("id").agg(F.count("*").alias("size")))
    held = cut_lineage(pairs.groupBy("item").agg(F.count("*").alias("held")))
    shared = join_hot_keys(pairs, held.where("held > 1"), "item", hot_keys(held, "item", "held"))
    sized = join_hot_keys(shared, sizes.where(F.col("size") >= least_size), "id", hot_keys(sizes, "id", "size"))
    return sized.groupBy("id", "size", F.pmod(F.xxhash64("item"), _parts(F.col("size"))).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("held", "item")))["item"].alias("items"))


def similar_sets(pairs: DataFrame, threshold: float, least_size: int = 1) -> DataFrame:
    """(a, b, common, similarity): pairs a < b of sets whose Jaccard similarity is at least ``threshold``.

    ``pairs`` has ``id`` and ``item``, one row for each item of a set, without repeats or nulls.
    Sets of fewer than ``least_size`` items take no part.
    """
    sets = cut_lineage(_sets(pairs, least_size))
    # The fewest items that a set shares with a partner, whose size is at least that share of its own.
    partner = F.greatest(F.lit(least_size), F.ceil(threshold * F.col("size") - _SLACK))
    common = F.ceil(threshold / (1 + threshold) * (F.col("size") + partner) - _SLACK)
    # Items left out are held by this set alone and would come first.
    first = F.greatest(F.size("items") - common + 1, F.lit(0)).cast("int")
    # The parts of a large set give all their items: few sets are that large.
    prefix = F.when(_parts(F.col("size")) == 1, F.slice("items", F.lit(1), first)).otherwise(F.col("items"))
    tokens = cut_lineage(sets.select(F.explode(prefix).alias("src"), F.struct("id", "size").alias("dst")))
    left, right = salted_sides(tokens, WEDGE_BLOCK)
    near = left.join(right, ["b", "salt"]).where((F.col("a.id") < F.col("c.id"))
                                                 & (F.col("a.size") >= threshold * F.col("c.size") - _SLACK)
                                                 & (F.col("c.size") >= threshold * F.col("a.size") - _SLACK)).select("a", "c").distinct()
    parts = near.withColumn("part", F.explode(F.sequence(F.lit(0), F.greatest(_parts(F.col("a.size")), _parts(F.col("c.size"))) - 1)))
    for end in ("a", "c"):
        own = F.pmod("part", _parts(F.col(f"{end}.size")))
        parts = parts.withColumn("own", own).join(sets.select(F.struct("id", "size").alias(end), F.col("part").alias("own"),
                                                              F.col("items").alias(f"{end}_items")), [end, "own"], "left").drop("own")
    both = F.coalesce(F.size(F.array_intersect("a_items", "c_items")), F.lit(0))
    counted = parts.groupBy(F.col("a.id").alias("a"), F.col("c.id").alias("b"), (F.col("a.size") + F.col("c.size")).alias("sizes")).agg(
        F.sum(both).alias("common"))
    similarity = F.col("common") / (F.col("sizes") - F.col("common"))
    return counted.select("a", "b", "common", similarity.alias("similarity")).where(F.col("similarity") >= threshold)
