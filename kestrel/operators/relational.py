"""Relational building blocks: skew-aware joins, top-k per group, side metrics and
approximate quantiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

# Hot-key sets are capped at this many keys, so broadcasting them has a proven size bound.
MAX_HOT_KEYS = 100_000


def hot_keys(counts: DataFrame, key: str, count_col: str, min_count: int = 10_000,
             max_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """Keys whose count exceeds ``max(min_count, total / max_keys)``.

    At most ``max_keys`` keys can pass that threshold, whatever the data, so the result
    is safe to broadcast.
    """
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    threshold = max(min_count, math.ceil(total / max_keys))
    return counts.where(F.col(count_col) > F.lit(threshold)).select(key, count_col)


def join_hot_keys(left: DataFrame, right: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Inner equi-join on ``key`` giving the same rows as ``left.join(right, key)``.

    Keys listed in ``hot`` (a bounded set, see ``hot_keys``) join through a broadcast of
    their right rows, so no single shuffle task receives a hot key's left rows; the other
    keys take the usual shuffle join. ``right`` must hold one row per key and ``hot`` one
    row per hot key (as ``hot_keys`` returns), which keeps the broadcasts as small as the
    hot set.
    """
    hot_ids = hot.select(F.col(key).alias("__hot_key"))
    flagged = left.join(F.broadcast(hot_ids), F.col(key) == F.col("__hot_key"), "left")
    hot_left = flagged.where(F.col("__hot_key").isNotNull()).drop("__hot_key")
    cold_left = flagged.where(F.col("__hot_key").isNull()).drop("__hot_key")
    hot_right = right.join(F.broadcast(hot_ids), F.col(key) == F.col("__hot_key"), "left_semi")
    hot_part = hot_left.join(F.broadcast(hot_right), key)
    cold_part = cold_left.join(right, key)
    return hot_part.unionByName(cold_part)


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (which must be total), with their rank.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so a
    group never ships more than ``k`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Global top ``k`` rows under a total order; planned as a take-ordered, not a full sort."""
    return df.orderBy(*order).limit(k)


def observe_metrics(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate side metrics, computed during the next action on the result."""
    obs = Observation(name)
    return df.observe(obs, *[expr.alias(n) for n, expr in metrics.items()]), obs


def approx_quantiles(values: DataFrame, col: str, qs: list[float], accuracy: int = 10_000,
                     out_col: str = "value", keys: list[str] = ()) -> DataFrame:
    """(keys..., q, value): approximate quantiles per group (Spark's percentile_approx, a
    Greenwald-Khanna summary) with rank error at most 1/accuracy of the group size."""
    g = values.groupBy(*keys) if keys else values.groupBy()
    arr = g.agg(F.percentile_approx(col, list(qs), accuracy).alias("vals"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("vals").alias("v"))
    return arr.select(*keys, F.explode(pairs).alias("p")).select(*keys, F.col("p.q").alias("q"),
                                                                F.col("p.v").alias(out_col))

