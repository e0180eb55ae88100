"""Nearest neighbours by inner product, as a join of blocks of queries and candidates.

In each tile, vectors rounded to 8-bit integers give all products at once, with a bound on the
error of rounding. Only pairs that may still be among a query's nearest by that bound are
computed again from the original vectors; a heap for each query keeps the best of them.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.relational import top_k_per_group

QUERY_ROWS, CANDIDATE_ROWS = 1024, 8192  # of a tile
SLICE = 1024  # candidates compared at a time
EXACT_DIMENSIONS = 1024  # sums of so many products of 8-bit numbers are exact in 32-bit floats


def _vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v): usable vectors, one for each id."""
    v = F.col("v")
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & v.isNotNull() & ~F.exists(v, odd) & F.exists(v, lambda x: x != 0))
            .groupBy("id").agg(F.min("v").alias("v")))


def _rounded(v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, their scales, the norms of what rounding lost, and the norms of ``v``."""
    scale = np.abs(v).max(1) / 127
    scale[scale == 0] = 1
    small = np.rint(v / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(v - small * scale[:, None], axis=1), np.linalg.norm(v, axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    parts = [(a[:, i:i + EXACT_DIMENSIONS].astype(np.float32) @ b[:, i:i + EXACT_DIMENSIONS].astype(np.float32).T).astype(np.float64)
             for i in range(0, a.shape[1], EXACT_DIMENSIONS)]
    return sum(parts[1:], parts[0])


def _tile_neighbours(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    query_ids, ids = queries["id"].to_numpy(), candidates["id"].to_numpy()
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    if len(query_ids) and len(ids):
        q, c = np.stack(queries["v"].to_numpy()), np.stack(candidates["v"].to_numpy())
        small, scale, lost, norm = _rounded(q)
        floor = np.full(len(q), -np.inf)
        for at in range(0, len(c), SLICE):
            part, part_ids = c[at:at + SLICE], ids[at:at + SLICE]
            small_c, scale_c, lost_c, norm_c = _rounded(part)
            near = _products(small, small_c) * scale[:, None] * scale_c
            slack = (norm[:, None] * lost_c + lost[:, None] * (norm_c + lost_c)) * (1 + 1e-9) + 1e-12 * norm[:, None] * norm_c
            own = query_ids[:, None] == part_ids
            surely = np.where(own, -np.inf, near - slack)
            if len(part) > k:
                floor = np.fmax(floor, np.partition(surely, len(part) - k, axis=1)[:, len(part) - k])
            # Written so that products beyond the range of floats stay in.
            rows, columns = np.nonzero(~(near + slack < floor[:, None]) & ~own)
            for first in range(0, len(rows), 1 << 16):
                r, j = rows[first:first + (1 << 16)], columns[first:first + (1 << 16)]
                for i, score, other in zip(r.tolist(), (q[r] * part[j]).sum(1).tolist(), part_ids[j].tolist()):
                    if len(heaps[i]) < k:
                        heapq.heappush(heaps[i], (score, -other))
                    else:
                        heapq.heappushpop(heaps[i], (score, -other))
            floor = np.fmax(floor, [h[0][0] if len(h) == k else -np.inf for h in heaps])
    return pd.DataFrame([(i, -other, score) for i, heap in zip(query_ids.tolist(), heaps) for score, other in heap],
                        columns=["query_id", "vec_id", "score"])


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` candidates of largest inner product.

    The result is exact. Ranks start at 1; ties go to the smaller id; a candidate with the
    query's own id is not its neighbour. Both tables have integer ids and arrays of numbers.
    Rows with a null id, and vectors that are null, all zero or hold a null or non-finite
    number, take no part; of several rows with one id the smallest vector counts. Only vectors
    of the same length are compared. A query without candidates has no rows.
    """
    q = _vectors(queries, id_col, vector_col)
    # Of equal vectors only the smallest ids can be chosen: k of them, and one that is the query.
    c = top_k_per_group(_vectors(candidates, id_col, vector_col), ["v"], [F.col("id")], k + 1, "copy").drop("copy")
    q_blocks, c_blocks = (-(-df.count() // rows) or 1 for df, rows in ((q, QUERY_ROWS), (c, CANDIDATE_ROWS)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    keys = ["length", "q_block", "c_block"]
    q_tiles = q.select("id", "v", F.size("v").alias("length"), block(q_blocks).alias("q_block"), every(c_blocks).alias("c_block"))
    c_tiles = c.select("id", "v", F.size("v").alias("length"), every(q_blocks).alias("q_block"), block(c_blocks).alias("c_block"))
    found = q_tiles.groupBy(*keys).cogroup(c_tiles.groupBy(*keys)).applyInPandas(
        lambda a, b: _tile_neighbours(a, b, k), "query_id long, vec_id long, score double")
    ranked = top_k_per_group(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k)
    return ranked.select("query_id", "rank", "vec_id", "score")
