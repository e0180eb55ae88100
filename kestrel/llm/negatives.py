"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

Within a block of rows each dimension has a list of the rows in order of their number there. For
an anchor the lists are read together, from the end at which its products are largest. Every row met
is scored in full. No row still unread can score more than the sum of the products where the
lists now stand, so reading stops once that sum is below the last place of all that is sought.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.relational import top_k_per_group
from kestrel.session import cut_lineage

SCALE = 256  # numbers are rounded down to multiples of 1 / SCALE
LARGEST = 1 << 26  # scaled numbers below it have exact scores in up to 2048 dimensions
BLOCK_NUMBERS = 1 << 19  # of the candidates of a tile
ANCHOR_NUMBERS = 1 << 16
FIRST_READ = 16  # rows read from each list at first; then as many again as before


def _usable(df: DataFrame, keep: int | None) -> DataFrame:
    """(id, label, v): scaled vectors of one row for each id; of equal ones at most the ``keep`` smallest ids."""
    v = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(SCALE * x))
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= LARGEST / SCALE)
    fit = df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
                   & ~F.exists(F.col("embedding").cast("array<double>"), odd))
    rows = fit.select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), v.cast("array<int>").alias("v")).alias("x"))
    rows = rows.groupBy("id").agg(F.min("x").alias("x")).select("id", "x.label", "x.v")
    return rows if keep is None else top_k_per_group(rows, ["v", "label"], [F.col("id")], keep, "copy").drop("copy")


class _Block:
    """Candidates in the order of their ids, with a sorted list of rows for each dimension."""

    def __init__(self, rows: pd.DataFrame) -> None:
        rows = rows.sort_values("id")
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.v = np.stack(rows["v"].to_numpy()).astype(np.int64)
        self.lists = np.argsort(self.v, axis=0).astype(np.int32)
        self.floats = self.v.astype(np.float64)
        self.most = float(np.abs(self.v).max(initial=0))

    def _scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        if self.most * float(np.abs(anchor).max(initial=0)) * len(anchor) < 2 ** 53:  # exact in floating point, and faster
            return (self.floats[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return self.v[rows] @ anchor

    def best(self, anchor: np.ndarray, fits: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores (both ends in) the first ``k`` fitting rows by score, then id: (ids, scores)."""
        n, dims = len(self.ids), np.flatnonzero(anchor)
        signs = anchor[dims] > 0
        unread, rows, scores = np.ones(n, bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, to, most = 0, min(FIRST_READ, n), -(1 << 62)
        while True:
            if len(dims):
                part = np.where(signs, self.lists[n - to:n - at, dims][::-1], self.lists[at:to, dims])
                bound = int(self.v[part[-1], dims] @ anchor[dims])
            else:  # all scores are zero
                part, bound, to = np.arange(n), 0, n
            met = np.zeros(n, bool)
            met[part.ravel()] = True
            new = np.flatnonzero(met & unread & fits)
            unread &= ~met
            rows, scores = np.r_[rows, new], np.r_[scores, self._scores(new, anchor)]
            most = max(most, int(scores[len(scores) - len(new):].max(initial=most)))
            done = to == n or not unread.any()
            # No place can be sure while an unread row may score more than every row read.
            if done or all(bound < max(low, most) for low, _ in windows):
                found = [_first(rows, scores, low, high, k) for low, high in windows]
                if done or all(bound < low or (len(s) == k and bound < s[-1]) for (_, s), (low, _) in zip(found, windows)):
                    return [(self.ids[r], s) for r, s in found]
            at, to = to, min(2 * to, n)


def _first(rows: np.ndarray, scores: np.ndarray, low: int, high: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` rows that score from ``low`` to ``high``, by score, then row."""
    fit = np.flatnonzero((scores >= low) & (scores <= high))
    if len(fit) > k:
        fit = fit[scores[fit] >= np.partition(scores[fit], len(fit) - k)[len(fit) - k]]
    fit = fit[np.lexsort([rows[fit], -scores[fit]])][:k]
    return rows[fit], scores[fit]


def _in_tiles(anchors: DataFrame, candidates: DataFrame, search: Callable[[pd.Series, _Block], list[tuple]], schema: str) -> DataFrame:
    """The rows that ``search`` finds for each anchor in each block of candidates of its length."""
    blocks = [-(-(df.agg(F.sum(F.size("v"))).first()[0] or 0) // numbers) or 1
              for df, numbers in ((anchors, ANCHOR_NUMBERS), (candidates, BLOCK_NUMBERS))]
    own = [F.pmod(F.xxhash64("id"), F.lit(n)) for n in blocks]
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in blocks]
    keys = ["length", "a_block", "c_block"]
    a = anchors.select("*", F.size("v").alias("length"), own[0].alias("a_block"), every[1].alias("c_block"))
    c = candidates.select("*", F.size("v").alias("length"), every[0].alias("a_block"), own[1].alias("c_block"))
    columns = [part.split()[0] for part in schema.split(", ")]

    def run(a: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(a) and len(c):
            block = _Block(c)
            for row in a.itertuples():
                found += search(row, block)
        return pd.DataFrame(found, columns=columns)

    return a.groupBy(*keys).cogroup(c.groupBy(*keys)).applyInPandas(run, schema)


def mine_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of hard negatives.

    Both tables have an integer ``vec_id`` and ``label`` and an array ``embedding``. Numbers are multiplied by
    256 and rounded down; a score is the inner product with the anchor. Rows come in order of score, largest first, then id.
    The positives of an anchor are its first other rows of the same label. For each positive, the negatives are
    the first rows of other labels that score from ``low`` to ``high`` percent of it. Only vectors of one
    length are compared. Rows with a null id or label, and vectors that are null or hold a null, a
    non-finite number or one beyond 262144, take no part; of several rows with one id the smallest counts.
    Anchors without positives, and positives without negatives, have no rows.
    """
    a = cut_lineage(_usable(anchors, None))
    c = cut_lineage(_usable(rows, max(positives + 1, negatives)))

    def nearest(anchor, block: _Block) -> list[tuple]:
        fits = (block.labels == anchor.label) & (block.ids != anchor.id)
        (ids, scores), = block.best(np.asarray(anchor.v, np.int64), fits, [(-(1 << 62), 1 << 62)], positives)
        return [(anchor.id, i, s) for i, s in zip(ids.tolist(), scores.tolist())]

    near = _in_tiles(a, c, nearest, "id long, positive_id long, score long")
    near = top_k_per_group(near, ["id"], [F.desc("score"), F.col("positive_id")], positives)
    chosen = near.groupBy("id").agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("score").alias("scores"))

    def hard(anchor, block: _Block) -> list[tuple]:
        windows = [(-(-low * s // 100), high * s // 100) for s in map(int, anchor.scores)]
        found = block.best(np.asarray(anchor.v, np.int64), block.labels != anchor.label, windows, negatives)
        return [(anchor.id, int(p), i, int(s), t) for p, s, (ids, scores) in zip(anchor.positive_ids, anchor.scores, found)
                for i, t in zip(ids.tolist(), scores.tolist())]

    found = _in_tiles(cut_lineage(a.join(chosen, "id")), c, hard,
                      "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    ranked = top_k_per_group(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.col("negative_id")], negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
