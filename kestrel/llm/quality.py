"""Text quality by ordinal regression on graded ratings.

A cumulative-link model (McCullagh, 1980): one set of weights over hashed features of the
text gives a position on a line, which ordered thresholds divide into the grades. So each
text gets the chance of reaching each grade, and an expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.fitting import adam, features_to_driver, sigmoid
from kestrel.llm.words import BLOCK, word_hashes

BUCKETS = 1024
STEPS = 300
# Bytes by kind: small and capital letters, digits and bytes beyond ASCII are alike, others stand for themselves.
_KINDS = bytes(97 if 97 <= b <= 122 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 128 if b > 127 else b for b in range(256))


class OrdinalModel(NamedTuple):
    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def _shapes(text: str) -> np.ndarray:
    """How often each hashed run of three kinds of bytes occurs, as a share."""
    kinds = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(_KINDS), np.uint8)
    counts = np.zeros(BUCKETS)
    for start in range(0, max(len(kinds) - 2, 0), BLOCK):
        part = kinds[start:start + BLOCK + 2].astype(np.uint32)
        runs = (part[:-2] * np.uint32(65599) + part[1:-1]) * np.uint32(65599) + part[2:]
        counts += np.bincount((runs * np.uint32(2654435769)) >> np.uint32(22), minlength=BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1))


def _repeats(words: np.ndarray) -> list[float]:
    """Length, and how much of the text repeats its own words, pairs and runs of words."""
    n = max(len(words), 1)
    same = [float((words[k:] == words[:-k]).mean()) if len(words) > k else 0.0 for k in (1, 2)]
    fresh = len(np.unique(words)) / n
    eights = words[7:] ^ (words[:-7] * np.uint64(3)) if len(words) > 7 else words[:0]
    again = 1 - len(np.unique(eights)) / len(eights) if len(eights) else 0.0
    short = [float(n <= limit) for limit in (5, 10, 20, 40, 80)]
    return [*same, fresh, again, np.log1p(n) / 10, *short]


def _features(texts: list[str | None]) -> np.ndarray:
    texts = [t if isinstance(t, str) else "" for t in texts]
    return np.array([np.r_[_shapes(t), _repeats(w)] for t, w in zip(texts, word_hashes(texts))], np.float32).reshape(len(texts), -1)


def fit_quality(sample: DataFrame) -> OrdinalModel:
    """Fit to a bounded sample of ``text`` and ``label``, any ordered grades.

    With a single grade every text gets that grade; without any, grades are null.
    """
    rows, labels = features_to_driver(sample, lambda texts: [f.view(np.int32) for f in _features(texts)])
    if not rows:
        return OrdinalModel(np.full(1, np.nan), np.zeros(0), np.zeros(_features([""]).shape[1], np.float32))
    grades, y = np.unique(labels.astype(float), return_inverse=True)
    x = np.array([r.view(np.float32) for r in rows])
    k = len(grades) - 1
    weights = np.zeros(x.shape[1], np.float32)
    if k == 0:
        return OrdinalModel(grades, np.zeros(0), weights)
    reached = np.array([(y >= g).mean() for g in range(1, k + 1)])
    cuts = -np.log(reached / (1 - reached))
    steps = np.r_[cuts[0], np.log(np.maximum(np.diff(cuts), 1e-3))].astype(np.float32)

    def thresholds(t: np.ndarray) -> np.ndarray:
        return np.cumsum(np.r_[t[0], np.exp(t[1:])])

    def gradients(w: np.ndarray, t: np.ndarray) -> list[np.ndarray]:
        above = np.c_[np.ones(len(y)), sigmoid((x @ w)[:, None] - thresholds(t)), np.zeros(len(y))]
        each = np.arange(len(y))
        a, b = above[each, y], above[each, y + 1]  # chances of reaching the grade, and the next
        chance = np.maximum(a - b, 1e-9)
        by_cut = np.bincount(y, a * (1 - a) / chance, k + 2)[1:k + 1] - np.bincount(y + 1, b * (1 - b) / chance, k + 2)[1:k + 1]
        later = np.cumsum(by_cut[::-1])[::-1] / len(y)
        return [(-((1 - a - b) @ x) / len(y) + 1e-5 * w).astype(np.float32), (later * np.r_[1, np.exp(t[1:])]).astype(np.float32)]

    adam([weights, steps], gradients, STEPS, 0.1)
    return OrdinalModel(grades, thresholds(steps), weights)


def score_quality(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``reach``: the chance of each grade but the lowest.

    ``docs`` needs ``text``; its other columns are kept, whatever their names but these two,
    which are replaced. Every row is scored, repeated rows too; a null text counts as empty.
    """

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            position = _features(texts.tolist()) @ model.weights if len(texts) else np.zeros(0)
            reach = sigmoid(position[:, None] - model.thresholds)
            grade = model.grades[0] + reach @ np.diff(model.grades)
            yield pd.DataFrame({"grade": grade, "reach": list(reach)})

    scored = F.pandas_udf(score, "grade double, reach array<double>")
    found = docs.withColumn("expected_grade", scored("text"))
    return found.withColumns({"reach": F.col("expected_grade.reach"), "expected_grade": F.col("expected_grade.grade")})
