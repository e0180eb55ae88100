"""Toxicity scores by a factorization machine over hashed terms.

The terms of a text are its words and their first letters, so that insults are also known
in compounds. Besides a weight for each term the machine learns one for each pair of terms,
as the inner product of two short vectors (Rendle, 2010). It is fitted to the terms that
tell the labels apart beyond chance, by themselves or together with another one: two
ordinary words may be toxic only where both stand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.fitting import adam, features_to_driver, sigmoid
from kestrel.llm.words import word_blocks

BUCKETS = 1 << 20
PREFIXES = (4, 5, 6)  # bytes
TERMS = 2048  # the terms that tell the labels apart best; as many again for pairs
DEVIATIONS = 3.0  # what chance explains is left out, or long texts would add it up
COMMON = 8192  # the terms that most texts have, of which every pair is looked at
PAIR_DEVIATIONS = 6.0  # higher, as there are millions of pairs
FACTORS = 4
STEPS = 150


class FactorizationMachine(NamedTuple):
    column: np.ndarray  # by bucket; -1: not used
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _terms(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, bucket) of every term, a block of texts at a time."""
    for block in word_blocks(texts):
        yield block.rows, (block.hashes() % np.uint64(BUCKETS)).astype(np.int32)
        for n in PREFIXES:
            long = block.ends - block.starts > n
            starts = block.starts[long]
            yield block.rows[long], ((block.hashes(starts, starts + n) + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int32)


def _term_sets(texts: list[str | None]) -> list[np.ndarray]:
    found = [np.zeros(0, np.int64)] + [np.unique(rows * np.int64(BUCKETS) + terms) for rows, terms in _terms(texts)]
    keys = np.unique(np.concatenate(found))
    rows = keys // BUCKETS
    return np.split((keys % BUCKETS).astype(np.int32), np.searchsorted(rows, np.arange(1, len(texts)))) if texts else []


def _presence(texts: list[np.ndarray], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each bucket's place in ``chosen``, or -1, and a matrix of the chosen terms that texts have."""
    column = np.full(BUCKETS, -1, np.int16)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(texts), len(chosen)), np.float32)
    for i, terms in enumerate(texts):
        used = column[terms]
        x[i, used[used >= 0]] = 1
    return column, x


def _fit_machine(x: np.ndarray, y: np.ndarray, bias: float) -> tuple[list[np.ndarray], np.ndarray]:
    """Bias, weights and factors, and the chance of label 1 that they give each text."""

    def chances(b: np.ndarray, w: np.ndarray, v: np.ndarray, xv: np.ndarray) -> np.ndarray:
        return sigmoid(b[0] + x @ w + 0.5 * ((xv ** 2).sum(1) - x @ (v ** 2).sum(1)))

    def gradients(b: np.ndarray, w: np.ndarray, v: np.ndarray) -> list[np.ndarray]:
        xv = x @ v
        g = ((chances(b, w, v, xv) - y) / len(y)).astype(np.float32)
        xg = g @ x
        return [np.array([g.sum()], np.float32), xg + 1e-4 * w, x.T @ (g[:, None] * xv) - xg[:, None] * v + 1e-3 * v]

    params = [np.array([bias], np.float32), np.zeros(x.shape[1], np.float32),
              np.random.default_rng(0).normal(0, 0.01, (x.shape[1], FACTORS)).astype(np.float32)]
    adam(params, gradients, STEPS, 0.05)
    return params, chances(*params, x @ params[2])


def _paired_terms(texts: list[np.ndarray], every: np.ndarray, y: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Terms of pairs whose texts are more, or less, often toxic than ``chance`` has it."""
    common = np.argsort(-every, kind="stable")[:COMMON]
    common = common[every[common] > 1]
    x = _presence(texts, common)[1]
    off, spread = (y - chance).astype(np.float32)[:, None], (chance * (1 - chance)).astype(np.float32)[:, None]
    best = np.zeros(len(common), np.float32)
    for at in range(0, len(common), 512):
        some, others = x[:, at:at + 512], x[:, at:]
        apart = np.abs((some * off).T @ others) / np.sqrt((some * spread).T @ others + 1)
        best[at:at + 512] = np.maximum(best[at:at + 512], apart.max(1))
        best[at:] = np.maximum(best[at:], apart.max(0))
    found = np.argsort(-best, kind="stable")[:TERMS]
    return common[found[best[found] >= PAIR_DEVIATIONS]]


def fit_toxicity(sample: DataFrame) -> FactorizationMachine:
    """Fit to a bounded sample of ``text`` and ``label`` (0 or 1).

    Without rows of both labels the machine scores every text by the share of label 1.
    """
    return _fit_terms(*features_to_driver(sample, _term_sets))


def _fit_terms(texts: list[np.ndarray], labels: np.ndarray) -> FactorizationMachine:
    y = labels.astype(np.float32)
    share = (y.sum() + 0.5) / (len(y) + 1)
    bias = float(np.log(share / (1 - share)))
    if len(y) == 0 or y.min() == y.max():
        return FactorizationMachine(np.full(BUCKETS, -1, np.int16), bias, np.zeros(1, np.float32), np.zeros((1, FACTORS), np.float32))
    ones = np.bincount(np.concatenate([t for t, v in zip(texts, y) if v]), minlength=BUCKETS)
    every = np.bincount(np.concatenate(texts), minlength=BUCKETS)
    # Standard deviations by which a term's texts are more, or less, often toxic than all.
    apart = np.abs(ones - every * share) / np.sqrt(np.maximum(every, 1) * share * (1 - share) + 1)
    chosen = np.argsort(-apart, kind="stable")[:TERMS]
    chosen = np.sort(chosen[apart[chosen] >= DEVIATIONS])
    column, x = _presence(texts, chosen)
    params, chance = _fit_machine(x, y, bias)
    # What single terms leave unexplained shows the pairs.
    more = np.setdiff1d(_paired_terms(texts, every, y, chance), chosen)
    if len(more):
        column, x = _presence(texts, np.union1d(chosen, more))
        params, _ = _fit_machine(x, y, bias)
    return FactorizationMachine(column, float(params[0][0]), params[1], params[2])


def _scores(model: FactorizationMachine, texts: list[str | None]) -> np.ndarray:
    width = len(model.weights)
    found = [np.zeros(0, np.int64)]
    for rows, terms in _terms(texts):
        columns = model.column[terms]
        used = columns >= 0
        found.append(np.unique(rows[used] * np.int64(width) + columns[used]))
    rows, columns = np.divmod(np.unique(np.concatenate(found)), width)
    total = lambda values: np.bincount(rows, values[columns], len(texts))
    pairs = sum(total(f) ** 2 - total(f ** 2) for f in model.factors.T)
    return sigmoid(model.bias + total(model.weights) + 0.5 * pairs)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, score): how likely each text is toxic, from 0 to 1.

    Every row of ``docs`` gives one, repeated rows too. A text without known terms, also a
    null or empty one, gets the score of no evidence. Other columns are ignored.
    """

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(_scores(model, texts.tolist()))

    return docs.select("doc_id", F.pandas_udf(score, "double")("text").alias("score"))
