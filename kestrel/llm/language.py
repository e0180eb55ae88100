"""Language of texts, word by word, by a linear-chain conditional random field.

Each word has features: itself (a learned lexicon), its first and last letters and n-grams
inside it. Learned weights of these and of a language following another label the words of a
text that may switch languages, by forward-backward (Lafferty, McCallum and Pereira, 2001).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.fitting import adam
from kestrel.llm.words import Words, word_blocks

CHAIN = 32  # words labelled together; a text is cut into consecutive chains
BUCKETS = 1 << 16
STEPS = 60
CHAINS_PER_TEXT = 4
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # bucket x language
    moves: np.ndarray  # language x next language


def _word_features(block: Words) -> np.ndarray:
    """(word, feature): buckets of the lexicon, affix and n-gram features of each word."""
    s, e = block.starts, block.ends
    spans = [(s, e)] + [(s, np.minimum(s + n, e)) for n in (1, 2, 3)] + [(np.maximum(e - n, s), e) for n in (1, 2, 3)] + [
        (np.minimum(s + at, e), np.minimum(s + at + 3, e)) for at in (1, 3, 5)]
    out = np.empty((len(s), len(spans)), np.int32)
    for k, (a, b) in enumerate(spans):
        out[:, k] = (block.hashes(a, b) + np.uint64(0x9E37 * k)) % np.uint64(BUCKETS)
    return out


def _posteriors(emitted: np.ndarray, moves: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains (chain, word, language); words from ``length`` on are padding.

    Gives each word's chance of each language, and the expected number of moves summed over
    all chains.
    """
    n, t, k = emitted.shape
    e = np.exp(emitted - emitted.max(2, keepdims=True))
    m = np.exp(moves)
    forward, backward = np.empty_like(e), np.ones_like(e)
    forward[:, 0] = e[:, 0] / e[:, 0].sum(1, keepdims=True)
    for i in range(1, t):
        a = (forward[:, i - 1] @ m) * e[:, i]
        forward[:, i] = a / a.sum(1, keepdims=True)
    pairs = np.zeros((k, k))
    for i in range(t - 2, -1, -1):
        later = e[:, i + 1] * backward[:, i + 1]
        b = later @ m.T
        inside = (i + 1 < length)[:, None]
        total = (forward[:, i] * b).sum(1, keepdims=True)
        pairs += m * ((forward[:, i] * inside / total).T @ later)
        backward[:, i] = np.where(inside, b / b.sum(1, keepdims=True), 1)
    p = forward * backward
    return p / p.sum(2, keepdims=True), pairs


def _chains(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the words of texts into chains: each word's chain and place, and the chains' lengths."""
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    place = np.arange(len(rows)) - np.repeat(first, np.diff(np.r_[first, len(rows)]))
    chain = np.cumsum(place % CHAIN == 0) - 1
    return chain, place % CHAIN, np.bincount(chain)


def _training_chains(sample: DataFrame) -> pd.DataFrame:
    """(label, words): up to ``CHAINS_PER_TEXT`` chains from all over each sampled text."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in word_blocks(batch["text"]):
                chain, _, lengths = _chains(block.rows)
                ends = np.cumsum(lengths)
                of = block.rows[ends - 1]
                n = np.bincount(of)[of]
                rank = np.arange(len(of)) - np.searchsorted(of, of)
                stride = -(-n // CHAINS_PER_TEXT)
                features = _word_features(block)
                used = np.flatnonzero(rank % stride == 0)
                yield pd.DataFrame({"label": batch["label"].to_numpy()[of[used]],
                                    "words": [features[ends[i] - lengths[i]:ends[i]].tobytes() for i in used]})

    return sample.mapInPandas(cut, "label string, words binary").toPandas().sort_values(["label", "words"], ignore_index=True)


def fit_language(sample: DataFrame) -> LanguageModel:
    """Fit to a bounded sample of ``text`` and ``label``, the text's main language.

    The words of a text are taken to be of its language. As such texts alone would teach
    that languages never switch, every fourth training chain continues with words of another.
    An empty sample gives a model that knows no language.
    """
    rows = _training_chains(sample)
    if rows.empty:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0), np.float32))
    languages = sorted(rows["label"].unique())
    width = len(_word_features(Words(*[np.zeros(1, np.int64)] * 3, np.zeros(2, np.uint64)))[0])
    words = [np.frombuffer(w, np.int32).reshape(-1, width) for w in rows["words"]]
    y_of = np.searchsorted(languages, rows["label"])
    order = np.random.default_rng(0).permutation(len(words))
    x = np.zeros((len(words), CHAIN, width), np.int32)
    y = np.full((len(words), CHAIN), -1)
    for i, j in enumerate(order):
        half = CHAIN // 2 if i % 4 == 0 else CHAIN
        parts = [(words[j][:half], y_of[j])]
        if half < CHAIN:
            other = order[i - 1]
            parts.append((words[other][:CHAIN - len(parts[0][0])], y_of[other]))
        x[i, :sum(len(p) for p, _ in parts)] = np.concatenate([p for p, _ in parts])
        y[i, :sum(len(p) for p, _ in parts)] = np.concatenate([np.full(len(p), label) for p, label in parts])
    k, known = len(languages), y >= 0
    length, one = known.sum(1), np.eye(k)
    truth = np.where(known[..., None], one[y], 0)
    follows = known[:, 1:]
    seen = np.bincount((y[:, :-1] * k + y[:, 1:])[follows], minlength=k * k).reshape(k, k)
    flat, total = x[known].ravel(), known.sum()

    def gradients(w: np.ndarray, m: np.ndarray) -> list[np.ndarray]:
        chance, pairs = _posteriors(w[x].sum(2), m, length)
        off = (chance - truth)[known] / total
        by_word = np.stack([np.bincount(flat, np.repeat(off[:, c], width), BUCKETS) for c in range(k)], 1)
        return [by_word + 1e-7 * w, (pairs - seen) / total + 1e-4 * m]

    weights, moves = np.zeros((BUCKETS, k)), np.zeros((k, k))
    adam([weights, moves], gradients, STEPS, 0.1)
    return LanguageModel(languages, weights.astype(np.float32), moves.astype(np.float32))


def _shares(model: LanguageModel, texts: list[str | None]) -> np.ndarray:
    """(text, language): expected number of words."""
    k = len(model.languages)
    out = np.zeros((len(texts), k))
    for block in word_blocks(texts):
        features = _word_features(block)
        chain, place, lengths = _chains(block.rows)
        emitted = np.zeros((len(lengths), CHAIN, k), np.float32)
        scores = model.weights[features[:, 0]]
        for f in features.T[1:]:
            scores += model.weights[f]
        emitted[chain, place] = scores
        chance = _posteriors(emitted, model.moves, lengths)[0][chain, place]
        for c in range(k):
            out[:, c] += np.bincount(block.rows, chance[:, c], len(texts))
    return out


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, word_shares): the language of most words of each text.

    ``score`` is that language's share of the words, ``word_shares`` has the share of every
    learned language. A text without a letter, also a null or empty one, is ``und`` with
    score 0, as is every text if no language was learned. Every row gives one, repeated rows too.
    Other columns are ignored.
    """
    if not model.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast("array<double>").alias("word_shares"))
    names = np.array(model.languages, object)

    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            words = _shares(model, texts.tolist())
            share = words / np.maximum(words.sum(1, keepdims=True), 1e-9)
            best = share.argmax(1)
            yield pd.DataFrame({"lang": names[best], "score": np.clip(share[np.arange(len(share)), best], 0, 1),
                                "shares": list(share)})

    labelled = F.pandas_udf(label, "lang string, score double, shares array<double>")
    lettered = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    found = docs.select("doc_id", lettered.alias("lettered"), labelled("text").alias("found"))
    return found.select("doc_id", F.when(F.col("lettered"), F.col("found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("found.score")).otherwise(0.0).alias("score"),
                        F.col("found.shares").alias("word_shares"))
