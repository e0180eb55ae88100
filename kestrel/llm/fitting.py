"""Shared steps of the text classifiers: a bounded training sample and the optimiser."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIT_ROWS = 8000  # at most so many labelled rows are used to fit a classifier


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int = FIT_ROWS,
                    evenly: bool = False) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, chosen by a hash of their ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label_col``. Rows
    with a null id, text or label can't teach anything and aren't drawn. The chosen labels
    are few, so the texts are not shuffled for them. ``evenly`` draws about as many of each
    label, and all of a rare one, so that every label is learned.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
              .select("doc_id", F.col(label_col).alias("label")).distinct())
    place = F.xxhash64("doc_id")
    if evenly:
        # A hash between 0 and 1 times the label's rows is about the row's rank in its label.
        chosen = chosen.join(F.broadcast(chosen.groupBy("label").agg(F.count("*").alias("n"))), "label")
        place = (place / 2.0 ** 64 + 0.5) * F.col("n")
    chosen = chosen.orderBy(place, "doc_id", "label").limit(rows).select("doc_id", "label")
    return docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def features_to_driver(sample: DataFrame, features: Callable[[list], list[np.ndarray]]) -> tuple[list[np.ndarray], np.ndarray]:
    """The feature arrays of a bounded sample's texts, made on the executors, and the labels."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"f": [x.tobytes() for x in features(batch["text"].tolist())], "label": batch["label"]})

    kind = sample.schema["label"].dataType.simpleString()
    found = sample.mapInPandas(extract, f"f binary, label {kind}").toPandas()
    order = np.lexsort([found["label"].to_numpy(), found["f"].to_numpy()]) if len(found) else []
    return [np.frombuffer(found["f"][i], np.int32) for i in order], found["label"].to_numpy()[order] if len(found) else np.zeros(0)


def adam(params: list[np.ndarray], gradients: Callable[..., list[np.ndarray]], steps: int, rate: float) -> None:
    """Minimise in place by Adam (Kingma and Ba, 2015); ``gradients`` takes the parameters."""
    means = [np.zeros_like(p) for p in params]
    squares = [np.zeros_like(p) for p in params]
    for t in range(1, steps + 1):
        for p, g, m, s in zip(params, gradients(*params), means, squares):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(s / (1 - 0.999 ** t)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
