"""Multinomial naive Bayes over sparse rows, whose zeros are never filled in.

A row holds its non-zero entries as ``indices`` and ``values``. Zeros add nothing to the sums of
a class, nor to a row's score, so both follow from the entries alone. The formulas are those of
``kestrel.operators.classify``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRIOR = -1  # the feature index under which a class's prior takes part in the scores


def _entries() -> Column:
    """(feature, x) of a row's non-zero entries; missing lists have none."""
    pairs = F.zip_with("indices", "values", lambda i, x: F.struct(i.alias("feature"), x.alias("x")))
    return F.coalesce(pairs, F.array().cast("array<struct<feature:int,x:double>>"))


def fit_sparse(train: DataFrame, size: int, smoothing: float = 1.0) -> DataFrame:
    """(label, feature, log_prior, log_likelihood) for every class and each of ``size`` features."""
    entries = train.select("label", F.inline(_entries()))
    sums = entries.groupBy("label", "feature").agg(F.sum("x").alias("t"))
    total = F.aggregate(F.coalesce("values", F.array().cast("array<double>")), F.lit(0.0), lambda a, x: a + x)
    classes = train.groupBy("label").agg(F.count("*").alias("n_c"), F.sum(total).alias("t_c"))
    every = Window.partitionBy()  # over one row per class
    prior = F.ln((F.col("n_c") + smoothing) / (F.sum("n_c").over(every) + F.count("*").over(every) * smoothing))
    grid = classes.select("label", "t_c", prior.alias("log_prior")).withColumn("feature", F.explode(F.sequence(F.lit(0), F.lit(size - 1))))
    likelihood = F.ln((F.coalesce("t", F.lit(0.0)) + smoothing) / (F.col("t_c") + size * smoothing))
    return grid.join(sums, ["label", "feature"], "left").select("label", "feature", "log_prior", likelihood.alias("log_likelihood"))


def predict_sparse(model: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """(key, label, predicted): the most likely class of each row, ties to the smaller label.

    Entries meet the model by feature, and a row's partial scores are added up before they are
    shuffled. Each row has one more entry for the prior, so rows without entries are scored too.
    """
    priors = model.select(F.col("label").alias("predicted"), F.lit(PRIOR).alias("feature"), F.col("log_prior").alias("weight")).distinct()
    weights = model.select(F.col("label").alias("predicted"), "feature", F.col("log_likelihood").alias("weight")).unionByName(priors)
    prior = F.array(F.struct(F.lit(PRIOR).alias("feature"), F.lit(1.0).alias("x")))
    entries = rows.select(key, "label", F.inline(F.concat(prior, _entries())))
    scores = entries.join(weights, "feature").groupBy(key, "label", "predicted").agg(F.sum(F.col("x") * F.col("weight")).alias("score"))
    best = F.max_by("predicted", F.struct("score", -F.col("predicted")))
    return scores.groupBy(key, "label").agg(best.alias("predicted"))
