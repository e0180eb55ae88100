"""Multinomial naive Bayes on Spark ML, with hash-based splits and set-based evaluation.

With smoothing s, K classes and F features the model is
``log_prior_c = ln((n_c + s) / (n + K s))`` and
``log_likelihood_cj = ln((t_cj + s) / (t_c + F s))``, where t sums feature values; a row
is predicted as the class with the largest ``log_prior_c + sum_j x_j log_likelihood_cj``,
ties to the smaller label. Labels number the classes of the training rows from 0, most
frequent first, ties by class name.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import unit_hash

SPLIT_SEED = 1234
FOLD_SEED = "1234:fold"
TRAIN_WEIGHT = 0.6
SMOOTHING_GRID = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]


def assign_split(df: DataFrame, key: str, seed=SPLIT_SEED, train_weight: float = TRAIN_WEIGHT) -> DataFrame:
    """Adds ``split`` = 'train' when u(key) < train_weight, else 'test'."""
    return df.withColumn("split", F.when(unit_hash(key, seed) < F.lit(train_weight), "train").otherwise("test"))


def assign_folds(df: DataFrame, key: str, folds: int = 3, seed=FOLD_SEED) -> DataFrame:
    """Adds ``fold`` = floor(folds * v(key)) from a second, independent hash."""
    return df.withColumn("fold", F.floor(F.lit(folds) * unit_hash(key, seed)).cast("int"))


def label_index(df: DataFrame, cls: str) -> DataFrame:
    """(class, label, n): 0.0 for the most frequent class, ties by ascending class text.

    One row per class, so the window runs over a table the size of the model.
    """
    counts = df.groupBy(cls).agg(F.count("*").alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(cls).asc())
    return counts.select(cls, (F.row_number().over(w) - 1).cast("double").alias("label"), "n")


def with_labels(df: DataFrame, index: DataFrame, cls: str) -> DataFrame:
    """Attach ``label`` from a class index (one row per class, so broadcast)."""
    return df.join(F.broadcast(index.select(cls, "label")), cls, "left")


def assemble(df: DataFrame, columns: list[str], out: str = "features") -> DataFrame:
    """Numeric columns into one vector, in order, as doubles."""
    return VectorAssembler(inputCols=columns, outputCol=out, handleInvalid="error").transform(df)


def fit(train: DataFrame, smoothing: float = 1.0, label: str = "label", features: str = "features") -> NaiveBayesModel:
    """Spark ML's multinomial naive Bayes; rejects zero smoothing when a class never sees a
    feature, where its probabilities would be NaN."""
    if smoothing == 0:
        per_feature = (train.select(label, F.posexplode(vector_to_array(features)).alias("j", "x"))
                       .groupBy(label, "j").agg(F.sum("x").alias("t")))
        if not per_feature.where(F.col("t") == 0).isEmpty():
            raise ValueError("smoothing 0 with a zero class-feature sum gives NaN probabilities")
    nb = NaiveBayes(smoothing=float(smoothing), modelType="multinomial", labelCol=label, featuresCol=features)
    return nb.fit(train)


def model_parameters(model: NaiveBayesModel, index: DataFrame, cls: str, feature_names: list) -> DataFrame:
    """(class, label, feature, log_prior, log_likelihood): one row per class and feature.

    The parameters are K x F numbers already held by the model."""
    pi = model.pi.toArray().tolist()
    theta = model.theta.toArray().tolist()
    rows = [(float(c), feature_names[j], pi[c], theta[c][j]) for c in range(len(pi)) for j in range(len(feature_names))]
    spark = index.sparkSession
    params = spark.createDataFrame(rows, "label double, feature string, log_prior double, log_likelihood double")
    return index.select(cls, "label").join(params, "label").select(cls, "label", "feature", "log_prior", "log_likelihood")


def predict(model: NaiveBayesModel, df: DataFrame, index: DataFrame, cls: str) -> DataFrame:
    """Adds ``predicted`` (class name) and ``probability`` (of the predicted class)."""
    scored = model.transform(df)
    names = index.select(F.col("label").alias("prediction"), F.col(cls).alias("predicted"))
    prob = F.element_at(vector_to_array("probability"), F.col("prediction").cast("int") + 1)
    return (scored.withColumn("probability", prob).join(F.broadcast(names), "prediction", "left")
            .drop("rawPrediction"))


def fit_classifier(train: DataFrame, cls: str, columns: list[str], smoothing: float = 1.0) -> PipelineModel:
    """One fitted model from the measurement ``columns`` to a class name in ``predicted``.

    It can be saved with ``write()`` and loaded again, and needs no class column to predict.
    """
    index = label_index(train, cls)
    names = [row[cls] for row in index.orderBy("label").collect()]  # one row per class
    model = fit(assemble(with_labels(train, index, cls), columns), smoothing)
    return PipelineModel([VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="error"), model,
                          IndexToString(inputCol="prediction", outputCol="predicted", labels=names)])


def accuracy(pred: DataFrame, actual: str, predicted: str) -> DataFrame:
    """(accuracy): share of rows whose prediction equals the actual class; NULL for no rows."""
    hit = F.coalesce((F.col(actual) == F.col(predicted)).cast("double"), F.lit(0.0))
    return pred.agg(F.avg(hit).alias("accuracy"))


def confusion(pred: DataFrame, actual_classes: DataFrame, predicted_classes: list[str],
              actual: str, predicted: str) -> DataFrame:
    """(actual, predicted, n) over every class pair, zero cells included.

    ``predicted_classes`` are the model's own classes (already on the driver with the model),
    so each actual class simply lists them; no join of the two class sets is needed.
    """
    counts = pred.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count("*").alias("n"))
    grid = actual_classes.select(F.col(actual).alias("actual"),
                                 F.explode(F.array(*[F.lit(c) for c in predicted_classes])).alias("predicted"))
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def _class_scores(x: list[Column], priors: dict, likelihoods: dict, labels: dict) -> Column:
    """Struct (score, -label, class) of the best class; struct order breaks score ties to the
    smaller label."""
    candidates = []
    for c, lp in priors.items():
        score = F.lit(lp)
        for j, xj in enumerate(x):
            score = score + xj * F.lit(likelihoods[c][j])
        candidates.append(F.struct(score.alias("s"), F.lit(-labels[c]).alias("neg_label"), F.lit(c).alias("cls")))
    return F.array_max(F.array(*candidates))


def cross_validate(train: DataFrame, key: str, cls: str, features: list[str], grid=SMOOTHING_GRID,
                   folds: int = 3) -> DataFrame:
    """(smoothing, accuracy): mean over folds of the held-out accuracy of a model fitted on
    the other folds, for every smoothing in ``grid``.

    All folds x settings are evaluated in two passes instead of one fit each: one grouped
    sum gives every fold's class-feature totals (a table of folds x classes rows, the
    models' own size), the models follow from those totals, and one scan scores every held-
    out row under every model as column expressions. Each fold labels its own classes. A
    setting is NULL when smoothing 0 meets a zero class-feature sum in some fold.
    """
    data = assign_folds(train, key, folds)
    sums = [F.sum(F.col(f).cast("double")).alias(f"t{j}") for j, f in enumerate(features)]
    stats = data.groupBy("fold", cls).agg(F.count("*").alias("n"), *sums).collect()
    x = [F.col(f).cast("double") for f in features]
    nf = len(features)
    result = []
    hits = []
    for s in grid:
        valid = True
        per_fold = []
        for k in range(folds):
            n_c, t = {}, {}
            for r in stats:
                if r["fold"] == k:
                    continue
                n_c[r[cls]] = n_c.get(r[cls], 0) + r["n"]
                t.setdefault(r[cls], [0.0] * nf)
                for j in range(nf):
                    t[r[cls]][j] += r[f"t{j}"]
            order = sorted(n_c, key=lambda c: (-n_c[c], c.encode("utf-8")))
            labels = {c: i for i, c in enumerate(order)}
            n, kk = sum(n_c.values()), len(n_c)
            if s == 0 and any(v == 0 for c in t for v in t[c]):
                valid = False
                break
            priors = {c: math.log((n_c[c] + s) / (n + kk * s)) for c in order}
            tl = {c: sum(t[c]) for c in order}
            likes = {c: [math.log((t[c][j] + s) / (tl[c] + nf * s)) for j in range(nf)] for c in order}
            per_fold.append(_class_scores(x, priors, likes, labels))
        if not valid:
            result.append((s, None))
            continue
        best = F.lit(None)
        for k, expr in enumerate(per_fold):
            best = F.when(F.col("fold") == k, expr["cls"]).otherwise(best)
        name = f"hit_{len(hits)}"
        hits.append((s, name, F.coalesce((best == F.col(cls)).cast("int"), F.lit(0))))
        result.append((s, name))
    spark = train.sparkSession
    # Exact integer hit counts per fold, averaged in fold order, so equal settings tie exactly.
    per = {r["fold"]: r for r in data.groupBy("fold").agg(
        F.count("*").alias("rows"), *[F.sum(h[2]).alias(h[1]) for h in hits]).collect()} if hits else {}
    means = {}
    for _, name, _ in hits:
        fold_acc = [per[k][name] / per[k]["rows"] for k in range(folds) if k in per]
        means[name] = sum(fold_acc) / len(fold_acc) if fold_acc else None
    rows = [(float(s), None if name is None or means[name] is None else float(means[name])) for s, name in result]
    return spark.createDataFrame(rows, "smoothing double, accuracy double")


def best_setting(cv: DataFrame) -> float:
    """The smoothing with the highest non-NULL accuracy; ties to the first grid entry."""
    rows = cv.where(F.col("accuracy").isNotNull()).orderBy(F.col("accuracy").desc(), F.col("smoothing").asc()).first()
    return float(rows["smoothing"])
