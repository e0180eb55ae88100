"""Classification jobs over ``specimens.parquet`` and ``labelled_vectors.parquet``."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import classify as nb
from kestrel.operators.sparse_bayes import fit_sparse, predict_sparse
from kestrel.session import cut_lineage, run_dir, table_path, write_table
from kestrel.sources.specimens import MEASUREMENTS, read_specimens, split_specimens, unlabelled_specimens
from kestrel.sources.vectors import dense_features, parse_vector_lines, read_labelled_vectors, split_vectors

SMOOTHING = 1.0


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_specimens(read_specimens(spark, table_path(source_dir, "specimens")))[0]


def _split(spark: SparkSession, source_dir: str) -> DataFrame:
    return cut_lineage(nb.assign_split(_clean(spark, source_dir), "specimen_id"))


def _trained(split: DataFrame, smoothing: float = SMOOTHING):
    """(model, label index) for one smoothing."""
    train = split.where(F.col("split") == "train")
    index = cut_lineage(nb.label_index(train, "species"))
    rows = nb.assemble(nb.with_labels(train, index, "species"), MEASUREMENTS)
    return nb.fit(rows, smoothing), index


def _predictions(split: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    model, index = _trained(split, smoothing)
    test = nb.assemble(split.where(F.col("split") == "test"), MEASUREMENTS)
    return nb.predict(model, test, index, "species")


def load_specimens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine unusable rows with the failing column, write the clean table, return it."""
    clean, quarantine = split_specimens(read_specimens(spark, table_path(source_dir, "specimens")))
    out = run_dir(spark, "load_specimens")
    write_table(quarantine, f"{out}/quarantine")
    return write_table(clean, f"{out}/specimens")


def specimen_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reproducible 60/40 assignment by specimen id."""
    return nb.assign_split(_clean(spark, source_dir), "specimen_id").select("specimen_id", "split")


def index_species(spark: SparkSession, source_dir: str) -> DataFrame:
    """Species to numeric labels, most frequent first."""
    return nb.label_index(_clean(spark, source_dir), "species").select("species", "label", "n")


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled feature vectors of every clean specimen."""
    clean = cut_lineage(_clean(spark, source_dir))
    rows = nb.assemble(nb.with_labels(clean, nb.label_index(clean, "species"), "species"), MEASUREMENTS)
    return rows.select("specimen_id", "label", vector_to_array("features").alias("features"))


def species_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and mean measurements per species."""
    return _clean(spark, source_dir).groupBy("species").agg(
        F.count("*").alias("n"), *[F.avg(F.col(m).cast("double")).alias(f"mean_{m}") for m in MEASUREMENTS])


def naive_bayes_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parameters of the smoothing-1 model fitted on the training specimens."""
    model, index = _trained(_split(spark, source_dir))
    return nb.model_parameters(model, index, "species", MEASUREMENTS)


def naive_bayes_predict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted species and its probability for every test specimen."""
    pred = _predictions(_split(spark, source_dir))
    return pred.select("specimen_id", "species", F.col("predicted").alias("prediction"), "probability")


def classifier_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test accuracy of the smoothing-1 model."""
    return nb.accuracy(_predictions(_split(spark, source_dir)), "species", "predicted")


def _confusion(split: DataFrame, pred: DataFrame) -> DataFrame:
    actual = split.select("species").distinct()
    classes = [r[0] for r in split.where(F.col("split") == "train").select("species").distinct().collect()]
    return nb.confusion(pred, actual, classes, "species", "predicted")


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test specimens per actual and predicted species, zero cells included."""
    split = _split(spark, source_dir)
    return _confusion(split, _predictions(split))


def _cv(split: DataFrame) -> DataFrame:
    train = split.where(F.col("split") == "train")
    return nb.cross_validate(train, "specimen_id", "species", MEASUREMENTS)


def cross_validate_smoothing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-fold accuracy for smoothing 0.0 to 1.0 in steps of 0.2."""
    return _cv(_split(spark, source_dir))


def _tuned(split: DataFrame) -> tuple[float, DataFrame]:
    best = nb.best_setting(_cv(split))
    return best, nb.accuracy(_predictions(split, best), "species", "predicted")


def best_model_predict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best smoothing by cross-validation, refitted on all training rows, and its test accuracy."""
    best, acc = _tuned(_split(spark, source_dir))
    return acc.select(F.lit(best).alias("smoothing"), "accuracy")


def species_classifier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole job: load, split, train, evaluate, write the confusion matrix and quarantine,
    tune and evaluate the tuned model; returns one summary row."""
    raw = read_specimens(spark, table_path(source_dir, "specimens"))
    clean, quarantine = split_specimens(raw)
    out = run_dir(spark, "species_classifier_job")
    write_table(quarantine, f"{out}/quarantine")
    split = write_table(nb.assign_split(clean, "specimen_id"), f"{out}/specimens")
    pred = cut_lineage(_predictions(split))
    write_table(_confusion(split, pred), f"{out}/confusion_matrix")
    acc = nb.accuracy(pred, "species", "predicted").first()["accuracy"]
    best, tuned = _tuned(split)
    tuned_acc = tuned.first()["accuracy"]
    counts = split.groupBy().agg(F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
                                 F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"))
    return counts.select("train_rows", "test_rows", F.lit(acc).cast("double").alias("accuracy"),
                         F.lit(best).alias("best_smoothing"), F.lit(tuned_acc).cast("double").alias("tuned_accuracy"))


def load_labelled_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate sparse samples, write clean dense vectors and the quarantine; return the clean table."""
    clean, quarantine = split_vectors(read_labelled_vectors(spark, table_path(source_dir, "labelled_vectors")))
    out = run_dir(spark, "load_labelled_vectors")
    write_table(quarantine, f"{out}/quarantine")
    return write_table(clean, f"{out}/vectors")


def load_vector_files(spark: SparkSession, path: str) -> DataFrame:
    """Labelled samples from text files of index:value pairs, as vectors of one length; return the clean table.

    Lines that can't be read go to the quarantine as they are.
    """
    out = run_dir(spark, "load_vector_files")
    parsed = write_table(parse_vector_lines(spark.read.text(path)), f"{out}/lines")
    write_table(parsed.where("NOT readable").select("value"), f"{out}/quarantine")
    samples = parsed.where("readable")
    size = samples.agg(F.max(F.element_at(F.concat(F.array(F.lit(-1)), "indices"), -1))).first()[0]
    sized = samples.withColumn("size", F.lit((size if size is not None else -1) + 1))
    return write_table(sized.select("label", dense_features().alias("features")), f"{out}/vectors")


def _vector_split(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_labelled_vectors(spark, table_path(source_dir, "labelled_vectors")).dropDuplicates(["vec_id"])
    return cut_lineage(nb.assign_split(raw, "vec_id"))


def _vector_model(split: DataFrame) -> DataFrame:
    size = split.agg(F.max("size")).first()[0] or 0
    return fit_sparse(split.where(F.col("split") == "train"), size, SMOOTHING)


def vector_naive_bayes_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parameters of the smoothing-1 model on the training sparse vectors."""
    return _vector_model(_vector_split(spark, source_dir))


def vector_classifier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split sparse vectors 60/40, train with smoothing 1 and report test accuracy."""
    split = _vector_split(spark, source_dir)
    pred = predict_sparse(cut_lineage(_vector_model(split)), split.where(F.col("split") == "test"), "vec_id")
    acc = nb.accuracy(pred, "label", "predicted").first()["accuracy"]
    counts = split.groupBy().agg(F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
                                 F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"))
    return counts.select("train_rows", "test_rows", F.lit(acc).cast("double").alias("accuracy"))


def label_unlabelled_specimens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the classifier as one model, load it again and name the species of unlabelled specimens."""
    split = _split(spark, source_dir)
    path = f"{run_dir(spark, 'label_unlabelled_specimens')}/model"
    nb.fit_classifier(split.where(F.col("split") == "train"), "species", MEASUREMENTS, SMOOTHING).write().save(path)
    unlabelled = unlabelled_specimens(read_specimens(spark, table_path(source_dir, "specimens")))
    named = PipelineModel.load(path).transform(unlabelled)
    return named.select("specimen_id", F.col("predicted").alias("prediction"), F.array_max(vector_to_array("probability")).alias("probability"))
