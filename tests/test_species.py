import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from kestrel.operators import classify as nb
from kestrel.operators.sparse_bayes import fit_sparse, predict_sparse
from kestrel.plans import species as plans
from kestrel.plans import species_sql as sql
from tests.oracle import assert_same


def small_train(spark):
    # Made-up two-feature samples: class a has [2, 0] and [3, 0], class b has [1, 4].
    df = spark.createDataFrame([(1, "a", 2.0, 0.0), (2, "a", 3.0, 0.0), (3, "b", 1.0, 4.0)],
                               "id long, species string, x0 double, x1 double")
    index = nb.label_index(df, "species")
    return nb.assemble(nb.with_labels(df, index, "species"), ["x0", "x1"]), index


def test_model_formulas_small(spark):
    rows, index = small_train(spark)
    model = nb.fit(rows, 1.0)
    assert [round(math.exp(v), 9) for v in model.pi.toArray()] == [0.6, 0.4]
    theta = [[round(math.exp(v), 9) for v in row] for row in model.theta.toArray()]
    assert theta == [[round(6 / 7, 9), round(1 / 7, 9)], [round(2 / 7, 9), round(5 / 7, 9)]]
    pred = nb.predict(model, rows, index, "species").where(F.col("id") == 1).first()
    assert pred.predicted == "a" and math.isclose(pred.probability, 27 / 29)


def test_zero_smoothing_rejected_when_a_feature_sum_is_zero(spark):
    rows, _ = small_train(spark)
    with pytest.raises(ValueError):
        nb.fit(rows, 0.0)


def test_fitted_classifier_can_be_saved_and_loaded(spark, tmp_path):
    # Made-up two-feature samples; the rows to predict have no class.
    train = spark.createDataFrame([("b", 2.0, 0.0), ("b", 3.0, 0.0), ("a", 1.0, 4.0)], "species string, x0 double, x1 double")
    nb.fit_classifier(train, "species", ["x0", "x1"]).write().save(str(tmp_path / "model"))
    new = spark.createDataFrame([(1, 5.0, 0.0), (2, 0.0, 5.0)], "id long, x0 double, x1 double")
    got = PipelineModel.load(str(tmp_path / "model")).transform(new)
    assert {r.id: r.predicted for r in got.collect()} == {1: "b", 2: "a"}


def test_labels_most_frequent_first_ties_by_name(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "species string")
    got = [(r.species, r.label) for r in nb.label_index(df, "species").orderBy("label").collect()]
    assert got == [("c", 0.0), ("a", 1.0), ("b", 2.0)]


def test_sparse_rows_without_entries_go_by_the_prior(spark):
    # Made-up samples: class 1 is the more frequent one; feature 0 marks class 0.
    df = spark.createDataFrame([(1, 0.0, [0], [9.0]), (2, 1.0, [1], [9.0]), (3, 1.0, [], []), (4, 1.0, None, None)],
                               "vec_id long, label double, indices array<int>, values array<double>")
    model = fit_sparse(df, 2)
    got = {(r.label, r.feature): round(math.exp(r.log_likelihood), 9) for r in model.collect()}
    assert got == {(0.0, 0): round(10 / 11, 9), (0.0, 1): round(1 / 11, 9), (1.0, 0): round(1 / 11, 9), (1.0, 1): round(10 / 11, 9)}
    assert {r.vec_id: r.predicted for r in predict_sparse(model, df, "vec_id").collect()} == {1: 0.0, 2: 1.0, 3: 1.0, 4: 1.0}


def test_split_is_independent_of_partitioning(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    a = nb.assign_split(df, "k").select("k", "split")
    b = nb.assign_split(df.repartition(7), "k").select("k", "split")
    assert a.exceptAll(b).isEmpty()


@pytest.mark.parametrize("name", [
    "load_specimens", "specimen_split", "index_species", "species_summary", "assemble_features",
    "naive_bayes_fit", "naive_bayes_predict", "classifier_accuracy", "confusion_matrix",
    "cross_validate_smoothing", "load_labelled_vectors", "vector_naive_bayes_fit", "vector_classifier_job",
    "label_unlabelled_specimens",
])
def test_species_query_matches_sql(spark, odd, name):
    assert_same(getattr(plans, name)(spark, odd), odd, getattr(sql, f"{name.upper()}_SQL"))


def test_best_model_and_job(spark, sf01):
    from tests.oracle import duck
    cv = duck(sf01).execute(sql.CROSS_VALIDATE_SMOOTHING_SQL).fetchall()
    best = sorted([r for r in cv if r[1] is not None], key=lambda r: (-round(r[1], 12), r[0]))[0][0]
    got = plans.best_model_predict(spark, sf01).first()
    assert got.smoothing == best
    job = plans.species_classifier_job(spark, sf01).first()
    acc = duck(sf01).execute(sql.CLASSIFIER_ACCURACY_SQL).fetchall()[0][0]
    assert math.isclose(job.accuracy, acc) and job.best_smoothing == best
    assert math.isclose(job.tuned_accuracy, got.accuracy)
    split = dict(duck(sf01).execute(f"WITH {sql._CLEAN} SELECT split, count(*) FROM split GROUP BY 1").fetchall())
    assert (job.train_rows, job.test_rows) == (split["train"], split["test"])
