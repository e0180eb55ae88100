import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.made_up import prose

EXTRA = ["id", "kept", "first", "found", "reach", "expected_grade", "text_hash", "document"]
RNG = random.Random(7)
PASSAGE, ITEM = prose(RNG, 40), prose(RNG, 15)


def texts():
    """Good prose and lines of one repeated word; then a near copy, a shared passage, a benchmark item and odd rows."""
    rows = {i: prose(RNG, 60) if i % 2 else "junk " * 60 + str(i) for i in range(60)}
    rows |= {101: prose(RNG, 80), 103: f"{prose(RNG, 30)}. {PASSAGE}", 105: f"{PASSAGE}. {prose(RNG, 30)}",
             107: f"{prose(RNG, 20)} {ITEM} {prose(RNG, 20)}", 109: None, 111: "", 113: "hello " + prose(RNG, 30), 115: PASSAGE[5:80]}
    return rows | {102: rows[101] + " end"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = texts()
    docs = spark.createDataFrame([(i, t, len(t or ""), *["own"] * len(EXTRA)) for i, t in [*rows.items(), (113, rows[113])]],
                                 f"doc_id long, text string, n_chars long, {', '.join(f'{c} string' for c in EXTRA)}")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, "hello"), (3, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def result(docs, stage, spark, folder):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(r[c] == "own" for r in rows for c in EXTRA)
    return rows


def ids(rows):
    return sorted(r.doc_id for r in rows)


def test_quality(spark, folder, docs):
    kept = ids(result(docs, pipeline.keep_good, spark, folder))
    assert {i for i in kept if i < 60} == set(range(1, 60, 2)) and kept.count(113) == 2 and {101, 102, 103, 105, 107} <= set(kept)


def test_near_copies(spark, folder, docs):
    kept = ids(result(docs.where("doc_id > 60"), pipeline.drop_near_copies, spark, folder))
    assert kept == [101, 103, 105, 107, 109, 111, 113, 115]


def test_repeats(spark, folder, docs):
    rows = result(docs.where("doc_id in (103, 105, 109, 111, 113, 115)"), pipeline.cut_repeats, spark, folder)
    assert ids(rows) == [103, 105, 109, 111, 113, 113]
    text = {r.doc_id: r.text for r in rows}
    assert text[109] is None and text[111] == "" and text[103].endswith(PASSAGE) and PASSAGE not in text[105]
    assert all(r.n_chars == len(r.text or "") for r in rows)


def test_benchmark(spark, folder, docs):
    kept = ids(result(docs.where("doc_id > 60"), pipeline.drop_contaminated, spark, folder))
    assert kept == [101, 102, 103, 105, 109, 111, 113, 113, 115]


def test_whole_run(spark, folder, docs):
    found = pipeline.run(spark, folder)
    packed = {r.doc_id for r in found.select("doc_id").collect()}
    assert {101, 103, 105, 113} <= packed and not packed & {102, 107, 115, *range(0, 60, 2)}


def test_empty_tables(spark, folder, docs, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).agg(F.count("*")).first()[0] == 0
