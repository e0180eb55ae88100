import os
import tempfile

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from kestrel.sources.calls import read_call_records
from kestrel.sources.prices import read_prices, split_prices
from kestrel.sources.specimens import read_specimens, split_specimens
from kestrel.sources.text import count_lines_containing, read_lines
from kestrel.sources.vectors import read_labelled_vectors, read_libsvm, split_vectors


def fresh():
    return tempfile.mkdtemp(prefix="sources-")


def test_call_records_csv_with_header_keeps_leading_zeros(spark, odd):
    table = read_call_records(spark, os.path.join(odd, "call_records.parquet"))
    path = os.path.join(fresh(), "calls.csv")
    table.write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)
    back = read_call_records(spark, path, fmt="csv")
    assert back.schema == table.schema
    assert back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty()
    assert back.where(F.col("calling_nbr").startswith("0")).count() > 0


def test_headerless_price_csv_per_instrument(spark, odd):
    raw = read_prices(spark, os.path.join(odd, "prices.parquet"))
    sym = raw.select("symbol").first()[0]
    one = raw.where(F.col("symbol") == sym)
    path = os.path.join(fresh(), "prices.csv")
    one.drop("symbol").write.csv(path)
    back = read_prices(spark, path, fmt="csv", symbol=sym)
    assert split_prices(back)[0].count() == split_prices(one)[0].count()


def test_specimen_csv_with_declared_schema(spark, odd):
    table = read_specimens(spark, os.path.join(odd, "specimens.parquet"))
    path = os.path.join(fresh(), "specimens.csv")
    table.write.csv(path)
    back = read_specimens(spark, path, fmt="csv")
    assert split_specimens(back)[0].count() == split_specimens(table)[0].count()


def test_libsvm_round_trip(spark, odd):
    clean, _ = split_vectors(read_labelled_vectors(spark, os.path.join(odd, "labelled_vectors.parquet")))
    from pyspark.ml.functions import array_to_vector
    path = os.path.join(fresh(), "vectors.libsvm")
    clean.select("label", array_to_vector("features").alias("features")).write.format("libsvm").save(path)
    back = read_libsvm(spark, path, 100).select("label", vector_to_array("features").alias("features"))
    assert back.exceptAll(clean.select("label", "features")).isEmpty()
    assert back.count() == clean.count()


def test_vector_validation_reasons(spark):
    # Made-up samples, each broken in one way.
    rows = [(1, 0.0, 3, [0, 2], [1.0, 2.0]), (2, None, 3, [0], [1.0]), (3, 1.0, 3, [0, 1], [1.0]),
            (4, 1.0, 3, [0, 3], [1.0, 1.0]), (5, 1.0, 3, [2, 1], [1.0, 1.0]), (6, 1.0, 3, [1], [-1.0]),
            (7, 2.0, 3, [], [])]
    df = spark.createDataFrame(rows, "vec_id long, label double, size int, indices array<int>, values array<double>")
    clean, bad = split_vectors(df)
    assert {r.vec_id: r.reason for r in bad.collect()} == {
        2: "label", 3: "length", 4: "index_range", 5: "index_order", 6: "negative_value"}
    assert {r.vec_id: r.features for r in clean.collect()} == {1: [1.0, 0.0, 2.0], 7: [0.0, 0.0, 0.0]}


def test_text_lines_and_counts(spark):
    folder = fresh()
    with open(os.path.join(folder, "part.txt"), "w") as f:
        f.write("alpha\nbeta\nGAMMA\n")
    lines = read_lines(spark, folder)
    assert lines.count() == 3
    got = count_lines_containing(lines, {"with_a": "a", "with_b": "b"}, col="value").first()
    assert (got.with_a, got.with_b) == (2, 1)
