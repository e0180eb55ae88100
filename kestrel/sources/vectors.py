"""Sparse labelled samples given as index and value lists (the LIBSVM layout)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VECTOR_SCHEMA = T.StructType([
    T.StructField("vec_id", T.LongType()), T.StructField("label", T.DoubleType()),
    T.StructField("size", T.IntegerType()), T.StructField("indices", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])


def read_labelled_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VECTOR_SCHEMA).parquet(path).select(*[f.name for f in VECTOR_SCHEMA.fields])


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """A LIBSVM text file as (label, features) with Spark's built-in reader."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)


def vector_reject_reason():
    """Why a sample is unusable: no label, ragged lists, an index out of range or out of
    order, or a negative value. NULL when it is usable."""
    idx, val = F.col("indices"), F.col("values")
    n = F.size(idx)
    out_of_range = F.exists(idx, lambda i: (i < 0) | (i >= F.col("size")))
    unordered = F.exists(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                         lambda k: (k < n) & (F.element_at(idx, k + 1) <= F.element_at(idx, k)))
    negative = F.exists(val, lambda v: v < 0)
    return (F.when(F.col("label").isNull(), F.lit("label"))
            .when(F.size(idx) != F.size(val), F.lit("length"))
            .when(out_of_range, F.lit("index_range"))
            .when(unordered, F.lit("index_order"))
            .when(negative, F.lit("negative_value")))


def dense_features(size: str = "size") -> F.Column:
    """The dense array of length ``size`` with ``values`` at the ascending ``indices`` and 0 elsewhere."""
    zeros = lambda n: F.array_repeat(F.lit(0.0), n.cast("int"))
    before = lambda k: F.coalesce(F.get("indices", k - 1), F.lit(-1))
    runs = F.transform("indices", lambda i, k: F.concat(zeros(i - before(k) - 1), F.array(F.coalesce(F.get("values", k), F.lit(0.0)))))
    return F.concat(F.flatten(runs), zeros(F.col(size) - 1 - before(F.size("indices"))))


def split_vectors(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): clean has (vec_id, label, features) once per vec_id."""
    tagged = raw.withColumn("reason", vector_reject_reason())
    good = tagged.where(F.col("reason").isNull()).dropDuplicates(["vec_id"])
    clean = good.select("vec_id", "label", F.when(F.col("size") > 0, dense_features())
                        .otherwise(F.array().cast("array<double>")).alias("features"))
    return clean, tagged.where(F.col("reason").isNotNull())


def parse_vector_lines(lines: DataFrame) -> DataFrame:
    """(value, label, indices, values, readable) of lines ``value`` with a label and then index:value pairs.

    Blank lines and lines that start with # are left out. Indices count from 1 in a line, from 0 in the
    result. A line is readable if all its parts are numbers and its indices ascend from 1 or more.
    """
    number, index = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", r"\+?\d+"
    text = F.trim(F.regexp_replace("value", r"\s+", " "))
    used = lines.select("value", text.alias("text")).where("text != '' AND NOT startswith(text, '#')")
    pairs = F.slice(F.split("text", " "), 2, F.size(F.split("text", " ")))
    read = used.select("value", "text", F.split_part("text", F.lit(" "), F.lit(1)).try_cast("double").alias("label"),
                       F.transform(pairs, lambda p: F.split_part(p, F.lit(":"), F.lit(1)).try_cast("int") - 1).alias("indices"),
                       F.transform(pairs, lambda p: F.split_part(p, F.lit(":"), F.lit(2)).try_cast("double")).alias("values"))
    ascend = F.forall(F.transform("indices", lambda i, k: i > F.coalesce(F.get("indices", k - 1), F.lit(-1))), lambda ok: ok)
    readable = F.col("text").rlike(f"^{number}( {index}:{number})*$") & F.coalesce(ascend, F.lit(False))
    return read.select("value", "label", "indices", "values", readable.alias("readable"))
