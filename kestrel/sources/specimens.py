"""Raw specimen measurements: declared schema, validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
SPECIMEN_SCHEMA = T.StructType(
    [T.StructField("specimen_id", T.LongType())]
    + [T.StructField(m, T.FloatType()) for m in MEASUREMENTS]
    + [T.StructField("species", T.StringType())]
)
SPECIMEN_COLUMNS = [f.name for f in SPECIMEN_SCHEMA.fields]


def read_specimens(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Specimens with the declared schema; a headerless CSV needs the columns in table order."""
    if fmt == "csv":
        return spark.read.schema(SPECIMEN_SCHEMA).option("mode", "FAILFAST").csv(path)
    return spark.read.schema(SPECIMEN_SCHEMA).format(fmt).load(path).select(*SPECIMEN_COLUMNS)


def specimen_reject_reason():
    """First failing column in table order: a NULL or negative measurement, or no species."""
    reason = F.when(F.col("species").isNull(), F.lit("species"))
    for m in reversed(MEASUREMENTS):
        reason = F.when(F.col(m).isNull() | (F.col(m) < 0), F.lit(m)).otherwise(reason)
    return reason


def split_specimens(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): clean has one row per specimen_id among usable rows."""
    tagged = raw.withColumn("reason", specimen_reject_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["specimen_id"])
    return clean, tagged.where(F.col("reason").isNotNull())


def clean_specimens(raw: DataFrame) -> DataFrame:
    return split_specimens(raw)[0]


def unlabelled_specimens(raw: DataFrame) -> DataFrame:
    """One row per specimen_id among fully measured rows without a species."""
    return raw.where(specimen_reject_reason() == "species").drop("species").dropDuplicates(["specimen_id"])
