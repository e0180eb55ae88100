"""The raw daily price export: declared schema, date parsing and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions import parse_day

PRICE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("date", T.StringType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()), T.StructField("volume", T.LongType()),
])
PRICE_COLUMNS = [f.name for f in PRICE_SCHEMA.fields]

# Headerless CSV exports carry no symbol: one file per instrument, as in the original export.
CSV_PRICE_SCHEMA = T.StructType([f for f in PRICE_SCHEMA.fields if f.name != "symbol"])


def read_prices(spark: SparkSession, path: str, fmt: str = "parquet", symbol: str | None = None) -> DataFrame:
    """Raw price rows with the declared schema. A headerless CSV export of one instrument
    takes its ``symbol`` from the caller."""
    if fmt == "csv":
        df = spark.read.schema(CSV_PRICE_SCHEMA).option("mode", "FAILFAST").csv(path)
        return df.select(F.lit(symbol).alias("symbol"), *[f.name for f in CSV_PRICE_SCHEMA.fields])
    return spark.read.schema(PRICE_SCHEMA).format(fmt).load(path).select(*PRICE_COLUMNS)


def split_prices(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed, quarantine): typed has one row per symbol and calendar day with a DateType
    ``date``; rows whose date text is not a real calendar date go to quarantine."""
    parsed = raw.withColumn("day", parse_day("date"))
    quarantine = parsed.where(F.col("day").isNull()).drop("day").withColumn("reason", F.lit("date"))
    typed = (parsed.where(F.col("day").isNotNull()).drop("date").withColumnRenamed("day", "date")
             .dropDuplicates(["symbol", "date"]).select(*PRICE_COLUMNS))
    return typed, quarantine


def daily_prices(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed rows, one per symbol-day, keeping only ``columns`` (plus symbol and date)."""
    keep = list(dict.fromkeys(["symbol", "date", *(columns or PRICE_COLUMNS[2:])]))
    parsed = raw.select(*[F.col(c) for c in keep if c != "date"], parse_day("date").alias("date"))
    return parsed.where(F.col("date").isNotNull()).dropDuplicates(["symbol", "date"]).select(*keep)
