"""Call records as delivered by the switches: declared schema, validation and de-duplication."""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CALL_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("serv_id", T.LongType()),
        T.StructField("calling_nbr", T.StringType()),
        T.StructField("called_nbr", T.StringType()),
        T.StructField("start_date", T.TimestampNTZType()),
        T.StructField("msc", T.StringType()),
        T.StructField("lac", T.StringType()),
        T.StructField("cell_id", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
CALL_COLUMNS = [f.name for f in CALL_RECORD_SCHEMA.fields]

# Fields a usable record must carry, checked in this order; the first NULL one is the reason.
REQUIRED_CALL_FIELDS = ["calling_nbr", "called_nbr", "start_date"]


def read_call_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw call records with the declared schema. For CSV see ``read_call_files``."""
    if fmt == "csv":
        return read_call_files(spark, path)
    return spark.read.schema(CALL_RECORD_SCHEMA).format(fmt).load(path).select(*CALL_COLUMNS)


def read_call_files(spark: SparkSession, path: str) -> DataFrame:
    """Call records from comma-separated files, each with a header naming its columns.

    Names may be in any order and case. ``received_at`` may be absent, and is then NULL; a
    file that lacks another column is an error. Empty fields are NULL; quotes are doubled
    inside quoted text. One job finds the headers of all files; files with the same one are read together.
    """
    text = (spark.read.option("quote", '"').option("escape", '"').option("nullValue", "").option("emptyValue", "")
            .option("mode", "FAILFAST").option("header", True))
    parts = []
    for line, files in _files_by_header(spark, path):
        header = [name.strip().lower() for name in next(csv.reader([line]))]
        if lacking := [c for c in CALL_COLUMNS if c not in header and c != "received_at"]:
            raise ValueError(f"{files[0]} lacks the columns {', '.join(lacking)}")
        rows = text.schema(", ".join(f"`{name}` string" for name in header)).csv(files)
        parts.append(rows.select(*[(F.nullif(F.col(f.name), F.lit("")) if f.name in header else F.lit(None)).cast(f.dataType).alias(f.name)
                                   for f in CALL_RECORD_SCHEMA.fields]))
    if not parts:
        return spark.createDataFrame([], CALL_RECORD_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def _files_by_header(spark: SparkSession, path: str) -> list[tuple[str, list[str]]]:
    """Each first line that files below ``path`` have, with those files."""
    lines = spark.read.text(path)
    starts = lines.where("_metadata.file_block_start = 0 AND trim(value) != ''").select(
        F.input_file_name().alias("file"), "value", F.monotonically_increasing_id().alias("place"))
    first = starts.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    found = [(r["header"], sorted(map(unquote, r["files"]))) for r in first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()]
    if sum(len(files) for _, files in found) < len(lines.inputFiles()):
        raise ValueError(f"a file in {path} has no header")
    return sorted(found)


def read_call_durations(spark: SparkSession, path: str) -> DataFrame:
    """(serv_id, seconds) of answered calls, as delivered; rows may repeat."""
    return spark.read.schema("serv_id long, seconds int").parquet(path)


def call_reject_reason(fields: list[str] = REQUIRED_CALL_FIELDS):
    """Name of the first required field that is NULL, else NULL."""
    reason = F.lit(None).cast("string")
    for name in reversed(fields):
        reason = F.when(F.col(name).isNull(), F.lit(name)).otherwise(reason)
    return reason


def split_call_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): clean has one row per serv_id among rows with both numbers and a
    start time; quarantine keeps every rejected row with ``reason``."""
    tagged = raw.withColumn("reason", call_reject_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["serv_id"])
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def distinct_calls(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per serv_id among records with both numbers, keeping ``columns``.

    Filtering and projection come first so they reach the scan; the de-duplication shuffle is
    keyed by serv_id, which spreads evenly however busy a single number is.
    """
    cols = columns or ["serv_id", "calling_nbr", "called_nbr"]
    keep = list(dict.fromkeys(["serv_id", *cols]))
    return (
        raw.where(F.col("calling_nbr").isNotNull() & F.col("called_nbr").isNotNull())
        .select(*keep)
        .dropDuplicates(["serv_id"])
    )
