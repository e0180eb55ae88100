"""Text sources: lines of documents and counts of lines holding given substrings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``value``)."""
    return spark.read.text(path)


def count_lines_containing(texts: DataFrame, needles: dict[str, str], col: str = "text") -> DataFrame:
    """One row: for each output name, the number of lines (split at line feeds) that contain
    its needle, case-sensitive. Lines are counted inside each row's array, so no row is
    exploded and one scan serves every needle."""
    lines = F.split(F.col(col), "\n", -1)
    def holds(needle: str):
        return lambda line: line.contains(needle)

    per_row = {name: F.size(F.filter(lines, holds(s))) for name, s in needles.items()}
    return texts.where(F.col(col).isNotNull()).agg(
        *[F.coalesce(F.sum(expr), F.lit(0)).cast("bigint").alias(name) for name, expr in per_row.items()])
