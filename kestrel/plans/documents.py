"""Text jobs over ``documents.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import table_path
from kestrel.sources.text import count_lines_containing as count_lines

NEEDLES = {"lines_with_a": "a", "lines_with_b": "b"}


def count_lines_containing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of all documents holding 'a' and lines holding 'b', case-sensitive."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("text")
    return count_lines(docs, NEEDLES)
