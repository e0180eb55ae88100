"""Parallel reads from relational databases through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.calls import CALL_COLUMNS


def read_jdbc_partitioned(spark: SparkSession, url: str, table: str, partition_column: str,
                          lower: int, upper: int, partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries on a numeric column.

    Spark splits [lower, upper) into equal strides, one query per stride (the first and
    last strides are open-ended, so no row is missed); the bounds only shape the strides.
    """
    opts = dict(properties or {})
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=opts)


def read_call_records_jdbc(spark: SparkSession, url: str, table: str, lower: int, upper: int,
                           partitions: int, properties: dict | None = None) -> DataFrame:
    """The call record table from a database, partitioned on ``serv_id``, in the usual columns."""
    df = read_jdbc_partitioned(spark, url, table, "serv_id", lower, upper, partitions, properties)
    return df.select(*CALL_COLUMNS)
