"""Sinks: delimited text in a fixed number of files, and hand-off of partitions to an
external writer with receipts."""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_delimited(df: DataFrame, path: str, files: int = 2, sep: str = ",") -> None:
    """Write rows as ``sep``-joined text lines, no header, NULL as an empty field, in exactly
    ``files`` files. Each is written by itself, as Spark leaves out files without rows, so
    ``df`` should be a written table or otherwise cheap to read again."""
    for i in range(files):
        part = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(files)) == i).repartition(1)
        (part.write.mode("append" if i else "errorifexists")
         .option("header", False).option("sep", sep).option("nullValue", "").option("emptyValue", "")
         .csv(path))


class KeyedParquetStore:
    """A folder of Parquet files filled batch by batch, idempotent under task retries.

    ``root`` is a URI that every executor can reach (``file:``, ``hdfs:``, ``s3:`` and any
    other scheme Arrow's filesystems resolve). Each batch is stored under a name derived
    from its key values, written to a private temporary name first and then moved into
    place, so a retried task that re-sends the same batch replaces its own earlier file
    instead of adding a second copy. Only files this store writes are ever replaced.
    """

    def __init__(self, root: str, keys: list[str]):
        self.root = root
        self.keys = keys

    def write(self, batch: pd.DataFrame) -> None:
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow import fs

        uri = self.root if "://" in self.root else "file://" + self.root.removeprefix("file:")
        filesystem, base = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(base, recursive=True)
        digest = hashlib.sha1(pd.util.hash_pandas_object(batch[self.keys], index=False).values.tobytes())
        name = f"batch-{digest.hexdigest()}.parquet"
        tmp = f"{base}/.{name}.{uuid.uuid4().hex}.tmp"
        pq.write_table(pa.Table.from_pandas(batch, preserve_index=False), tmp, filesystem=filesystem)
        filesystem.move(tmp, f"{base}/{name}")


def hand_to_writer(df: DataFrame, make_writer: Callable[[], object], keys: list[str]) -> DataFrame:
    """Give every row of ``df`` to ``make_writer().write(batch)`` and return receipts
    (rows, write_seconds), one per batch.

    Rows are sorted within each partition first, so a retried task sends the same batches
    again and a key-idempotent writer ends with each row exactly once.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = make_writer()
        for batch in batches:
            if batch.empty:
                continue
            started = time.perf_counter()
            writer.write(batch)
            elapsed = time.perf_counter() - started
            yield pd.DataFrame({"rows": [len(batch)], "write_seconds": [elapsed]})

    ordered = df.sortWithinPartitions(*keys)
    return ordered.mapInPandas(run, "rows long, write_seconds double")


def receipt_summary(receipts: DataFrame) -> DataFrame:
    """(rows_written, max_write_seconds) from ``hand_to_writer`` receipts."""
    return receipts.agg(F.sum("rows").cast("bigint").alias("rows_written"),
                        F.max("write_seconds").alias("max_write_seconds"))
