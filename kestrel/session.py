"""Session-level helpers: where jobs write, and how iterative jobs cut lineage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "kestrel.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    A local session without that setting gets a private temporary folder, set as the
    session's checkpoint folder; a cluster session without it is an error, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="kestrel-checkpoints-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``kestrel.output.dir`` if set, else under the shared folder."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    return root.rstrip("/") if root else f"{shared_dir(spark)}/kestrel-output"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``. Runs never overwrite each other."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so later stages need not recompute it.

    Reliable checkpoints survive the loss of the executors that computed them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back from it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_path(source_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(source_dir, f"{name}.parquet")
