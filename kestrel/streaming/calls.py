"""Streaming ingest and running aggregates over call records arriving as files.

Every job keeps its progress in a checkpoint folder named by the caller, so stopping and
restarting it neither loses nor repeats records. Result tables that are updated per batch
are written as change logs (one row per key changed in a batch); ``current_*`` readers
reduce a log to the table's current state. Counts only grow, so the current value of a
key is its largest logged value, and a batch that is replayed after a crash logs the same
values again without changing the result. The hourly log has each batch's own counts, which
its reader adds up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions import seconds_between
from kestrel.sources.calls import CALL_RECORD_SCHEMA

# Records may reach the collector up to this long after the call started and still count.
DEFAULT_LATENESS = "5 days"
# Records whose state one task can hold well.
RECORDS_PER_STATE = 1_000_000
# Logged counts that one task adds up in little memory.
COUNTS_PER_TASK = 250_000
# Records whose state executors can well hold in memory, where it takes some 200 bytes for each.
RECORDS_IN_MEMORY = 10_000_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_for(spark: SparkSession, records: int, lasting: bool = False) -> Iterator[None]:
    """Jobs first started in this block spread their state over as many tasks as ``records`` in all call for.

    Every batch opens and saves the state of every task, however few records it brings, so many small
    batches take long with the session's usual number of tasks. A ``lasting`` state, from which nothing is
    ever dropped, lives in RocksDB on the executors' disks beyond ``RECORDS_IN_MEMORY``. That is slower,
    above all for joins, but memory does not bound it. A restarted job keeps both choices.
    """
    settings = {"spark.sql.shuffle.partitions": str(max(1, math.ceil(records / RECORDS_PER_STATE)))}
    if lasting and records > RECORDS_IN_MEMORY:
        settings |= {"spark.sql.streaming.stateStore.providerClass": ROCKSDB,
                     "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true"}
    usual = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in usual.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def arriving_calls(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Call records as a stream of Parquet files appearing in ``source``, oldest first."""
    return (spark.readStream.schema(CALL_RECORD_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def dedup_to_sink(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append each serv_id once to a Parquet sink, however late a copy arrives.

    The serv_ids seen so far live in the state store (use the RocksDB provider for large
    state); the file sink and the checkpoint together give exactly-once output.
    """
    return (stream.dropDuplicates(["serv_id"]).writeStream.format("parquet")
            .option("path", sink).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def _log_updates(log: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(log)

    return write


def calls_per_caller_to_log(stream: DataFrame, log: str, checkpoint: str) -> StreamingQuery:
    """Running calls per caller; each batch logs (id, n, batch_id) for callers it changed."""
    counts = (stream.where(F.col("calling_nbr").isNotNull() & F.col("called_nbr").isNotNull())
              .select("serv_id", "calling_nbr").dropDuplicates(["serv_id"])
              .groupBy(F.col("calling_nbr").alias("id")).agg(F.count("*").alias("n")))
    return (counts.writeStream.outputMode("update").foreachBatch(_log_updates(log))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_calls_per_caller(spark: SparkSession, log: str) -> DataFrame:
    """(id, n): the current running count of every caller in the log."""
    return spark.read.parquet(log).groupBy("id").agg(F.max("n").alias("n"))


def daily_totals_to_log(stream: DataFrame, log: str, checkpoint: str) -> StreamingQuery:
    """Running calls per caller and day of call start; each batch logs (calling_nbr, call_day, calls, batch_id)
    for the pairs it changed. A late record changes the day on which the call started.

    The state holds every serv_id, so a copy counts once however late it comes.
    """
    totals = (stream.select("serv_id", "calling_nbr", "called_nbr", "start_date").dropna().dropDuplicates(["serv_id"])
              .groupBy("calling_nbr", F.to_date("start_date").alias("call_day")).agg(F.count("*").alias("calls")))
    return (totals.writeStream.outputMode("update").foreachBatch(_log_updates(log))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_daily_totals(spark: SparkSession, log: str) -> DataFrame:
    """(calling_nbr, call_day, calls): the current totals in the log."""
    return spark.read.parquet(log).groupBy("calling_nbr", "call_day").agg(F.max("calls").alias("calls"))


def call_backs_to_sink(stream: DataFrame, sink: str, checkpoint: str, within_hours: int = 24, late_days: int = 5) -> StreamingQuery:
    """Append (serv_id, back_serv_id, delay_seconds) once for each call and call back that starts later, by at most ``within_hours``.

    Either record may arrive first. Records that arrive more than ``late_days`` after their start are
    left out, so both sides of the join, and the serv_ids seen, can go from the state after that time.
    """
    # Watermarks need TIMESTAMP, whose clock changes shift times by up to an hour or so; the exact comparison uses the stored times.
    calls = (stream.select("serv_id", "calling_nbr", "called_nbr", "start_date", "received_at").dropna()
             .where((F.col("calling_nbr") != F.col("called_nbr"))
                    & (F.col("received_at") <= F.col("start_date") + F.make_dt_interval(days=F.lit(late_days))))
             .withColumn("event_time", F.col("start_date").cast("timestamp"))
             .withWatermark("event_time", f"{24 * late_days + 2} hours").dropDuplicates(["serv_id", "event_time"]))
    back = calls.select(*[F.col(c).alias(f"back_{c}") for c in calls.columns])
    pairs = calls.join(back, F.expr(f"""calling_nbr = back_called_nbr AND called_nbr = back_calling_nbr
        AND back_event_time >= event_time - INTERVAL 2 HOURS AND back_event_time <= event_time + INTERVAL {within_hours + 2} HOURS
        AND back_start_date > start_date AND back_start_date <= start_date + INTERVAL {within_hours} HOURS"""))
    found = pairs.select("serv_id", "back_serv_id", F.floor(seconds_between("start_date", "back_start_date")).cast("long").alias("delay_seconds"))
    return (found.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def _clock_hour(time: str) -> Column:
    """The full hour of a time as stored; truncating would go through the session time zone."""
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0))


def hourly_volume_to_log(stream: DataFrame, log: str, checkpoint: str,
                         lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Calls per clock hour of call start and caller, late records included.

    Each batch logs (window_start, calling_nbr, calls, batch_id): the calls that are new in it. The state
    holds only the serv_ids seen, and no counts. Copies share their start time, so the watermark on
    ``start_date`` lets a serv_id go once no copy of it can still arrive.
    """
    # Watermarks need TIMESTAMP, so a cast copy of the wall-clock start drives state expiry;
    # the reported hour is the wall-clock hour itself, whatever the session time zone.
    calls = (stream.where(F.col("calling_nbr").isNotNull() & F.col("called_nbr").isNotNull()
                          & F.col("start_date").isNotNull())
             .select("serv_id", "calling_nbr", _clock_hour("start_date").alias("window_start"),
                     F.col("start_date").cast("timestamp").alias("event_time"))
             .withWatermark("event_time", lateness)
             .dropDuplicates(["serv_id", "event_time"]))
    write = _log_updates(log)

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy("window_start", "calling_nbr").agg(F.count("*").alias("calls")), batch_id)

    return (calls.writeStream.outputMode("append").foreachBatch(write_counts)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_hourly_volume(spark: SparkSession, log: str) -> DataFrame:
    """(window_start, calls, callers) from the hourly log; a batch that was logged twice counts once."""
    hour_and_caller = ["window_start", "calling_nbr"]
    logged = spark.read.parquet(log)
    # Dealt out by hour and caller once, the rows need no further shuffle for the first two steps.
    logged = logged.repartition(max(1, math.ceil(logged.count() / COUNTS_PER_TASK)), *hour_and_caller)
    cells = (logged.groupBy("batch_id", *hour_and_caller).agg(F.max("calls").alias("calls"))
             .groupBy(*hour_and_caller).agg(F.sum("calls").alias("calls")))
    return cells.groupBy("window_start").agg(F.sum("calls").alias("calls"), F.count("*").alias("callers"))
