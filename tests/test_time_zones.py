"""Results must not depend on the session time zone: times are taken as stored."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel.operators import calls as ops
from kestrel.sources.calls import CALL_RECORD_SCHEMA
from kestrel.streaming import calls as streaming

# Made-up calls around the hour that New York's clocks skip on 2026-03-08.
TIMES = [("2026-03-08 02:30:00", "2026-03-08 04:00:00.5"), ("2026-03-08 02:10:00", "2026-03-08 03:10:00"), ("2026-03-08 02:50:00", "2026-03-08 02:51:00")]


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Kolkata"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def _records(spark):
    rows = [(i, "01", "02", *map(dt.datetime.fromisoformat, t)) for i, t in enumerate(TIMES)]
    df = spark.createDataFrame(rows, "serv_id long, calling_nbr string, called_nbr string, start_date timestamp_ntz, received_at timestamp_ntz")
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit("1").alias(f.name) for f in CALL_RECORD_SCHEMA.fields])


def test_late_records(zoned):
    got = [(r.serv_id, r.delay_seconds) for r in ops.late_records(_records(zoned)).collect()]
    assert got == [(0, 5400)]


def test_hourly_volume(zoned, tmp_path):
    _records(zoned).write.parquet(str(tmp_path / "in"))
    log = str(tmp_path / "log")
    streaming.hourly_volume_to_log(streaming.arriving_calls(zoned, str(tmp_path / "in")), log, str(tmp_path / "state")).awaitTermination()
    assert [tuple(r) for r in streaming.current_hourly_volume(zoned, log).collect()] == [(dt.datetime(2026, 3, 8, 2), 3, 1)]
