import datetime as dt
import tempfile

from kestrel.sources.calls import CALL_RECORD_SCHEMA
from kestrel.streaming import calls as st

T0 = dt.datetime(2026, 1, 1, 10, 0, 0)


def records(rows):
    # Made-up call records: (serv_id, caller, callee, minutes after T0 the call started, arrival delay in hours).
    out = []
    for sid, a, b, start_min, delay_h in rows:
        start = None if start_min is None else T0 + dt.timedelta(minutes=start_min)
        received = (start or T0) + dt.timedelta(hours=delay_h)
        out.append((sid, a, b, start, "MSC01", "401", "00001", received))
    return out


BATCHES = [
    records([(1, "01", "02", 0, 0.01), (2, "01", "03", 5, 0.01), (3, "02", "01", 70, 0.01)]),
    records([(1, "01", "02", 0, 0.01), (4, "03", None, 80, 0.01), (5, "01", "02", 130, 0.02)]),
    # A copy of record 2 arriving a day late, and a record that is 4 days late.
    records([(2, "01", "03", 5, 0.01), (6, "02", "03", 1, 96)]),
]


def write_batch(spark, folder, rows):
    spark.createDataFrame(rows, CALL_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_dedup_stream_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src, sink, ckpt = f"{work}/in", f"{work}/sink", f"{work}/ckpt"
    for i, rows in enumerate(BATCHES):
        write_batch(spark, src, rows)
        # Each delivery is a fresh start from the saved progress.
        st.dedup_to_sink(st.arriving_calls(spark, src), sink, ckpt).awaitTermination()
    st.dedup_to_sink(st.arriving_calls(spark, src), sink, ckpt).awaitTermination()
    out = spark.read.schema(CALL_RECORD_SCHEMA).parquet(sink)
    assert sorted(r.serv_id for r in out.collect()) == [1, 2, 3, 4, 5, 6]


def test_running_counts_and_hourly_volume(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = f"{work}/in"
    for rows in BATCHES:
        write_batch(spark, src, rows)
        st.calls_per_caller_to_log(st.arriving_calls(spark, src), f"{work}/log", f"{work}/ckpt").awaitTermination()
        st.hourly_volume_to_log(st.arriving_calls(spark, src), f"{work}/hlog", f"{work}/hckpt").awaitTermination()
    counts = {r.id: r.n for r in st.current_calls_per_caller(spark, f"{work}/log").collect()}
    assert counts == {"01": 3, "02": 2}
    hourly = {r.window_start: (r.calls, r.callers) for r in st.current_hourly_volume(spark, f"{work}/hlog").collect()}
    assert hourly == {T0: (3, 2), T0 + dt.timedelta(hours=1): (1, 1), T0 + dt.timedelta(hours=2): (1, 1)}


def test_hourly_volume_adds_up_batches_and_keeps_no_counts_in_state(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    # The same caller and hour in two batches, the second with a copy of a record in the first.
    for rows in [records([(1, "01", "02", 0, 0.01), (2, "01", "03", 5, 0.01)]), records([(2, "01", "03", 5, 0.01), (3, "01", "02", 9, 0.3)])]:
        write_batch(spark, f"{work}/in", rows)
        job = st.hourly_volume_to_log(st.arriving_calls(spark, f"{work}/in"), f"{work}/log", f"{work}/ckpt")
        job.awaitTermination()
        assert [o.operatorName for o in job.recentProgress[0].stateOperators] == ["dedupe"]
    # A batch that was cut off while it was logged is logged again.
    again = spark.read.parquet(f"{work}/log").where("calls = 2").localCheckpoint()
    again.write.mode("append").parquet(f"{work}/log")
    assert again.count() == 1
    assert [tuple(r) for r in st.current_hourly_volume(spark, f"{work}/log").collect()] == [(T0, 3, 1)]


def test_daily_totals_survive_restart_and_late_copies(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    for rows in [*BATCHES, BATCHES[1]]:
        write_batch(spark, f"{work}/in", rows)
        st.daily_totals_to_log(st.arriving_calls(spark, f"{work}/in"), f"{work}/log", f"{work}/ckpt").awaitTermination()
    got = {(r.calling_nbr, r.call_day): r.calls for r in st.current_daily_totals(spark, f"{work}/log").collect()}
    assert got == {("01", T0.date()): 3, ("02", T0.date()): 2}


def test_state_is_spread_by_the_number_of_records(spark):
    work, usual = tempfile.mkdtemp(prefix="stream-"), spark.conf.get("spark.sql.shuffle.partitions")
    write_batch(spark, f"{work}/in", BATCHES[0])
    with st.state_for(spark, 2_500_000):
        job = st.daily_totals_to_log(st.arriving_calls(spark, f"{work}/in"), f"{work}/log", f"{work}/ckpt")
        job.awaitTermination()
    assert {o.numShufflePartitions for o in job.recentProgress[0].stateOperators} == {3}
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual


def test_large_state_is_kept_on_disk(spark, monkeypatch):
    monkeypatch.setattr(st, "RECORDS_IN_MEMORY", 8)
    work, provider = tempfile.mkdtemp(prefix="stream-"), "spark.sql.streaming.stateStore.providerClass"
    usual = spark.conf.get(provider)
    on_disk = lambda job: any(name.startswith("rocksdb") for name in job.recentProgress[0].stateOperators[0].customMetrics)
    start = lambda to: st.dedup_to_sink(st.arriving_calls(spark, f"{work}/in"), f"{work}/{to}", f"{work}/{to}-progress")
    for i, rows in enumerate(BATCHES):
        write_batch(spark, f"{work}/in", rows)
        with st.state_for(spark, 9 if i == 0 else 8, lasting=True):  # a restarted job stays with what it began with
            job = start("large")
            job.awaitTermination()
        assert on_disk(job) and spark.conf.get(provider) == usual
    assert sorted(r.serv_id for r in spark.read.parquet(f"{work}/large").collect()) == [1, 2, 3, 4, 5, 6]
    for to, records, lasting in [("small", 8, True), ("passing", 9, False)]:
        with st.state_for(spark, records, lasting):
            job = start(to)
            job.awaitTermination()
        assert not on_disk(job)


def test_call_backs_across_restarts(spark):
    day = 24 * 60
    batches = [records([(1, "01", "02", 0, 0.01), (2, "02", "01", 0, 0.01), (3, "01", "01", 1, 0.01)]),
               # A call back a day later to the minute, one just beyond, and a copy.
               records([(4, "02", "01", day, 0.01), (5, "02", "01", day + 1, 0.01), (1, "01", "02", 0, 0.01)]),
               # A call that arrives after its call back, and one that arrives too late to count.
               records([(6, "01", "02", day - 5, 96), (7, "01", "02", day - 6, 121)])]
    work = tempfile.mkdtemp(prefix="stream-")
    for rows in batches:
        write_batch(spark, f"{work}/in", rows)
        st.call_backs_to_sink(st.arriving_calls(spark, f"{work}/in"), f"{work}/sink", f"{work}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/sink").collect())
    assert got == [(1, 4, 86400), (2, 6, 86100), (6, 4, 300), (6, 5, 360)]
