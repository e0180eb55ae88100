import datetime as dt

import pytest

from kestrel.operators import call_times as times
from kestrel.operators import calls as ops
from kestrel.plans import calls as plans
from kestrel.plans import calls_sql as sql
from tests.oracle import assert_same

MIDNIGHT = dt.datetime(2026, 3, 29)


def at(seconds):
    return MIDNIGHT + dt.timedelta(seconds=seconds)


def peaks(spark, rows):
    # Made-up calls: (centre, start, seconds).
    calls = spark.createDataFrame(rows, "msc string, start_date timestamp_ntz, seconds int")
    return sorted((r.msc, r.day.day, r.peak, r.peak_at) for r in times.peak_in_progress(calls).collect())


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_peaks(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # A call that ends as another starts doesn't overlap it; the first of equal peaks counts.
        assert peaks(spark, [("A", at(10), 10), ("A", at(20), 10), ("B", at(5), 1000), ("B", at(950), 10)]) == [
            ("A", 29, 1, at(10)), ("B", 29, 2, at(950))]
        # Past midnight, with nothing new on the second day and the third, and an end on the fourth.
        assert peaks(spark, [("A", at(-10), 2 * 86400 + 20)]) == [("A", 28, 1, at(-10)), ("A", 29, 1, at(0)), ("A", 30, 1, at(86400)), ("A", 31, 1, at(172800))]
        # One ends at midnight, when another starts.
        assert peaks(spark, [("A", at(-10), 10), ("A", at(-5), 5)]) == [("A", 28, 2, at(-5))]
        assert peaks(spark, [("A", at(-10), 10), ("A", at(0), 5)]) == [("A", 28, 1, at(-10)), ("A", 29, 1, at(0))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name", ["peak_calls_in_progress", "duration_weighted_score"])
def test_job_matches_sql(spark, odd, sf01, name):
    for folder in (odd, sf01):
        assert_same(getattr(plans, name)(spark, folder), folder, getattr(sql, f"{name.upper()}_SQL"))


def test_calls_without_duration_still_make_callees(spark):
    # 1 called 2 and 3, unanswered; they talked for 30 seconds, and 3 to itself for 5.
    calls = spark.createDataFrame([(1, "1", "2"), (2, "1", "3"), (3, "2", "3"), (4, "3", "3"), (5, "1", "2")], "serv_id long, calling_nbr string, called_nbr string")
    seconds = spark.createDataFrame([(2, -1), (3, 30), (3, 30), (4, 5), (5, 7), (9, 99)], "serv_id long, seconds int")
    got = {r.id: tuple(r)[1:] for r in ops.duration_weighted_score(calls, seconds).collect()}
    assert got == {"1": (7, 35, 0.2), "2": (30, 5, 6.0), "3": (5, 5, 1.0)}
