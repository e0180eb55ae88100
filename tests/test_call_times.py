import datetime as dt

import pytest

from kestrel.operators import call_times as times
from kestrel.plans import calls as plans
from kestrel.plans import calls_sql as sql
from tests.oracle import assert_same, duck_rows


@pytest.fixture(params=["UTC", "Europe/Berlin"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def at(minutes, micros=0):
    # The clocks of Berlin skip from 2 to 3 o'clock in this night.
    return dt.datetime(2026, 3, 29, 1, 0) + dt.timedelta(minutes=minutes, microseconds=micros)


def calls(spark, rows):
    # Made-up calls: (serv_id, caller, callee, start).
    return spark.createDataFrame(rows, "serv_id long, calling_nbr string, called_nbr string, start_date timestamp_ntz")


def test_call_backs(spark, zone):
    c = calls(spark, [(1, "01", "02", at(0)), (2, "02", "01", at(0)), (3, "02", "01", at(90, 999_999)), (4, "01", "02", at(90, 999_999)),
                      (5, "01", "02", at(95)), (6, "01", "01", at(99)), (7, "03", "01", at(5))])
    got = {r.serv_id: (r.called_back_at, r.delay_seconds) for r in times.call_backs(c).collect()}
    assert got == {1: (at(90, 999_999), 5400), 2: (at(90, 999_999), 5400), 3: (at(95), 299), 4: (None, None), 5: (None, None), 7: (None, None)}


def test_calling_sessions(spark, zone):
    starts = [at(0), at(30), at(60), at(90, 1), at(90, 1), at(1000), at(1030, 1)]
    c = calls(spark, [(i, "01", "02", t) for i, t in enumerate(starts)] + [(99, "02", "01", at(31))])
    got = sorted(tuple(r) for r in times.calling_sessions(c).collect())
    assert got == [("01", at(0), at(60), 3), ("01", at(90, 1), at(90, 1), 2), ("01", at(1000), at(1000), 1),
                   ("01", at(1030, 1), at(1030, 1), 1), ("02", at(31), at(31), 1)]


@pytest.mark.parametrize("name", ["call_back_delay", "calling_sessions", "similar_callers"])
def test_job_matches_sql(spark, odd, sf01, name):
    for folder in (odd, sf01):
        assert_same(getattr(plans, name)(spark, folder), folder, getattr(sql, f"{name.upper()}_SQL"))


def test_distinct_numbers_are_close(spark, sf01):
    got = {(r.period_end, r.days): r for r in plans.distinct_numbers_any_period(spark, sf01).collect()}
    exact = duck_rows(sf01, sql.DISTINCT_NUMBERS_EXACT_SQL)
    assert len(got) == len(exact) > 100
    for end, days, callers, callees in exact:
        assert abs(got[end, days].callers_est / callers - 1) < 0.05 and abs(got[end, days].callees_est / callees - 1) < 0.05
