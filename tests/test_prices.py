import datetime as dt
import glob
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel.operators import timeseries as ts
from kestrel.plans import prices as plans
from kestrel.plans import prices_sql as sql
from kestrel.sources.prices import daily_prices, split_prices
from tests.oracle import assert_same, duck

# Made-up closes and volumes: three consecutive days, then a new year, padded and unpadded.
ROWS = [("X", "2010/11/17", 21.25, 100), ("X", "2010/11/18", 21.83, 200), ("X", "2010/11/19", 21.959999, 300),
        ("X", "2017/1/3", 66.68, 400), ("X", "2017/01/04", 67.0, 500), ("X", "2017/1/4", 67.0, 500),
        ("X", "2017/2/30", 1.0, 1)]


def small(spark):
    df = spark.createDataFrame(ROWS, "symbol string, date string, close double, volume long")
    df = df.select("symbol", "date", *[F.col("close").alias(c) for c in ["open", "high", "low", "close", "adj_close"]], "volume")
    return df


def test_parse_dedup_and_quarantine(spark):
    typed, quarantine = split_prices(small(spark))
    assert typed.count() == 5
    assert [r.date for r in quarantine.collect()] == ["2017/2/30"]


def test_returns_and_joins_small(spark):
    p = daily_prices(small(spark), ["close", "volume"])
    r = {r.date: r.return_pct for r in ts.daily_return(p).collect()}
    assert math.isclose(r[dt.date(2010, 11, 18)], 2.729411764705869)
    assert math.isclose(r[dt.date(2010, 11, 19)], 0.5955061841502518, rel_tol=1e-6)
    assert math.isclose(r[dt.date(2017, 1, 4)], (67.0 / 66.68 - 1) * 100)
    assert [ts.close_pairs(p, h).count() for h in ("inner", "left", "right", "full")] == [3, 5, 5, 7]
    monthly = {r.month: r.volume for r in ts.monthly_volume(p).collect()}
    assert monthly == {dt.date(2010, 11, 1): 600, dt.date(2017, 1, 1): 900}
    scores = [r.score for r in ts.volume_score(p, 300, 100).orderBy("date").collect()]
    assert scores == [2.0, 0.5, 0.0, 0.5, 2.0]
    assert ts.top_score(ts.volume_score(p, 300, 100)).first().date == dt.date(2010, 11, 17)


@pytest.mark.parametrize("name", [
    "load_prices", "price_date_range", "total_volume", "monthly_volume", "peak_volume_month",
    "monthly_volume_export", "daily_return", "best_return_day", "close_on_date", "close_prev_left",
    "close_prev_right", "close_prev_full", "volume_score", "top_volume_outlier", "earliest_prices",
    "return_volatility",
])
def test_price_query_matches_sql(spark, odd, name):
    assert_same(getattr(plans, name)(spark, odd), odd, getattr(sql, f"{name.upper()}_SQL"))


def test_export_writes_two_files(spark, sf01):
    root = spark.conf.get("kestrel.output.dir")
    before = set(glob.glob(f"{root}/monthly_volume_export/run-*"))
    rows = plans.monthly_volume_export(spark, sf01)
    (run,) = set(glob.glob(f"{root}/monthly_volume_export/run-*")) - before
    files = glob.glob(f"{run}/text/part-*")
    assert len(files) == 2
    lines = [line for f in files for line in open(f).read().splitlines()]
    assert len(lines) == rows.count() == len(set(lines))


def test_scoring_job_writes_each_row_once(spark, sf01):
    root = spark.conf.get("kestrel.output.dir")
    before = set(glob.glob(f"{root}/volume_outlier_scoring/run-*"))
    rows = plans.volume_outlier_scoring(spark, sf01)
    (run,) = set(glob.glob(f"{root}/volume_outlier_scoring/run-*")) - before
    stored = pd.concat(pd.read_parquet(f) for f in glob.glob(f"{run}/store/*.parquet"))
    assert len(stored) == rows.count() == len(stored.drop_duplicates(["symbol", "date"]))
    m = spark.read.parquet(f"{run}/metrics").first()
    assert m.rows_scored == m.rows_written == rows.count() and m.max_write_seconds >= 0
    assert_same(rows, sf01, sql.VOLUME_OUTLIER_SCORING_SQL)


def test_return_quantiles_within_rank_error(spark, sf01):
    con = duck(sf01)
    per = {}
    for sym, v in con.execute(f"SELECT symbol, return_pct FROM ({sql.DAILY_RETURN_SQL}) WHERE return_pct IS NOT NULL").fetchall():
        per.setdefault(sym, []).append(v)
    got = plans.approx_return_quantiles(spark, sf01).collect()
    assert len(got) == 3 * len(per)
    for r in got:
        xs = sorted(per[r.symbol])
        n = len(xs)
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.value]
        assert any(abs(k - target) <= 0.01 * n + 1 for k in ranks)
