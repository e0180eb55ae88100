import datetime as dt

import numpy as np
import pytest

from kestrel.operators import correlation
from kestrel.plans import prices as plans
from kestrel.plans import prices_sql as sql
from tests.oracle import assert_same


def test_job_matches_sql(spark, odd, sf01):
    for folder in (odd, sf01):
        assert_same(plans.return_correlations(spark, folder), folder, sql.RETURN_CORRELATIONS_SQL)


@pytest.mark.parametrize("block", [2, 64])
def test_every_two_series_meet_once(spark, monkeypatch, block):
    monkeypatch.setattr(correlation, "BLOCK", block)
    draw = np.random.default_rng(1)
    has = draw.random((9, 60)) < 0.8
    values = draw.normal(size=(9, 60)) + 1e6
    values[3], values[4] = 5.0, -2 * values[5] * 1e300
    rows = [(f"s{i}", dt.date(2026, 1, 1) + dt.timedelta(days=d), float(values[i, d])) for i in range(9) for d in range(60) if has[i, d]]
    got = correlation.correlations(spark.createDataFrame(rows, "name string, day date, value double"), 35).collect()
    want = {}
    for i in range(9):
        for j in range(i + 1, 9):
            both = has[i] & has[j]
            if both.sum() >= 35:
                small = [values[k][both] / 1e300 if k == 4 else values[k][both] for k in (i, j)]
                want[f"s{i}", f"s{j}"] = (both.sum(), None if 3 in (i, j) else np.corrcoef(*small)[0, 1])
    assert len(got) == len(want) and {(r.a, r.b) for r in got} == want.keys()
    for r in got:
        days, exact = want[r.a, r.b]
        assert r.days == days and (r.correlation is None if exact is None else abs(r.correlation - exact) < 1e-6)
