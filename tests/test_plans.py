"""Physical plan checks: no row-at-a-time Python, no Cartesian products, no nested-loop joins."""

import inspect

import pytest

from kestrel.plans import calls, documents, friends, prices, species

FORBIDDEN = ["BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]
JOBS = [(m.__name__.rsplit(".", 1)[-1], name, fn)
        for m in (calls, documents, friends, prices, species)
        for name, fn in inspect.getmembers(m, inspect.isfunction)
        if fn.__module__ == m.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
        and inspect.signature(fn).return_annotation == "DataFrame"]


@pytest.mark.parametrize("module,name,fn", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_plan_stays_in_the_jvm(spark, sf001, capsys, module, name, fn):
    df = fn(spark, sf001)
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert not [op for op in FORBIDDEN if op in plan], plan
    if name != "volume_outlier_scoring":
        assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan
