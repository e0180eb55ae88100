"""The tables that whole jobs write beside their result."""

import glob

import pytest

from kestrel.plans import calls, friends, prices, species
from tests.oracle import assert_same


def new_run(spark, job, fn, source):
    root = spark.conf.get("kestrel.output.dir")
    before = set(glob.glob(f"{root}/{job}/run-*"))
    fn(spark, source)
    (run,) = set(glob.glob(f"{root}/{job}/run-*")) - before
    return run


QUARANTINES = {
    "load_call_records": (calls.load_call_records, """
        SELECT serv_id, calling_nbr, called_nbr, start_date, msc, lac, cell_id, received_at,
               CASE WHEN calling_nbr IS NULL THEN 'calling_nbr' WHEN called_nbr IS NULL THEN 'called_nbr'
                    ELSE 'start_date' END AS reason
        FROM call_records WHERE calling_nbr IS NULL OR called_nbr IS NULL OR start_date IS NULL"""),
    "load_specimens": (species.load_specimens, """
        SELECT *, CASE WHEN sepal_length IS NULL OR sepal_length < 0 THEN 'sepal_length'
                       WHEN sepal_width IS NULL OR sepal_width < 0 THEN 'sepal_width'
                       WHEN petal_length IS NULL OR petal_length < 0 THEN 'petal_length'
                       WHEN petal_width IS NULL OR petal_width < 0 THEN 'petal_width' ELSE 'species' END AS reason
        FROM specimens
        WHERE sepal_length IS NULL OR sepal_length < 0 OR sepal_width IS NULL OR sepal_width < 0
           OR petal_length IS NULL OR petal_length < 0 OR petal_width IS NULL OR petal_width < 0 OR species IS NULL"""),
    "load_friend_graph": (friends.load_friend_graph, """
        SELECT src, dst, relationship, created_at,
               CASE WHEN dst IS NULL THEN 'null_dst' WHEN src = dst THEN 'loop' ELSE 'unknown_member' END AS reason
        FROM friendships
        WHERE dst IS NULL OR src = dst OR src NOT IN (SELECT member_id FROM members)
           OR dst NOT IN (SELECT member_id FROM members)"""),
}


@pytest.mark.parametrize("job", sorted(QUARANTINES))
def test_quarantine_rows_and_reasons(spark, odd, job):
    fn, sql = QUARANTINES[job]
    run = new_run(spark, job, fn, odd)
    assert_same(spark.read.parquet(f"{run}/quarantine"), odd, sql)


def test_price_quarantine_keeps_unparseable_dates(spark, odd):
    run = new_run(spark, "load_prices", prices.load_prices, odd)
    q = spark.read.parquet(f"{run}/quarantine")
    assert q.where("reason <> 'date'").isEmpty()
    from kestrel.functions import parse_day
    assert q.where(parse_day("date").isNotNull()).isEmpty()


def test_vertex_table_is_members_unchanged(spark, odd):
    run = new_run(spark, "load_friend_graph", friends.load_friend_graph, odd)
    assert_same(spark.read.parquet(f"{run}/vertices"), odd, "SELECT * FROM members")


def test_degree_report_side_tables(spark, odd):
    run = new_run(spark, "call_degree_report", calls.call_degree_report, odd)
    base = """WITH c AS (SELECT DISTINCT serv_id, calling_nbr, called_nbr FROM call_records
              WHERE calling_nbr IS NOT NULL AND called_nbr IS NOT NULL)"""
    assert_same(spark.read.parquet(f"{run}/calls_made"), odd,
                f"{base} SELECT calling_nbr AS id, count(*) AS n FROM c GROUP BY 1")
    assert_same(spark.read.parquet(f"{run}/calls_received"), odd,
                f"{base} SELECT called_nbr AS id, count(*) AS n FROM c GROUP BY 1")
    assert_same(spark.read.parquet(f"{run}/totals"), odd, f"""{base}
        SELECT count(*) AS records, count(DISTINCT calling_nbr) AS callers, count(DISTINCT called_nbr) AS callees,
               (SELECT max(n) FROM (SELECT count(*) AS n FROM c GROUP BY calling_nbr)) AS max_calls_made FROM c""")


def test_classifier_job_writes_confusion_and_quarantine(spark, odd):
    run = new_run(spark, "species_classifier_job", species.species_classifier_job, odd)
    cm = spark.read.parquet(f"{run}/confusion_matrix")
    split = spark.read.parquet(f"{run}/specimens")
    assert cm.agg({"n": "sum"}).first()[0] == split.where("split = 'test'").count()
    assert spark.read.parquet(f"{run}/quarantine").count() > 0


def test_rerunning_a_load_gives_the_same_tables(spark, odd):
    first = new_run(spark, "load_call_records", calls.load_call_records, odd)
    second = new_run(spark, "load_call_records", calls.load_call_records, odd)
    for part in ("calls", "quarantine"):
        a, b = spark.read.parquet(f"{first}/{part}"), spark.read.parquet(f"{second}/{part}")
        assert a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
