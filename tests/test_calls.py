from pyspark.sql import functions as F

from kestrel.operators import calls as ops
from kestrel.plans import calls as plans
from kestrel.plans import calls_sql as sql
from tests.oracle import assert_same

# Made-up call pairs for the test: repeats, both directions, self-calls and a busy callee.
PAIRS = [(1, 2), (1, 2), (1, 3), (2, 3), (2, 3), (3, 2), (4, 4), (4, 1)] + [(5, 6)] * 9 + [(5, 7), (6, 7), (8, 8)]


def small_calls(spark):
    rows = [(i, str(a), str(b)) for i, (a, b) in enumerate(PAIRS)]
    return spark.createDataFrame(rows, "serv_id long, calling_nbr string, called_nbr string")


def test_caller_score_small(spark):
    got = {r.id: (r.calls, r.links, r.score, r.no_links) for r in ops.caller_score(small_calls(spark)).collect()}
    assert got == {
        "1": (3, 3, 1.0, False), "2": (2, 0, None, True), "3": (1, 0, None, True),
        "4": (2, 2, 1.0, False), "5": (10, 1, 10.0, False), "6": (1, 0, None, True), "8": (1, 1, 1.0, False),
    }


def test_totals_and_tail_small(spark):
    calls = small_calls(spark)
    assert ops.call_totals(calls).first().asDict() == {"calls": 20, "callers": 7, "callees": 7}
    tail = {r.t: r.callers for r in ops.degree_tail(ops.calls_made(calls)).collect()}
    assert len(tail) == 345 and tail[0] == 7 and tail[10] == 0 and tail[3440] == 0


def test_low_score_and_summary_small(spark):
    scores = ops.caller_score(small_calls(spark))
    assert sorted(r.id for r in ops.low_score_callers(scores, 10).collect()) == ["1", "4", "8"]
    s = ops.score_summary(scores).first()
    assert (s.min_score, s.max_score, s.mean_score) == (1.0, 10.0, 3.25)


def test_caller_score_matches_brute_force(spark, sf01):
    assert_same(plans.caller_scores(spark, sf01), sf01, sql.CALLER_SCORE_SQL)


def test_caller_score_odd_rows(spark, odd):
    assert_same(plans.caller_scores(spark, odd), odd, sql.CALLER_SCORE_SQL)


def test_degree_queries(spark, sf01):
    assert_same(plans.call_totals(spark, sf01), sf01, sql.CALL_TOTALS_SQL)
    assert_same(plans.calls_made(spark, sf01), sf01, sql.CALLS_MADE_SQL)
    assert_same(plans.calls_received(spark, sf01), sf01, sql.CALLS_RECEIVED_SQL)
    assert_same(plans.max_calls_made(spark, sf01), sf01, sql.MAX_CALLS_MADE_SQL)
    assert_same(plans.call_degree_tail(spark, sf01), sf01, sql.CALL_DEGREE_TAIL_SQL)


def test_edge_queries(spark, odd):
    assert_same(plans.weighted_call_edges(spark, odd), odd, sql.WEIGHTED_CALL_EDGES_SQL)
    assert_same(plans.call_numbers(spark, odd), odd, sql.CALL_NUMBERS_SQL)
    assert_same(plans.distinct_callees(spark, odd), odd, sql.DISTINCT_CALLEES_SQL)
    assert_same(plans.calls_per_cell(spark, odd), odd, sql.CALLS_PER_CELL_SQL)


def test_record_queries(spark, odd):
    assert_same(plans.call_records_with_caller_totals(spark, odd), odd, sql.CALL_RECORDS_WITH_CALLER_TOTALS_SQL)
    assert_same(plans.late_call_records(spark, odd), odd, sql.LATE_CALL_RECORDS_SQL)
    assert_same(plans.sample_call_records(spark, odd), odd, sql.SAMPLE_CALL_RECORDS_SQL)


def test_score_derived(spark, sf01):
    assert_same(plans.low_score_callers(spark, sf01), sf01, sql.LOW_SCORE_CALLERS_SQL)
    assert_same(plans.score_summary(spark, sf01), sf01, sql.SCORE_SUMMARY_SQL)
    assert_same(plans.score_frequencies(spark, sf01), sf01, sql.SCORE_FREQUENCIES_SQL)


def test_components_and_pagerank(spark, sf01):
    assert_same(plans.caller_components(spark, sf01), sf01, sql.CALLER_COMPONENTS_SQL)
    assert_same(plans.call_graph_components(spark, sf01), sf01, sql.CALL_GRAPH_COMPONENTS_SQL)
    assert_same(plans.call_pagerank(spark, sf01), sf01, sql.CALL_PAGERANK_SQL)


def test_hot_caller_join_matches_plain_join(spark):
    # Made-up records: one caller holds most rows, so it lands in the broadcast hot path.
    rows = [(i, "hot" if i % 3 else f"c{i % 7}", f"d{i % 11}") for i in range(30_000)]
    calls = spark.createDataFrame(rows, "serv_id long, calling_nbr string, called_nbr string")
    got = ops.with_caller_totals(calls)
    counts = ops.calls_made(calls).select(F.col("id").alias("calling_nbr"), F.col("n").alias("caller_calls"))
    plain = calls.join(counts, "calling_nbr")
    assert got.count() == 30_000
    assert got.exceptAll(plain.select(*got.columns)).isEmpty()


def test_approx_queries_within_bounds(spark, sf01):
    from tests.oracle import duck
    con = duck(sf01)
    exact = dict(con.execute(
        "SELECT CAST(start_date AS DATE), count(DISTINCT calling_nbr) FROM call_records "
        "WHERE calling_nbr IS NOT NULL AND called_nbr IS NOT NULL AND start_date IS NOT NULL GROUP BY 1").fetchall())
    for r in plans.approx_distinct_numbers_per_day(spark, sf01).collect():
        assert abs(r.callers_est - exact[r.call_day]) <= 0.05 * exact[r.call_day]
    made = sorted(x[0] for x in con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT serv_id, calling_nbr, called_nbr FROM call_records "
        "WHERE calling_nbr IS NOT NULL AND called_nbr IS NOT NULL) GROUP BY calling_nbr").fetchall())
    import math
    n = len(made)
    for r in plans.approx_calls_made_quantiles(spark, sf01).collect():
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(made) if v == r.calls_made]
        assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_added_call_queries(spark, odd):
    assert_same(plans.reciprocal_call_pairs(spark, odd), odd, sql.RECIPROCAL_CALL_PAIRS_SQL)
    assert_same(plans.calls_by_hour_of_day(spark, odd), odd, sql.CALLS_BY_HOUR_OF_DAY_SQL)
    assert_same(plans.top_callees(spark, odd), odd, sql.TOP_CALLEES_SQL)


def test_reciprocal_pairs_small(spark):
    w = ops.weighted_edges(small_calls(spark))
    assert sorted(tuple(r) for r in ops.reciprocal_pairs(w).collect()) == [("2", "3", 2, 1)]
