"""Reference SQL for the call-record jobs, in DuckDB's dialect over a ``call_records`` view.

Each statement states the result by brute force (plain joins over the de-duplicated
records) and serves as an independent check of the Spark plans.
"""

_CALLS = """calls AS (
  SELECT DISTINCT serv_id, calling_nbr, called_nbr FROM call_records
  WHERE calling_nbr IS NOT NULL AND called_nbr IS NOT NULL)"""

_SCORES = _CALLS + """,
callees AS (SELECT DISTINCT calling_nbr AS a, called_nbr AS b FROM calls),
made AS (SELECT calling_nbr AS id, count(*) AS calls FROM calls GROUP BY 1),
links AS (
  SELECT x.a AS id, count(*) AS links
  FROM callees x JOIN calls r ON r.calling_nbr = x.b
  JOIN callees y ON y.a = x.a AND y.b = r.called_nbr
  GROUP BY 1),
scores AS (
  SELECT m.id, m.calls, CAST(coalesce(l.links, 0) AS BIGINT) AS links,
         CASE WHEN coalesce(l.links, 0) > 0 THEN m.calls / l.links END AS score,
         coalesce(l.links, 0) = 0 AS no_links
  FROM made m LEFT JOIN links l ON l.id = m.id)"""

CALL_TOTALS_SQL = f"""WITH {_CALLS}
SELECT count(*) AS calls, count(DISTINCT calling_nbr) AS callers, count(DISTINCT called_nbr) AS callees FROM calls"""

CALLS_MADE_SQL = f"WITH {_CALLS} SELECT calling_nbr AS id, count(*) AS n FROM calls GROUP BY 1"

CALLS_RECEIVED_SQL = f"WITH {_CALLS} SELECT called_nbr AS id, count(*) AS n FROM calls GROUP BY 1"

MAX_CALLS_MADE_SQL = f"""WITH {_CALLS}
SELECT max(n) AS max_n FROM (SELECT count(*) AS n FROM calls GROUP BY calling_nbr)"""

CALL_DEGREE_TAIL_SQL = f"""WITH {_CALLS}, made AS (SELECT calling_nbr, count(*) AS n FROM calls GROUP BY 1)
SELECT t, (SELECT count(*) FROM made WHERE n > t) AS callers
FROM (SELECT CAST(range AS BIGINT) AS t FROM range(0, 3442, 10))"""

WEIGHTED_CALL_EDGES_SQL = f"""WITH {_CALLS}
SELECT calling_nbr AS src, called_nbr AS dst, count(*) AS n FROM calls GROUP BY 1, 2"""

CALL_NUMBERS_SQL = """SELECT DISTINCT id FROM (
  SELECT calling_nbr AS id FROM call_records WHERE calling_nbr IS NOT NULL AND called_nbr IS NOT NULL
  UNION ALL
  SELECT called_nbr FROM call_records WHERE calling_nbr IS NOT NULL AND called_nbr IS NOT NULL)"""

DISTINCT_CALLEES_SQL = """SELECT DISTINCT calling_nbr AS id, called_nbr AS neighbor FROM call_records
WHERE calling_nbr IS NOT NULL AND called_nbr IS NOT NULL"""

CALLEE_LINKS_SQL = f"WITH {_SCORES} SELECT id, links FROM scores"

CALLER_SCORE_SQL = f"WITH {_SCORES} SELECT id, calls, links, score, no_links FROM scores"

LOW_SCORE_CALLERS_SQL = f"WITH {_SCORES} SELECT id, score FROM scores WHERE score < 10"

SCORE_SUMMARY_SQL = f"""WITH {_SCORES}
SELECT min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score FROM scores WHERE score IS NOT NULL"""

SCORE_FREQUENCIES_SQL = f"WITH {_SCORES} SELECT score, count(*) AS n FROM scores WHERE score IS NOT NULL GROUP BY 1"

CALLER_COMPONENTS_SQL = f"""WITH RECURSIVE {_SCORES},
low AS (SELECT id FROM scores WHERE score < 10),
e AS (
  SELECT DISTINCT calling_nbr AS x, called_nbr AS y FROM calls
  WHERE calling_nbr IN (SELECT id FROM low) AND called_nbr IN (SELECT id FROM low) AND calling_nbr <> called_nbr),
und AS (SELECT x, y FROM e UNION SELECT y, x FROM e),
reach(id, r) AS (
  SELECT id, id FROM low
  UNION
  SELECT reach.id, und.y FROM reach JOIN und ON und.x = reach.r)
SELECT id, min(r) AS component FROM reach GROUP BY id"""

CALL_RECORDS_WITH_CALLER_TOTALS_SQL = """WITH calls AS (
  SELECT DISTINCT serv_id, calling_nbr, called_nbr, start_date FROM call_records
  WHERE calling_nbr IS NOT NULL AND called_nbr IS NOT NULL)
SELECT serv_id, calling_nbr, called_nbr, start_date, count(*) OVER (PARTITION BY calling_nbr) AS caller_calls FROM calls"""

CALLS_PER_CELL_SQL = """WITH calls AS (
  SELECT DISTINCT serv_id, calling_nbr, msc, lac, cell_id FROM call_records
  WHERE calling_nbr IS NOT NULL AND called_nbr IS NOT NULL)
SELECT msc, lac, cell_id, count(*) AS calls, count(DISTINCT calling_nbr) AS callers FROM calls GROUP BY 1, 2, 3"""

CALL_PAGERANK_SQL = """WITH e AS (
  SELECT DISTINCT calling_nbr AS src, called_nbr AS dst FROM call_records
  WHERE calling_nbr IS NOT NULL AND called_nbr IS NOT NULL),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
w AS (SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS w FROM e),
r0 AS (SELECT id, 1.0 AS rank FROM v),
r1 AS (SELECT v.id, 0.2 + 0.8 * coalesce(sum(r0.rank * w.w), 0) AS rank FROM v LEFT JOIN w ON w.dst = v.id LEFT JOIN r0 ON r0.id = w.src GROUP BY v.id),
r2 AS (SELECT v.id, 0.2 + 0.8 * coalesce(sum(r1.rank * w.w), 0) AS rank FROM v LEFT JOIN w ON w.dst = v.id LEFT JOIN r1 ON r1.id = w.src GROUP BY v.id),
r3 AS (SELECT v.id, 0.2 + 0.8 * coalesce(sum(r2.rank * w.w), 0) AS rank FROM v LEFT JOIN w ON w.dst = v.id LEFT JOIN r2 ON r2.id = w.src GROUP BY v.id),
r4 AS (SELECT v.id, 0.2 + 0.8 * coalesce(sum(r3.rank * w.w), 0) AS rank FROM v LEFT JOIN w ON w.dst = v.id LEFT JOIN r3 ON r3.id = w.src GROUP BY v.id),
r5 AS (SELECT v.id, 0.2 + 0.8 * coalesce(sum(r4.rank * w.w), 0) AS rank FROM v LEFT JOIN w ON w.dst = v.id LEFT JOIN r4 ON r4.id = w.src GROUP BY v.id)
SELECT id, CAST(rank AS DOUBLE) AS rank FROM r5"""

CALL_GRAPH_COMPONENTS_SQL = """WITH RECURSIVE e AS (
  SELECT DISTINCT calling_nbr AS x, called_nbr AS y FROM call_records
  WHERE calling_nbr IS NOT NULL AND called_nbr IS NOT NULL),
und AS (SELECT x, y FROM e WHERE x <> y UNION SELECT y, x FROM e WHERE x <> y),
v AS (SELECT x AS id FROM e UNION SELECT y FROM e),
reach(id, r) AS (
  SELECT id, id FROM v
  UNION
  SELECT reach.id, und.y FROM reach JOIN und ON und.x = reach.r)
SELECT id, min(r) AS component FROM reach GROUP BY id"""

LATE_CALL_RECORDS_SQL = """SELECT DISTINCT serv_id, calling_nbr, start_date, received_at,
  CAST(floor(epoch_us(received_at - start_date) / 1000000) AS BIGINT) AS delay_seconds
FROM call_records
WHERE start_date IS NOT NULL AND epoch_us(received_at - start_date) > 3600000000"""

SAMPLE_CALL_RECORDS_SQL = """SELECT DISTINCT * FROM call_records
WHERE ('0x' || substr(md5('1234:' || CAST(serv_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 < 0.01"""

LOAD_CALL_RECORDS_SQL = """SELECT DISTINCT * FROM call_records
WHERE calling_nbr IS NOT NULL AND called_nbr IS NOT NULL AND start_date IS NOT NULL"""

RECIPROCAL_CALL_PAIRS_SQL = f"""WITH {_CALLS}, w AS (SELECT calling_nbr AS src, called_nbr AS dst, count(*) AS n FROM calls GROUP BY 1, 2)
SELECT x.src AS a, x.dst AS b, x.n AS calls_ab, y.n AS calls_ba FROM w x JOIN w y ON y.src = x.dst AND y.dst = x.src
WHERE x.src < x.dst"""

CALLS_BY_HOUR_OF_DAY_SQL = """WITH calls AS (
  SELECT DISTINCT serv_id, calling_nbr, called_nbr, start_date FROM call_records
  WHERE calling_nbr IS NOT NULL AND called_nbr IS NOT NULL)
SELECT CAST(hour(start_date) AS INTEGER) AS hour, count(*) AS calls, count(DISTINCT calling_nbr) AS callers
FROM calls WHERE start_date IS NOT NULL GROUP BY 1"""

TOP_CALLEES_SQL = f"""WITH {_CALLS}, w AS (SELECT calling_nbr AS src, called_nbr AS dst, count(*) AS n FROM calls GROUP BY 1, 2)
SELECT src AS id, CAST(k AS INTEGER) AS rank, dst AS callee, n AS calls FROM (
  SELECT *, row_number() OVER (PARTITION BY src ORDER BY n DESC, dst) AS k FROM w) WHERE k <= 3"""

CALL_HOURLY_HEATMAP_SQL = f"""WITH c AS (
  SELECT DISTINCT serv_id, msc, lac, cell_id, start_date FROM call_records
  WHERE calling_nbr IS NOT NULL AND called_nbr IS NOT NULL AND start_date IS NOT NULL),
cells AS (SELECT DISTINCT msc, lac, cell_id FROM c)
SELECT k.msc, k.lac, k.cell_id, CAST(h.hour AS INTEGER) AS hour, count(c.serv_id) AS calls
FROM cells k CROSS JOIN range(24) h(hour) LEFT JOIN c ON c.msc = k.msc AND c.lac = k.lac
  AND c.cell_id IS NOT DISTINCT FROM k.cell_id AND hour(c.start_date) = h.hour
GROUP BY 1, 2, 3, 4"""

CALLER_RETENTION_SQL = """WITH w AS (
  SELECT DISTINCT calling_nbr, CAST(date_trunc('week', start_date) AS DATE) AS week FROM call_records
  WHERE calling_nbr IS NOT NULL AND called_nbr IS NOT NULL AND start_date IS NOT NULL),
f AS (SELECT calling_nbr, min(week) AS cohort_week FROM w GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS size FROM f GROUP BY 1)
SELECT f.cohort_week, CAST((w.week - f.cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS callers, count(*) / any_value(n.size) AS share
FROM w JOIN f USING (calling_nbr) JOIN n ON n.cohort_week = f.cohort_week GROUP BY 1, 2"""

SIMILAR_CALLERS_SQL = """WITH s AS (
  SELECT DISTINCT calling_nbr AS id, called_nbr AS x FROM call_records WHERE calling_nbr IS NOT NULL AND called_nbr IS NOT NULL),
n AS (SELECT id, count(*) AS n FROM s GROUP BY 1 HAVING count(*) >= 3),
both_called AS (SELECT u.id AS a, v.id AS b, count(*) AS common FROM s u JOIN s v ON v.x = u.x AND u.id < v.id GROUP BY 1, 2)
SELECT a, b, common, common / (p.n + q.n - common) AS similarity
FROM both_called JOIN n p ON p.id = a JOIN n q ON q.id = b WHERE common / (p.n + q.n - common) >= 0.3"""

_TIMED = """c AS (
  SELECT DISTINCT serv_id, calling_nbr, called_nbr, start_date FROM call_records
  WHERE calling_nbr IS NOT NULL AND called_nbr IS NOT NULL AND start_date IS NOT NULL)"""

CALL_BACK_DELAY_SQL = f"""WITH {_TIMED},
back AS (SELECT c.serv_id, min(d.start_date) AS called_back_at FROM c JOIN c d
  ON d.calling_nbr = c.called_nbr AND d.called_nbr = c.calling_nbr AND d.start_date > c.start_date GROUP BY 1)
SELECT serv_id, calling_nbr, called_nbr, called_back_at, (epoch_us(called_back_at) - epoch_us(start_date)) // 1000000 AS delay_seconds
FROM c LEFT JOIN back USING (serv_id) WHERE calling_nbr <> called_nbr"""

CALLING_SESSIONS_SQL = f"""WITH {_TIMED},
gaps AS (SELECT *, lag(start_date) OVER (PARTITION BY calling_nbr ORDER BY start_date) AS before FROM c),
numbered AS (SELECT *, sum(CASE WHEN start_date <= before + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
  OVER (PARTITION BY calling_nbr ORDER BY start_date ROWS UNBOUNDED PRECEDING) AS session FROM gaps)
SELECT calling_nbr, min(start_date) AS session_start, max(start_date) AS session_end, count(*) AS calls
FROM numbered GROUP BY calling_nbr, session"""

# Exact counts; the job's estimates lie within 5% of them.
DISTINCT_NUMBERS_EXACT_SQL = f"""WITH {_TIMED},
d AS (SELECT DISTINCT CAST(start_date AS DATE) AS day, calling_nbr, called_nbr FROM c)
SELECT e.day AS period_end, p.days, count(DISTINCT d.calling_nbr) AS callers, count(DISTINCT d.called_nbr) AS callees
FROM (SELECT DISTINCT day FROM d) e, (VALUES (7), (30)) p(days), d
WHERE d.day <= e.day AND d.day > e.day - CAST(p.days AS INTEGER) GROUP BY 1, 2"""

DURATION_WEIGHTED_SCORE_SQL = f"""WITH {_CALLS},
d AS (SELECT DISTINCT serv_id, seconds FROM call_durations),
r AS (SELECT calls.*, greatest(coalesce(seconds, 0), 0) AS seconds FROM calls LEFT JOIN d USING (serv_id)),
callees AS (SELECT DISTINCT calling_nbr AS a, called_nbr AS b FROM r),
links AS (SELECT x.a AS id, sum(r.seconds) AS n FROM callees x JOIN r ON r.calling_nbr = x.b
  JOIN callees y ON y.a = x.a AND y.b = r.called_nbr GROUP BY 1),
talk AS (SELECT calling_nbr AS id, sum(seconds) AS n FROM r GROUP BY 1)
SELECT id, CAST(talk.n AS BIGINT) AS talk_seconds, CAST(coalesce(links.n, 0) AS BIGINT) AS link_seconds,
  CASE WHEN links.n > 0 THEN talk.n / links.n END AS score
FROM talk LEFT JOIN links USING (id)"""

PEAK_CALLS_IN_PROGRESS_SQL = """WITH d AS (SELECT DISTINCT serv_id, seconds FROM call_durations WHERE seconds > 0),
c AS (SELECT DISTINCT serv_id, msc, start_date AS s, start_date + to_seconds(seconds) AS e
  FROM call_records JOIN d USING (serv_id) WHERE start_date IS NOT NULL),
moments AS (SELECT msc, s AS moment FROM c UNION
  SELECT msc, unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY, e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS moment FROM c),
n AS (SELECT m.msc, m.moment, count(*) AS n FROM moments m JOIN c ON c.msc = m.msc AND c.s <= m.moment AND c.e > m.moment GROUP BY 1, 2)
SELECT msc, CAST(moment AS DATE) AS day, n AS peak, moment AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY msc, CAST(moment AS DATE) ORDER BY n DESC, moment) = 1"""
