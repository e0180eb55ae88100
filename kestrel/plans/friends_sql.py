"""Reference SQL for the friend-graph jobs, in DuckDB's dialect over ``members`` and
``friendships`` views. Each statement spells out the graph with plain joins."""

_F = """f AS (
  SELECT DISTINCT least(r.src, r.dst) AS src, greatest(r.src, r.dst) AS dst
  FROM friendships r
  WHERE r.dst IS NOT NULL AND r.src <> r.dst
    AND r.src IN (SELECT member_id FROM members) AND r.dst IN (SELECT member_id FROM members)),
s AS (SELECT src, dst FROM f UNION ALL SELECT dst, src FROM f)"""

LOAD_FRIEND_GRAPH_SQL = f"WITH {_F} SELECT src, dst FROM f"

CANONICAL_FRIEND_EDGES_SQL = """SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
FROM friendships WHERE dst IS NOT NULL AND src <> dst"""

SYMMETRIC_FRIEND_EDGES_SQL = f"""WITH c AS ({CANONICAL_FRIEND_EDGES_SQL})
SELECT src, dst FROM c UNION ALL SELECT dst, src FROM c"""

FRIEND_ADJACENCY_SQL = f"WITH {_F} SELECT src AS id, list_sort(list(dst)) AS neighbors FROM s GROUP BY src"

FRIEND_EDGES_WITH_MEMBERS_SQL = """SELECT r.src, r.dst, r.relationship, a.name AS src_name, a.university AS src_university,
  b.name AS dst_name, b.university AS dst_university
FROM friendships r JOIN members a ON a.member_id = r.src JOIN members b ON b.member_id = r.dst"""

TWO_HOP_PATHS_SQL = f"WITH {_F} SELECT x.src AS a, x.dst AS b, y.dst AS c FROM s x JOIN s y ON y.src = x.dst WHERE x.src <> y.dst"

COMMON_FRIENDS_OF_SQL = f"""WITH {_F}
SELECT x.src AS a, y.dst AS c, count(*) AS n FROM s x JOIN s y ON y.src = x.dst WHERE x.src = 1 GROUP BY 1, 2"""

COMMON_FRIENDS_ORDERED_SQL = f"""WITH {_F}
SELECT x.src AS a, y.dst AS c, count(*) AS n FROM s x JOIN s y ON y.src = x.dst WHERE x.src <> y.dst GROUP BY 1, 2"""

COMMON_FRIENDS_PAIRS_SQL = f"""WITH {_F}
SELECT x.src AS a, y.dst AS b, count(*) AS n FROM s x JOIN s y ON y.src = x.dst WHERE x.src < y.dst GROUP BY 1, 2"""

FRIEND_SUGGESTIONS_SQL = f"""WITH {_F},
cf AS (SELECT x.src AS a, y.dst AS c, count(*) AS n FROM s x JOIN s y ON y.src = x.dst WHERE x.src <> y.dst GROUP BY 1, 2),
cand AS (SELECT * FROM cf WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.src = cf.a AND s.dst = cf.c)),
ranked AS (SELECT a, c, n, CAST(row_number() OVER (PARTITION BY a ORDER BY n DESC, c) AS INTEGER) AS rank FROM cand)
SELECT a AS member_id, rank, c AS suggested_id, n AS common FROM ranked WHERE rank <= 5"""

LIST_TRIANGLES_SQL = f"""WITH {_F}
SELECT x.src AS a, x.dst AS b, y.dst AS c FROM f x JOIN f y ON y.src = x.dst JOIN f z ON z.src = x.src AND z.dst = y.dst"""

MATCH_TRIANGLES_SQL = """WITH r AS (
  SELECT src, dst FROM friendships
  WHERE src IN (SELECT member_id FROM members) AND dst IN (SELECT member_id FROM members))
SELECT x.src AS a, x.dst AS b, y.dst AS c, ma.name AS a_name, mb.name AS b_name, mc.name AS c_name
FROM r x JOIN r y ON y.src = x.dst JOIN r z ON z.src = x.src AND z.dst = y.dst
JOIN members ma ON ma.member_id = x.src JOIN members mb ON mb.member_id = x.dst JOIN members mc ON mc.member_id = y.dst
WHERE x.src < x.dst AND x.dst < y.dst"""

_TRI = f"""WITH {_F},
t AS (SELECT x.src AS a, x.dst AS b, y.dst AS c FROM f x JOIN f y ON y.src = x.dst JOIN f z ON z.src = x.src AND z.dst = y.dst),
per AS (SELECT id, count(*) AS n FROM (SELECT a AS id FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY id)"""

TRIANGLE_MEMBERSHIP_SQL = f"{_TRI} SELECT id, n FROM per"

TRIANGLE_COUNT_SQL = f"""{_TRI}
SELECT m.member_id AS id, m.name, m.age, m.gender, m.university, CAST(coalesce(per.n, 0) AS BIGINT) AS n
FROM members m LEFT JOIN per ON per.id = m.member_id"""

APPROX_TRIANGLE_TOTAL_SQL = f"{_TRI} SELECT CAST(count(*) AS DOUBLE) AS triangles_est FROM t"

MIN_NEIGHBOR_SQL = f"WITH {_F} SELECT src AS id, min(dst) AS min_nbr, count(*) AS degree FROM s GROUP BY src"

FRIEND_COMPONENTS_SQL = f"""WITH RECURSIVE {_F},
reach(id, r) AS (
  SELECT member_id, member_id FROM members
  UNION
  SELECT reach.id, s.dst FROM reach JOIN s ON s.src = reach.r)
SELECT id, min(r) AS component FROM reach GROUP BY id"""

FRIEND_PAGERANK_SQL = f"""WITH {_F},
w AS (SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS w FROM s),
v AS (SELECT member_id AS id FROM members),
r0 AS (SELECT id, 1.0 AS rank FROM v),
r1 AS (SELECT v.id, 0.2 + 0.8 * coalesce(sum(r0.rank * w.w), 0) AS rank FROM v LEFT JOIN w ON w.dst = v.id LEFT JOIN r0 ON r0.id = w.src GROUP BY v.id),
r2 AS (SELECT v.id, 0.2 + 0.8 * coalesce(sum(r1.rank * w.w), 0) AS rank FROM v LEFT JOIN w ON w.dst = v.id LEFT JOIN r1 ON r1.id = w.src GROUP BY v.id),
r3 AS (SELECT v.id, 0.2 + 0.8 * coalesce(sum(r2.rank * w.w), 0) AS rank FROM v LEFT JOIN w ON w.dst = v.id LEFT JOIN r2 ON r2.id = w.src GROUP BY v.id),
r4 AS (SELECT v.id, 0.2 + 0.8 * coalesce(sum(r3.rank * w.w), 0) AS rank FROM v LEFT JOIN w ON w.dst = v.id LEFT JOIN r3 ON r3.id = w.src GROUP BY v.id),
r5 AS (SELECT v.id, 0.2 + 0.8 * coalesce(sum(r4.rank * w.w), 0) AS rank FROM v LEFT JOIN w ON w.dst = v.id LEFT JOIN r4 ON r4.id = w.src GROUP BY v.id)
SELECT id, CAST(rank AS DOUBLE) AS rank FROM r5"""

FRIENDS_IN_UNIVERSITY_SQL = """SELECT r.* FROM friendships r
WHERE r.src IN (SELECT member_id FROM members WHERE university = 'Northvale University')
  AND r.dst IN (SELECT member_id FROM members WHERE university = 'Northvale University')"""

FRIEND_DEGREE_TAIL_SQL = f"""WITH {_F},
deg AS (SELECT m.member_id, CAST(count(s.dst) AS BIGINT) AS d FROM members m LEFT JOIN s ON s.src = m.member_id GROUP BY 1)
SELECT DISTINCT d, (SELECT count(*) FROM deg x WHERE x.d >= deg.d) AS members FROM deg"""

FRIEND_CLUSTERING_COEFFICIENT_SQL = f"""{_TRI},
deg AS (SELECT src AS id, count(*) AS degree FROM s GROUP BY src)
SELECT deg.id, deg.degree, CAST(coalesce(per.n, 0) AS BIGINT) AS triangles,
       CASE WHEN deg.degree >= 2 THEN coalesce(per.n, 0) / (deg.degree * (deg.degree - 1) / 2) END AS coefficient
FROM deg LEFT JOIN per ON per.id = deg.id"""

FRIEND_SUGGESTIONS_BY_UNIVERSITY_SQL = f"""WITH {_F},
cf AS (SELECT x.src AS a, y.dst AS c, count(*) AS n FROM s x JOIN s y ON y.src = x.dst WHERE x.src <> y.dst GROUP BY 1, 2),
cand AS (SELECT cf.* FROM cf JOIN members ma ON ma.member_id = cf.a JOIN members mc ON mc.member_id = cf.c AND mc.university = ma.university
         WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.src = cf.a AND s.dst = cf.c)),
ranked AS (SELECT a, c, n, CAST(row_number() OVER (PARTITION BY a ORDER BY n DESC, c) AS INTEGER) AS rank FROM cand)
SELECT a AS member_id, rank, c AS suggested_id, n AS common FROM ranked WHERE rank <= 5"""
