"""Reference SQL for the classification jobs, in DuckDB's dialect over ``specimens`` and
``labelled_vectors``. The naive Bayes formulas are written out in full, so these statements
check Spark ML's model and the set-based cross-validation independently."""

_U = "('0x' || substr(md5('1234:' || CAST({k} AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0"
_V = "('0x' || substr(md5('1234:fold:' || CAST({k} AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0"

_CLEAN = f"""clean AS (
  SELECT DISTINCT * FROM specimens
  WHERE sepal_length >= 0 AND sepal_width >= 0 AND petal_length >= 0 AND petal_width >= 0 AND species IS NOT NULL),
split AS (SELECT *, CASE WHEN {_U.format(k='specimen_id')} < 0.6 THEN 'train' ELSE 'test' END AS split FROM clean),
tr AS (SELECT * FROM split WHERE split = 'train'),
te AS (SELECT * FROM split WHERE split = 'test')"""

_X = ["CAST(sepal_length AS DOUBLE)", "CAST(sepal_width AS DOUBLE)", "CAST(petal_length AS DOUBLE)",
      "CAST(petal_width AS DOUBLE)"]

_MODEL = _CLEAN + f""",
cls AS (
  SELECT species, count(*) AS n_c, {', '.join(f'sum({x}) AS t{j}' for j, x in enumerate(_X))},
         CAST(row_number() OVER (ORDER BY count(*) DESC, species) - 1 AS DOUBLE) AS label
  FROM tr GROUP BY species),
tot AS (SELECT sum(n_c) AS n, count(*) AS k FROM cls),
model AS (
  SELECT species, label, ln((n_c + 1.0) / (n + k * 1.0)) AS lp,
         {', '.join(f'ln((t{j} + 1.0) / (t0 + t1 + t2 + t3 + 4.0)) AS l{j}' for j in range(4))}
  FROM cls, tot),
sc AS (
  SELECT te.specimen_id, te.species, m.species AS pred, m.label,
         m.lp + {' + '.join(f'{x} * m.l{j}' for j, x in enumerate(_X))} AS s
  FROM te, model m),
shifted AS (SELECT *, exp(s - max(s) OVER (PARTITION BY specimen_id)) AS e FROM sc),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY specimen_id ORDER BY s DESC, label) AS rk,
         e / sum(e) OVER (PARTITION BY specimen_id) AS p
  FROM shifted),
pred AS (SELECT specimen_id, species, pred AS prediction, p AS probability FROM ranked WHERE rk = 1)"""

LOAD_SPECIMENS_SQL = f"WITH {_CLEAN} SELECT specimen_id, sepal_length, sepal_width, petal_length, petal_width, species FROM clean"

SPECIMEN_SPLIT_SQL = f"WITH {_CLEAN} SELECT specimen_id, split FROM split"

INDEX_SPECIES_SQL = f"""WITH {_CLEAN}
SELECT species, CAST(row_number() OVER (ORDER BY count(*) DESC, species) - 1 AS DOUBLE) AS label, count(*) AS n
FROM clean GROUP BY species"""

SPECIES_SUMMARY_SQL = f"""WITH {_CLEAN}
SELECT species, count(*) AS n, {', '.join(f'avg({x}) AS mean_{c}' for x, c in zip(_X, ['sepal_length', 'sepal_width', 'petal_length', 'petal_width']))}
FROM clean GROUP BY species"""

ASSEMBLE_FEATURES_SQL = f"""WITH {_CLEAN},
idx AS (SELECT species, CAST(row_number() OVER (ORDER BY count(*) DESC, species) - 1 AS DOUBLE) AS label FROM clean GROUP BY species)
SELECT specimen_id, idx.label, [{', '.join(_X)}] AS features FROM clean JOIN idx USING (species)"""

NAIVE_BAYES_FIT_SQL = f"""WITH {_MODEL}
SELECT species, label, f.feature, lp AS log_prior,
       CASE f.j WHEN 0 THEN l0 WHEN 1 THEN l1 WHEN 2 THEN l2 ELSE l3 END AS log_likelihood
FROM model, (VALUES (0, 'sepal_length'), (1, 'sepal_width'), (2, 'petal_length'), (3, 'petal_width')) f(j, feature)"""

NAIVE_BAYES_PREDICT_SQL = f"WITH {_MODEL} SELECT specimen_id, species, prediction, probability FROM pred"

CLASSIFIER_ACCURACY_SQL = f"""WITH {_MODEL}
SELECT avg(CASE WHEN prediction = species THEN 1.0 ELSE 0.0 END) AS accuracy FROM pred"""

CONFUSION_MATRIX_SQL = f"""WITH {_MODEL},
a AS (SELECT DISTINCT species AS actual FROM split),
p AS (SELECT DISTINCT species AS predicted FROM tr),
c AS (SELECT species AS actual, prediction AS predicted, count(*) AS n FROM pred GROUP BY 1, 2)
SELECT a.actual, p.predicted, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM a CROSS JOIN p LEFT JOIN c ON c.actual = a.actual AND c.predicted = p.predicted"""

_CV = _CLEAN + f""",
g AS (SELECT * FROM (VALUES (0.0), (0.2), (0.4), (0.6), (0.8), (1.0)) t(s)),
f AS (SELECT *, CAST(floor(3 * {_V.format(k='specimen_id')}) AS INTEGER) AS fold FROM tr),
ks AS (SELECT CAST(range AS INTEGER) AS k FROM range(3)),
cs AS (
  SELECT k, species, count(*) AS n_c, {', '.join(f'sum({x}) AS t{j}' for j, x in enumerate(_X))}
  FROM f JOIN ks ON f.fold <> ks.k GROUP BY k, species),
lab AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY n_c DESC, species) - 1 AS label FROM cs),
tot AS (SELECT k, sum(n_c) AS n, count(*) AS kk FROM cs GROUP BY k),
bad AS (SELECT 1 FROM cs WHERE t0 = 0 OR t1 = 0 OR t2 = 0 OR t3 = 0),
mdl AS (
  SELECT g.s, lab.k, species, label, ln((n_c + g.s) / (n + kk * g.s)) AS lp,
         {', '.join(f'ln((t{j} + g.s) / (t0 + t1 + t2 + t3 + 4 * g.s)) AS l{j}' for j in range(4))}
  FROM lab JOIN tot USING (k) CROSS JOIN g
  WHERE g.s > 0 OR NOT EXISTS (SELECT 1 FROM bad)),
scv AS (
  SELECT mdl.s, f.fold, f.specimen_id, f.species AS actual, mdl.species AS pred, mdl.label,
         mdl.lp + {' + '.join(f'{x} * mdl.l{j}' for j, x in enumerate(_X))} AS score
  FROM f JOIN mdl ON mdl.k = f.fold),
top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY s, specimen_id ORDER BY score DESC, label) AS rk FROM scv)
  WHERE rk = 1),
acc AS (SELECT s, fold, avg(CASE WHEN pred = actual THEN 1.0 ELSE 0.0 END) AS a FROM top GROUP BY s, fold),
cv AS (SELECT g.s AS smoothing, (SELECT avg(a) FROM acc WHERE acc.s = g.s) AS accuracy FROM g)"""

CROSS_VALIDATE_SMOOTHING_SQL = f"WITH {_CV} SELECT CAST(smoothing AS DOUBLE) AS smoothing, CAST(accuracy AS DOUBLE) AS accuracy FROM cv"

VECTOR_TRAIN_SQL = f"""WITH v AS (SELECT DISTINCT * FROM labelled_vectors),
sp AS (SELECT *, CASE WHEN {_U.format(k='vec_id')} < 0.6 THEN 'train' ELSE 'test' END AS split FROM v),
cells AS (SELECT sp.vec_id, sp.label, sp.split, i.j, coalesce(list_extract(sp."values", list_position(sp.indices, i.j)), 0.0) AS x
          FROM sp, (SELECT CAST(range AS INTEGER) AS j FROM range(100)) i),
cls AS (SELECT label, count(*) AS n_c FROM sp WHERE split = 'train' GROUP BY label),
tcj AS (SELECT label, j, sum(x) AS t FROM cells WHERE split = 'train' GROUP BY label, j),
tc AS (SELECT label, sum(t) AS t_c FROM tcj GROUP BY label),
tot AS (SELECT sum(n_c) AS n, count(*) AS k FROM cls),
model AS (
  SELECT cls.label, tcj.j, ln((n_c + 1.0) / (n + k * 1.0)) AS lp, ln((tcj.t + 1.0) / (tc.t_c + 100.0)) AS ll
  FROM cls JOIN tcj USING (label) JOIN tc USING (label), tot)"""

VECTOR_NAIVE_BAYES_FIT_SQL = f"{VECTOR_TRAIN_SQL} SELECT label, j AS feature, lp AS log_prior, ll AS log_likelihood FROM model"

VECTOR_CLASSIFIER_JOB_SQL = f"""{VECTOR_TRAIN_SQL},
sc AS (SELECT c.vec_id, c.label AS actual, m.label AS pred, any_value(m.lp) + sum(c.x * m.ll) AS s
       FROM cells c JOIN model m ON m.j = c.j WHERE c.split = 'test' GROUP BY 1, 2, 3),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY s DESC, pred) AS rk FROM sc) WHERE rk = 1)
SELECT (SELECT count(*) FROM sp WHERE split = 'train') AS train_rows, (SELECT count(*) FROM sp WHERE split = 'test') AS test_rows,
       (SELECT avg(CASE WHEN pred = actual THEN 1.0 ELSE 0.0 END) FROM top) AS accuracy"""

LOAD_LABELLED_VECTORS_SQL = """WITH v AS (
  SELECT DISTINCT * FROM labelled_vectors
  WHERE label IS NOT NULL AND len(indices) = len("values")
    AND list_bool_and(list_transform(indices, lambda i: i >= 0 AND i < size)) IS NOT FALSE
    AND (len(indices) < 2 OR list_bool_and(list_transform(range(1, len(indices)), lambda k: indices[k + 1] > indices[k])))
    AND list_bool_and(list_transform("values", lambda x: x >= 0)) IS NOT FALSE)
SELECT vec_id, label, list_transform(range(0, size), lambda j: coalesce(list_extract("values", list_position(indices, j)), 0.0)) AS features
FROM v"""

_UNLABELLED = """te AS (SELECT DISTINCT * FROM specimens
  WHERE sepal_length >= 0 AND sepal_width >= 0 AND petal_length >= 0 AND petal_width >= 0 AND species IS NULL)"""

LABEL_UNLABELLED_SPECIMENS_SQL = f"""WITH {_MODEL.replace("te AS (SELECT * FROM split WHERE split = 'test')", _UNLABELLED)}
SELECT specimen_id, prediction, probability FROM pred"""
