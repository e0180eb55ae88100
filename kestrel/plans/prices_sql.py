"""Reference SQL for the price jobs, in DuckDB's dialect over ``prices`` and ``model_params``.

DuckDB's strptime needs a fixed width, so the date is rebuilt from its three numeric parts
and checked for being a real calendar day.
"""

_P = """parts AS (
  SELECT *, TRY_CAST(split_part(date, '/', 1) AS INTEGER) AS y, TRY_CAST(split_part(date, '/', 2) AS INTEGER) AS m,
         TRY_CAST(split_part(date, '/', 3) AS INTEGER) AS d
  FROM prices),
parsed AS (
  SELECT symbol, try_cast(make_date(y, m, d) AS DATE) AS day, open, high, low, close, adj_close, volume
  FROM parts
  WHERE y IS NOT NULL AND m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
    AND month(make_date(y, m, 1) + INTERVAL (d - 1) DAY) = m),
daily AS (
  SELECT symbol, day AS date, any_value(open) AS open, any_value(high) AS high, any_value(low) AS low,
         any_value(close) AS close, any_value(adj_close) AS adj_close, any_value(volume) AS volume
  FROM parsed GROUP BY symbol, day)"""

_PAIRS = _P + """,
cur AS (SELECT symbol, date, close FROM daily),
prev AS (SELECT symbol, CAST(date + INTERVAL 1 DAY AS DATE) AS date, close AS prev_close FROM daily)"""

_PARAMS = """params AS (
  SELECT max(value) FILTER (WHERE param = 'volume_mu') AS mu, max(value) FILTER (WHERE param = 'volume_sigma') AS sigma
  FROM model_params)"""

LOAD_PRICES_SQL = f"WITH {_P} SELECT * FROM daily"

PRICE_DATE_RANGE_SQL = f"""WITH {_P}
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS days FROM daily GROUP BY 1"""

TOTAL_VOLUME_SQL = f"WITH {_P} SELECT symbol, CAST(sum(volume) AS BIGINT) AS total_volume FROM daily GROUP BY 1"

MONTHLY_VOLUME_SQL = f"""WITH {_P}
SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(volume) AS BIGINT) AS volume FROM daily GROUP BY 1, 2"""

PEAK_VOLUME_MONTH_SQL = f"""WITH {_P},
mv AS (SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(volume) AS BIGINT) AS volume FROM daily GROUP BY 1, 2)
SELECT symbol, month, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY volume DESC, month) AS k FROM mv WHERE volume IS NOT NULL)
WHERE k = 1"""

MONTHLY_VOLUME_EXPORT_SQL = f"""WITH {_P}
SELECT symbol, strftime(date, '%Y-%m') AS month, CAST(sum(volume) AS BIGINT) AS volume FROM daily GROUP BY 1, 2"""

DAILY_RETURN_SQL = f"""WITH {_PAIRS}
SELECT cur.symbol, cur.date, cur.close, prev.prev_close,
       CASE WHEN prev.prev_close <> 0 THEN (cur.close / prev.prev_close - 1) * 100 END AS return_pct
FROM cur JOIN prev USING (symbol, date)"""

BEST_RETURN_DAY_SQL = f"""WITH r AS ({DAILY_RETURN_SQL})
SELECT symbol, date, return_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY return_pct DESC, date) AS k FROM r WHERE return_pct IS NOT NULL)
WHERE k = 1"""

CLOSE_ON_DATE_SQL = f"WITH {_P} SELECT symbol, close FROM daily WHERE date = DATE '2016-03-15'"

CLOSE_PREV_LEFT_SQL = f"WITH {_PAIRS} SELECT cur.symbol, cur.date, cur.close, prev.prev_close FROM cur LEFT JOIN prev USING (symbol, date)"

CLOSE_PREV_RIGHT_SQL = f"WITH {_PAIRS} SELECT prev.symbol, prev.date, cur.close, prev.prev_close FROM cur RIGHT JOIN prev USING (symbol, date)"

CLOSE_PREV_FULL_SQL = f"""WITH {_PAIRS}
SELECT coalesce(cur.symbol, prev.symbol) AS symbol, coalesce(cur.date, prev.date) AS date, cur.close, prev.prev_close
FROM cur FULL JOIN prev ON cur.symbol = prev.symbol AND cur.date = prev.date"""

VOLUME_SCORE_SQL = f"""WITH {_P}, {_PARAMS}
SELECT symbol, date, volume, 0.5 * ((volume - mu) / sigma) * ((volume - mu) / sigma) AS score FROM daily, params"""

TOP_VOLUME_OUTLIER_SQL = f"""WITH s AS ({VOLUME_SCORE_SQL})
SELECT * FROM s WHERE score IS NOT NULL ORDER BY score DESC, date, symbol LIMIT 1"""

VOLUME_OUTLIER_SCORING_SQL = VOLUME_SCORE_SQL

EARLIEST_PRICES_SQL = f"""WITH {_P}
SELECT symbol, date, CAST(k AS INTEGER) AS rank, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS k FROM daily) WHERE k <= 5"""

RETURN_VOLATILITY_SQL = f"""WITH r AS ({DAILY_RETURN_SQL})
SELECT symbol, count(*) AS days, avg(return_pct) AS mean_return, stddev_samp(return_pct) AS volatility
FROM r WHERE return_pct IS NOT NULL GROUP BY 1"""

MONTHLY_PRICE_BARS_SQL = f"""WITH {_P}
SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month, arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
  arg_max(close, date) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS days
FROM daily GROUP BY 1, 2"""

MAX_DRAWDOWN_SQL = f"""WITH {_P},
p AS (SELECT symbol, date, adj_close, max(adj_close) OVER (PARTITION BY symbol ORDER BY date) AS peak FROM daily WHERE adj_close > 0),
f AS (SELECT *, (adj_close / peak - 1) * 100 AS fall FROM p),
t AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall, date) = 1)
SELECT t.symbol, max(p.date) AS peak_date, any_value(t.date) AS trough_date, any_value(t.fall) AS drawdown_pct
FROM t JOIN p ON p.symbol = t.symbol AND p.date <= t.date AND p.adj_close = t.peak GROUP BY 1"""

RETURN_CORRELATIONS_SQL = f"""WITH r AS (SELECT symbol, date, return_pct AS x FROM ({DAILY_RETURN_SQL}) WHERE isfinite(return_pct))
SELECT p.symbol AS a, q.symbol AS b, count(*) AS days,
  CASE WHEN min(p.x) < max(p.x) AND min(q.x) < max(q.x) THEN corr(p.x, q.x) END AS correlation
FROM r p JOIN r q ON q.date = p.date AND p.symbol < q.symbol GROUP BY 1, 2 HAVING count(*) >= 30"""
