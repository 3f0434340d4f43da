"""Reference SQL (DuckDB dialect) for the series of :mod:`placelens.operators.trends`.

Defaults: metric ``total_clicks``, a 7-row moving average, a Gaussian kernel
of sigma 2 and radius 8, a quadratic fit evaluated at 100 points.
"""

from placelens.operators.positions_sql import CLICK_MAP_CTE

DAILY_METRIC_SQL = f"""
WITH {CLICK_MAP_CTE}
SELECT CAST("date" AS DATE) AS day, avg(total_clicks) AS mean
FROM cm WHERE "date" IS NOT NULL GROUP BY 1"""

MOVING_AVERAGE_SQL = f"""
WITH {CLICK_MAP_CTE},
daily AS (SELECT CAST("date" AS DATE) AS day, avg(total_clicks) AS mean FROM cm WHERE "date" IS NOT NULL GROUP BY 1)
SELECT day, mean, avg(mean) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg
FROM daily"""

SMOOTHED_TREND_SQL = f"""
WITH {CLICK_MAP_CTE},
means AS (SELECT "order", avg(total_clicks) AS mean FROM cm WHERE "order" IS NOT NULL GROUP BY "order"),
ranked AS (
  SELECT "order", mean, row_number() OVER (ORDER BY "order") - 1 AS i, count(*) OVER () AS n FROM means),
raw_taps AS (SELECT k, exp(-(k * k) / 8.0) AS r FROM range(-8, 9) t(k)),
taps AS (SELECT k, r / (SELECT sum(r) FROM raw_taps) AS w FROM raw_taps),
reach AS (
  SELECT a."order", a.n, t.w, (((a.i + t.k) % (2 * a.n)) + 2 * a.n) % (2 * a.n) AS p
  FROM ranked a CROSS JOIN taps t),
src AS (SELECT "order", w, CASE WHEN p < n THEN p ELSE 2 * n - 1 - p END AS j FROM reach),
smoothed AS (
  SELECT src."order", CASE WHEN count(s.mean) = count(*) THEN sum(src.w * s.mean) END AS smoothed
  FROM src JOIN ranked s ON s.i = src.j GROUP BY src."order")
SELECT m."order", m.mean, smoothed.smoothed FROM ranked m JOIN smoothed ON m."order" = smoothed."order\""""

EFFICIENCY_TREND_SQL = f"""
WITH {CLICK_MAP_CTE},
pts AS (
  SELECT CAST("order" AS DOUBLE) AS x,
         avg(CASE WHEN impressions <> 0 THEN CAST(total_clicks AS DOUBLE) / impressions END) AS y
  FROM cm WHERE "order" IS NOT NULL GROUP BY "order"),
ok AS (SELECT x, y FROM pts WHERE y IS NOT NULL),
c AS (SELECT avg(x) AS xc FROM ok),
u AS (SELECT x - xc AS u, y FROM ok, c),
s AS (
  SELECT count(*) AS s0, sum(u) AS s1, sum(u * u) AS s2, sum(u * u * u) AS s3, sum(u * u * u * u) AS s4,
         sum(y) AS t0, sum(y * u) AS t1, sum(y * u * u) AS t2
  FROM u),
d AS (
  SELECT s0,
    s4 * (s2 * s0 - s1 * s1) - s3 * (s3 * s0 - s1 * s2) + s2 * (s3 * s1 - s2 * s2) AS det,
    t2 * (s2 * s0 - s1 * s1) - s3 * (t1 * s0 - s1 * t0) + s2 * (t1 * s1 - s2 * t0) AS da,
    s4 * (t1 * s0 - s1 * t0) - t2 * (s3 * s0 - s1 * s2) + s2 * (s3 * t0 - t1 * s2) AS db,
    s4 * (s2 * t0 - t1 * s1) - s3 * (s3 * t0 - t1 * s2) + t2 * (s3 * s1 - s2 * s2) AS dc
  FROM s),
q AS (
  SELECT da / det AS qa, db / det AS qb, dc / det AS qc, xc,
         (SELECT min(x) FROM ok) AS lo, (SELECT max(x) FROM ok) AS hi
  FROM d, c WHERE s0 >= 3),
grid AS (
  SELECT k, CASE WHEN k = 99 THEN hi ELSE lo + k * ((hi - lo) / 99) END AS x, qa, qb, qc, xc
  FROM q CROSS JOIN range(0, 100) t(k))
SELECT CAST(k AS BIGINT) AS point_index, x,
       qa * (x - xc) * (x - xc) + qb * (x - xc) + qc AS fitted,
       qa AS a, qb - 2 * qa * xc AS b, qa * xc * xc - qb * xc + qc AS c
FROM grid"""
