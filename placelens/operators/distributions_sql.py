"""Reference SQL (DuckDB dialect) for :mod:`placelens.operators.distributions`.

Defaults: metric ``total_clicks``, automatic bins, 200 grid points, the five
most frequent positions for the per-position densities.
"""

from placelens.operators.positions_sql import CLICK_MAP_CTE

QUANTILE_TIERS_SQL = f"""
WITH {CLICK_MAP_CTE},
q AS (SELECT quantile_cont(CAST(total_clicks AS DOUBLE), [0.5, 0.75]) AS q FROM cm WHERE total_clicks IS NOT NULL)
SELECT campaign_id, "order", url, CAST(total_clicks AS DOUBLE) AS value,
       CASE WHEN total_clicks > q[2] THEN 'high' WHEN total_clicks > q[1] THEN 'mid' ELSE 'low' END AS tier
FROM cm, q"""

# The automatic bin rule: the smaller of the Freedman-Diaconis and Sturges
# widths (Sturges alone when the IQR is 0); one bin of lo +- 0.5 when constant.
BIN_RULE_CTE = """
vals AS (SELECT CAST(total_clicks AS DOUBLE) AS v FROM cm WHERE total_clicks IS NOT NULL),
st AS (
  SELECT count(*) AS n, min(v) AS lo, max(v) AS hi,
         quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
  FROM vals),
wd AS (
  SELECT n, lo, hi, iqr,
         CASE WHEN iqr > 0 THEN least(2.0 * iqr * pow(n, -1.0 / 3.0), (hi - lo) / (log2(n) + 1.0))
              ELSE (hi - lo) / (log2(n) + 1.0) END AS width
  FROM st WHERE n > 0),
rule AS (
  SELECT n, CAST(CASE WHEN width > 0 THEN ceil((hi - lo) / width) ELSE 1 END AS BIGINT) AS bins,
         CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS first,
         CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS last
  FROM wd)"""

METRIC_HISTOGRAM_SQL = f"""
WITH {CLICK_MAP_CTE}, {BIN_RULE_CTE},
idx0 AS (
  SELECT v, least(CAST(floor((v - first) * (bins / (last - first))) AS BIGINT), bins - 1) AS i,
         first, last, bins
  FROM vals, rule),
edge AS (
  SELECT v, i, bins, first, last,
         CASE WHEN i >= bins THEN last ELSE first + i * ((last - first) / bins) END AS e_lo
  FROM idx0),
idx1 AS (SELECT v, CASE WHEN v < e_lo THEN i - 1 ELSE i END AS i, bins, first, last FROM edge),
idx2 AS (
  SELECT CASE WHEN v >= (CASE WHEN i + 1 >= bins THEN last ELSE first + (i + 1) * ((last - first) / bins) END)
                   AND i <> bins - 1 THEN i + 1 ELSE i END AS i
  FROM idx1),
counts AS (SELECT i, count(*) AS c FROM idx2 GROUP BY i),
grid AS (SELECT k, first, last, bins FROM rule CROSS JOIN range(0, (SELECT bins FROM rule)) t(k))
SELECT CAST(k AS BIGINT) AS bin_index,
       CASE WHEN k >= bins THEN last ELSE first + k * ((last - first) / bins) END AS bin_start,
       CASE WHEN k + 1 >= bins THEN last ELSE first + (k + 1) * ((last - first) / bins) END AS bin_end,
       CAST(coalesce(c, 0) AS BIGINT) AS count
FROM grid LEFT JOIN counts ON counts.i = grid.k"""

METRIC_DENSITY_SQL = f"""
WITH {CLICK_MAP_CTE},
counts AS (SELECT "order", count(*) AS rows FROM cm WHERE "order" IS NOT NULL GROUP BY "order"),
top AS (SELECT "order" FROM counts ORDER BY rows DESC, "order" LIMIT 5),
vals AS (
  SELECT "order", CAST(total_clicks AS DOUBLE) AS v FROM cm
  WHERE "order" IN (SELECT "order" FROM top) AND total_clicks IS NOT NULL),
params AS (
  SELECT "order", n, lo, hi, sd * pow(n, -0.2) AS h FROM (
    SELECT "order", count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM vals GROUP BY "order")
  WHERE n >= 2 AND sd > 0),
grid AS (
  SELECT "order", k, n, h,
         CASE WHEN k = 199 THEN hi + 3 * h
              ELSE (lo - 3 * h) + k * (((hi + 3 * h) - (lo - 3 * h)) / 199) END AS x
  FROM params CROSS JOIN range(0, 200) t(k))
SELECT g."order", CAST(g.k AS BIGINT) AS point_index, g.x,
       sum(exp(-0.5 * ((g.x - v.v) / g.h) * ((g.x - v.v) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN vals v ON v."order" = g."order"
GROUP BY g."order", g.k, g.x, g.n, g.h"""

OVERALL_DENSITY_SQL = f"""
WITH {CLICK_MAP_CTE}, {BIN_RULE_CTE},
params AS (
  SELECT n, lo, hi, sd * pow(n, -0.2) AS h,
         (SELECT (last - first) / bins FROM rule) AS bin_width FROM (
    SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM vals)
  WHERE n >= 2 AND sd > 0),
grid AS (
  SELECT k, n, h, bin_width, CASE WHEN k = 199 THEN hi ELSE lo + k * ((hi - lo) / 199) END AS x
  FROM params CROSS JOIN range(0, 200) t(k))
SELECT CAST(g.k AS BIGINT) AS point_index, g.x,
       g.n * g.bin_width * sum(exp(-0.5 * ((g.x - v.v) / g.h) * ((g.x - v.v) / g.h)))
         / (g.n * g.h * sqrt(2 * pi())) AS value
FROM grid g CROSS JOIN vals v
GROUP BY g.k, g.x, g.n, g.h, g.bin_width"""
