"""Reference SQL (DuckDB dialect) for the position reports.

Each constant states, over views named after the landed tables, what one
report returns with its default parameters.  The tests run them in DuckDB
and compare with the Spark operators of :mod:`placelens.operators.positions`.
"""

# The click map as the reports read it: every row of the archive, NaN in a
# double column turned into NULL.  (The NaN test is written with isfinite and
# isinf because DuckDB 2.0 evaluates isnan inside CASE as false.)
CLICK_MAP_CTE = """
cm AS (
  SELECT campaign_id, campaign_name, "order", url, total_clicks, unique_clicks,
         CASE WHEN isfinite(click_percentage) OR isinf(click_percentage) THEN click_percentage END AS click_percentage,
         CASE WHEN isfinite(unique_click_percentage) OR isinf(unique_click_percentage) THEN unique_click_percentage END
           AS unique_click_percentage,
         impressions, views, clicks, conversions,
         CASE WHEN isfinite(impression_rate) OR isinf(impression_rate) THEN impression_rate END AS impression_rate,
         CASE WHEN isfinite(engagement_score) OR isinf(engagement_score) THEN engagement_score END AS engagement_score,
         "date", segment
  FROM link_placements)"""

READ_CLICK_MAP_SQL = f"WITH {CLICK_MAP_CTE} SELECT * FROM cm"

SELECT_ALL_POSITIONS_SQL = READ_CLICK_MAP_SQL


def _stats_sql(where: str) -> str:
    cols = []
    for m in ["total_clicks", "unique_clicks", "click_percentage", "unique_click_percentage"]:
        cols += [f"avg({m}) AS {m}_mean", f"CAST(median({m}) AS DOUBLE) AS {m}_median",
                 f"stddev_samp({m}) AS {m}_std", f"count({m}) AS {m}_count"]
    return (f'WITH {CLICK_MAP_CTE} SELECT "order", {", ".join(cols)} FROM cm '
            f'WHERE "order" IS NOT NULL {where} GROUP BY "order"')


POSITION_STATS_SQL = _stats_sql("")

TOP_POSITIONS_STATS_SQL = _stats_sql('AND "order" IN (1, 2, 3)')

CLICK_MAP_SUMMARY_SQL = f"""
WITH {CLICK_MAP_CTE}
SELECT count(*) AS records, count(DISTINCT campaign_id) AS campaigns,
       count(*) / count(DISTINCT campaign_id) AS links_per_campaign,
       avg(total_clicks) AS mean_total_clicks, avg(unique_clicks) AS mean_unique_clicks
FROM cm"""

METRIC_MATRIX_SQL = f"""
WITH {CLICK_MAP_CTE},
means AS (
  SELECT "order", avg(total_clicks) AS total_clicks, avg(unique_clicks) AS unique_clicks,
         avg(click_percentage) AS click_percentage, avg(unique_click_percentage) AS unique_click_percentage
  FROM cm WHERE "order" IS NOT NULL GROUP BY "order")
SELECT * FROM means
WHERE total_clicks IS NOT NULL OR unique_clicks IS NOT NULL
   OR click_percentage IS NOT NULL OR unique_click_percentage IS NOT NULL
ORDER BY "order" LIMIT 10"""

SEGMENT_PIVOT_SQL = f"""
WITH {CLICK_MAP_CTE},
valued AS (
  SELECT "order", segment, total_clicks AS v FROM cm
  WHERE "order" IS NOT NULL AND segment IS NOT NULL AND total_clicks IS NOT NULL),
cells AS (SELECT "order", segment, avg(v) AS mean FROM valued GROUP BY "order", segment)
SELECT o."order", s.segment, coalesce(c.mean, 0.0) AS mean
FROM (SELECT DISTINCT "order" FROM valued) o
CROSS JOIN (SELECT DISTINCT segment FROM valued) s
LEFT JOIN cells c ON c."order" = o."order" AND c.segment = s.segment"""

FUNNEL_SQL = f"""
WITH {CLICK_MAP_CTE},
totals AS (
  SELECT 0 AS step_index, 'impressions' AS step, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS total FROM cm
  UNION ALL SELECT 1, 'views', CAST(coalesce(sum(views), 0) AS BIGINT) FROM cm
  UNION ALL SELECT 2, 'clicks', CAST(coalesce(sum(clicks), 0) AS BIGINT) FROM cm
  UNION ALL SELECT 3, 'unique_clicks', CAST(coalesce(sum(unique_clicks), 0) AS BIGINT) FROM cm
  UNION ALL SELECT 4, 'conversions', CAST(coalesce(sum(conversions), 0) AS BIGINT) FROM cm),
base AS (SELECT total AS b FROM totals WHERE step_index = 0)
SELECT CAST(step_index AS BIGINT) AS step_index, step, total,
       CASE WHEN b = 0 OR b IS NULL OR total IS NULL THEN NULL
            ELSE CAST(total AS DOUBLE) / b * 100 END AS percentage
FROM totals, base"""

POSITION_FUNNEL_SQL = f"""
WITH {CLICK_MAP_CTE},
per AS (
  SELECT "order",
         CAST(coalesce(sum(impressions), 0) AS BIGINT) AS s0, CAST(coalesce(sum(views), 0) AS BIGINT) AS s1,
         CAST(coalesce(sum(clicks), 0) AS BIGINT) AS s2, CAST(coalesce(sum(unique_clicks), 0) AS BIGINT) AS s3,
         CAST(coalesce(sum(conversions), 0) AS BIGINT) AS s4
  FROM cm WHERE "order" IS NOT NULL GROUP BY "order"),
steps AS (
  SELECT "order", 0 AS step_index, 'impressions' AS step, s0 AS total, s0 AS base FROM per
  UNION ALL SELECT "order", 1, 'views', s1, s0 FROM per
  UNION ALL SELECT "order", 2, 'clicks', s2, s0 FROM per
  UNION ALL SELECT "order", 3, 'unique_clicks', s3, s0 FROM per
  UNION ALL SELECT "order", 4, 'conversions', s4, s0 FROM per)
SELECT "order", CAST(step_index AS BIGINT) AS step_index, step, total,
       CASE WHEN base = 0 THEN NULL ELSE CAST(total AS DOUBLE) / base * 100 END AS percentage
FROM steps"""

POSITION_EFFICIENCY_SQL = f"""
WITH {CLICK_MAP_CTE},
per AS (
  SELECT "order",
         avg(CASE WHEN impressions <> 0 THEN CAST(total_clicks AS DOUBLE) / impressions END) AS efficiency
  FROM cm WHERE "order" IS NOT NULL GROUP BY "order")
SELECT "order", efficiency,
       CASE WHEN max(efficiency) OVER () = 0 THEN NULL ELSE efficiency / max(efficiency) OVER () END AS share
FROM per"""


def _relative(m: str, base_window: str) -> str:
    base = f"first_value({m}) OVER ({base_window})"
    return f"CASE WHEN {base} = 0 THEN NULL ELSE {m} / {base} END AS {m}_relative"


_WHOLE = 'ORDER BY "order" ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING'

POSITION_COMPARISON_SQL = f"""
WITH {CLICK_MAP_CTE},
means AS (
  SELECT "order", avg(total_clicks) AS total_clicks, avg(unique_clicks) AS unique_clicks,
         avg(click_percentage) AS click_percentage, avg(unique_click_percentage) AS unique_click_percentage
  FROM cm WHERE "order" IN (1, 2, 3) GROUP BY "order")
SELECT "order", total_clicks, unique_clicks, click_percentage, unique_click_percentage,
       {_relative("total_clicks", _WHOLE)}, {_relative("unique_clicks", _WHOLE)},
       {_relative("click_percentage", _WHOLE)}, {_relative("unique_click_percentage", _WHOLE)}
FROM means"""

SEGMENT_POSITION_COMPARISON_SQL = f"""
WITH {CLICK_MAP_CTE},
per AS (
  SELECT segment, "order", avg(total_clicks) AS mean FROM cm
  WHERE "order" IN (1, 2, 3) AND segment IS NOT NULL GROUP BY segment, "order")
SELECT segment, "order", mean,
       CASE WHEN first_value(mean) OVER w = 0 THEN NULL ELSE mean / first_value(mean) OVER w END AS relative
FROM per
WINDOW w AS (PARTITION BY segment ORDER BY "order" ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

POSITION_DROP_SQL = f"""
WITH {CLICK_MAP_CTE},
pair AS (
  SELECT count(*) FILTER (WHERE "order" = 1) AS n1, count(*) FILTER (WHERE "order" = 2) AS n2,
         avg(total_clicks) FILTER (WHERE "order" = 1) AS mean1,
         avg(total_clicks) FILTER (WHERE "order" = 2) AS mean2
  FROM cm)
SELECT CASE WHEN mean1 = 0 THEN NULL ELSE (1 - mean2 / mean1) * 100 END AS drop_pct
FROM pair WHERE n1 > 0 AND n2 > 0"""

TOP_POSITIONS_SQL = f"""
WITH {CLICK_MAP_CTE},
means AS (SELECT "order", avg(total_clicks) AS mean FROM cm WHERE "order" IS NOT NULL GROUP BY "order"),
ranked AS (
  SELECT row_number() OVER (ORDER BY mean DESC, "order") AS rank, "order", mean
  FROM means WHERE mean IS NOT NULL)
SELECT CAST(rank AS BIGINT) AS rank, "order", mean FROM ranked WHERE rank <= 3"""

FREQUENT_POSITIONS_SQL = f"""
WITH {CLICK_MAP_CTE},
counts AS (SELECT "order", count(*) AS rows FROM cm WHERE "order" IS NOT NULL GROUP BY "order"),
ranked AS (SELECT row_number() OVER (ORDER BY rows DESC, "order") AS rank, "order", rows FROM counts)
SELECT CAST(rank AS BIGINT) AS rank, "order", rows FROM ranked WHERE rank <= 5"""

NORMALIZED_PROFILE_SQL = f"""
WITH {CLICK_MAP_CTE},
chosen AS (SELECT DISTINCT "order" FROM cm WHERE "order" IS NOT NULL ORDER BY "order" LIMIT 5),
per AS (
  SELECT "order", avg(click_percentage) AS m0, avg(unique_click_percentage) AS m1,
         avg(impression_rate) AS m2, avg(engagement_score) AS m3
  FROM cm WHERE "order" IN (SELECT "order" FROM chosen) GROUP BY "order"),
long AS (
  SELECT "order", 'click_percentage' AS metric, m0 AS mean FROM per
  UNION ALL SELECT "order", 'unique_click_percentage', m1 FROM per
  UNION ALL SELECT "order", 'impression_rate', m2 FROM per
  UNION ALL SELECT "order", 'engagement_score', m3 FROM per)
SELECT "order", metric, mean,
       CASE WHEN mean IS NULL THEN NULL
            WHEN max(mean) OVER w > min(mean) OVER w
              THEN (mean - min(mean) OVER w) / (max(mean) OVER w - min(mean) OVER w)
            ELSE mean END AS scaled
FROM long WINDOW w AS (PARTITION BY metric)"""

MONTHLY_POSITION_STATS_SQL = f"""
WITH {CLICK_MAP_CTE}
SELECT CAST(date_trunc('month', "date") AS DATE) AS month, "order", count(*) AS rows, avg(total_clicks) AS mean
FROM cm WHERE "order" IS NOT NULL AND "date" IS NOT NULL
GROUP BY 1, 2"""

HOST_CLICK_TOTALS_SQL = f"""
WITH {CLICK_MAP_CTE}
SELECT replace(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1)), 'www.', '') AS host,
       count(*) AS rows, CAST(coalesce(sum(total_clicks), 0) AS BIGINT) AS total_clicks,
       avg("order") AS mean_order
FROM cm GROUP BY 1"""

DEDUPE_PLACEMENTS_SQL = "SELECT DISTINCT * FROM link_placements"

POSITION_CLICK_SHARE_SQL = """
WITH d AS (SELECT DISTINCT * FROM link_placements),
pc AS (
  SELECT campaign_id, "order", coalesce(sum(total_clicks), 0) AS c
  FROM d WHERE "order" IS NOT NULL GROUP BY campaign_id, "order"),
ct AS (SELECT "order", c, sum(c) OVER (PARTITION BY campaign_id) AS t FROM pc)
SELECT "order", count(*) FILTER (WHERE t > 0) AS campaigns,
       avg(CASE WHEN t <> 0 THEN CAST(c AS DOUBLE) / t END) AS mean_share,
       CASE WHEN (SELECT sum(c) FROM pc) = 0 THEN NULL
            ELSE CAST(sum(c) AS DOUBLE) / (SELECT sum(c) FROM pc) END AS click_share
FROM ct GROUP BY "order\""""
