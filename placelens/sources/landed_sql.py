"""Reference SQL (DuckDB dialect) for the scans of :mod:`placelens.sources.landed`."""

CAMPAIGNS_CTE = """
entries AS (
  SELECT fetched_at, page_offset, unnest(campaigns) AS c, generate_subscripts(campaigns, 1) AS pos
  FROM campaign_pages WHERE campaigns IS NOT NULL),
ranked AS (
  SELECT c.id AS campaign_id, c.settings.title AS title, c.send_time AS send_time,
         row_number() OVER (PARTITION BY c.id ORDER BY fetched_at DESC, page_offset DESC, pos DESC) AS r
  FROM entries WHERE c.id IS NOT NULL),
campaigns AS (SELECT campaign_id, title, send_time FROM ranked WHERE r = 1)"""

SCAN_CAMPAIGNS_SQL = f"WITH {CAMPAIGNS_CTE} SELECT * FROM campaigns"

SCAN_CONTENT_SQL = "SELECT campaign_id, coalesce(html, '') AS html FROM campaign_html"

# Pages equal in (campaign_id, fetched_at, page_offset) are copies; one counts.
ENTRIES_CTE = """
pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id, fetched_at, page_offset) AS copy FROM click_pages)
  WHERE copy = 1),
exploded AS (
  SELECT campaign_id, fetched_at, page_offset, unnest(urls_clicked) AS e,
         generate_subscripts(urls_clicked, 1) - 1 AS pos
  FROM pages WHERE urls_clicked IS NOT NULL),
entries AS (
  SELECT campaign_id, fetched_at, page_offset + pos AS seq, e.url AS url,
         e.total_clicks AS total_clicks, e.unique_clicks AS unique_clicks,
         e.click_percentage AS click_percentage, e.unique_click_percentage AS unique_click_percentage
  FROM exploded)"""

SCAN_CLICK_DETAILS_SQL = f"WITH {ENTRIES_CTE} SELECT * FROM entries"

LATEST_CLICK_REPORT_SQL = f"""
WITH {ENTRIES_CTE},
newest AS (SELECT campaign_id, max(fetched_at) AS fetched_at FROM click_pages GROUP BY campaign_id)
SELECT e.* FROM entries e JOIN newest n ON e.campaign_id = n.campaign_id AND e.fetched_at = n.fetched_at"""

VALIDATE_CLICK_PAGES_SQL = f"""
WITH {ENTRIES_CTE},
tagged AS (
  SELECT campaign_id, fetched_at, seq, url,
    CASE WHEN url IS NULL THEN 'null_url'
         WHEN total_clicks IS NULL OR unique_clicks IS NULL
              OR click_percentage IS NULL OR NOT (isfinite(click_percentage) OR isinf(click_percentage))
              OR unique_click_percentage IS NULL
              OR NOT (isfinite(unique_click_percentage) OR isinf(unique_click_percentage)) THEN 'null_metric'
         WHEN total_clicks < 0 OR unique_clicks < 0 OR click_percentage < 0
              OR unique_click_percentage < 0 THEN 'negative'
         WHEN unique_clicks > total_clicks THEN 'unique_gt_total' END AS reason
  FROM entries)
SELECT campaign_id, fetched_at, seq, url, reason IS NULL AS valid, reason FROM tagged"""
