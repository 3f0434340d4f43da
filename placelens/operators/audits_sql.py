"""Reference SQL (DuckDB dialect) for the audits of :mod:`placelens.operators.audits` that SQL can state."""

from placelens.sources.landed_sql import CAMPAIGNS_CTE

REPORT_LAG_PROFILE_SQL = f"""
WITH {CAMPAIGNS_CTE},
fetches AS (SELECT DISTINCT campaign_id, fetched_at FROM click_pages),
lags AS (
  SELECT f.campaign_id, date_diff('day', CAST(c.send_time AS DATE), CAST(f.fetched_at AS DATE)) AS lag_days
  FROM fetches f JOIN campaigns c ON c.campaign_id = f.campaign_id WHERE c.send_time IS NOT NULL)
SELECT CAST(lag_days AS BIGINT) AS lag_days, count(*) AS fetches, count(DISTINCT campaign_id) AS campaigns,
       count(*) / (SELECT count(*) FROM lags) AS share
FROM lags GROUP BY lag_days"""
