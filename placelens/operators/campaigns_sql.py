"""Reference SQL (DuckDB dialect) for campaign selection.

The look-back ends when the listing was taken (its earliest page fetch) and
covers 365 days; the title filter defaults to the empty text, which keeps
every campaign.
"""

from placelens.sources.landed_sql import CAMPAIGNS_CTE

RECENT_CAMPAIGNS_SQL = f"""
WITH {CAMPAIGNS_CTE}
SELECT * FROM campaigns
WHERE send_time > (SELECT min(fetched_at) FROM campaign_pages) - INTERVAL 365 DAY"""

ALL_TITLES_SQL = f"WITH {CAMPAIGNS_CTE} SELECT * FROM campaigns WHERE contains(coalesce(title, ''), '')"
