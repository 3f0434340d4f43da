"""Reference SQL (DuckDB dialect) for the final state of the streaming aggregates."""

from placelens.operators.positions_sql import CLICK_MAP_CTE


def _metric(m: str) -> str:
    total = f"CAST(sum({m}) AS BIGINT)" if m in ("total_clicks", "unique_clicks") else f"sum({m})"
    return f"count({m}) AS {m}_count, {total} AS {m}_sum, avg({m}) AS {m}_mean"


POSITION_STATS_STREAM_SQL = f"""
WITH {CLICK_MAP_CTE}
SELECT "order", count(*) AS rows, {_metric("total_clicks")}, {_metric("unique_clicks")},
       {_metric("click_percentage")}, {_metric("unique_click_percentage")}
FROM cm WHERE "order" IS NOT NULL GROUP BY "order\""""

DAILY_CLICKS_STREAM_SQL = f"""
WITH {CLICK_MAP_CTE}
SELECT CAST("date" AS DATE) AS day, "order", count(*) AS rows,
       CAST(coalesce(sum(total_clicks), 0) AS BIGINT) AS total_clicks
FROM cm WHERE "date" IS NOT NULL AND "order" IS NOT NULL GROUP BY 1, 2"""
