"""Declared column types of the click map and of the tables derived on the way."""

from __future__ import annotations

from pyspark.sql import types as T

# The four click metrics every position report is computed on.
METRICS = ["total_clicks", "unique_clicks", "click_percentage", "unique_click_percentage"]
COUNT_METRICS = ["total_clicks", "unique_clicks"]

CLICK_MAP = T.StructType([
    T.StructField("campaign_id", T.StringType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("order", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("total_clicks", T.LongType()),
    T.StructField("unique_clicks", T.LongType()),
    T.StructField("click_percentage", T.DoubleType()),
    T.StructField("unique_click_percentage", T.DoubleType()),
])

# A click map that a later process enriched with delivery, funnel and audience
# columns (the archive of earlier runs has this shape).
ENRICHED_CLICK_MAP = T.StructType(CLICK_MAP.fields + [
    T.StructField("impressions", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("conversions", T.LongType()),
    T.StructField("impression_rate", T.DoubleType()),
    T.StructField("engagement_score", T.DoubleType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("segment", T.StringType()),
])

CLICK_MAP_COLUMNS = [f.name for f in CLICK_MAP.fields]
ENRICHED_COLUMNS = [f.name for f in ENRICHED_CLICK_MAP.fields]

CLICK_ENTRY = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("total_clicks", T.LongType()),
    T.StructField("unique_clicks", T.LongType()),
    T.StructField("click_percentage", T.DoubleType()),
    T.StructField("unique_click_percentage", T.DoubleType()),
])

CLICK_PAGES = T.StructType([
    T.StructField("campaign_id", T.StringType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("total_items", T.LongType()),
    T.StructField("urls_clicked", T.ArrayType(CLICK_ENTRY)),
])

CAMPAIGN_ENTRY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("send_time", T.TimestampNTZType()),
    T.StructField("settings", T.StructType([T.StructField("title", T.StringType())])),
])

CAMPAIGN_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("total_items", T.LongType()),
    T.StructField("campaigns", T.ArrayType(CAMPAIGN_ENTRY)),
])

CAMPAIGN_HTML = T.StructType([
    T.StructField("campaign_id", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

BLOCKED_HOSTS = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("reason", T.StringType()),
])
