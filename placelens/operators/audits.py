"""Audits of a click-map build: what matched, what was lost, and why.

They run over every campaign that has an HTML row (no date or title
filter), so they describe the landed data rather than one report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions.numeric import safe_ratio
from placelens.functions.urls import link_host
from placelens.operators.click_map import Landed, keyed_links, match_inputs
from placelens.operators.links import drop_non_ad_links, kept_links
from placelens.operators.matching import collapse_click_details, match_links
from placelens.session import cut_lineage, stored
from placelens.sources.landed import latest_click_report, scan_campaigns, scan_click_details, scan_content


def all_matches(landed: Landed) -> tuple[DataFrame, DataFrame]:
    """Matched kept links of every campaign with content, and the entries they were matched to."""
    links, entries = match_inputs(landed, None)
    return match_links(links, entries), entries


def match_kind_counts(landed: Landed) -> DataFrame:
    """Per campaign: kept links, exact / containment / unmatched counts and their clicks."""
    matched, _ = all_matches(landed)
    return matched.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("links"),
        F.count(F.when(F.col("match") == "exact", 1)).alias("exact"),
        F.count(F.when(F.col("match") == "fuzzy", 1)).alias("fuzzy"),
        F.count(F.when(F.col("match").isNull(), 1)).alias("unmatched"),
        F.coalesce(F.sum(F.coalesce("total_clicks", F.lit(0))), F.lit(0)).cast("bigint").alias("total_clicks"))


def unmatched_tracked_urls(landed: Landed) -> DataFrame:
    """Report entries (of campaigns with content) that no kept link picked."""
    matched, entries = all_matches(landed)
    picked = matched.where(F.col("matched_seq").isNotNull()).select(
        "campaign_id", F.col("matched_seq").alias("first_seq")).distinct()
    with_content = entries.join(scan_content(landed.campaign_html).select("campaign_id"), "campaign_id", "left_semi")
    return (with_content.join(picked, ["campaign_id", "first_seq"], "left_anti")
            .select("campaign_id", "url_key", "first_seq", "url", "total_clicks"))


def shared_click_links(landed: Landed) -> DataFrame:
    """Entries credited to two or more links of the same campaign, with those links' positions."""
    matched, _ = all_matches(landed)
    return (matched.where(F.col("matched_seq").isNotNull())
            .groupBy("campaign_id", "matched_seq")
            .agg(F.count(F.lit(1)).alias("links"), F.array_sort(F.collect_list("order")).alias("orders"),
                 F.first("total_clicks").alias("total_clicks"))
            .where(F.col("links") >= 2))


def blocked_link_counts(landed: Landed) -> DataFrame:
    """Per blocked host: how many ad links it removed and from how many campaigns."""
    links = drop_non_ad_links(scan_content(landed.campaign_html))
    hosts = landed.blocked_hosts.select("host").where(F.col("host").isNotNull()).distinct()
    removed = (links.select("campaign_id", link_host(F.col("url")).alias("host"))
               .join(hosts, "host", "left_semi")
               .groupBy("host").agg(F.count(F.lit(1)).alias("links"),
                                    F.countDistinct("campaign_id").alias("campaigns")))
    return (hosts.join(removed, "host", "left")
            .select("host", F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
                    F.coalesce("campaigns", F.lit(0)).cast("bigint").alias("campaigns")))


def campaigns_without_content(landed: Landed) -> DataFrame:
    """Listed campaigns that give no click-map rows: 'no_html', 'empty_html' or 'no_links'."""
    camps = scan_campaigns(landed.campaign_pages)
    html = landed.campaign_html.select("campaign_id", F.lit(True).alias("has_row"),
                                       (F.coalesce(F.length("html"), F.lit(0)) == 0).alias("empty"))
    with_links = kept_links(scan_content(landed.campaign_html), landed.blocked_hosts).select("campaign_id").distinct()
    rows = (camps.join(html, "campaign_id", "left")
            .join(with_links.withColumn("has_links", F.lit(True)), "campaign_id", "left"))
    reason = (F.when(F.col("has_row").isNull(), F.lit("no_html"))
              .when(F.col("empty"), F.lit("empty_html"))
              .when(F.col("has_links").isNull(), F.lit("no_links")))
    return rows.select("campaign_id", "title", reason.alias("reason")).where(F.col("reason").isNotNull())


def url_key_click_totals(landed: Landed) -> DataFrame:
    """Per canonical tracked URL across all campaigns' latest reports: campaigns and click sums."""
    entries = collapse_click_details(latest_click_report(landed.click_pages, distinct_pages=False))
    return entries.groupBy("url_key").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.coalesce(F.sum(F.coalesce("total_clicks", F.lit(0))), F.lit(0)).cast("bigint").alias("total_clicks"),
        F.coalesce(F.sum(F.coalesce("unique_clicks", F.lit(0))), F.lit(0)).cast("bigint").alias("unique_clicks"))


def report_lag_profile(landed: Landed) -> DataFrame:
    """How many days after the send each report fetch landed.

    One row per whole-day lag (calendar days from the send date to the fetch
    date) over every distinct (campaign, fetch) of a sent, listed campaign:
    the number of fetches, of distinct campaigns, and the share of all
    fetches.  The long tail tells how far back a refresh must look.
    """
    fetches = landed.click_pages.select("campaign_id", "fetched_at").distinct()
    sent = scan_campaigns(landed.campaign_pages).where(F.col("send_time").isNotNull())
    lags = fetches.join(sent.select("campaign_id", "send_time"), "campaign_id").select(
        "campaign_id", F.datediff(F.to_date("fetched_at"), F.to_date("send_time")).cast("bigint").alias("lag_days"))
    per = lags.groupBy("lag_days").agg(F.count(F.lit(1)).alias("fetches"),
                                       F.countDistinct("campaign_id").alias("campaigns"))
    total = lags.select(F.count(F.lit(1))).scalar()
    return per.select("lag_days", "fetches", "campaigns", (F.col("fetches") / total).alias("share"))


def late_click_growth(landed: Landed) -> DataFrame:
    """Per position, the clicks of its links in the campaigns' first and latest reports, and their growth.

    Only campaigns with entries from two or more fetches count.  Each link is
    matched to either report on its own; a link without a match or with a NULL
    count adds 0.  The growth is NULL for a position without clicks at first.
    """
    with_entries = landed.click_pages.where(F.size("urls_clicked") > 0)
    span = with_entries.groupBy("campaign_id").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("latest"))
    span = stored(span.where("first < latest"))
    reports = span.select("campaign_id", F.explode(F.array("first", "latest")).alias("fetched_at"),
                          F.col("latest").alias("newest"))
    pages = with_entries.join(reports.select("campaign_id", "fetched_at"), ["campaign_id", "fetched_at"], "left_semi")

    # A report takes the place of a campaign, so one match serves both of its reports.
    report = F.struct("campaign_id", "fetched_at")
    entries = scan_click_details(pages, distinct_pages=False).withColumn("campaign_id", report)
    links = keyed_links(landed, span.select("campaign_id", F.lit(None).cast("string").alias("title")))
    links = links.join(reports, "campaign_id").select(
        report.alias("campaign_id"), "order", "url", "url_key", (F.col("fetched_at") == F.col("newest")).alias("is_latest"))
    matched = match_links(links, cut_lineage(collapse_click_details(entries)))
    clicks = F.coalesce("total_clicks", F.lit(0))
    sums = matched.groupBy("order").agg(
        F.count(F.when(F.col("is_latest"), 1)).alias("links"),
        F.sum(F.when(F.col("is_latest"), 0).otherwise(clicks)).alias("first_clicks"),
        F.sum(F.when(F.col("is_latest"), clicks).otherwise(0)).alias("latest_clicks"))
    return sums.withColumn("growth", safe_ratio(F.col("latest_clicks"), F.col("first_clicks")) - 1)


def refetch_worklist(landed: Landed) -> DataFrame:
    """(kind, target, reason): every fetch that is missing, failed or incomplete in the landed tables.

    * ``listing``: no good page landed for an offset of the campaign listing (``failed``).
    * ``content``: a listed campaign has no body (``missing``) or only failed fetches of it (``failed``).
    * ``report``: a sent campaign has no report page (``missing``), or its latest report has fewer
      entries than it says (``incomplete``).  Pages that landed twice count once.
    """
    listing = (landed.campaign_pages.groupBy("page_offset").agg(F.count("campaigns").alias("good"))
               .where("good = 0 and page_offset is not null")
               .select(F.lit("listing").alias("kind"), F.col("page_offset").cast("string").alias("target"),
                       F.lit("failed").alias("reason")))
    campaigns = scan_campaigns(landed.campaign_pages)

    bodies = landed.campaign_html.groupBy("campaign_id").agg(F.count("html").alias("good"))
    content = campaigns.join(bodies, "campaign_id", "left").where("good is null or good = 0").select(
        F.lit("content").alias("kind"), F.col("campaign_id").alias("target"),
        F.when(F.col("good").isNull(), "missing").otherwise("failed").alias("reason"))

    # Entries are counted before anything is shuffled; a hash of the page tells its copies.
    entries = F.greatest(F.coalesce(F.size("urls_clicked"), F.lit(0)), F.lit(0))
    pages = landed.click_pages.select("campaign_id", "fetched_at", "page_offset", "total_items", entries.alias("entries"),
                                      F.xxhash64("urls_clicked").alias("content")).distinct()
    fetches = pages.groupBy("campaign_id", "fetched_at").agg(
        (F.sum("entries") < F.max("total_items")).alias("short"))
    latest = fetches.groupBy("campaign_id").agg(
        F.max(F.struct("fetched_at", "short"))["short"].alias("short"), F.lit(True).alias("fetched"))
    report = campaigns.where("send_time is not null").join(latest, "campaign_id", "left").where("fetched is null or short").select(
        F.lit("report").alias("kind"), F.col("campaign_id").alias("target"),
        F.when(F.col("fetched").isNull(), "missing").otherwise("incomplete").alias("reason"))
    return listing.unionByName(content).unionByName(report)
