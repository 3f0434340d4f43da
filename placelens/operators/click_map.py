"""The click map: one row per kept ad link of each selected campaign.

One lazy plan over the landed tables:

    campaigns --filter--> selected --join--> HTML bodies --links--> numbered links
    click pages --semi join selected--> latest fetch --collapse--> entries
    numbered links + entries --match--> click map

Campaigns are selected before their bodies are joined, so the link extractor
(the only Python step) sees selected bodies only, and click pages of other
campaigns are dropped before they are exploded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions.urls import with_url_key
from placelens.operators.campaigns import DEFAULT_DAYS, filter_campaigns, filter_recent, listing_time
from placelens.operators.links import kept_links
from placelens.operators.matching import collapse_click_details, match_links
from placelens.schemas import CLICK_MAP_COLUMNS, ENRICHED_CLICK_MAP, ENRICHED_COLUMNS, METRICS
from placelens.session import stored
from placelens.sources.landed import latest_click_report, scan_campaigns, scan_content


@dataclass
class Landed:
    """The landed input tables of a click-map build."""

    campaign_pages: DataFrame
    campaign_html: DataFrame
    click_pages: DataFrame
    blocked_hosts: DataFrame | None = None


def select_campaigns(landed: Landed, as_of=None, days: int | None = DEFAULT_DAYS,
                     title_filter: str | None = "", predicate: Column | None = None) -> DataFrame:
    """Listed campaigns kept by the look-back, the title filter and ``predicate``.

    ``as_of`` defaults to the time the listing was taken; ``days=None`` turns
    the look-back off.
    """
    campaigns = scan_campaigns(landed.campaign_pages)
    if days is not None:
        campaigns = filter_recent(campaigns, listing_time(landed.campaign_pages) if as_of is None else as_of, days)
    return filter_campaigns(campaigns, title_filter, predicate)


def matched_links(landed: Landed, campaigns: DataFrame) -> DataFrame:
    """Kept, numbered, keyed links of ``campaigns`` with their matched entry.

    Columns: campaign_id, title, order, link_idx, url, url_key, matched_seq,
    the four metrics (NULL when unmatched) and ``match``.  The chosen
    campaigns (one small row each) are stored once, so the planner knows their
    size when it joins them to the bodies and the report pages.
    """
    chosen = stored(campaigns.select("campaign_id", "title"))
    links, entries = match_inputs(landed, chosen)
    return match_links(links, entries)


def keyed_links(landed: Landed, campaigns: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
    """:func:`numbered_links` with the key of each URL as url_key."""
    return with_url_key(numbered_links(landed, campaigns, keep))


def numbered_links(landed: Landed, campaigns: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
    """Kept, numbered links for ``campaigns`` or (None) every body.

    Columns: campaign_id, order, link_idx, url, title, *keep (title
    is NULL without ``campaigns``).  Bodies are reduced to the chosen
    campaigns by a semi join against their ids before the link extractor, so
    only their HTML is parsed, and titles are attached to the much smaller link
    rows afterwards.  ``campaigns`` should be a stored table, so the planner can
    broadcast the ids instead of shuffling the HTML.
    """
    keep = keep or []
    bodies = scan_content(landed.campaign_html)
    if campaigns is None:
        links = kept_links(bodies, landed.blocked_hosts).withColumn("title", F.lit(None).cast("string"))
    else:
        ids = campaigns.select("campaign_id")
        bodies = bodies.join(ids, "campaign_id", "left_semi")
        links = kept_links(bodies, landed.blocked_hosts).join(
            campaigns.select("campaign_id", "title", *keep), "campaign_id")
    return links


def match_inputs(landed: Landed, campaigns: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Keyed kept links of ``campaigns`` (None: every body) and their collapsed latest-report entries."""
    ids = None if campaigns is None else campaigns.select("campaign_id")
    return keyed_links(landed, campaigns), campaign_entries(landed, ids)


def campaign_entries(landed: Landed, campaign_ids: DataFrame | None = None) -> DataFrame:
    """Collapsed latest-report entries, for ``campaign_ids`` only when given.

    Pages of other campaigns are dropped (semi join) before they are
    exploded.  The result is stored as a table because matching reads it several
    times; its repeated URLs take much less room there than in a checkpoint.
    """
    pages = landed.click_pages
    if campaign_ids is not None:
        pages = pages.join(campaign_ids, "campaign_id", "left_semi")
    # Copies of a landed page repeat entries exactly; the collapse absorbs them.
    return stored(collapse_click_details(latest_click_report(pages, distinct_pages=False)))


def to_click_map(matched: DataFrame) -> DataFrame:
    """Click-map columns: title defaults to 'N/A', unmatched or NULL metrics to 0."""
    zeros = {"total_clicks": F.lit(0).cast("bigint"), "unique_clicks": F.lit(0).cast("bigint"),
             "click_percentage": F.lit(0.0), "unique_click_percentage": F.lit(0.0)}
    return matched.select(
        "campaign_id", F.coalesce(F.col("title"), F.lit("N/A")).alias("campaign_name"),
        "order", "url", *[F.coalesce(F.col(m), zeros[m]).alias(m) for m in METRICS]
    ).select(*CLICK_MAP_COLUMNS)


def build_click_map(landed: Landed, as_of=None, days: int | None = DEFAULT_DAYS,
                    title_filter: str | None = "", predicate: Column | None = None) -> DataFrame:
    """Build the click map of the selected campaigns.

    Campaigns without a body, with an empty body or without kept links give
    no rows; report entries that match no link give none.  Two links may
    carry the same entry, so clicks do not add up across links.
    """
    campaigns = select_campaigns(landed, as_of, days, title_filter, predicate)
    return to_click_map(matched_links(landed, campaigns))


def merge_into_archive(archive: DataFrame, click_map: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The archive with a new click map in it: an upsert by campaign.

    Archive rows of a campaign that is in ``click_map`` give way to its new
    rows; all others stay unchanged, repeats and rows without a campaign
    included.  New rows take their date from ``campaigns`` (campaign_id,
    send_time), and the columns that a click map lacks are NULL.  ``click_map``
    is read twice, so it should be a stored one.
    """
    dated = click_map.join(campaigns.select("campaign_id", F.col("send_time").alias("date")), "campaign_id", "left")
    new = dated.select(*[(F.col(f.name) if f.name in dated.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in ENRICHED_CLICK_MAP])
    kept = archive.join(click_map.select("campaign_id").distinct(), "campaign_id", "left_anti")
    return kept.select(*ENRICHED_COLUMNS).unionByName(new)
