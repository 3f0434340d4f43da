"""Scans of the landed mail-service tables.

The listing, content and click-report responses were landed as tables of
pages.  These scans flatten them into one row per campaign, per body and per
tracked-URL entry, and settle the duplicates that paging and re-fetching
leave behind, with aggregates rather than sorts so they stay partial
(map-side) at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions.numeric import nan_to_null
from placelens.schemas import METRICS
from placelens.session import stored

ENTRY_COLUMNS = ["campaign_id", "fetched_at", "seq", "url", *METRICS]


def scan_campaigns(pages: DataFrame) -> DataFrame:
    """One row per listed campaign id: campaign_id, title, send_time.

    A campaign listed on more than one page (the listing shifted between page
    fetches) takes its values from the latest fetch, then the greatest page
    offset, then the latest array position.  Failed pages (NULL array) and
    empty pages add nothing.
    """
    entries = (pages.select("fetched_at", "page_offset", F.posexplode("campaigns").alias("pos", "c"))
               .where(F.col("c.id").isNotNull()))
    latest = F.max_by(F.struct(F.col("c.settings.title").alias("title"), F.col("c.send_time").alias("send_time")),
                      F.struct("fetched_at", "page_offset", "pos"))
    return (entries.groupBy(F.col("c.id").alias("campaign_id")).agg(latest.alias("v"))
            .select("campaign_id", "v.title", "v.send_time"))


def scan_content(html: DataFrame) -> DataFrame:
    """One HTML body per campaign; a failed fetch (NULL) becomes the empty string."""
    return html.select("campaign_id", F.coalesce(F.col("html"), F.lit("")).alias("html"))


def _distinct_pages(click_pages: DataFrame) -> DataFrame:
    # Pages equal in (campaign_id, fetched_at, page_offset) are landed copies.
    return click_pages.dropDuplicates(["campaign_id", "fetched_at", "page_offset"])


def _entries(pages: DataFrame) -> DataFrame:
    ex = pages.select("campaign_id", "fetched_at", "page_offset",
                      F.posexplode("urls_clicked").alias("pos", "e"))
    return ex.select("campaign_id", "fetched_at",
                     (F.col("page_offset") + F.col("pos")).cast("bigint").alias("seq"),
                     *[F.col(f"e.{c}").alias(c) for c in ["url", *METRICS]])


def scan_click_details(click_pages: DataFrame, distinct_pages: bool = True) -> DataFrame:
    """One row per tracked-URL entry of every fetch, seq = page offset + array position.

    ``distinct_pages=False`` skips removing landed copies of a page (a shuffle
    of whole pages): for consumers that reduce entries by (min seq, value at
    max seq), a copy adds entries identical in seq and values, which change
    nothing.
    """
    return _entries(_distinct_pages(click_pages) if distinct_pages else click_pages)


def latest_click_report(click_pages: DataFrame, distinct_pages: bool = True) -> DataFrame:
    """Entries of each campaign's most recent report fetch only.

    The newest fetch per campaign is found on the two key columns alone, then
    only that fetch's pages are kept (a semi join) before they are exploded.
    ``distinct_pages`` is that of :func:`scan_click_details`.
    """
    newest = click_pages.groupBy("campaign_id").agg(F.max("fetched_at").alias("fetched_at"))
    pages = click_pages.join(stored(newest), ["campaign_id", "fetched_at"], "left_semi")
    return scan_click_details(pages, distinct_pages)


def validate_click_details(entries: DataFrame) -> DataFrame:
    """Tag each entry valid or with the first rule it breaks.

    Rules in order: ``null_url``, ``null_metric`` (any metric NULL or NaN),
    ``negative`` (a count or percentage below 0), ``unique_gt_total``.
    """
    metrics = [nan_to_null(F.col(m)) for m in METRICS]
    any_null = F.lit(False)
    for m in metrics:
        any_null = any_null | m.isNull()
    negative = F.lit(False)
    for m in metrics:
        negative = negative | (m < 0)
    reason = (F.when(F.col("url").isNull(), F.lit("null_url"))
              .when(any_null, F.lit("null_metric"))
              .when(negative, F.lit("negative"))
              .when(F.col("unique_clicks") > F.col("total_clicks"), F.lit("unique_gt_total")))
    return entries.select("campaign_id", "fetched_at", "seq", "url",
                          reason.isNull().alias("valid"), reason.alias("reason"))
