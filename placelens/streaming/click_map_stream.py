"""A click map kept current while click-report pages land as a stream.

The listing, the HTML bodies and the blocklist are static; report pages
arrive continuously, in any order, repeated, some months after the send.
The click map lives in a :class:`~placelens.sources.campaign_log.CampaignLog`
with two parts per batch: the click-map ``rows`` of the campaigns the batch
touched, and the ``pages`` of each such campaign's newest fetch.

Before the first page the log is seeded with every selected campaign at zero
clicks.  Each micro-batch then:

1. keeps pages of selected campaigns;
2. per campaign in the batch, unions the stored pages of its newest fetch
   with the batch's pages and keeps the newest fetch (a late page of an older
   fetch never wins), copies counting once;
3. re-matches the stored links of the campaigns whose newest fetch gained
   pages against that fetch alone, and commits rows, pages and manifest as
   one batch.

Links and positions come from the HTML once, in the seed; micro-batches read
only the log batches that hold the campaigns they name, never the HTML, so
the cost of a micro-batch follows its own size, not the size of the click map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators.campaigns import DEFAULT_DAYS
from placelens.operators.click_map import Landed, numbered_links, select_campaigns, to_click_map
from placelens.plans.incremental import REPORT_MANIFEST, ROWS, newest_fetch, rematch_stored, stored_click_map
from placelens.schemas import CLICK_PAGES, METRICS
from placelens.session import cut_lineage, stored
from placelens.sources.campaign_log import CampaignLog

PAGES = "pages"
PAGE_KEY = ["campaign_id", "fetched_at", "page_offset"]


def seed(log: CampaignLog, landed: Landed, selected: DataFrame) -> None:
    """Commit every selected campaign with no report (zero clicks), once."""
    if log.committed():
        return
    # Links are matched when their campaign's first page arrives, so they need no URL keys yet.
    links = numbered_links(landed, selected)
    rows = to_click_map(links.withColumns({metric: F.lit(None) for metric in METRICS}))
    no_pages = landed.click_pages.where(F.lit(False))
    manifest = selected.select("campaign_id", F.lit(None).cast("timestamp_ntz").alias("report_fetched_at"))
    log.write({ROWS: rows, PAGES: no_pages.select(*CLICK_PAGES.fieldNames())}, manifest)


def apply_pages(log: CampaignLog, landed: Landed, selected: DataFrame, batch: DataFrame) -> None:
    """Merge one micro-batch of landed report pages into the click map."""
    pages = batch.select(*CLICK_PAGES.fieldNames()).join(selected.select("campaign_id"), "campaign_id", "left_semi")
    pages = cut_lineage(pages)
    if pages.isEmpty():
        return
    touched = pages.select("campaign_id").distinct()
    before = log.current(PAGES, CLICK_PAGES, REPORT_MANIFEST, campaigns=touched)
    candidates = before.unionByName(pages)
    newest = newest_fetch(candidates).withColumnRenamed("report_fetched_at", "fetched_at")
    # Campaigns whose newest fetch received pages in this batch.
    affected = pages.join(newest, ["campaign_id", "fetched_at"], "left_semi").select("campaign_id").distinct()
    keep = cut_lineage(candidates.join(newest, ["campaign_id", "fetched_at"], "left_semi")
                       .join(affected, "campaign_id", "left_semi")
                       .dropDuplicates(PAGE_KEY))
    if keep.isEmpty():
        return
    fresh = Landed(landed.campaign_pages, landed.campaign_html, keep, landed.blocked_hosts)
    rows = rematch_stored(log, fresh, affected)
    manifest = newest.join(affected, "campaign_id", "left_semi").select(
        "campaign_id", F.col("fetched_at").alias("report_fetched_at"))
    log.write({ROWS: rows, PAGES: keep}, manifest)


def run_click_map_stream(spark: SparkSession, landed: Landed, pages_stream: DataFrame, location: str,
                         checkpoint: str, as_of=None, days: int | None = DEFAULT_DAYS,
                         title_filter: str | None = "", trigger: dict | None = None) -> DataFrame:
    """Keep the click map below ``location`` current from a stream of report pages.

    ``landed.click_pages`` only supplies the schema for the seed; pages come
    from ``pages_stream``.  ``trigger`` goes to ``DataStreamWriter.trigger``
    (default: process what is available now and stop).  Returns the current
    click map of the selected campaigns.
    """
    log = CampaignLog(spark, location)
    selected = stored(select_campaigns(landed, as_of, days, title_filter).select("campaign_id", "title"))
    seed(log, landed, selected)
    query = (pages_stream.writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, epoch: apply_pages(log, landed, selected, df))
             .trigger(**(trigger or {"availableNow": True}))
             .start())
    query.awaitTermination()
    return stored_click_map(log).join(selected.select("campaign_id"), "campaign_id", "left_semi")
