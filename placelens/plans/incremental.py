"""Click-map builds that survive stops and follow new report fetches.

Both keep the click map in a :class:`~placelens.sources.campaign_log.CampaignLog`
whose manifest records, per campaign, the fetch time of the report its rows
were matched against (NULL when it had no report).

* :func:`resume_click_map_build` builds the selected campaigns in chunks of
  campaigns, one committed batch per chunk.  Run again after a stop it skips
  every campaign already committed and builds only the rest; output of a
  chunk that was cut short was never committed, so it is never read.  The
  links and report entries of all pending campaigns are staged once per run
  (partitioned by chunk), so the chunks do not rescan the landed tables.
* :func:`refresh_click_map` compares each campaign's newest report fetch with
  the one its stored rows used, and rewrites only campaigns whose report
  changed (plus campaigns never stored).  Stored campaigns are re-matched from
  their stored links, so their HTML is not parsed again.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelens.functions.urls import with_url_key
from placelens.operators.campaigns import DEFAULT_DAYS
from placelens.operators.click_map import (Landed, campaign_entries, keyed_links, matched_links,
                                           select_campaigns, to_click_map)
from placelens.operators.matching import match_links
from placelens.schemas import CLICK_MAP
from placelens.session import stored
from placelens.sources.campaign_log import CampaignLog

ROWS = "rows"
REPORT_MANIFEST = T.StructType([
    T.StructField("campaign_id", T.StringType()),
    T.StructField("report_fetched_at", T.TimestampNTZType()),
])
CAMPAIGNS_PER_CHUNK = 50_000


def click_map_log(spark: SparkSession, location: str) -> CampaignLog:
    return CampaignLog(spark, location)


def stored_click_map(log: CampaignLog) -> DataFrame:
    """The current click map held by ``log``."""
    return log.current(ROWS, CLICK_MAP, REPORT_MANIFEST)


def newest_fetch(click_pages: DataFrame) -> DataFrame:
    """(campaign_id, report_fetched_at): each campaign's newest report fetch (two columns read)."""
    return click_pages.groupBy("campaign_id").agg(F.max("fetched_at").alias("report_fetched_at"))


def _manifest(landed: Landed, campaigns: DataFrame) -> DataFrame:
    ids = campaigns.select("campaign_id")
    return (ids.join(newest_fetch(landed.click_pages.join(ids, "campaign_id", "left_semi")), "campaign_id", "left")
            .select("campaign_id", "report_fetched_at"))


def write_campaigns(log: CampaignLog, landed: Landed, campaigns: DataFrame) -> int:
    """Build ``campaigns`` (campaign_id, title) from the landed tables and commit them as one batch."""
    rows = to_click_map(matched_links(landed, campaigns))
    return log.write({ROWS: rows}, _manifest(landed, campaigns))


def rematch_stored(log: CampaignLog, landed: Landed, campaign_ids: DataFrame) -> DataFrame:
    """Click-map rows of stored campaigns re-matched against their latest report in ``landed``.

    Links and positions come from the stored rows, so no HTML is read.
    """
    links = (log.current(ROWS, CLICK_MAP, REPORT_MANIFEST, campaigns=campaign_ids)
             .select("campaign_id", F.col("campaign_name").alias("title"), "order", "url"))
    return to_click_map(match_links(with_url_key(links), campaign_entries(landed, campaign_ids)))


def chunk_of(campaign_id, chunks: int):
    """Stable chunk number of a campaign id, so a restart splits campaigns the same way."""
    return F.pmod(F.xxhash64(campaign_id), F.lit(int(chunks)))


def pending_campaigns(log: CampaignLog, selected: DataFrame, chunks: int | None = None,
                      campaigns_per_chunk: int = CAMPAIGNS_PER_CHUNK) -> DataFrame:
    """Selected campaigns not committed yet, with their chunk number (materialized once).

    Without ``chunks`` the number of chunks follows the number of pending
    campaigns, about ``campaigns_per_chunk`` each.
    """
    done = log.latest(REPORT_MANIFEST).select("campaign_id")
    todo = stored(selected.select("campaign_id", "title").join(done, "campaign_id", "left_anti"))
    if chunks is None:
        chunks = max(1, -(-todo.count() // max(1, int(campaigns_per_chunk))))
    return todo.withColumn("chunk", chunk_of(F.col("campaign_id"), chunks))


def resume_click_map_build(spark: SparkSession, landed: Landed, location: str, as_of=None,
                           days: int | None = DEFAULT_DAYS, title_filter: str | None = "",
                           chunks: int | None = None,
                           campaigns_per_chunk: int = CAMPAIGNS_PER_CHUNK) -> DataFrame:
    """Build (or finish building) the click map of the selected campaigns into ``location``.

    Campaigns already committed are skipped; the rest are built chunk by
    chunk, each chunk committed on its own (a stop loses at most the chunk in
    flight).  Chunks hold about ``campaigns_per_chunk`` campaigns unless
    ``chunks`` fixes their number.  Returns the complete click map of the
    selected campaigns, equal to one uninterrupted
    :func:`~placelens.operators.click_map.build_click_map` run.
    """
    log = click_map_log(spark, location)
    selected = select_campaigns(landed, as_of, days, title_filter)
    todo = pending_campaigns(log, selected, chunks, campaigns_per_chunk)
    # At most ``chunks`` small integers come back to the driver.
    pending = [r[0] for r in todo.select("chunk").distinct().orderBy("chunk").collect()]
    if pending:
        links, entries = stage_inputs(spark, landed, todo, f"{location}/staged/{run_id()}")
        for chunk in pending:
            part = todo.where(F.col("chunk") == chunk).select("campaign_id")
            chunk_links = links.where(F.col("chunk") == chunk).drop("chunk")
            chunk_entries = entries.where(F.col("chunk") == chunk).drop("chunk")
            rows = to_click_map(match_links(chunk_links, chunk_entries))
            log.write({ROWS: rows}, _manifest(landed, part))
    return stored_click_map(log).join(selected.select("campaign_id"), "campaign_id", "left_semi")


def run_id() -> str:
    return f"run={datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def stage_inputs(spark: SparkSession, landed: Landed, todo: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the keyed links and collapsed report entries of the pending campaigns once.

    Both are partitioned by chunk, so each chunk's job reads only its own
    partition: the HTML and the report pages are scanned (and the HTML
    parsed) once per run instead of once per chunk.
    """
    chunks = todo.select("campaign_id", "chunk")
    links = keyed_links(landed, todo, keep=["chunk"])
    entries = campaign_entries(landed, todo.select("campaign_id")).join(chunks, "campaign_id")
    links.write.partitionBy("chunk").parquet(f"{folder}/links")
    entries.write.partitionBy("chunk").parquet(f"{folder}/entries")
    return spark.read.parquet(f"{folder}/links"), spark.read.parquet(f"{folder}/entries")


def refresh_click_map(spark: SparkSession, landed: Landed, location: str, as_of=None,
                      days: int | None = DEFAULT_DAYS, title_filter: str | None = "") -> DataFrame:
    """Bring the stored click map up to date with the landed report fetches.

    A selected campaign is rewritten when its newest landed fetch differs
    from the one its stored rows used, or when it was never stored.  All
    others keep their stored rows.  Returns the refreshed click map of the
    selected campaigns; with no new fetches nothing is written.
    """
    log = click_map_log(spark, location)
    selected = select_campaigns(landed, as_of, days, title_filter).select("campaign_id", "title")
    known = log.latest(REPORT_MANIFEST).select(
        "campaign_id", F.col("report_fetched_at").alias("stored_at"), F.lit(True).alias("is_stored"))
    newest = newest_fetch(landed.click_pages.join(selected.select("campaign_id"), "campaign_id", "left_semi"))
    changed = stored(
        selected.join(newest, "campaign_id", "left").join(known, "campaign_id", "left")
        .where(F.col("is_stored").isNull() | ~F.col("report_fetched_at").eqNullSafe(F.col("stored_at")))
        .select("campaign_id", "title", F.coalesce("is_stored", F.lit(False)).alias("is_stored")))
    if changed.isEmpty():
        return stored_click_map(log).join(selected.select("campaign_id"), "campaign_id", "left_semi")

    new_campaigns = changed.where(~F.col("is_stored")).select("campaign_id", "title")
    fresh_rows = to_click_map(matched_links(landed, new_campaigns))

    # Stored campaigns keep their links and positions; only the match is redone.
    rematched_rows = rematch_stored(log, landed, changed.where("is_stored").select("campaign_id"))

    rows = fresh_rows.unionByName(rematched_rows)
    manifest = _manifest(landed, changed.select("campaign_id"))
    log.write({ROWS: rows}, manifest)
    return stored_click_map(log).join(selected.select("campaign_id"), "campaign_id", "left_semi")
