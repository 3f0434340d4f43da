"""Ready-to-run jobs over a folder of landed tables.

Each function takes a SparkSession and the folder holding the landed tables
(one Parquet dataset per table) and returns the job's result as a DataFrame.
Some run a few small jobs first, to find the numbers or store the tables that
their plan builds on.  Parameters default to what the reports use: positions 1..3, the
metric ``total_clicks``, a 365-day look-back ending when the campaign listing
was taken.  Jobs that must write (saved click maps, reports, restart records,
stream state) write below the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens import tables
from placelens.operators import audits, position_decay, position_effects, positions, trends
from placelens.operators import campaigns as camp_ops
from placelens.operators import links as link_ops
from placelens.operators import matching
from placelens.operators.click_map import Landed, build_click_map as _build, match_inputs
from placelens.sources import landed as scans
from placelens.session import cut_lineage
from placelens.sources.click_map_io import conform
from placelens.sources.click_map_io import read_click_map as _read_click_map

REPORT_POSITIONS = [1, 2, 3]
STANDALONE_TITLE = "Weekly Digest"


def landed_tables(spark: SparkSession, folder: str) -> Landed:
    """The four landed tables a click-map build reads."""
    return Landed(tables.load(spark, folder, tables.CAMPAIGN_PAGES),
                  tables.load(spark, folder, tables.CAMPAIGN_HTML),
                  tables.load(spark, folder, tables.CLICK_PAGES),
                  tables.load(spark, folder, tables.BLOCKED_HOSTS))


def saved_click_map(spark: SparkSession, folder: str) -> DataFrame:
    """The archive of enriched click maps, typed by name, NaN as NULL."""
    return _read_click_map(spark, tables.load(spark, folder, tables.LINK_PLACEMENTS))


# ------------------------------------------------------------------ scans

def scan_campaigns(spark, folder):
    """One row per listed campaign: id, title and send time, latest listing entry winning."""
    return scans.scan_campaigns(tables.load(spark, folder, tables.CAMPAIGN_PAGES))


def scan_content(spark, folder):
    """One HTML body per campaign, the empty string where the fetch failed."""
    return scans.scan_content(tables.load(spark, folder, tables.CAMPAIGN_HTML))


def scan_click_details(spark, folder):
    """One row per tracked-URL entry of every report fetch, seq spanning pages."""
    return scans.scan_click_details(tables.load(spark, folder, tables.CLICK_PAGES))


def latest_click_report(spark, folder):
    """Entries of each campaign's newest report fetch, landed copies counted once."""
    return scans.latest_click_report(tables.load(spark, folder, tables.CLICK_PAGES))


def read_click_map(spark, folder):
    """The saved click-map archive with declared column types (NaN read as NULL)."""
    return saved_click_map(spark, folder)


# ------------------------------------------------------------- campaigns

def filter_recent(spark, folder, as_of=None, days=camp_ops.DEFAULT_DAYS):
    """Campaigns sent within ``days`` days before ``as_of`` (default: when the listing was taken)."""
    pages = tables.load(spark, folder, tables.CAMPAIGN_PAGES)
    when = camp_ops.listing_time(pages) if as_of is None else as_of
    return camp_ops.filter_recent(scans.scan_campaigns(pages), when, days)


def filter_campaigns(spark, folder, title_filter=""):
    """Campaigns whose title contains ``title_filter``, case-sensitively."""
    return camp_ops.filter_campaigns(scan_campaigns(spark, folder), title_filter)


def weekday_send_predicate():
    """A caller-style campaign predicate: titled campaigns sent Monday to Friday."""
    return F.col("title").isNotNull() & F.dayofweek("send_time").between(2, 6)


def custom_campaign_predicate(spark, folder, predicate=None, as_of=None, days=camp_ops.DEFAULT_DAYS):
    """Click map of the campaigns a caller's predicate selects (default: titled, sent on a weekday)."""
    return _build(landed_tables(spark, folder), as_of, days, "",
                  predicate=weekday_send_predicate() if predicate is None else predicate)


# ------------------------------------------------------------------ links

def _content(spark, folder):
    return scan_content(spark, folder)


def _blocked(spark, folder):
    return tables.load(spark, folder, tables.BLOCKED_HOSTS)


def extract_links(spark, folder):
    """Every anchor href of every body, in document order."""
    return link_ops.extract_links(_content(spark, folder))


def drop_non_ad_links(spark, folder):
    """Links without merge tags and mail links."""
    return link_ops.drop_non_ad_links(_content(spark, folder))


def exclude_domains(spark, folder):
    """Ad links whose host is not on the blocklist."""
    return link_ops.exclude_domains(_content(spark, folder), _blocked(spark, folder))


def dedupe_links(spark, folder):
    """First occurrence of each raw href per campaign, after the filters."""
    return link_ops.dedupe_links(_content(spark, folder), _blocked(spark, folder))


def assign_positions(spark, folder):
    """Kept links numbered 1..n per campaign in document order."""
    return link_ops.assign_positions(_content(spark, folder), _blocked(spark, folder))


# --------------------------------------------------------------- matching

def canonicalize_urls(spark, folder):
    """Canonical key of every distinct tracked URL."""
    return matching.canonicalize_urls(scan_click_details(spark, folder))


def collapse_click_details(spark, folder):
    """One latest-report entry per (campaign, URL key): last metrics, first rank."""
    pages = tables.load(spark, folder, tables.CLICK_PAGES)
    return matching.collapse_click_details(scans.latest_click_report(pages, distinct_pages=False))


def match_exact(spark, folder):
    """Kept links of every body with the entry of an equal URL key, if any."""
    landed = landed_tables(spark, folder)
    links, entries = match_inputs(landed, None)
    return matching.match_exact(links, entries).select(
        "campaign_id", "order", "url", "url_key", "matched_seq", *matching.METRICS)


def match_fuzzy(spark, folder):
    """Links without an exact match, with the earliest-ranked containing or contained entry."""
    landed = landed_tables(spark, folder)
    links, entries = match_inputs(landed, None)
    missed = matching.match_exact(links, entries).where(F.col("matched_seq").isNull())
    return matching.match_fuzzy(cut_lineage(missed), entries)


# -------------------------------------------------------------- click map

def build_click_map(spark, folder, as_of=None, days=camp_ops.DEFAULT_DAYS, title_filter=""):
    """The click map of the campaigns selected by look-back and title."""
    return _build(landed_tables(spark, folder), as_of, days, title_filter)


def title_click_map(spark, folder, title_filter=STANDALONE_TITLE, as_of=None, days=camp_ops.DEFAULT_DAYS):
    """The click map of campaigns whose title contains one fixed text."""
    return _build(landed_tables(spark, folder), as_of, days, title_filter)


def recent_title_position_stats(spark, folder, as_of=None, days=camp_ops.DEFAULT_DAYS,
                                title_filter=STANDALONE_TITLE, top_n=3):
    """Per-position statistics for positions 1..N of a freshly built, title-filtered click map."""
    cm = _build(landed_tables(spark, folder), as_of, days, title_filter)
    return positions.position_stats(cm, positions.first_positions(top_n))


def validate_click_pages(spark, folder):
    """Every landed report entry tagged valid or with the first rule it breaks."""
    return scans.validate_click_details(scan_click_details(spark, folder))


# ----------------------------------------------------------------- audits

def match_kind_counts(spark, folder):
    """Per campaign: kept links matched exactly, by containment or not at all, and their clicks."""
    return audits.match_kind_counts(landed_tables(spark, folder))


def unmatched_tracked_urls(spark, folder):
    """Report entries that no kept link picked."""
    return audits.unmatched_tracked_urls(landed_tables(spark, folder))


def blocked_link_counts(spark, folder):
    """Per blocked host: links it removed and the campaigns they came from."""
    return audits.blocked_link_counts(landed_tables(spark, folder))


def campaigns_without_content(spark, folder):
    """Listed campaigns that give no click-map rows, with the reason."""
    return audits.campaigns_without_content(landed_tables(spark, folder))


def shared_click_links(spark, folder):
    """Report entries credited to two or more links of one campaign."""
    return audits.shared_click_links(landed_tables(spark, folder))


def refetch_worklist(spark, folder):
    """Every fetch that is missing, failed or incomplete in the landed tables."""
    return audits.refetch_worklist(landed_tables(spark, folder))


def late_click_growth(spark, folder):
    """Per position, how much clicks grew between a campaign's first and latest report."""
    return audits.late_click_growth(landed_tables(spark, folder))


def report_lag_profile(spark, folder):
    """Report fetches by whole days between send and fetch."""
    return audits.report_lag_profile(landed_tables(spark, folder))


def url_key_click_totals(spark, folder):
    """Campaigns and click sums per canonical tracked URL."""
    return audits.url_key_click_totals(landed_tables(spark, folder))


# ------------------------------------------------------ position reports

def select_positions(spark, folder, wanted=None):
    """Archive rows whose position is listed (all rows for an empty list)."""
    return positions.select_positions(saved_click_map(spark, folder), wanted)


def position_stats(spark, folder, wanted=None):
    """Mean, exact median, sample deviation and count of each metric per position."""
    return positions.position_stats(saved_click_map(spark, folder), wanted)


def campaign_adjusted_position_effect(spark, folder, metric="total_clicks"):
    """Effect of each position on a metric with the campaign held equal."""
    return position_effects.campaign_adjusted_effect(saved_click_map(spark, folder), metric)


def page_lift_over_position(spark, folder):
    """Landing pages whose links earn more clicks than their positions explain."""
    return position_effects.page_lift(saved_click_map(spark, folder))


def link_position_decay(spark, folder, seed=0):
    """Mean clicks relative to position 1 per segment, with a bootstrap interval over campaigns."""
    return position_decay.position_decay(saved_click_map(spark, folder), seed)


def click_map_summary(spark, folder):
    """Records, campaigns, links per campaign and mean clicks per link."""
    return positions.click_map_summary(saved_click_map(spark, folder))


def metric_matrix(spark, folder):
    """Metric means of the ten lowest positions (the heatmap table)."""
    return positions.metric_matrix(saved_click_map(spark, folder))


def segment_pivot(spark, folder, segment_col="segment", metric="total_clicks"):
    """Position by segment matrix of a metric's mean, empty cells 0."""
    return positions.segment_pivot(saved_click_map(spark, folder), segment_col, metric)


def funnel(spark, folder, steps=None, normalize=True):
    """Funnel step totals as percentages of the first (or largest) step."""
    return positions.funnel(saved_click_map(spark, folder), steps, normalize)


def position_funnel(spark, folder):
    """Per position, funnel step totals as percentages of its impressions."""
    return positions.position_funnel(saved_click_map(spark, folder))


def position_efficiency(spark, folder):
    """Per position, the mean clicks per impression and its share of the best."""
    return positions.position_efficiency(saved_click_map(spark, folder))


def compare_positions(spark, folder, wanted=None):
    """Means of listed positions relative to the lowest one present."""
    return positions.compare_positions(saved_click_map(spark, folder), REPORT_POSITIONS if wanted is None else wanted)


def segment_position_comparison(spark, folder, wanted=None):
    """Position comparison of mean total clicks within each segment."""
    return positions.segment_position_comparison(saved_click_map(spark, folder), REPORT_POSITIONS if wanted is None else wanted)


def position_click_share(spark, folder):
    """Per position, the campaign-normalized share of clicks."""
    return positions.position_click_share(saved_click_map(spark, folder))


def position_drop(spark, folder):
    """Percent drop in mean total clicks from position 1 to 2."""
    return positions.position_drop(saved_click_map(spark, folder))


def top_positions(spark, folder, metric="total_clicks", n=3):
    """The n positions with the highest mean metric."""
    return positions.top_positions(saved_click_map(spark, folder), metric, n)


def frequent_positions(spark, folder):
    """The five positions holding the most rows."""
    return positions.frequent_positions(saved_click_map(spark, folder))


def normalized_profile(spark, folder, wanted=None, metrics=None):
    """Min-max scaled metric means of chosen positions (the radar table)."""
    return positions.normalized_profile(saved_click_map(spark, folder), wanted, metrics)


def monthly_position_stats(spark, folder):
    """Rows and mean total clicks per send month and position."""
    return positions.monthly_position_stats(saved_click_map(spark, folder))


def host_click_totals(spark, folder):
    """Rows, clicks and mean position per link host."""
    return positions.host_click_totals(saved_click_map(spark, folder))


def approx_campaign_count(spark, folder):
    """Exact record count and estimated distinct campaigns."""
    return positions.approx_campaign_count(saved_click_map(spark, folder))


def dedupe_placements(spark, folder):
    """The archive without exact repeated rows."""
    raw = tables.load(spark, folder, tables.LINK_PLACEMENTS)
    return positions.dedupe_placements(conform(raw, nan_as_null=False))


# ------------------------------------------------------------------ trends

def daily_metric(spark, folder, metric="total_clicks"):
    """Mean of a metric per send day."""
    return trends.daily_metric(saved_click_map(spark, folder), metric)


def moving_average(spark, folder, metric="total_clicks", window=7):
    """Trailing moving average of the daily means over observed days."""
    return trends.moving_average(trends.daily_metric(saved_click_map(spark, folder), metric), window)


def smoothed_trend(spark, folder, metric="total_clicks"):
    """Per-position means smoothed by a Gaussian kernel over ranked positions."""
    return trends.smoothed_trend(saved_click_map(spark, folder), metric)


def efficiency_trend(spark, folder):
    """Quadratic fit of position efficiency, evaluated at 100 points."""
    return trends.efficiency_trend(saved_click_map(spark, folder))


# ----------------------------------------------------------- distributions


# --------------------------------------------------------------- streaming

def streaming_position_stats(spark, folder):
    """Running per-position statistics over the archive read as a stream."""
    from placelens.session import new_run_dir
    from placelens.streaming import aggregates
    run = new_run_dir(spark, "streaming_position_stats")
    agg = aggregates.position_stats_stream(_read_click_map(spark, tables.stream(spark, folder, tables.LINK_PLACEMENTS)))
    return aggregates.run_to_table(agg, f"{run}/table", f"{run}/checkpoint", aggregates.POSITION_STATS)


def streaming_daily_clicks(spark, folder):
    """Running daily click totals per position over the archive read as a stream."""
    from placelens.session import new_run_dir
    from placelens.streaming import aggregates
    run = new_run_dir(spark, "streaming_daily_clicks")
    agg = aggregates.daily_clicks_stream(_read_click_map(spark, tables.stream(spark, folder, tables.LINK_PLACEMENTS)))
    return aggregates.run_to_table(agg, f"{run}/table", f"{run}/checkpoint", aggregates.DAILY_CLICKS)


def streaming_click_map(spark, folder, as_of=None, days=camp_ops.DEFAULT_DAYS, title_filter=""):
    """The click map kept current from click-report pages read as a stream."""
    from placelens.session import new_run_dir
    from placelens.streaming.click_map_stream import run_click_map_stream
    run = new_run_dir(spark, "streaming_click_map")
    pages = tables.stream(spark, folder, tables.CLICK_PAGES)
    return run_click_map_stream(spark, landed_tables(spark, folder), pages, f"{run}/click_map",
                                f"{run}/checkpoint", as_of, days, title_filter)
