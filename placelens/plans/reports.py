"""Report runs: save a click map, derive the position reports, write them.

A full run builds the click map from the landed tables, saves it once, and
derives every report from the saved copy (so a restart can skip the build and
rerun the reports from what was saved).  Reports are tiny keyed tables; the
click map is read once per report aggregate, pruned to the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens import queries as q
from placelens.operators import distributions, positions, trends
from placelens.operators.campaigns import DEFAULT_DAYS
from placelens.operators.click_map import build_click_map, merge_into_archive
from placelens.session import cut_lineage, new_run_dir, stored
from placelens.schemas import METRICS
from placelens.sources.click_map_io import conform, read_click_map, write_click_map, write_dataset, write_reports
from placelens.sources.landed import scan_campaigns, scan_click_details, validate_click_details
from placelens import tables

STATS_REPORT = "top_positions_stats"
COMPARISON_REPORT = "position_comparison"
BEST_REPORT = "best_position"
DROP_REPORT = "position_drop"
SUMMARY_REPORT = "click_map_summary"
CHART_TABLE = "position_chart"
HEATMAP_TABLE = "metric_heatmap"


def position_reports(click_map: DataFrame, top_n: int = 3) -> dict[str, DataFrame]:
    """Statistics and comparison for positions 1..top_n, best position and 1-to-2 drop."""
    wanted = positions.first_positions(top_n)
    return {
        STATS_REPORT: positions.position_stats(click_map, wanted),
        COMPARISON_REPORT: positions.relative_means(click_map, wanted),
        BEST_REPORT: positions.top_positions(click_map, "total_clicks", 1),
        DROP_REPORT: positions.position_drop(click_map),
    }


def analyze(spark: SparkSession, click_map_source, out_dir: str, top_n: int = 3) -> dict[str, DataFrame]:
    """Read a saved click map, write its four reports below ``out_dir``, return them."""
    cm = read_click_map(spark, click_map_source)
    reports = position_reports(cm, top_n)
    write_reports(spark, reports, out_dir).collect()
    return reports


def build_and_analyze(spark: SparkSession, landed, out_dir: str, as_of=None, days=DEFAULT_DAYS,
                      title_filter: str = "", top_n: int = 3) -> dict[str, DataFrame]:
    """Build, save once, and report from the saved copy; nothing is written for an empty map."""
    saved = write_click_map(spark, build_click_map(landed, as_of, days, title_filter), f"{out_dir}/click_map")
    if saved.isEmpty():
        return {name: df.limit(0) for name, df in position_reports(saved, top_n).items()}
    return analyze(spark, saved, f"{out_dir}/reports", top_n)


def validate_and_quarantine(spark: SparkSession, click_pages: DataFrame, out_dir: str) -> DataFrame:
    """Tag every landed entry and write valid and quarantined entries to separate datasets.

    The tagged entries are checkpointed once and both datasets are written
    from that copy.
    """
    entries = scan_click_details(click_pages)
    tagged = validate_click_details(entries)
    full = cut_lineage(entries.join(tagged.select("campaign_id", "fetched_at", "seq", "valid", "reason"),
                                    ["campaign_id", "fetched_at", "seq"]))
    write_dataset(full.where("valid").drop("valid", "reason"), f"{out_dir}/valid")
    write_dataset(full.where("NOT valid").drop("valid"), f"{out_dir}/quarantine")
    return full.select("campaign_id", "fetched_at", "seq", "url", "valid", "reason")


def position_chart(click_map: DataFrame) -> DataFrame:
    """Per metric and position: mean, smoothed mean, and rows by tier against the whole table's quartiles."""
    charts = None
    for metric in METRICS:
        tiers = distributions.quantile_tiers(click_map, metric).groupBy("order").agg(
            *[F.count(F.when(F.col("tier") == tier, 1)).alias(tier) for tier in ("high", "mid", "low")])
        chart = trends.smoothed_trend(click_map, metric).join(tiers, "order").select(
            F.lit(metric).alias("metric"), "order", "mean", "smoothed", "high", "mid", "low")
        charts = chart if charts is None else charts.unionByName(chart)
    return charts


def write_chart_tables(spark: SparkSession, click_map: DataFrame, out_dir: str, top_n: int = 3) -> DataFrame:
    """Write the tables behind the position charts, the comparison bars (positions 1..top_n) and the heatmap.

    Writing again replaces what readers of the three tables see.  Returns the
    position chart table, read back.
    """
    wanted = positions.first_positions(top_n)
    chart = write_dataset(position_chart(click_map), f"{out_dir}/{CHART_TABLE}")
    write_dataset(positions.relative_means(click_map, wanted), f"{out_dir}/{COMPARISON_REPORT}")
    write_dataset(positions.metric_matrix(click_map), f"{out_dir}/{HEATMAP_TABLE}")
    return spark.read.parquet(chart)


def archive_click_map(spark: SparkSession, landed, archive: DataFrame, location: str, as_of=None,
                      days=DEFAULT_DAYS, title_filter: str = "") -> DataFrame:
    """Build a click map and write the archive with it as a new version below ``location``.

    Running it again on its own result changes nothing.  ``archive`` may be
    the version that ``location`` holds: it is never changed in place, so a run
    that stops leaves it whole.
    """
    new = stored(build_click_map(landed, as_of, days, title_filter))
    merged = merge_into_archive(conform(archive, nan_as_null=False), new, scan_campaigns(landed.campaign_pages))
    return spark.read.parquet(write_dataset(merged, location))


# -------------------------------------------------- jobs over a data folder

def save_click_map(spark: SparkSession, click_map: DataFrame, out_dir: str, with_summary: bool = True) -> DataFrame:
    """Write a built click map (nothing when empty) and, with ``with_summary``, its one-row summary.

    Returns the saved click map read back; the summary is computed from the
    saved copy, so the build runs once.
    """
    saved = write_click_map(spark, click_map, f"{out_dir}/click_map")
    if with_summary and not saved.isEmpty():
        write_reports(spark, {SUMMARY_REPORT: positions.click_map_summary(saved)}, f"{out_dir}/reports").collect()
    return saved


def build_click_map_job(spark, folder, as_of=None, days=DEFAULT_DAYS, title_filter=""):
    """Build the click map of the selected campaigns, save it with its summary, return the saved rows."""
    return save_click_map(spark, q.build_click_map(spark, folder, as_of, days, title_filter),
                          new_run_dir(spark, "build_click_map"))


def title_click_map_job(spark, folder, title_filter=q.STANDALONE_TITLE, as_of=None, days=DEFAULT_DAYS):
    """Build the click map of one title text over a look-back and save it."""
    return save_click_map(spark, q.title_click_map(spark, folder, title_filter, as_of, days),
                          new_run_dir(spark, "title_click_map"), with_summary=False)


def write_click_map_job(spark, folder, as_of=None, days=DEFAULT_DAYS, title_filter=""):
    """Build the click map of the selected campaigns, save it, return it read back."""
    return write_click_map(spark, q.build_click_map(spark, folder, as_of, days, title_filter),
                           f"{new_run_dir(spark, 'click_map')}/click_map")


def write_reports_job(spark, folder, top_n=3):
    """Write the statistics and comparison reports of the saved archive; one row per dataset."""
    cm = q.saved_click_map(spark, folder)
    reports = position_reports(cm, top_n)
    return write_reports(spark, {STATS_REPORT: reports[STATS_REPORT], COMPARISON_REPORT: reports[COMPARISON_REPORT]},
                         new_run_dir(spark, "reports"))


def analyze_click_map_job(spark, folder, top_n=3):
    """Report job over the saved archive; returns the comparison report."""
    source = tables.load(spark, folder, tables.LINK_PLACEMENTS)
    return analyze(spark, source, new_run_dir(spark, "reports"), top_n)[COMPARISON_REPORT]


def write_chart_tables_job(spark, folder, top_n=3):
    """Write the chart tables of the saved archive; returns the position chart table."""
    return write_chart_tables(spark, q.saved_click_map(spark, folder), new_run_dir(spark, "charts"), top_n)


def archive_click_map_job(spark, folder, as_of=None, days=DEFAULT_DAYS, title_filter=""):
    """Add a newly built click map to the archive of earlier ones; returns the whole archive."""
    archive = tables.load(spark, folder, tables.LINK_PLACEMENTS)
    return archive_click_map(spark, q.landed_tables(spark, folder), archive,
                             f"{new_run_dir(spark, 'archive')}/{tables.LINK_PLACEMENTS}", as_of, days, title_filter)


def rerun_reports_job(spark, folder, top_n=3):
    """Restart from the saved click map (no build); returns the statistics report."""
    source = tables.load(spark, folder, tables.LINK_PLACEMENTS)
    return analyze(spark, source, new_run_dir(spark, "reports"), top_n)[STATS_REPORT]


def build_and_analyze_job(spark, folder, top_n=3, as_of=None, days=DEFAULT_DAYS, title_filter=""):
    """Full run over the landed tables; returns the comparison report of the saved click map."""
    return build_and_analyze(spark, q.landed_tables(spark, folder), new_run_dir(spark, "full_run"),
                             as_of, days, title_filter, top_n)[COMPARISON_REPORT]


def validate_click_pages(spark, folder):
    """Validate every landed report entry; valid and quarantined entries are written apart."""
    pages = tables.load(spark, folder, tables.CLICK_PAGES)
    return validate_and_quarantine(spark, pages, new_run_dir(spark, "validated_click_pages"))
