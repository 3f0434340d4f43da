"""Restartable and incremental click-map builds agree with one plain build."""

from pyspark.sql import functions as F

from placelens import queries as q
from placelens.operators.click_map import Landed
from placelens.plans.incremental import REPORT_MANIFEST, click_map_log, refresh_click_map, resume_click_map_build


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_resume_in_many_chunks_then_again(spark, sf0001, tmp_path):
    landed = q.landed_tables(spark, sf0001)
    location = str(tmp_path / "cm")
    want = _sorted(q.build_click_map(spark, sf0001))
    assert _sorted(resume_click_map_build(spark, landed, location, campaigns_per_chunk=7)) == want
    log = click_map_log(spark, location)
    batches = log.committed()
    assert len(batches) > 1
    assert _sorted(resume_click_map_build(spark, landed, location, campaigns_per_chunk=7)) == want
    assert log.committed() == batches


def test_refresh_rewrites_only_changed_campaigns(spark, sf0001, tmp_path):
    landed = q.landed_tables(spark, sf0001)
    location = str(tmp_path / "cm")
    cutoff = F.lit("2025-06-01 00:00:00").cast("timestamp_ntz")
    early = Landed(landed.campaign_pages, landed.campaign_html,
                   landed.click_pages.where(F.col("fetched_at") <= cutoff), landed.blocked_hosts)
    resume_click_map_build(spark, early, location)
    out = refresh_click_map(spark, landed, location)
    assert _sorted(out) == _sorted(q.build_click_map(spark, sf0001))
    log = click_map_log(spark, location)
    newest = log.committed()[-1]
    rewritten = {r[0] for r in log.manifest(REPORT_MANIFEST).where(F.col("batch") == newest).collect()}
    late = {r[0] for r in landed.click_pages.where(F.col("fetched_at") > cutoff).select("campaign_id").collect()}
    assert rewritten and rewritten <= late
    before = log.committed()
    refresh_click_map(spark, landed, location)
    assert log.committed() == before
