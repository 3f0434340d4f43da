"""Parameters of the report and build jobs."""

import pytest

from placelens import queries as q
from placelens.plans import reports


def test_reports_of_a_single_position(spark, sf0001):
    rows = reports.analyze_click_map_job(spark, sf0001, top_n=1).collect()
    assert [(r["order"], r["total_clicks_relative"]) for r in rows] == [(1, 1.0)]


def test_no_positions_is_an_error(spark, sf0001):
    with pytest.raises(ValueError):
        reports.write_reports_job(spark, sf0001, top_n=0)
    with pytest.raises(ValueError):
        q.recent_title_position_stats(spark, sf0001, top_n=0)
    with pytest.raises(ValueError):
        q.compare_positions(spark, sf0001, [])


def test_build_jobs_select_campaigns(spark, sf0001):
    assert reports.write_click_map_job(spark, sf0001, title_filter="no campaign has this title").count() == 0
    assert reports.build_click_map_job(spark, sf0001, days=1).count() <= reports.build_click_map_job(spark, sf0001).count()
