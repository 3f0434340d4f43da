"""Plan shapes that matter at scale."""

from placelens import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_nested_loop_or_cartesian_join_in_matching(spark, sf0001):
    for df in [q.match_fuzzy(spark, sf0001), q.match_exact(spark, sf0001)]:
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_report_scans_read_only_needed_columns(spark, sf0001):
    plan = q.position_stats(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "segment" not in plan and "campaign_name" not in plan


def test_containment_match_reads_no_body_again(spark, sf0001):
    """The links without an exact match are stored first, so the match itself runs no link extraction."""
    assert "ArrowEvalPython" not in _plan(q.match_fuzzy(spark, sf0001))


def test_html_is_not_shuffled_before_link_extraction(spark, sf0001):
    from placelens.operators.click_map import keyed_links, select_campaigns
    landed = q.landed_tables(spark, sf0001)
    plan = _plan(keyed_links(landed, select_campaigns(landed)))
    below_python = plan[plan.index("ArrowEvalPython"):]
    html_branch = below_python[:below_python.index("FileScan")]
    assert "Exchange" not in html_branch and "BroadcastHashJoin" in html_branch


def test_position_medians_do_not_use_a_value_map(spark, sf0001):
    plan = _plan(q.position_stats(spark, sf0001))
    assert "percentile" not in plan.lower() and "ObjectHashAggregate" not in plan


def test_matching_reads_stored_tables_not_checkpoints(spark, sf0001):
    """URLs repeat a lot, so a compressed table of them is much smaller than a checkpoint of rows."""
    from placelens.operators.click_map import match_inputs
    from placelens.operators.matching import match_links
    links, entries = match_inputs(q.landed_tables(spark, sf0001), None)
    for df in (entries, match_links(links, entries)):
        assert "FileScan parquet" in _plan(df) and "ExistingRDD" not in _plan(df)
