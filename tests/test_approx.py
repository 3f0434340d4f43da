"""Approximate jobs stay within their stated error of the exact answers."""

import math

import pyarrow.parquet as pq

from placelens import queries as q


def test_campaign_count_within_two_percent(spark, sf001):
    rows = pq.read_table(f"{sf001}/link_placements.parquet", columns=["campaign_id"]).to_pylist()
    exact = len({r["campaign_id"] for r in rows})
    got = q.approx_campaign_count(spark, sf001).collect()[0]
    assert got["records"] == len(rows)
    assert abs(got["campaigns"] - exact) <= 0.02 * exact
    assert math.isclose(got["links_per_campaign"], len(rows) / got["campaigns"])
