"""The refetch worklist and the lift of landing pages, against plain Python over the same tables."""

import pyarrow.parquet as pq
import pytest

from placelens import queries as q
from tests import brute


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refetch_worklist(spark, data_root, folder):
    def rows(name):
        return pq.read_table(f"{data_root}/{folder}/{name}.parquet").to_pylist()
    pages, bodies, reports = rows("campaign_pages"), {}, {}
    expected = set()
    for offset in {p["page_offset"] for p in pages} - {None}:
        if all(p["campaigns"] is None for p in pages if p["page_offset"] == offset):
            expected.add(("listing", str(offset), "failed"))
    for r in rows("campaign_html"):
        bodies.setdefault(r["campaign_id"], []).append(r["html"])
    for r in rows("click_pages"):
        reports.setdefault(r["campaign_id"], []).append(r)
    listed = {r["campaign_id"]: r["send_time"] for r in q.scan_campaigns(spark, f"{data_root}/{folder}").collect()}
    for campaign, sent in listed.items():
        if all(html is None for html in bodies.get(campaign, [])):
            expected.add(("content", campaign, "failed" if campaign in bodies else "missing"))
        if sent is None:
            continue
        fetched = reports.get(campaign, [])
        latest = max((r["fetched_at"] for r in fetched), default=None)
        found = {repr(r): r for r in fetched if r["fetched_at"] == latest}.values()
        if not fetched:
            expected.add(("report", campaign, "missing"))
        elif sum(len(r["urls_clicked"] or []) for r in found) < max(r["total_items"] or 0 for r in found):
            expected.add(("report", campaign, "incomplete"))
    got = [tuple(r) for r in q.refetch_worklist(spark, f"{data_root}/{folder}").collect()]
    assert sorted(got) == sorted(expected)
    assert {kind for kind, *_ in got} >= {"content", "report"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_page_lift(spark, data_root, folder):
    rows = [r for r in pq.read_table(f"{data_root}/{folder}/link_placements.parquet").to_pylist()
            if r["order"] is not None and r["click_percentage"] is not None and r["click_percentage"] == r["click_percentage"]]
    per_order, per_page = {}, {}
    for r in rows:
        per_order.setdefault(r["order"], []).append(r["click_percentage"])
        page = r["url"] if r["url"] is None else brute.url_key(r["url"]).split("?")[0]
        per_page.setdefault(page, []).append(r)
    got = {r["page"]: r for r in q.page_lift_over_position(spark, f"{data_root}/{folder}").collect()}
    assert set(got) == set(per_page)
    for page, own in per_page.items():
        n = len(own)
        actual = sum(r["click_percentage"] for r in own) / n
        expected = sum(sum(per_order[r["order"]]) / len(per_order[r["order"]]) for r in own) / n
        assert got[page]["rows"] == n
        assert tuple(got[page])[2:5] == pytest.approx((sum(r["order"] for r in own) / n, actual, expected), rel=1e-9)
        assert got[page]["lift"] == (pytest.approx(actual / expected, rel=1e-9) if expected else None)
