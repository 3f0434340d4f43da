"""The click-map archive, the chart tables and the growth of clicks, against plain Python over the same tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from placelens import queries as q
from placelens.operators import positions, trends
from placelens.plans import reports
from placelens.schemas import ENRICHED_COLUMNS, METRICS
from placelens.sources.click_map_io import read_click_map
from tests import brute


def _rows(df):
    """Rows as a bag; NaN counts as equal to itself."""
    return Counter(repr(tuple(r)) for r in df.select(*ENRICHED_COLUMNS).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archive_takes_new_campaigns_once(spark, data_root, tmp_path, folder):
    landed = q.landed_tables(spark, f"{data_root}/{folder}")
    new = q.build_click_map(spark, f"{data_root}/{folder}").collect()
    campaigns = {r["campaign_id"] for r in new}
    old = spark.read.parquet(f"{data_root}/{folder}/link_placements.parquet")
    # One archived campaign is renamed to a new one, so that its rows have to give way.
    taken, replaced = min(campaigns), old.where("campaign_id is not null").first()["campaign_id"]
    old = old.replace({replaced: taken}, subset=["campaign_id"])
    location = str(tmp_path / "archive")
    archive = reports.archive_click_map(spark, landed, old, location)
    kept = old.where(~old.campaign_id.isin(campaigns) | old.campaign_id.isNull())
    sent = {r["campaign_id"]: r["send_time"] for r in q.scan_campaigns(spark, f"{data_root}/{folder}").collect()}
    added = Counter(repr((*r, *[None] * 6, sent[r["campaign_id"]], None)) for r in new)
    assert _rows(archive) == _rows(kept) + added
    assert _rows(reports.archive_click_map(spark, landed, archive, location)) == _rows(archive)
    assert read_click_map(spark, location).count() == archive.count()


def test_empty_click_map_leaves_the_archive(spark, sf0001, tmp_path):
    old = spark.read.parquet(f"{sf0001}/link_placements.parquet")
    archive = reports.archive_click_map(spark, q.landed_tables(spark, sf0001), old, str(tmp_path / "a"),
                                        title_filter="no campaign has this title")
    assert _rows(archive) == _rows(old)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chart_tables(spark, data_root, tmp_path, folder):
    cm = q.saved_click_map(spark, f"{data_root}/{folder}")
    out = reports.write_chart_tables(spark, cm, str(tmp_path), top_n=2).collect()
    rows = cm.collect()
    per_order = Counter(r["order"] for r in rows if r["order"] is not None)
    assert {(r["metric"], r["order"]) for r in out} == {(m, o) for m in METRICS for o in per_order}
    for metric in METRICS:
        values = sorted(r[metric] for r in rows if r[metric] is not None)
        cuts = []
        for p in (0.5, 0.75):
            at = (len(values) - 1) * p
            low = values[int(at)]
            cuts.append(low + (at - int(at)) * (values[min(int(at) + 1, len(values) - 1)] - low))
        trend = {r["order"]: (r["mean"], r["smoothed"]) for r in trends.smoothed_trend(cm, metric).collect()}
        by_order = {}
        for x in rows:
            by_order.setdefault(x["order"], []).append(x[metric])
        for r in (r for r in out if r["metric"] == metric):
            own = by_order[r["order"]]
            high = sum(v is not None and v > cuts[1] for v in own)
            mid = sum(v is not None and cuts[0] < v <= cuts[1] for v in own)
            assert (r["high"], r["mid"], r["low"]) == (high, mid, len(own) - high - mid)
            for value, known in zip((r["mean"], r["smoothed"]), trend[r["order"]]):
                assert value is None if known is None else value == pytest.approx(known, rel=1e-9)
    compared = read_click_map(spark, str(tmp_path / reports.COMPARISON_REPORT))
    assert sorted(r["order"] for r in compared.collect()) == [1, 2]
    heatmap = read_click_map(spark, str(tmp_path / reports.HEATMAP_TABLE))
    assert heatmap.count() == positions.metric_matrix(cm).count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_click_growth(spark, data_root, folder):
    def rows(name):
        return pq.read_table(f"{data_root}/{folder}/{name}.parquet").to_pylist()
    blocked = {r["host"] for r in rows("blocked_hosts")}
    reported = {}
    for page in rows("click_pages"):
        if page["urls_clicked"]:
            reported.setdefault(page["campaign_id"], {}).setdefault(page["fetched_at"], []).append(page)
    expected = {}
    for body in rows("campaign_html"):
        fetches = reported.get(body["campaign_id"], {})
        if len(fetches) < 2:
            continue
        ends = [brute.collapse(brute.latest_entries(fetches[t])[body["campaign_id"]]) for t in (min(fetches), max(fetches))]
        for order, (_, url) in enumerate(brute.kept_links(body["html"], blocked), start=1):
            total = expected.setdefault(order, [0, 0, 0])
            total[0] += 1
            for k, entries in enumerate(ends, start=1):
                total[k] += (brute.match(brute.url_key(url), entries)[2] or {}).get("total_clicks") or 0
    got = {r["order"]: tuple(r)[1:] for r in q.late_click_growth(spark, f"{data_root}/{folder}").collect()}
    assert expected and {order: list(r[:3]) for order, r in got.items()} == expected
    for _, first, latest, growth in got.values():
        assert growth == (pytest.approx(latest / first - 1) if first else None)
