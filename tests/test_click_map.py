"""The click-map build: one hand-derived campaign, agreement with a plain-Python build, and its laws."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from placelens import queries as q
from placelens.operators.click_map import Landed, build_click_map
from placelens.schemas import BLOCKED_HOSTS, CAMPAIGN_HTML, CAMPAIGN_PAGES, CLICK_PAGES
from tests import brute

T0 = dt.datetime(2025, 3, 1, 9, 0)

# A made-up email: anchors in document order, as described next to each.
HTML = """<html><body>
<a href="*|ARCHIVE|*">archive</a>
<a href="https://www.Shop.example/sale/?utm_source=nl&amp;x=1">sale</a>
<a href="MAILTO:ads@x.example">mail</a>
<a href="https://www.facebook.com/x">fb</a>
<a href="https://www.Shop.example/sale/?utm_source=nl&amp;x=1">sale again</a>
<a href="https://m.facebook.com/x">mobile fb</a>
<a href="https://shop.example/item">item</a>
<a href="https://shop.example/sale?utm_source=nl&amp;x=2">sale 2</a>
<a href="#top">top</a>
<a href="https://shop.example/item/b/reviews">reviews</a>
<!-- <a href="https://hidden.example/">hidden</a> --><a name="x">anchor</a>
</body></html>"""

DETAILS = [("https://shop.example/sale?utm_source=nl", 10), ("https://shop.example/item/a", 20),
           ("https://shop.example/item/b", 30), ("https://www.shop.example/sale/?utm_source=nl&y=9", 40),
           ("https://shop.example/item/a/", 50)]

EXPECTED = [  # order, url, total_clicks
    (1, "https://www.Shop.example/sale/?utm_source=nl&x=1", 40),
    (2, "https://m.facebook.com/x", 0),
    (3, "https://shop.example/item", 50),
    (4, "https://shop.example/sale?utm_source=nl&x=2", 40),
    (5, "#top", 40),
    (6, "https://shop.example/item/b/reviews", 30),
]


def _entry(url, clicks):
    return (url, clicks, clicks // 2, clicks / 1000, clicks / 2000)


@pytest.fixture
def landed(spark):
    campaigns = [("c1", T0, ("Weekly Digest 1",)), ("c2", T0, ("Empty body",)), ("c3", T0, None),
                 ("c4", T0, ("No report",))]
    pages = spark.createDataFrame([(1, T0, 0, 4, campaigns)], CAMPAIGN_PAGES)
    html = spark.createDataFrame([("c1", HTML, T0), ("c2", "", T0), ("c3", HTML, T0), ("c4", HTML, T0)],
                                 CAMPAIGN_HTML)
    report = [_entry(u, c) for u, c in DETAILS]
    clicks = spark.createDataFrame([("c1", 0, T0, 5, report), ("c3", 0, T0, 5, report),
                                    ("c1", 0, T0 - dt.timedelta(days=1), 5, [_entry(DETAILS[0][0], 999)])],
                                   CLICK_PAGES)
    blocked = spark.createDataFrame([("facebook.com", "social")], BLOCKED_HOSTS)
    return Landed(pages, html, clicks, blocked)


def test_one_campaign_end_to_end(landed):
    rows = build_click_map(landed, days=None).orderBy("campaign_id", "order").collect()
    c1 = [(r["order"], r["url"], r["total_clicks"]) for r in rows if r["campaign_id"] == "c1"]
    assert c1 == EXPECTED
    assert {r["campaign_name"] for r in rows if r["campaign_id"] == "c3"} == {"N/A"}
    assert not [r for r in rows if r["campaign_id"] == "c2"]
    c4 = [r for r in rows if r["campaign_id"] == "c4"]
    assert len(c4) == 6 and all(r["total_clicks"] == 0 and r["click_percentage"] == 0.0 for r in c4)


def test_title_filter_is_case_sensitive(landed):
    ids = {r["campaign_id"] for r in build_click_map(landed, days=None, title_filter="Weekly").collect()}
    assert ids == {"c1"}
    assert not build_click_map(landed, days=None, title_filter="weekly").collect()


def test_look_back_is_strict(landed):
    assert build_click_map(landed, as_of=T0 + dt.timedelta(days=10), days=10).count() == 0
    assert build_click_map(landed, as_of=T0 + dt.timedelta(days=10), days=11).count() > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_agrees_with_plain_python(spark, data_root, folder):
    sf = f"{data_root}/{folder}"

    def rows(name):
        return pq.read_table(f"{sf}/{name}.parquet").to_pylist()

    blocked = {r["host"] for r in rows("blocked_hosts")}
    expected = brute.click_map(rows("campaign_pages"), rows("campaign_html"), rows("click_pages"), blocked)
    got = build_click_map(q.landed_tables(spark, sf), days=None).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_laws(spark, sf0001):
    cm = q.build_click_map(spark, sf0001, days=None)
    per = cm.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n"), F.min("order").alias("lo"),
                                        F.max("order").alias("hi"), F.countDistinct("order").alias("d"))
    assert per.where("lo <> 1 OR hi <> n OR d <> n").count() == 0
    kinds = q.match_kind_counts(spark, sf0001)
    assert kinds.where("links <> exact + fuzzy + unmatched").count() == 0


def test_custom_predicate(spark, landed):
    out = build_click_map(landed, days=None, predicate=F.col("campaign_id").isin("c3", "c4"))
    assert {r["campaign_id"] for r in out.collect()} == {"c3", "c4"}


def _nan_free(rows):
    return sorted(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collapsed_entries_and_key_totals_agree_with_plain_python(spark, data_root, folder):
    sf = f"{data_root}/{folder}"
    reports = brute.latest_entries(pq.read_table(f"{sf}/click_pages.parquet").to_pylist())
    expected = [(cid, key, first, e["url"], e["total_clicks"], e["unique_clicks"], e["click_percentage"],
                 e["unique_click_percentage"])
                for cid, entries in reports.items() for key, (first, e) in brute.collapse(entries).items()]
    assert _nan_free(q.collapse_click_details(spark, sf).collect()) == _nan_free(expected)
    totals = {}
    for _, key, _, _, total, unique, _, _ in expected:
        t = totals.setdefault(key, [0, 0, 0])
        t[0] += 1
        t[1] += total or 0
        t[2] += unique or 0
    got = {r["url_key"]: [r["campaigns"], r["total_clicks"], r["unique_clicks"]]
           for r in q.url_key_click_totals(spark, sf).collect()}
    assert got == totals
