"""Anchor extraction and the link pipeline (drop, exclude, dedupe, number)."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from placelens.functions import html
from placelens.operators import links
from placelens.functions.html import anchor_hrefs
from tests import brute

# Made-up HTML exercising the tokenizer rules.
BODY = """<html><head><style>a{}</style><script>var s='<a href="https://in.script/">';</script></head>
<body><!-- <a href="https://in.comment/"> -->
<A HREF="https://Upper.example/?a=1&amp;b=2">x</A>
<a href='single.example'>y</a> <a href=bare.example>z</a> <a name="top">no href</a>
<a href>valueless</a> <a href="first" href="second">two</a> <a  href = " spaced " >s</a>
<a href="*|UNSUB|*">u</a><a href="MAILTO:x@y.example">m</a><a href="tel:+1">t</a>
<a href="https://www.blocked.example/p">b</a><a href="https://m.blocked.example/p">sub</a>
<a href="https://Upper.example/?a=1&amp;b=2">again</a></body></html>"""

EXPECTED = ["https://Upper.example/?a=1&b=2", "single.example", "bare.example", "", "second", " spaced ",
            "*|UNSUB|*", "MAILTO:x@y.example", "tel:+1", "https://www.blocked.example/p",
            "https://m.blocked.example/p", "https://Upper.example/?a=1&b=2"]


@pytest.fixture
def content(spark):
    return spark.createDataFrame([("c1", BODY), ("c2", ""), ("c3", "<p>no links</p>")], "campaign_id string, html string")


@pytest.fixture
def blocked(spark):
    return spark.createDataFrame([("blocked.example", "test")], "host string, reason string")


def test_extract_in_document_order(content):
    rows = links.extract_links(content).orderBy("campaign_id", "link_idx").collect()
    assert [r["url"] for r in rows] == EXPECTED
    assert [r["link_idx"] for r in rows] == list(range(len(EXPECTED)))
    assert {r["campaign_id"] for r in rows} == {"c1"}


def test_pipeline_steps(content, blocked):
    ad = [r["url"] for r in links.drop_non_ad_links(content).orderBy("link_idx").collect()]
    assert "*|UNSUB|*" not in ad and "MAILTO:x@y.example" not in ad and "tel:+1" in ad
    kept = [r["url"] for r in links.exclude_domains(content, blocked).orderBy("link_idx").collect()]
    assert "https://www.blocked.example/p" not in kept and "https://m.blocked.example/p" in kept
    numbered = links.assign_positions(content, blocked).orderBy("order").collect()
    assert [r["order"] for r in numbered] == list(range(1, len(numbered) + 1))
    urls = [r["url"] for r in numbered]
    assert len(urls) == len(set(urls)) and urls[0] == "https://Upper.example/?a=1&b=2"


def test_large_blocklist_takes_the_join_path(spark, content, blocked, monkeypatch):
    small = links.assign_positions(content, blocked).collect()
    monkeypatch.setattr(links, "MAX_INLINE_HOSTS", 0)
    assert sorted(map(tuple, links.assign_positions(content, blocked).collect())) == sorted(map(tuple, small))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_kept_links_agree_with_plain_python(spark, data_root, folder):
    html = pq.read_table(f"{data_root}/{folder}/campaign_html.parquet").to_pylist()
    hosts = {r["host"] for r in pq.read_table(f"{data_root}/{folder}/blocked_hosts.parquet").to_pylist()}
    expected = sorted((r["campaign_id"], i + 1, idx, url) for r in html
                      for i, (idx, url) in enumerate(brute.kept_links(r["html"], hosts)))
    content = spark.read.parquet(f"{data_root}/{folder}/campaign_html.parquet").select(
        "campaign_id", F.coalesce("html", F.lit("")).alias("html"))
    blocked = spark.read.parquet(f"{data_root}/{folder}/blocked_hosts.parquet")
    got = sorted(tuple(r) for r in links.assign_positions(content, blocked).collect())
    assert got == expected


@pytest.mark.parametrize("html, expected", [
    ('<a href="?a=1&region=3&copy=2&amp;x=1&lt;&gt&notit;&#65;&#x42">', ["?a=1&region=3&copy=2&x=1<>&notit;AB"]),
    ('<a href="?q=a&copy">', ["?q=a\u00a9"]),
    ('<script src="x"/><a href="1"></script><a href="2"/>', ["2"]),
    ("<title><a href=1></title><textarea><a href=1></textarea><a href=2>", ["2"]),
    ("""<a title="href='x'" href='a>b' >""", ["a>b"]),
])
def test_tokenizer_rules(html, expected):
    assert anchor_hrefs(html) == expected


def test_hrefs_leave_a_few_bodies_at_a_time():
    bodies = pa.array([f'<a href="{i}">' for i in range(5 * html.BODIES + 3)] + [None, ""])
    parts = list(html.extract_hrefs.func(iter([bodies, bodies[:0]])))
    assert max(map(len, parts)) == html.BODIES
    assert [h for part in parts for h in part.to_pylist()] == [[str(i)] for i in range(len(bodies) - 2)] + [[], []]


# Pieces of made-up markup, plain and broken.
PIECES = ["<a", " href", "=", "'", '"', ">", "/>", "<", "<!--", "-->", "--", "<script", "</script", "</script>", "</ title>", "&", "&#",
          "&#12", ";", "\xa0", "\0", "<?", "<![endif]", "x", " ", "&amp;", "<p class=q>", "<img src='a>b' />", "<style>", "</style>",
          "<title>", "</title >", "<!doctype html>", "<a href=1>", '<a href="2">', "<a name=q>", "<a href='3'/>", "<a href=/é?x=1 >"]


def test_plain_markup_reads_as_by_the_parser():
    rng, plain = random.Random(11), 0
    for k in range(20_000):
        body = "".join(rng.choices(PIECES[23 * (k % 4 > 0):], k=rng.randint(1, 12)))
        hrefs = html.plain_hrefs(body)
        if hrefs is not None:
            parser = html.AnchorCollector()
            parser.feed(body)
            parser.close()
            assert [href for href in hrefs if href is not None] == parser.hrefs, body
            plain += 1
    assert plain > 5_000


def test_plain_bodies_do_not_need_the_parser(monkeypatch):
    monkeypatch.setattr(html, "AnchorCollector", None)
    assert anchor_hrefs(BODY) == EXPECTED
