"""Canonical URL keys: hand-derived cases and agreement with a plain-Python version."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from placelens.functions.urls import link_host, with_url_key
from tests import brute

CASES = [
    ("HTTPS://WWW.Example.com/Sale/?x=1&utm_source=nl#top", "https://example.com/Sale?utm_source=nl"),
    ("https://web.example.com/", "https://eb.example.com"),
    ("https://a.example/p?utm_medium=m&id=7&id=8", "https://a.example/p?utm_medium=m&id=7"),
    ("https://a.example/p?id=&ID=1&utm_source", "https://a.example/p"),
    ("https://a.example/p?utm_campaign=a+b%20c", "https://a.example/p?utm_campaign=a b c"),
    ("https://a.example/p?id=100%", "https://a.example/p?id=100%"),
    ("https://a.example/p;s=1", "https://a.example/p"),
    ("https://a.example:8080/p//", "https://a.example:8080/p"),
    ("https://a.example/p?e=*|EMAIL|*", "https://a.example/p"),
    ("/de/", "/de"),
    ("#top", ""),
    ("http://[bad/x/", "http://[bad/x/"),
    (" \thttps://WWW.x.example/a/\n", "https://x.example/a"),
]


def test_hand_derived_keys(spark):
    df = spark.createDataFrame([(u,) for u, _ in CASES], "url string")
    got = {r["url"]: r["url_key"] for r in with_url_key(df).collect()}
    for url, key in CASES:
        assert got[url] == key, url


def test_null_url_gives_null_key(spark):
    df = spark.createDataFrame([(None,)], "url string")
    assert with_url_key(df).collect()[0]["url_key"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keys_agree_with_plain_python(spark, data_root, folder):
    pages = pq.read_table(f"{data_root}/{folder}/click_pages.parquet").to_pylist()
    urls = sorted({e["url"] for p in pages for e in (p["urls_clicked"] or []) if e["url"] is not None})
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r["url"]: r["url_key"] for r in with_url_key(df).collect()}
    bad = [(u, got[u], brute.url_key(u)) for u in urls if got[u] != brute.url_key(u)]
    assert not bad, bad[:5]


def test_link_host(spark):
    cases = [("https://www.Facebook.com/x", "facebook.com"), ("https://m.facebook.com/x", "m.facebook.com"),
             ("http://x.example:8080/p", "x.example:8080"), ("x.example/p", ""), ("mailto:a@b", ""),
             ("https://a.www.b.example", "a.b.example")]
    df = spark.createDataFrame([(u,) for u, _ in cases], "url string")
    got = [r[0] for r in df.select(link_host(F.col("url"))).collect()]
    assert got == [h for _, h in cases]
