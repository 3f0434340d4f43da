"""The containment match equals comparing every link with every entry of its campaign."""

import random

import pyarrow.parquet as pq
import pytest

from placelens import queries as q
from placelens.operators import matching
from placelens.operators.matching import match_fuzzy
from tests import brute

ENTRY = "campaign_id string, url_key string, first_seq long, url string, total_clicks long, unique_clicks long, " \
        "click_percentage double, unique_click_percentage double"


def first_match(key, entries):
    """The smallest first_seq whose key contains ``key`` or lies in it."""
    return min((seq for other, seq in entries if key in other or other in key), default=None)


def test_invented_keys(spark):
    rng = random.Random(5)
    parts = ["a", "ab", "https://shop.example/", "sale", "/x", "é", "?utm_campaign=spring_letter_2025", "", "long" * 40]

    def key():
        return "".join(rng.choice(parts) for _ in range(rng.randint(0, 6)))
    links, entries = [], []
    for campaign, (n, m) in {"none": (5, 0), "few": (20, 6), "many": (400, 700), "one": (1, 1)}.items():
        links += [(campaign, k, f"u{k}", key()) for k in range(n)]
        entries += [(campaign, k, s, "u", s, 1, 0.5, None) for s, k in enumerate({key() for _ in range(m)})]
    got = match_fuzzy(spark.createDataFrame(links, "campaign_id string, order long, url string, url_key string"),
                      spark.createDataFrame(entries, ENTRY)).collect()
    expected = [(c, o, u, k, first_match(k, [(e[1], e[2]) for e in entries if e[0] == c])) for c, o, u, k in links]
    assert sorted(tuple(r)[:5] for r in got) == sorted(expected)
    assert all(r["total_clicks"] == r["matched_seq"] for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_tables(spark, data_root, folder):
    reports = brute.latest_entries(pq.read_table(f"{data_root}/{folder}/click_pages.parquet").to_pylist())
    entries = {c: [(key, first) for key, (first, _) in brute.collapse(found).items()] for c, found in reports.items()}
    rows = q.match_fuzzy(spark, f"{data_root}/{folder}").collect()
    assert rows and any(r["matched_seq"] is not None for r in rows)
    for r in rows:
        assert r["matched_seq"] == first_match(r["url_key"], entries.get(r["campaign_id"], []))


def test_windows_filed_nowhere_are_dropped_before_the_join(spark, monkeypatch):
    outer = spark.createDataFrame([("c", f"https://shop.example/{i}/sale") for i in range(50)], "campaign_id string, okey string")
    inner = spark.createDataFrame([("c", "/7/sale"), ("c", "nowhere")], "campaign_id string, ikey string")
    looked_up = []
    join = type(outer).join

    def counted(left, right, on=None, how=None):
        if on == ["campaign_id", "h"]:
            looked_up.append(left.count())
        return join(left, right, on, how)
    monkeypatch.setattr(type(outer), "join", counted)
    expected = [("https://shop.example/7/sale", "/7/sale")]
    for most in (1000, 1):
        monkeypatch.setattr(matching, "MOST_HASHES", most)
        assert [(r.okey, r.ikey) for r in matching._contained(outer, inner).collect()] == expected
    assert looked_up[0] <= 50 < 1000 < looked_up[1]
