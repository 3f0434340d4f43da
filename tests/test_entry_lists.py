"""Links are matched to short reports through one list per campaign, to long ones by joins; both give the same rows."""

import random

import pytest

from placelens.operators import matching
from placelens.session import stored
from tests.test_containment import ENTRY

LINK = "campaign_id string, title string, order long, url string, url_key string"


def invented_rows():
    """Links and report entries made up for this test: keys of few parts, so that many contain each other."""
    rng = random.Random(11)

    def key():
        return "".join(rng.choice(["a", "b", "/x", "é", "https://shop.example/", ""]) for _ in range(rng.randint(0, 5)))
    links, entries = [], []
    for campaign, (n, m) in {"none": (4, 0), "short": (30, 8), "long": (60, 40)}.items():
        links += [(campaign, "t", k, f"u{k}", key()) for k in range(1, n + 1)]
        keys = list(dict.fromkeys(key() for _ in range(m)))
        entries += [(campaign, k, s, "u", s, None, 0.5, 0.1) for s, k in enumerate(keys)]
    return links, entries


def expected_match(key, entries):
    found = [(k != key, seq) for k, seq in entries if k in key or key in k]
    later, seq = min(found, default=(None, None))
    return seq, {False: "exact", True: "fuzzy", None: None}[later]


@pytest.mark.parametrize("most", [1000, 12, 0])
def test_match_whatever_the_length_of_a_report(spark, monkeypatch, most):
    monkeypatch.setattr(matching, "MOST_ENTRIES", most)
    links, entries = invented_rows()
    matched = matching.match_links(spark.createDataFrame(links, LINK), stored(spark.createDataFrame(entries, ENTRY)))
    got = sorted((r["campaign_id"], r["order"], r["matched_seq"], r["match"]) for r in matched.collect())
    assert got == sorted((c, o, *expected_match(k, [(e[1], e[2]) for e in entries if e[0] == c])) for c, _, o, _, k in links)


def test_short_reports_are_moved_by_campaign_once(spark):
    links, entries = invented_rows()
    links, entries = spark.createDataFrame(links, LINK), spark.createDataFrame(entries, ENTRY)
    plan = matching._match_short(links.hint("merge"), entries)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(campaign_id") == plan.count("Exchange") == 2
