"""Groups of equal texts against plain Python."""

import hashlib
from collections import defaultdict

import pytest

from placelens.llm import exact_dedup


def brute(rows, pick):
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    return sorted((i, pick(groups[t or ""]), len(groups[t or ""]), i == pick(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)


@pytest.mark.parametrize("keep,pick", [("smallest", min), ("largest", max)])
def test_groups(spark, keep, pick):
    rows = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, ""), (6, "A"), (7, "a "), (8, "é"), (9, "é"),
            (2, "b"), *[(i, "many copies") for i in range(20, 60)], (99, "x" * 100_000)]
    docs = spark.createDataFrame([(i, t, "h") for i, t in rows], "doc_id long, text string, hash string")
    assert sorted(map(tuple, exact_dedup.exact_groups(docs, keep).collect())) == brute(rows, pick)


def test_empty_table(spark):
    assert exact_dedup.exact_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_texts_with_equal_hashes_stay_apart(spark, monkeypatch):
    """With a hash that is the same for every text, only the comparison of bytes tells them apart."""
    monkeypatch.setattr(exact_dedup.F, "md5", lambda c: exact_dedup.F.lit("00"))
    rows = [(1, "a"), (2, "b"), (3, "a"), (4, "b"), (5, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, exact_dedup.exact_groups(docs).collect())) == brute(rows, min)
