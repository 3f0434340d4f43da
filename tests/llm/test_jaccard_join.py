"""The near-duplicate join against a comparison of all pairs."""

import random
import re

import pyarrow as pa
import pytest

from placelens.llm import jaccard_join as jj
from placelens.llm.words import shingle_sets


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            x, y = sets[a], sets[b]
            if a < b and x and y and 100 * len(x & y) >= 75 * len(x | y):
                lo, hi = sorted((find(a), find(b)))
                top[hi] = lo
    return sorted((i, len(sets[i]), find(i)) for i in ids)


def made_up_texts(seed, count):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    shared = [rng.choices(vocabulary, k=60) for _ in range(3)]
    texts = []
    for _ in range(count):
        if texts and rng.random() < 0.6:
            words = rng.choice(texts).split()
            for _ in range(rng.randint(0, max(1, len(words) // 25))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        else:
            words = rng.choices(vocabulary, k=rng.choice([1, 3, 4, 5, 6, 8, 10, 14, 20, 40, 150]))
            if rng.random() < 0.3:
                words += rng.choice(shared)
        texts.append(" ".join(words))
    odd = [None, "", " \t\n", "One", "one", "a b", "A  B", "x " * 300, "x " * 500, "é" * 5000]
    return list(enumerate(texts + odd, start=5))


def test_shingle_sets_match_plain_python():
    texts = [t for _, t in made_up_texts(1, 60)]
    assert [len(s) for s in shingle_sets(pa.array(texts))] == [len(shingles(t)) for t in texts]


@pytest.mark.parametrize("seed,boundary", [(3, None), (4, 12), (5, 60)])
def test_groups_match_comparing_all_pairs(spark, monkeypatch, seed, boundary):
    if boundary:   # sets below it go by their subsets
        monkeypatch.setattr(jj, "cheapest_boundary", lambda repeats, total: boundary)
    rows = made_up_texts(seed, 250)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, token string")
    assert sorted(map(tuple, jj.near_duplicate_groups(docs).collect())) == brute(rows)


def test_empty_table_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert jj.near_duplicate_groups(none).collect() == []
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    got = sorted(map(tuple, jj.near_duplicate_groups(rows).collect()), key=str)
    assert got == [(1, 1, 1), (1, 1, 1), (None, 1, 1)]


def test_most_frequent_rows_fit_the_bound(spark):
    counted = spark.range(1, 1001).selectExpr("id as token", "id div 10 + 2 as repeats")
    for most in (0, 5, 300, 1000):
        kept = sorted(r["repeats"] for r in jj.most_frequent(counted, most).collect())
        assert len(kept) <= most and len(kept) >= min(most, 1000) * 0.5 - 10
        assert kept == sorted(r["repeats"] for r in counted.collect())[1000 - len(kept):]
