"""Runs of every text equal those that trying all stretches gives."""

import random

import numpy as np
import pytest

from placelens.llm import periodic_runs


def plain_runs(words, periods, least):
    """Every maximal stretch of each period, kept under its smallest period."""
    found = {}
    for q in range(1, len(words) // periods + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least, periods * q):
                found.setdefault((start, end), q)
            start = end - q + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def plain_collapsed(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(seed, count):
    """Invented words with loops, loops within loops and near misses planted among them."""
    rng = random.Random(seed)
    for _ in range(count):
        words = [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            unit = [rng.choice("abcxyz") for _ in range(rng.randint(1, 9))]
            unit = unit * rng.randint(1, 5) + [rng.choice("ab")] * rng.randint(0, 1)
            at = rng.randint(0, len(words))
            words[at:at] = (unit * rng.randint(2, 12))[:rng.randint(1, 200)]
        yield words


@pytest.mark.parametrize("periods, least", [(4, 6), (2, 2), (3, 10)])
def test_many_small_texts(periods, least):
    texts = list(made_up_texts(periods, 400))
    runs, collapsed = periodic_runs._describe([" ".join(t) for t in texts], periods, least)
    for words, got, text in zip(texts, runs.to_pylist(), collapsed.to_pylist()):
        expected = plain_runs(words, periods, least)
        assert [(r["start"], r["length"], r["period"]) for r in got] == expected
        assert text == plain_collapsed(words, expected)


def test_extensions_in_long_repeats():
    rng = np.random.default_rng(1)
    text = np.tile(rng.integers(0, 50, 700), 9)
    text[4000] = 99
    symbols = np.concatenate([[-1], text, [-2]])
    i = rng.integers(1, len(text), 2000)
    j = i + 700 * rng.integers(1, 4, 2000)
    i, j = i[j <= len(text)], j[j <= len(text)]
    expected = [next(k for k in range(len(text)) if symbols[a + k] != symbols[b + k]) for a, b in zip(i, j)]
    assert periodic_runs.common_extensions(periodic_runs.recompress(symbols), i, j).tolist() == expected


def test_odd_rows(spark):
    loop = "un deux " * 30000
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\n ", "x"), (4, "a b a b\ta b\na b a b a b", "x"),
            (None, "no loop here", None), (5, loop, "x"), (5, loop, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {(r.doc_id, r.collapsed): r.runs for r in periodic_runs.mark_runs(docs).collect()}
    assert got == {(1, ""): [], (2, ""): [], (3, ""): [], (4, "a b"): [(0, 6, 1)], (None, "no loop here"): [],
                   (5, "un deux"): [(0, 60000, 2)]}
    summary = {r.doc_id: r for r in periodic_runs.summarize_runs(docs).collect()}
    assert (summary[5].n_runs, summary[5].exponent_milli, summary[1].n_runs, summary[1].period) == (1, 30000000, 0, None)
    assert periodic_runs.summarize_runs(docs.limit(0)).count() == 0
