"""Benchmark decontamination on planted passages."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from placelens import tables
from placelens.llm import decontamination as dc

VOCABULARY = [f"word{i}" for i in range(900)]


def passage(rng, size):
    return " ".join(rng.choices(VOCABULARY, k=size))


def test_planted_passages_are_found_and_others_left_alone(spark):
    rng = random.Random(2)
    items = [(i, passage(rng, rng.randint(8, 90))) for i in range(60)] + [(60, None), (61, "too short"), (62, "")]
    rows, expected = [], set()
    for i in range(120):
        text, k = passage(rng, rng.randint(0, 400)), i % 60
        if i % 2:
            held = items[k][1].split()
            if len(held) >= 50 and i % 4 == 1:
                held[rng.randrange(len(held))] = "changed"
            text = f"{text} {' '.join(held).upper()}! {passage(rng, rng.randint(0, 90))}"
            expected.add((i, k))
        rows.append((i, text, 0))
    rows += [(900, None, 0), (901, "", 0), (None, items[3][1], 0), (902, "x" * 100_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, benchmark_items int")
    marked = dc.mark_contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(marked) == len(rows)
    found = {(r["doc_id"], m["item_id"]) for r in marked for m in r["benchmark_items"]}
    assert found - {(None, 3)} <= expected and (None, 3) in found
    exact = {(i, k) for i, k in expected if not (len(items[k][1].split()) >= 50 and i % 4 == 1)}
    assert exact <= found
    assert len(expected - found) <= 2    # a changed word may move a fingerprint beyond the radius


def test_blocks_find_every_fingerprint_within_the_radius():
    rng = np.random.default_rng(1)
    items = dc.prepare([5], [passage(random.Random(1), 14)])
    (prints, _, _, starts, entries), = items.index.values()
    for _ in range(300):
        near = prints[0]
        for bit in rng.choice(64, dc.RADIUS, replace=False):
            near ^= np.uint64(1) << np.uint64(bit)
        blocks = np.array([near]).view(np.uint16)
        assert any(0 in entries[starts[k + (b << 16)]:starts[k + (b << 16) + 1]] for b, k in
                   enumerate(blocks.astype(int).tolist()))


def test_matches_an_exhaustive_search(spark, sf001):
    """Every text that holds an item word for word is found in the documents table."""
    def words(text):
        return " ".join("".join(c.lower() if c.isalnum() or ord(c) > 127 else " " for c in text or "").split())
    items = {r["item_id"]: f" {words(r['text'])} " for r in tables.load(spark, sf001, "benchmark").collect()}
    texts = {r["doc_id"]: f" {words(r['text'])} " for r in tables.load(spark, sf001, "documents").collect()}
    held = {(d, i) for d, t in texts.items() for i, item in items.items() if item in t}
    found = {(r["doc_id"], r["item_id"]) for r in dc.contaminated_documents(spark, sf001).collect()}
    assert held and held <= found
    assert len(found - held) <= 0.1 * len(held)


def test_items_weigh_the_same_in_every_block(spark, monkeypatch):
    """Similarities equal a direct computation over the whole benchmark, however many items are searched at once."""
    rng = random.Random(4)
    stem = passage(rng, 40).split()
    items = [(i, " ".join([*stem, *passage(rng, 20).split()])) for i in range(7)] + [(7, passage(rng, 50))]
    texts = [(i, f"{passage(rng, 30)} {' '.join(text.split()[:-k] if k else text.split())} {passage(rng, 30)}")
             for i, text in items for k in (0, 2)]

    def shingles(words):
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    having = Counter(s for _, text in items for s in shingles(text.split()))

    def weighted(item, words):
        own = shingles(item)
        return max(sum(1 / having[s] for s in own & there) / (sum(1 / having[s] for s in own) + len(there - own))
                   for there in (shingles(words[i:i + len(item)]) for i in range(len(words) - len(item) + 1)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    results = []
    for at_once in (3, 100):
        monkeypatch.setattr(dc, "ITEMS_AT_ONCE", at_once)
        marked = dc.mark_contaminated(docs, benchmark).collect()
        results.append(sorted((r["text"], m["item_id"], m["similarity"]) for r in marked for m in r["benchmark_items"]))
    assert results[0] == results[1] and {i for _, i, _ in results[0]} == set(range(8))
    for text, i, value in results[0]:
        assert value <= weighted(items[i][1].split(), text.split()) + 1e-9
        if items[i][1] in text:
            assert value == 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r["benchmark_items"] for r in dc.mark_contaminated(docs, none).collect()] == [[]]
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert dc.mark_contaminated(docs.limit(0), items).collect() == []
    assert dc.find_items(pa.array(["", None]), dc.prepare([1], ["a b c d e f"])) == [[], []]
