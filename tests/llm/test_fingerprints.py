"""Fingerprints are sums over paragraphs, and their likeness follows the shingles that texts share."""

import random

import pytest
from pyspark.sql import functions as F

from placelens.llm.fingerprints import as_text, delete, fingerprint_texts, insert, likeness


def prints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return {r.id: r.fingerprint for r in fingerprint_texts(rows, ["id"]).collect()}


def test_order_of_paragraphs_and_rows_does_not_matter(spark):
    found = prints(spark, ["one two\nthree\n", "\nthree\none two", "one two three", None, "", "one  two\nthree\n"])
    assert found[0] == found[1] and found[3] == found[4]
    assert len({tuple(v) for v in found.values()}) == 4
    rows = spark.createDataFrame([("x", "three", 1), ("x", "one two\n", 2)], "`a b` string, k0 string, text int")
    assert fingerprint_texts(rows, ["a b"], "k0").first()["fingerprint"] == found[0]
    assert fingerprint_texts(rows.limit(0), ["a b"], "k0").count() == 0


def test_insert_and_delete(spark):
    parts = ["a b c d e f g", "h\ni j", "k " * 70000]
    found = prints(spark, [*parts, "\n".join(parts), parts[0] + "\n" + parts[2]])
    row = spark.createDataFrame([tuple(found[k] for k in range(5))], ", ".join(f"f{k} array<int>" for k in range(5)))
    got = row.select(insert(insert(F.col("f0"), F.col("f1")), F.col("f2")).alias("whole"),
                     delete(F.col("f3"), F.col("f1")).alias("less"), as_text(F.col("f0")).alias("text")).first()
    assert (got.whole, got.less) == (found[3], found[4])
    assert got.text == "".join(f"{x:04x}" for x in found[0])


@pytest.mark.parametrize("words", [60, 3000])
def test_likeness_follows_shared_shingles(spark, words):
    rng = random.Random(words)   # invented words
    texts = []
    for share in range(0, 101, 10):
        a = [str(rng.random()) for _ in range(words)]
        same = words * share // 100
        texts += [" ".join(a), " ".join(a[:same] + [str(rng.random()) for _ in range(words - same)])]
    found = prints(spark, texts)
    pairs = spark.createDataFrame([(k, found[2 * k], found[2 * k + 1]) for k in range(11)], "k int, a array<int>, b array<int>")
    for k, near in pairs.select("k", likeness(F.col("a"), F.col("b"))).collect():
        assert abs(near - k / 10) < 0.35 and 0 <= near <= 1
        assert (near == 1) == (k == 10)
