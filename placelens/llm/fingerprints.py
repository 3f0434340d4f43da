"""Fingerprints of texts as sums over their paragraphs, in Spark SQL alone.

Each paragraph is hashed to a wide vector: itself and each of its 5-word
shingles add the 124 bits of two hashes.  A text's fingerprint is the sum of its
paragraphs' vectors, each number modulo 2^16.  So paragraphs may come in any
order and from any number of rows, and one that is inserted or deleted is added
or subtracted without the rest of the text.  The distance of two sums estimates
how many shingles the texts do not share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.llm.words import SHINGLE_WORDS

MODULUS = 1 << 16
LANE = 31     # two counters of so many bits share a sum, which is safe below 2^31 shingles


def _features(paragraph: str) -> Column:
    """Hashes of a paragraph and of its shingles; one with fewer words has a single shingle."""
    words = rf"filter(split({paragraph}, '[ \\t-\\r]+'), w -> w <> '')"
    parts = ", ".join(f"w[i + {k}]" for k in range(SHINGLE_WORDS))
    shingles = (f"case when size(w) >= {SHINGLE_WORDS} "
                f"then transform(sequence(0, size(w) - {SHINGLE_WORDS}), i -> xxhash64({parts})) "
                "when size(w) > 0 then array(xxhash64(array_join(w, ' '), size(w))) else array() end")
    # The inner array names the words, so that they are split once.
    return F.expr(f"concat(array(xxhash64({paragraph})), transform(array({words}), w -> {shingles})[0])")


def fingerprint_texts(rows: DataFrame, keys: Sequence[str], column: str = "text") -> DataFrame:
    """The keys and the fingerprint (an array of 125 numbers) of the texts that share them.

    Paragraphs are lines.  Rows with equal keys count as one text whose
    paragraphs are spread over them, in any order.  A null or empty text is one
    empty paragraph.  An empty table gives an empty result; other columns are
    ignored.  Every row is reduced to one row of sums before anything is
    shuffled, and not shuffled at all if the table is partitioned by its keys.
    """
    named = {f"k{n}": F.col(key) for n, key in enumerate(keys)}
    lines = F.split(F.coalesce(F.col(column), F.lit("")), "\n")
    hashes = (rows.select(*[c.alias(k) for k, c in named.items()], F.explode(lines).alias("line"))
              .select(*named, F.explode(_features("line")).alias("h1"))
              .select(*named, "h1", F.xxhash64("h1", F.lit(1)).alias("h2")))
    two = (1 << LANE) + 1
    sums = [F.sum(F.shiftrightunsigned(h, k).bitwiseAND(F.lit(two))).alias(f"{h}_{k}")
            for h in ("h1", "h2") for k in range(LANE)]
    total = hashes.groupBy(*named).agg(F.count("*").alias("n"), *sums)
    low = F.lit(MODULUS - 1)
    counters = [F.col("n"), *(F.shiftrightunsigned(f"{h}_{k}", shift) for shift in (0, LANE)
                              for h in ("h1", "h2") for k in range(LANE))]
    vector = F.array(*[c.bitwiseAND(low).cast("int") for c in counters])
    return total.select(*[F.col(k).alias(key) for k, key in zip(named, keys)], vector.alias("fingerprint"))


def insert(fingerprint: Column, other: Column) -> Column:
    """The fingerprint after the paragraphs of another one are added."""
    return F.zip_with(fingerprint, other, lambda a, b: F.pmod(a + b, F.lit(MODULUS)))


def delete(fingerprint: Column, other: Column) -> Column:
    """The fingerprint after the paragraphs of another one are taken out."""
    return F.zip_with(fingerprint, other, lambda a, b: F.pmod(a - b, F.lit(MODULUS)))


def _length(vector: Column) -> Column:
    """Squared length: every shingle counts 1 where its bit is set and -1 where it is not."""
    half = MODULUS // 2
    bits = F.slice(vector, 2, 4 * LANE)     # behind the number of shingles
    return F.aggregate(bits, F.lit(0.0), lambda total, x: total + F.pow(
        F.pmod(2 * x - vector[0] + half, F.lit(MODULUS)) - half, F.lit(2)))


def likeness(a: Column, b: Column) -> Column:
    """About the share of shingles that two texts have in common, from their fingerprints alone (0 to 1).

    1 for equal fingerprints.  The estimate is within 0.1 of the share most of the time.
    """
    apart = _length(delete(a, b))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - apart / (_length(a) + _length(b))))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint in lower-case hexadecimal digits, four for each number."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 4, "0")), ""))
