"""Benchmark decontamination: find texts that hold a benchmark item, copied or slightly changed.

Every run of words of a text that is as long as an item gets a 64-bit SimHash
fingerprint.  Fingerprints within ``RADIUS`` bits of an item's are found through
four 16-bit blocks: one of them then differs in at most one bit, and all such
blocks of all items are listed beforehand.  What is found is confirmed by the
exact weighted similarity of the shingles of both passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelens import tables
from placelens.llm.words import PUNCTUATION, SHINGLE_WORDS, by_bytes, mix, split_words
from placelens.session import cut_lineage

RADIUS = 7                 # bits; with four blocks, one of them has at most one wrong bit
SIMILARITY = 0.75
LENGTH_STEP = 1.25         # items share a window length if their lengths differ by less
ITEMS_AT_ONCE = 20_000     # items searched for in one pass over the texts
WORDS_AT_ONCE = 1 << 14

MATCHES = "array<struct<item_id:bigint,similarity:double,first_word:bigint>>"


class Items(NamedTuple):
    """Benchmark items, and the fingerprints of their first and last windows by window length."""

    ids: list[int]
    shingles: list[np.ndarray]
    lengths: np.ndarray
    weights: list[np.ndarray]                   # of each item's shingles: less if other items have them too
    index: dict[int, tuple[np.ndarray, ...]]    # length: fingerprints, items, offsets, block starts, block entries


def _shingles(words: np.ndarray) -> np.ndarray:
    count = len(words) - SHINGLE_WORDS + 1
    places = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.zeros(count, np.uint64)
    for k in range(SHINGLE_WORDS):
        out += words[k:k + count] * places[k]
    return np.unique(mix(out))


def _window_length(words: int) -> int:
    length = SHINGLE_WORDS
    while int(np.ceil(length * LENGTH_STEP)) <= words:
        length = int(np.ceil(length * LENGTH_STEP))
    return length


def _sums(words: np.ndarray) -> np.ndarray:
    """For each bit, how many of the words before each place have it set."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1)
    out = np.zeros((len(words) + 1, 64), np.int16)
    np.cumsum(bits, axis=0, dtype=np.int16, out=out[1:])
    return out


def _fingerprints(sums: np.ndarray, length: int) -> np.ndarray:
    """SimHash of each window of ``length`` words: the bits that most of its words have."""
    return np.packbits(sums[length:] - sums[:-length] > length // 2, axis=1).view(np.uint64).ravel()


def prepare(ids: list[int], texts: list[str], shared: list[dict[int, int]] | None = None) -> Items:
    """Index benchmark items; those with fewer than five words have no shingle and are left out.

    ``shared`` tells for each item which of its shingles other items have too, and how many items have them.
    """
    words = split_words(pa.array(texts, pa.string()), PUNCTUATION)
    each = [(i, words.hashes[a:b], others) for i, a, b, others in
            zip(ids, words.bounds, words.bounds[1:], shared or [{}] * len(ids)) if b - a >= SHINGLE_WORDS]
    shingles = [_shingles(w) for _, w, _ in each]
    weights = [np.array([1 / others.get(s, 1) for s in own.view(np.int64).tolist()])
               for own, (_, _, others) in zip(shingles, each)]
    by_length: dict[int, list[tuple[int, int, int]]] = {}
    for k, (_, w, _) in enumerate(each):
        length = _window_length(len(w))
        prints = _fingerprints(_sums(w), length)
        for offset in {0, len(w) - length}:
            by_length.setdefault(length, []).append((int(prints[offset]), k, offset))
    index = {}
    near = np.append(0, 1 << np.arange(16)).astype(np.uint16)
    for length, found in by_length.items():
        prints = np.array([f for f, _, _ in found], np.uint64)
        keys = (prints.view(np.uint16).reshape(-1, 4)[:, :, None] ^ near).astype(np.int64)
        keys += np.arange(4)[None, :, None] << 16
        order = np.argsort(keys.ravel(), kind="stable")
        starts = np.searchsorted(keys.ravel()[order], np.arange((4 << 16) + 1))
        index[length] = (prints, np.array([k for _, k, _ in found]), np.array([o for _, _, o in found]),
                         starts, order // (4 * len(near)))
    return Items([i for i, _, _ in each], shingles, np.array([len(w) for _, w, _ in each]), weights, index)


def _candidates(words: np.ndarray, items: Items) -> set[tuple[int, int]]:
    """(item, first word) wherever a window's fingerprint is near one of the item's."""
    found = set()
    longest = max(items.index, default=0)
    for begin in range(0, len(words), WORDS_AT_ONCE):
        sums = _sums(words[begin:begin + WORDS_AT_ONCE + longest - 1])
        for length, (prints, owners, offsets, starts, entries) in items.index.items():
            if len(sums) <= length:
                continue
            seen = _fingerprints(sums[:WORDS_AT_ONCE + length], length)
            blocks = seen.view(np.uint16).reshape(-1, 4)
            for b in range(4):
                keys = blocks[:, b].astype(np.int64) + (b << 16)
                counts = starts[keys + 1] - starts[keys]
                hit = np.flatnonzero(counts)
                counts = counts[hit]
                window = np.repeat(hit, counts)
                at = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
                entry = entries[np.repeat(starts[keys[hit]], counts) + at]
                close = np.bitwise_count(seen[window] ^ prints[entry]) <= RADIUS
                window, entry = window[close], entry[close]
                found.update(zip(owners[entry].tolist(), (begin + window - offsets[entry]).tolist()))
    return found


def similarity(item: np.ndarray, weights: np.ndarray, passage: np.ndarray) -> float:
    """Weighted Jaccard similarity of shingles; those that the item lacks count 1."""
    _, at, _ = np.intersect1d(item, passage, assume_unique=True, return_indices=True)
    both = weights[at].sum()
    return float(both / (both + np.delete(weights, at).sum() + (len(passage) - len(at))))


def find_items(column: pa.Array, items: Items) -> list[list[dict]]:
    """The items that each text holds, with their similarity and where they begin."""
    words = split_words(column, PUNCTUATION)
    best: list[dict[int, tuple[float, int]]] = [{} for _ in range(len(column))]
    for item, first in _candidates(words.hashes, items):
        size = int(items.lengths[item])
        # The window may lie in one text and the item's length reach over its edge.
        text = int(np.searchsorted(words.bounds, min(max(first + size // 2, 0), len(words.hashes) - 1), "right")) - 1
        begin, end = max(first, int(words.bounds[text])), min(first + size, int(words.bounds[text + 1]))
        if end - begin < SHINGLE_WORDS:
            continue
        value = similarity(items.shingles[item], items.weights[item], _shingles(words.hashes[begin:end]))
        if value >= SIMILARITY:
            place = begin - int(words.bounds[text])
            best[text][item] = max(best[text].get(item, (0.0, 0)), (value, -place))
    return [[{"item_id": items.ids[k], "similarity": v, "first_word": -p} for k, (v, p) in sorted(b.items())]
            for b in best]


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, column: str = "benchmark_items") -> DataFrame:
    """``docs`` with the benchmark items that each text holds in a new array column.

    ``benchmark`` needs item_id and text.  An item is held if a passage of its
    length has a weighted similarity of 0.75 or more (case and punctuation do
    not count).  Null or empty texts hold nothing, and items of fewer than five
    words are held by nothing.  A column of that name is replaced, all others
    stay.  A shingle of an item counts less the more items of the whole benchmark
    have it.  The benchmark is searched in blocks of ITEMS_AT_ONCE items; the
    texts are stored between two blocks, so no task holds more than one block,
    however long the benchmark is.
    """
    docs = docs.drop(column).withColumn(column, F.array().cast(MATCHES))
    block: list = []
    for row in _with_shared_shingles(benchmark).toLocalIterator():
        if len(block) == ITEMS_AT_ONCE:
            docs, block = cut_lineage(_search(docs, block, column)), []
        block.append(row)
    return _search(docs, block, column) if block else docs


def _with_shared_shingles(benchmark: DataFrame) -> DataFrame:
    """(item_id, text, shared): the items, and the number of items that have each shingle that is not theirs alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column("text"), PUNCTUATION)
            own = [_shingles(words.hashes[a:b]).view(np.int64) if b - a >= SHINGLE_WORDS else []
                   for a, b in zip(words.bounds, words.bounds[1:])]
            yield batch.append_column("shingles", pa.array(own, pa.list_(pa.int64())))
    items = benchmark.where("text is not null").select(
        F.monotonically_increasing_id().alias("row"), F.col("item_id").cast("bigint").alias("item_id"), "text")
    items = cut_lineage(items.mapInArrow(run, "row long, item_id long, text string, shingles array<long>"))
    each = items.select("row", F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("items")).where("items > 1")
    shared = each.join(counts, "shingle").groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("shingle", "items"))).alias("shared"))
    return items.join(shared, "row", "left").select("item_id", "text", "shared")


def _search(docs: DataFrame, block: list, column: str) -> DataFrame:
    items = prepare([r["item_id"] for r in block], [r["text"] for r in block], [r["shared"] or {} for r in block])
    fields = [f for f in docs.schema if f.name != column]
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                before = part.column(column).to_pylist()
                found = [a + b for a, b in zip(before, find_items(part.column("text"), items))]
                yield part.drop_columns([column]).append_column(column, pa.array(found, kind))
    return docs.mapInArrow(run, T.StructType([*fields, docs.schema[column]]))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, item_id, similarity, first_word): a row for each benchmark item that a document holds."""
    docs = tables.load(spark, folder, "documents").select("doc_id", "text")
    marked = mark_contaminated(docs, tables.load(spark, folder, "benchmark"))
    return marked.select("doc_id", F.explode("benchmark_items").alias("m")).select("doc_id", "m.*")
