"""How the tokens of two vocabularies cover the same text, and which tokens go together in a corpus.

Both vocabularies cut the text into tokens that end at certain bytes.  The
shorter list of ends drives a galloping search in the longer one: from the place
found last, steps double until they pass the next end, then a binary search
closes in.  Ends found in both lists cut the tokens into groups that cover the
same bytes.  The places found also tell which tokens overlap: those between the
places of two neighbouring ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelens import tables
from placelens.llm.byte_bpe import ByteBpe, load_ranks
from placelens.llm.words import by_bytes
from placelens.session import new_run_dir

LANE = 64      # ends that one search walks through; many searches run side by side
LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])
COLUMNS = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string",
           "links": "array<struct<a:int,b:int,n:int>>"}


def gallop(ends: np.ndarray, wanted: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each wanted value, the first place from ``start`` on whose end is not smaller; there must be one."""
    low, high, step = start.copy(), start.copy(), 1
    behind = np.flatnonzero(ends[high] < wanted)
    while len(behind):
        low[behind] = high[behind] + 1
        high[behind] = np.minimum(high[behind] + step, len(ends) - 1)
        behind, step = behind[ends[high[behind]] < wanted[behind]], step * 2
    unsure = np.flatnonzero(low < high)
    while len(unsure):
        middle = (low[unsure] + high[unsure]) // 2
        after = ends[middle] < wanted[unsure]
        low[unsure] = np.where(after, middle + 1, low[unsure])
        high[unsure] = np.where(after, high[unsure], middle)
        unsure = unsure[low[unsure] < high[unsure]]
    return low


def places(short: np.ndarray, begins: np.ndarray, sizes: np.ndarray, long: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where each end of some lists stands, or would stand, in the other list of its text.

    List k is short[begins[k]:begins[k] + sizes[k]], its other list starts at
    long[starts[k]].  Returns the places of these ends, list by list.
    """
    lanes = -(-sizes // LANE)
    number = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    first = np.repeat(begins, lanes) + number * LANE
    left = np.minimum(np.repeat(sizes, lanes) - number * LANE, LANE)
    out = np.zeros(len(short), np.int64)
    at = np.repeat(starts, lanes)
    for k in range(int(left.max(initial=0))):
        if (left == k).any():
            first, at, left = first[left > k], at[left > k], left[left > k]
        at = gallop(long, short[first + k], at)
        out[first + k] = at
    return out[_ranges(begins, sizes)]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all given ranges, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Side(NamedTuple):
    """The tokens of many texts end to end: ids, the byte at which each ends, and where each text's tokens start."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Aligned(NamedTuple):
    """Pairs of overlapping tokens, and of tokens that end together, as places in both sides."""

    link_a: np.ndarray
    link_b: np.ndarray
    common_a: np.ndarray
    common_b: np.ndarray


def _search(driver: Side, other: Side, texts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links and common ends of the given texts, found from the driver's ends."""
    begins, sizes = driver.bounds[texts], np.diff(driver.bounds)[texts]
    own = _ranges(begins, sizes)
    at = places(driver.ends, begins, sizes, other.ends, other.bounds[texts])
    common = other.ends[at] == driver.ends[own]
    # A token overlaps what lies behind the end before it, up to the place of its own end.
    low = np.empty(len(own), np.int64)
    low[1:] = at[:-1] + common[:-1]
    heads = np.cumsum(sizes) - sizes
    low[heads[sizes > 0]] = other.bounds[texts][sizes > 0]
    n = at - low + 1
    return np.repeat(own, n), _ranges(low, n), own[common], at[common]


def align(a: Side, b: Side) -> Aligned:
    """Align two cuts of the same texts; in each text the side with fewer tokens drives the search."""
    fewer = np.diff(a.bounds) <= np.diff(b.bounds)
    found = _search(a, b, np.flatnonzero(fewer))
    turned = _search(b, a, np.flatnonzero(~fewer))
    pairs = [np.concatenate([x, y]) for x, y in zip(found, (turned[1], turned[0], turned[3], turned[2]))]
    order = np.argsort(pairs[2], kind="stable")
    return Aligned(pairs[0], pairs[1], pairs[2][order], pairs[3][order])


class Aligner:
    """Both vocabularies, loaded once per task."""

    def __init__(self, ranks: dict[bytes, int], pieces: bytes):
        self.a = ByteBpe(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        ids = range(self.b.vocab_size())
        self.spelled = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.sizes_b = np.array(list(map(len, self.spelled)), np.int64)
        # A token's id and what follows it in the written groups.
        names_a, names_b = map(str, range(len(self.a.sizes))), map(str, ids)
        self.written = pa.array([x + end for names, ends in ((names_a, ",|"), (names_b, ",;"))
                                 for x in names for end in ends])

    def _sides(self, texts: list[str | None]) -> tuple[Side, Side]:
        cuts_a, cuts_b = [], []
        for text, ids in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            same = bool(text) and b"".join(map(self.spelled.__getitem__, ids)) == b" " + text.encode()
            cuts_a.append(self.a.encode(" " + text) if same else np.zeros(0, np.int64))
            cuts_b.append(np.array(ids if same else [], np.int64))
        sides = []
        for cuts, sizes in ((cuts_a, self.a.sizes), (cuts_b, self.sizes_b)):
            flat = np.concatenate(cuts)
            sides.append(Side(flat, np.cumsum(sizes[flat]), np.append(0, np.cumsum(list(map(len, cuts))))))
        return sides[0], sides[1]

    def _write_groups(self, a: Side, b: Side, found: Aligned) -> pa.Array:
        """Each text's groups: ids of A, a bar, ids of B; a semicolon between groups."""
        last_a, last_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
        last_a[found.common_a], last_b[found.common_b] = 1, 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        before = np.append(0, found.common_b + 1)     # tokens of B before each group
        until = np.append(found.common_a + 1, 0)      # tokens of A up to the end of each group
        words = np.empty(len(a.ids) + len(b.ids), np.int64)
        words[np.arange(len(a.ids)) + before[group_a]] = 2 * a.ids + last_a
        words[np.arange(len(b.ids)) + until[group_b]] = 2 * (len(self.a.sizes) + b.ids) + last_b
        lists = pa.ListArray.from_arrays(pa.array((a.bounds + b.bounds).astype(np.int32)), self.written.take(pa.array(words)))
        return pc.utf8_rtrim(pc.binary_join(lists, ""), ";")

    def describe(self, texts: list[str | None]) -> list[pa.Array]:
        """The new columns for these texts."""
        a, b = self._sides(texts)
        found = align(a, b)
        text = np.searchsorted(a.bounds, found.link_a, side="right") - 1
        vocabulary = len(self.a.sizes) * len(self.spelled)
        pairs, n = np.unique(text * vocabulary + a.ids[found.link_a] * len(self.spelled) + b.ids[found.link_b],
                             return_counts=True)
        rows = np.arange(len(texts) + 1)
        both = pairs % vocabulary
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in
                                            (both // len(self.spelled), both % len(self.spelled), n)], fields=list(LINK))
        groups = np.searchsorted(found.common_a, a.bounds)
        return [pa.array(np.diff(a.bounds)), pa.array(np.diff(b.bounds)), pa.array(np.diff(groups)),
                pa.array(np.bincount(text, minlength=len(texts))), self._write_groups(a, b, found),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs, rows * vocabulary).astype(np.int32)), links)]


def align_tokens(docs: DataFrame, ranks: dict[bytes, int], pieces: bytes) -> DataFrame:
    """``docs`` with how the tokens of a byte-level vocabulary (A) and of a piece vocabulary (B) cover each text.

    ``ranks`` is A's rank table, ``pieces`` the content of B's model file, which
    puts a space before each text; so does this function for A.  New columns:
    n_a, n_b (tokens), n_groups, n_links (pairs of tokens that share a byte),
    groups (ids as ``a1,a2|b1;a3|b2``) and links (how often each pair of ids is
    linked).  A text that is null or empty, or that B does not give back byte by
    byte, has no tokens: zeros, '' and an empty list.  Columns of these names are
    replaced, all others stay.
    """
    docs = docs.drop(*COLUMNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks, pieces)
        for batch in batches:
            for part in by_bytes(batch, "text", 1 << 20):
                for name, column in zip(COLUMNS, aligner.describe(part.column("text").to_pylist())):
                    part = part.append_column(name, column)
                yield part
    new = [T.StructField(name, T._parse_datatype_string(kind)) for name, kind in COLUMNS.items()]
    return docs.mapInArrow(run, T.StructType([*docs.schema, *new]))


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, count, best): how often two ids are linked in all texts; best if no other a is linked to b more often."""
    counts = (aligned.select(F.explode("links").alias("link")).select("link.*")
              .groupBy("a", "b").agg(F.sum("n").alias("count")))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def score_links(docs: DataFrame, ranks: dict[bytes, int], pieces: bytes) -> DataFrame:
    """Each document's alignment, and how usual its links are in the whole table.

    (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256), one
    row per row of ``docs``.  n_best counts the links whose pair is the most
    frequent one of its B id in the corpus (ties count), count_sum adds up the
    counts of all links.  The digest is '' for a text without tokens.

    Texts are encoded once, and the alignment is written to the shared folder,
    with one entry per document and pair of ids.  So is the table of pair
    counts, so that its size is known when Spark chooses how to join it.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "token_alignment")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    (align_tokens(docs.select("doc_id", "text"), ranks, pieces)
     .select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links",
             digest.alias("groups_sha256"), "links").write.parquet(f"{folder}/aligned"))
    aligned = spark.read.parquet(f"{folder}/aligned")
    link_counts(aligned).write.parquet(f"{folder}/counts")

    counts = spark.read.parquet(f"{folder}/counts")
    scores = (aligned.select("row", F.explode("links").alias("link")).select("row", "link.*").join(counts, ["a", "b"])
              .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                  F.sum(F.col("n") * F.col("count")).alias("count_sum")))
    return aligned.join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Token alignment of every document of a folder's documents table.

    ``vocabularies`` is the folder of the vocabulary files (default: what TOKENIZER_DIR names).
    """
    vocabularies = vocabularies or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(vocabularies, "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    return score_links(tables.load(spark, folder, "documents"),
                       load_ranks(os.path.join(vocabularies, "byte_bpe_50k.tiktoken")), pieces)
