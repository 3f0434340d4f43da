"""Exact near-duplicate join on word shingles: every pair of texts with a Jaccard similarity of 0.75 or more.

A size-aware join.  All sets order their shingles alike, frequent ones last,
so two similar sets must meet within the first quarter of both.

* *Small sets* (few shingles) enumerate the two-element subsets of that part;
  two similar small sets share a subset, which is far rarer than a shingle.
* *Large sets* enter inverted lists, one per shingle of that part.  The number
  of lists in which two similar large sets must meet follows from their sizes,
  and pairs that meet less often are never compared.

The boundary between the two is the set size at which the enumeration costs
more rows than the lists cost rows and scanned entries.  The frequencies that
order the shingles come from a pass over all texts; they affect the cost only,
never the result.

Groups of thousands of near copies are not expanded into all their pairs.
First each set is compared with the most central set of its size in its lists;
after that only pairs that are not yet connected are enumerated, outsiders
against the rest of their list, so that no link between different groups is
lost.  An entry knows about where in its set's order it stands: the first
shingles that two similar sets share stand early in both, so members of a list
who meet late in theirs are not paired.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens import tables
from placelens.llm.graph import connected_components
from placelens.llm.words import by_bytes, mix, shingle_sets
from placelens.session import cut_lineage, new_run_dir

FREQUENT_KEPT = 1 << 19      # most frequent shingles, ordered last: 8 MB at most
COUNTED_AT_ONCE = 1 << 21    # shingles counted together before the counts go out
LEAST_REPEATS = 2            # counts below this within one such run are not sent
SCANNED_PER_ROW = 10         # list entries scanned at the cost of one shuffled row
SIZE_STEP = 1.3              # sets whose sizes differ by less are compared first
MEMBERS_PER_SLOT = 500       # texts compared with one copy of their partner
PARTS = 256                  # an entry's place is kept as one of so many parts of its set's entries

STATS = pa.schema([("doc_id", pa.int64()), ("signature", pa.binary()), ("n", pa.int64()),
                   ("tokens", pa.list_(pa.int64())), ("repeats", pa.list_(pa.int32()))])
ENTRIES = pa.schema([("token", pa.int64()), ("doc_id", pa.int64()), ("spot", pa.int64())])
LINKS = pa.schema([("u", pa.int64()), ("v", pa.int64())])
DDL = {STATS: "doc_id long, signature binary, n long, tokens array<long>, repeats array<int>",
       ENTRIES: "token long, doc_id long, spot long", LINKS: "u long, v long"}


def _signature(tokens: np.ndarray) -> bytes:
    return hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for part in by_bytes(batch, "text"):
            yield from zip(part.column("doc_id").to_pylist(), shingle_sets(part.column("text")))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per text (signature and size of its set), and rows with the counts of shingles that repeat across sets."""
    seen: set[bytes] = set()
    held, size = [], 0
    rows: list[tuple] = []

    def flush():
        nonlocal held, size, rows
        tokens, counts = np.unique(np.concatenate(held or [np.zeros(0, np.uint64)]), return_counts=True)
        tokens, counts = tokens[counts >= LEAST_REPEATS].view(np.int64), counts[counts >= LEAST_REPEATS]
        none = [None] * len(rows)
        columns = [*zip(*rows, (None, None, None)), [*none, tokens], [*none, counts]]
        yield pa.record_batch([pa.array(c, field.type) for c, field in zip(columns, STATS)], schema=STATS)
        held, size, rows = [], 0, []
        seen.clear()

    for doc_id, tokens in _sets(batches):
        signature = _signature(tokens)
        rows.append((doc_id, signature, len(tokens)))
        if signature not in seen:
            seen.add(signature)
            held.append(tokens)
            size += len(tokens)
        if size >= COUNTED_AT_ONCE or len(rows) >= COUNTED_AT_ONCE // 16:
            yield from flush()
    yield from flush()


def least_overlap(n):
    """Shingles that a similar set of the same size or smaller must share with one of n: ceil(0.75 n)."""
    return (3 * n + 3) // 4


def _entries(frequent: np.ndarray, boundary: int):
    """Make the function that turns texts into list entries and subset signatures.

    ``frequent`` is sorted by shingle, with ranks (rarest first) in its second row.
    An entry's spot is the size of its set times PARTS, plus the part in which
    it stands (0 for subsets), in one number to keep the rows small.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks = frequent
        seen: set[bytes] = set()
        out: list[tuple[np.ndarray, int, np.ndarray]] = []
        rows = 0

        def flush():
            sizes = [len(t) for t, _, _ in out]
            yield pa.record_batch([
                pa.array(np.concatenate([t for t, _, _ in out]).view(np.int64)),
                pa.array(np.repeat(np.array([d for _, d, _ in out], np.int64), sizes)),
                pa.array(np.concatenate([s for _, _, s in out]))], schema=ENTRIES)

        for doc_id, tokens in _sets(batches):
            n = len(tokens)
            signature = _signature(tokens)
            if n < 2 or doc_id is None or signature in seen:
                continue   # equal sets are one; sets of one shingle are similar only if equal
            if len(seen) >= COUNTED_AT_ONCE // 16:
                seen.clear()
            seen.add(signature)
            if len(known):
                at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                rank = np.where(known[at] == tokens, ranks[at], 0)
                tokens = tokens[np.argsort(rank, kind="stable")]
            first = n - least_overlap(n) + 1
            if n >= least_overlap(boundary):
                out.append((tokens[:first], doc_id, n * PARTS + np.arange(first) * PARTS // first))
                rows += first
            if n < boundary:
                i, j = np.triu_indices(min(n, first + 1), 1)
                out.append((mix(tokens[i] * np.uint64(3) + mix(tokens[j])), doc_id, np.full(len(i), n * PARTS)))
                rows += len(i)
            if rows >= 1 << 16:
                yield from flush()
                out, rows = [], 0
        if out:
            yield from flush()
    return run


def cheapest_boundary(repeats: np.ndarray, total: int) -> int:
    """The set size from which lists cost less than subsets.

    A subset signature costs a shuffled row; a list entry costs such a row and
    the other entries of its list, which are cheaper to scan.  ``repeats`` are
    the counts of the frequent shingles, ``total`` counts all.  As frequent
    shingles come last, the lists in use are about as long as the rarest of them.
    """
    scanned = float(repeats.sum()) * float(repeats.min(initial=1 << 62)) / max(total, 1) if len(repeats) else 0.0
    n = 2
    while n - least_overlap(n) + 2 <= 2 * (1 + scanned / SCANNED_PER_ROW):
        n += 1
    return n


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by (partner, slot), the partner's own text first; yields the similar pairs."""
    key, heads = None, []
    for batch in batches:
        for part in by_bytes(batch, "text"):
            found = []
            ids = (part.column(c).to_pylist() for c in ("partner", "slot", "own", "doc_id"))
            for partner, slot, own, doc_id, tokens in zip(*ids, shingle_sets(part.column("text"))):
                if (partner, slot) != key:
                    key, heads = (partner, slot), []
                if own == 0:
                    heads.append(tokens)
                    continue
                for head in heads:
                    low, high = sorted((len(head), len(tokens)))
                    if 100 * low < 75 * high or not low:
                        continue
                    shared = len(np.intersect1d(head, tokens, assume_unique=True))
                    if 100 * shared >= 75 * (low + high - shared):
                        found.append((partner, doc_id))
                        break
            if found:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found)], schema=LINKS)


def similar_pairs(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the candidate ``pairs`` (u, v) whose texts are similar.

    The text of v travels to u.  A u with very many partners is split into
    slots, each with its own copy of u's text.
    """
    slots = pairs.groupBy("u").agg(F.ceil(F.count("*") / MEMBERS_PER_SLOT).alias("slots"))
    placed = pairs.join(slots, "u").select(
        F.col("v").alias("doc_id"), F.col("u").alias("partner"),
        F.pmod(F.xxhash64("v"), F.col("slots")).cast("int").alias("slot"), F.lit(1).alias("own"))
    placed = cut_lineage(placed)
    heads = placed.select(F.col("partner").alias("doc_id"), "partner", "slot", F.lit(0).alias("own")).distinct()
    return (docs.join(placed.unionByName(heads), "doc_id")
            .repartition("partner", "slot").sortWithinPartitions("partner", "slot", "own")
            .mapInArrow(_compare, DDL[LINKS]))


def _must_share() -> str:
    """SQL: lists in which similar sets of sizes n and m meet at least (1 where subsets are in use)."""
    overlap = "ceil(3 * (n + m) / 7)"
    reach = "floor({0} / 4) + 1 - {0} + " + overlap
    return f"greatest(1, least({reach.format('n')}, {reach.format('m')}))"


def _early(n: str, part: str, together: str) -> str:
    """SQL: an entry may be among the first ``together`` that its set shares with a similar one.

    Of the shared shingles, all but the first few follow it, so its place is at
    most n - overlap + together - 1; the start of its part is no later.
    """
    return (f"ceil({part} * (floor({n} / 4) + 1) / {PARTS}) "
            f"<= {n} - ceil(3 * (n + m) / 7) + {together} - 1")


def _sized(entries: DataFrame) -> DataFrame:
    """Entries with the size n of their set."""
    return entries.withColumn("n", F.expr(f"spot div {PARTS}"))


def most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """The rows with the highest ``repeats``, about as many as ``most`` and never more.

    Counts of rows per 16th of a doubling tell from which number of repeats on they fit.
    """
    step = F.floor(16 * F.log2("repeats"))
    steps = counted.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    kept, least = 0, float("inf")
    for found, rows in steps:
        kept += rows
        if kept > most:
            break
        least = found
    return counted.where(step >= F.lit(least))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again: packed by column, a fraction of a checkpoint's size."""
    path = new_run_dir(df.sparkSession, "near_duplicates")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the group of near copies that each text belongs to.

    ``docs`` needs doc_id and text; other columns are ignored.  Two texts are
    linked if the Jaccard similarity of their distinct 5-word shingles is 0.75
    or more; component_id is the smallest doc_id that links reach.  A null or
    empty text, or one without words, has no shingles and no links; a text of
    one to four words is a single shingle.  A row without a doc_id joins the
    group of an equal text, if there is one.  Rows that share a doc_id count as
    one document with several texts.  An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    stats = cut_lineage(docs.mapInArrow(_describe, DDL[STATS]))
    counted = (stats.where("tokens is not null").select(F.explode(F.arrays_zip("tokens", "repeats")).alias("c"))
               .groupBy(F.col("c.tokens").alias("token")).agg(F.sum("c.repeats").alias("repeats")))
    top = most_frequent(cut_lineage(counted), FREQUENT_KEPT).toPandas()
    total = stats.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    tokens, repeats = top["token"].to_numpy(np.int64).view(np.uint64), top["repeats"].to_numpy(np.int64)
    order = np.argsort(tokens)
    boundary = cheapest_boundary(repeats, total)

    # Equal sets are one node, named by their smallest document.
    own = stats.where("tokens is null").select("doc_id", "signature", "n")
    nodes = own.where("n > 0").groupBy("signature").agg(F.min("doc_id").alias("node"))
    members = cut_lineage(own.join(nodes, "signature", "left").select(
        "doc_id", "n", F.coalesce("node", "doc_id").alias("node")))

    entries = docs.mapInArrow(_entries(np.stack([tokens[order], repeats[order].view(np.uint64)]), boundary),
                              DDL[ENTRIES])
    ends = "over (partition by token)"
    shared = (entries.select("*", F.expr(f"min(doc_id) {ends} < max(doc_id) {ends}").alias("met"))
              .where("met").drop("met"))
    shared = shared.join(members.select("doc_id", "node").distinct(), "doc_id").select("token", "node", "spot").distinct()
    shared = _sized(_stored(shared))

    # First comparison: each set with the most central set of about its size in its lists, if
    # they meet often enough.  Central is who shares most of what it is listed with: the text
    # that near copies were made from has no words of its own, so its copies are closer to it
    # than to each other.
    central = shared.groupBy("node").agg(F.count("*").alias("lists"), F.max(F.floor(F.log("n") / np.log(SIZE_STEP))).alias("sizes"),
                                         (F.count("*") / F.max(F.floor(F.col("n") / 4) + 1)).alias("share"))
    sized = _sized(_stored(shared.drop("n").join(central, "node")))
    heads = sized.groupBy("token", "sizes").agg(
        F.max(F.struct("share", -F.col("node"), "node", F.col("n").alias("m"))).alias("head"))
    met = (sized.join(heads, ["token", "sizes"]).select("node", "n", F.col("head.node").alias("u"),
                                                        F.col("head.m").alias("m")).where("node <> u"))
    needed = f"if(n < {boundary} and m < {boundary}, 1, {_must_share()})"
    enough = F.expr(f"together >= {needed}")
    likely = (met.groupBy("u", "node", "n", "m").agg(F.count("*").alias("together"))
              .where("4 * least(n, m) >= 3 * greatest(n, m)").where(enough)
              .groupBy(F.col("node").alias("v")).agg(F.max_by("u", F.struct("together", -F.col("u"))).alias("u")))
    links = cut_lineage(similar_pairs(docs, likely))
    groups = cut_lineage(connected_components(links))

    # Second comparison: whatever meets in a list and is not connected yet.  A set that is in
    # fewer lists than it would have to share with the other is not paired with it at all.  Of
    # the lists that two sets must share, the first eighth is enough to find the pair.
    some = f"ceil({needed} / 8)"
    placed = (sized.join(groups, "node", "left")
              .select("token", "node", "spot", "lists", F.coalesce("component", "node").alias("group")))
    placed = _sized(_stored(placed)).withColumn("part", F.col("spot") % PARTS)
    by_group = placed.groupBy("token", "group").agg(F.count("*").alias("size"))
    largest = by_group.groupBy("token").agg(F.max_by("group", F.struct("size", "group")).alias("largest"),
                                            F.count("*").alias("groups")).where("groups > 1")
    mixed = placed.join(largest, "token")
    outside = mixed.where("group <> largest").select(
        "token", F.col("node").alias("u"), F.col("n").alias("m"), F.col("lists").alias("all"), F.col("group").alias("other"),
        F.col("part").alias("at"))
    pairs = (outside.join(mixed, "token")
             .where("group <> other and (group = largest or u < node) and 4 * least(n, m) >= 3 * greatest(n, m)")
             .where(F.expr(f"least(lists, `all`) >= {needed}"))
             .where(F.expr(f"{_early('n', 'part', some)} and {_early('m', 'at', some)}"))
             .groupBy(F.least("u", "node").alias("u"), F.greatest("u", "node").alias("v"),
                      F.least("n", "m").alias("n"), F.greatest("n", "m").alias("m"))
             .agg(F.count("*").alias("together")).where(F.expr(f"together >= {some}")).select("u", "v").distinct())
    more = similar_pairs(docs, cut_lineage(pairs))
    groups = connected_components(links.unionByName(more))
    return members.join(groups, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document of a folder's documents table."""
    return near_duplicate_groups(tables.load(spark, folder, "documents"))
