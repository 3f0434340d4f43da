"""Matching kept links to click-report entries.

Each campaign's latest report is collapsed to one entry per canonical URL
(the last entry's metrics, the first entry's rank).  A link takes the entry
with an equal key, else the earliest-ranked entry whose key contains the link's
key or is contained in it.

Most reports are short.  Their entries become one list per campaign, and each
link is compared with its campaign's list, so links and entries are moved by
campaign once.

In a campaign with a longer report (see ``MOST_ENTRIES``) equal keys are found by
an equi-join, and the containment step never compares all links with all entries.
Each key that may lie inside another is filed under a window of its own
characters, whose length is a power of two.  A key that contains it contains
that window, so only the windows of these few lengths are looked up, by an
equi-join on (campaign, hash), and each hit is confirmed by a real containment
test.  The keys of one email often start with the same host or end with the same
tracking parameters.  So of the two windows at a key's ends, which cover it
together, the one that fewer keys of its campaign share is filed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions.urls import with_url_key
from placelens.session import stored
from placelens.schemas import METRICS

ENTRY_VALUES = ["url", *METRICS]
MOST_ENTRIES = 1000  # a campaign with more entries is matched by joins, as comparing each link with all would take long
MOST_HASHES = 1000   # a campaign with more filed keys has all its windows joined, as a list would take long to compare


def canonicalize_urls(entries: DataFrame) -> DataFrame:
    """(url, url_key) for every distinct non-NULL tracked URL."""
    return with_url_key(entries.where(F.col("url").isNotNull()).select("url").distinct())


def collapse_click_details(latest_entries: DataFrame) -> DataFrame:
    """One entry per (campaign_id, url_key): first_seq and the last entry's values."""
    keyed = with_url_key(latest_entries.where(F.col("url").isNotNull()))
    last = F.max_by(F.struct(*ENTRY_VALUES), F.col("seq"))
    return (keyed.groupBy("campaign_id", "url_key")
            .agg(F.min("seq").alias("first_seq"), last.alias("v"))
            .select("campaign_id", "url_key", "first_seq", *[F.col(f"v.{c}").alias(c) for c in ENTRY_VALUES]))


def _matched_columns(prefix: str = "") -> list:
    return [F.col(f"{prefix}first_seq").alias("matched_seq"), *[F.col(f"{prefix}{m}").alias(m) for m in METRICS]]


def match_exact(links: DataFrame, collapsed: DataFrame) -> DataFrame:
    """Left equi-join of keyed links to entries on (campaign_id, url_key)."""
    right = collapsed.select("campaign_id", "url_key", "first_seq", *METRICS)
    return (links.join(right, ["campaign_id", "url_key"], "left")
            .select(*[c for c in links.columns], *_matched_columns()))


def _filed(inner: DataFrame) -> DataFrame:
    """``inner`` with the size and the hash h of the window that each key (ikey) is filed under."""
    size = F.expr("cast(shiftleft(1, cast(floor(log2(length(ikey))) as int)) as int)")
    ends = F.expr("array(xxhash64(left(ikey, size)), xxhash64(right(ikey, size)))")
    both = (inner.select("campaign_id", "ikey").distinct().withColumn("size", size)
            .select("campaign_id", "ikey", "size", F.explode(ends).alias("h")))
    shared = both.groupBy("campaign_id", "size", "h").agg(F.count(F.lit(1)).alias("keys"))
    rarest = F.min(F.struct("keys", "h"))["h"]
    filed = both.join(shared, ["campaign_id", "size", "h"]).groupBy("campaign_id", "ikey", "size").agg(rarest.alias("h"))
    return inner.join(filed, ["campaign_id", "ikey"])


def _contained(outer: DataFrame, inner: DataFrame) -> DataFrame:
    """Pairs of a campaign's rows whose ikey (not empty) occurs in the okey, with the columns of both."""
    filed = _filed(inner.where("ikey <> ''"))
    known = filed.groupBy("campaign_id").agg(F.collect_set("size").alias("sizes"), F.collect_set("h").alias("hashes"))
    windows = F.expr("""flatten(transform(filter(sizes, n -> n <= length(okey)), n ->
        transform(sequence(1, length(okey) - n + 1), i -> xxhash64(substring(okey, i, n)))))""")
    # Most windows are filed nowhere.  They are dropped here, before the join moves them.
    hits = F.when(F.size("hashes") <= MOST_HASHES, F.array_intersect(windows, "hashes")).otherwise(F.array_distinct(windows))
    looked_up = outer.join(known, "campaign_id").withColumn("h", F.explode(hits)).drop("sizes", "hashes")
    return (looked_up.join(filed, ["campaign_id", "h"])
            .where(F.col("okey").contains(F.col("ikey"))).drop("h", "size"))


def _containing_or_contained(links: DataFrame, entries: DataFrame) -> DataFrame:
    """(campaign_id, url_key, first_seq): the first entry whose key contains a link's key or lies in it.

    An empty key lies in every key.
    """
    around = _contained(entries.withColumnRenamed("ekey", "okey"), links.withColumnRenamed("url_key", "ikey"))
    inside = _contained(links.withColumnRenamed("url_key", "okey"), entries.withColumnRenamed("ekey", "ikey"))
    first = entries.groupBy("campaign_id").agg(
        F.min("first_seq").alias("any"), F.min(F.when(F.col("ekey") == "", F.col("first_seq"))).alias("empty"))
    blank = links.join(first, "campaign_id").select(
        "campaign_id", "url_key", F.when(F.col("url_key") == "", F.col("any")).otherwise(F.col("empty")).alias("first_seq"))
    found = (around.select("campaign_id", F.col("ikey").alias("url_key"), "first_seq")
             .unionByName(inside.select("campaign_id", F.col("okey").alias("url_key"), "first_seq"))
             .unionByName(blank.where("first_seq is not null")))
    return found.groupBy("campaign_id", "url_key").agg(F.min("first_seq").alias("first_seq"))


def _long_reports(collapsed: DataFrame) -> DataFrame:
    """campaign_id of the campaigns with more than ``MOST_ENTRIES`` entries."""
    sizes = collapsed.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("entries"))
    return stored(sizes.where(F.col("entries") > MOST_ENTRIES).select("campaign_id"))


def _match_in_lists(links: DataFrame, collapsed: DataFrame, equal_first: bool) -> DataFrame:
    """``links`` with matched_seq, the metrics and ``equal``, all NULL when no entry qualifies.

    ``equal`` tells whether the entry's key is the link's own.  With
    ``equal_first`` such an entry goes before all others.
    """
    lists = collapsed.groupBy("campaign_id").agg(
        F.array_sort(F.collect_list(F.struct("first_seq", "url_key", *METRICS))).alias("entries"))
    lists = lists.select("campaign_id", "entries", F.col("entries.url_key").alias("keys"))
    key = F.col("url_key")
    taken = F.get(F.filter("keys", lambda k: k.contains(key) | key.contains(k)), F.lit(0))
    if equal_first:
        taken = F.when(F.array_contains("keys", key), key).otherwise(taken)
    chosen = links.join(lists, "campaign_id", "left").withColumn("taken", taken)
    found = F.get("entries", (F.array_position("keys", F.col("taken")) - 1).cast("int"))
    return (chosen.select(*links.columns, found.alias("found"), (F.col("taken") == key).alias("equal"))
            .select(*links.columns, *_matched_columns("found."), "equal"))


def match_fuzzy(missed: DataFrame, collapsed: DataFrame) -> DataFrame:
    """For links without an exact match, the earliest-ranked containing/contained entry.

    ``missed`` has (campaign_id, order, url, url_key); the result adds
    matched_seq and the metrics (NULL when no entry qualifies).  Both tables are
    read several times, so they should be stored ones (:func:`~placelens.session.stored`).
    """
    base = missed.select("campaign_id", "order", "url", "url_key")
    long = _long_reports(collapsed)
    if long.isEmpty():
        return _match_in_lists(base, collapsed, equal_first=False).drop("equal")
    short = _match_in_lists(base.join(long, "campaign_id", "left_anti"),
                            collapsed.join(long, "campaign_id", "left_anti"), equal_first=False).drop("equal")
    return short.unionByName(_match_by_windows(base.join(long, "campaign_id", "left_semi"),
                                               collapsed.join(long, "campaign_id", "left_semi")))


def _match_by_windows(base: DataFrame, collapsed: DataFrame) -> DataFrame:
    """:func:`match_fuzzy` for reports of any length."""
    entries = collapsed.select("campaign_id", "first_seq", *METRICS)
    keys = base.select("campaign_id", "url_key").distinct()
    chosen = _containing_or_contained(keys, collapsed.select("campaign_id", "first_seq", F.col("url_key").alias("ekey")))
    return (base.join(chosen.join(entries, ["campaign_id", "first_seq"]), ["campaign_id", "url_key"], "left")
            .select("campaign_id", "order", "url", "url_key", *_matched_columns()))


def match_links(links: DataFrame, collapsed: DataFrame) -> DataFrame:
    """Exact match, else containment match, for every keyed link.

    ``links`` has campaign_id, order, url, url_key and any extra columns; the
    result adds matched_seq, the metrics and ``match`` ('exact', 'fuzzy' or
    NULL when nothing matched).  It is stored, so ``links`` are made once
    however often it is read.  ``collapsed`` should be a stored table.
    """
    long = _long_reports(collapsed)
    if long.isEmpty():
        return stored(_match_short(links, collapsed))
    links = stored(links)
    short = _match_short(links.join(long, "campaign_id", "left_anti"), collapsed.join(long, "campaign_id", "left_anti"))
    joined = _match_long(links.join(long, "campaign_id", "left_semi"), collapsed.join(long, "campaign_id", "left_semi"))
    return stored(short.unionByName(joined))


def _match_short(links: DataFrame, collapsed: DataFrame) -> DataFrame:
    """:func:`match_links` for campaigns with at most ``MOST_ENTRIES`` entries."""
    matched = _match_in_lists(links, collapsed, equal_first=True)
    return matched.withColumn("match", F.when(F.col("equal"), F.lit("exact"))
                              .when(~F.col("equal"), F.lit("fuzzy"))).drop("equal")


def _match_long(links: DataFrame, collapsed: DataFrame) -> DataFrame:
    """:func:`match_links` for reports of any length."""
    exact = stored(match_exact(links, collapsed).withColumn(
        "match", F.when(F.col("matched_seq").isNotNull(), F.lit("exact"))))
    hit = exact.where(F.col("matched_seq").isNotNull())
    missed = exact.where(F.col("matched_seq").isNull())
    fuzzy = _match_by_windows(missed.select("campaign_id", "order", "url", "url_key"), collapsed)
    extras = [c for c in links.columns if c not in ("campaign_id", "order", "url", "url_key")]
    fuzzy = (missed.select("campaign_id", "order", *extras)
             .join(fuzzy, ["campaign_id", "order"])
             .withColumn("match", F.when(F.col("matched_seq").isNotNull(), F.lit("fuzzy"))))
    return hit.unionByName(fuzzy.select(*hit.columns))
