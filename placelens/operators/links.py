"""From HTML bodies to the numbered ad links of each campaign.

All links of a campaign come from one body, so the whole chain (extract,
drop merge tags and mail links, drop blocked hosts, keep first occurrences,
number 1..n) runs on the body's array of hrefs inside one row: no shuffle and
no window over a campaign, however many links it has.  Rows are exploded only
at the end, or at whatever step a caller wants to look at.

The blocklist is turned into one array value (a scalar subquery evaluated
once) when it is small; beyond ``MAX_INLINE_HOSTS`` hosts the links are
exploded and anti-joined instead, and numbered with a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions.html import extract_hrefs
from placelens.functions.urls import link_host

MAX_INLINE_HOSTS = 1_000
MERGE_TAG_PREFIX = "*|"
MAIL_PREFIX = "mailto:"


def link_arrays(content: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``links``: array<struct<link_idx, url>> of every anchor href of each non-empty body."""
    keep = keep or []
    hrefs = content.where(F.length("html") > 0).select("campaign_id", *keep, extract_hrefs("html").alias("hrefs"))
    return hrefs.select("campaign_id", *keep, F.transform(
        "hrefs", lambda u, i: F.struct(i.cast("bigint").alias("link_idx"), u.alias("url"))).alias("links"))


def is_ad_link(url: Column) -> Column:
    """False for template merge tags and mail links; relative, '#', '' and tel: links stay."""
    return ~url.startswith(MERGE_TAG_PREFIX) & ~F.lower(url).startswith(MAIL_PREFIX)


def drop_non_ad(links: Column) -> Column:
    return F.filter(links, lambda l: is_ad_link(l["url"]))


def drop_blocked(links: Column, blocked: Column) -> Column:
    """Drop links whose host equals one of the ``blocked`` array's hosts."""
    return F.filter(links, lambda l: ~F.array_contains(blocked, link_host(l["url"])))


def first_occurrences(df: DataFrame, col: str = "links") -> DataFrame:
    """Keep the first (lowest link_idx) link of each exact href, in document order.

    Sort by (url, link_idx), keep the head of each run, sort back by link_idx:
    O(n log n) per body.
    """
    by_url = "__by_url"
    staged = df.withColumn(by_url, F.array_sort(F.transform(
        col, lambda l: F.struct(l["url"].alias("url"), l["link_idx"].alias("link_idx")))))
    heads = F.filter(F.col(by_url), lambda x, i: (i == 0) | (x["url"] != F.get(F.col(by_url), i - 1)["url"]))
    return (staged.withColumn(col, F.array_sort(F.transform(
        heads, lambda x: F.struct(x["link_idx"].alias("link_idx"), x["url"].alias("url")))))
        .drop(by_url))


def explode_links(df: DataFrame, col: str = "links", numbered: bool = False) -> DataFrame:
    """One row per array element.

    The outer form plus a NULL filter is used on purpose: a plain explode lets
    the optimizer infer ``size(links) > 0`` and push it below the joins,
    which would copy the whole per-body expression (the Python step included)
    into a second place.
    """
    others = [c for c in df.columns if c != col]
    ex = df.select(*others, F.posexplode_outer(col).alias("pos", "l")).where(F.col("l").isNotNull())
    if numbered:
        return ex.select(*others, (F.col("pos") + 1).cast("bigint").alias("order"),
                         F.col("l.link_idx").alias("link_idx"), F.col("l.url").alias("url"))
    return ex.select(*others, F.col("l.link_idx").alias("link_idx"), F.col("l.url").alias("url"))


def _blocked_array(blocked_hosts: DataFrame) -> Column | None:
    if blocked_hosts is None:
        return F.array().cast("array<string>")
    if blocked_hosts.limit(MAX_INLINE_HOSTS + 1).count() > MAX_INLINE_HOSTS:
        return None
    return blocked_hosts.where(F.col("host").isNotNull()).select(
        F.coalesce(F.collect_set("host"), F.array().cast("array<string>"))).scalar()


def extract_links(content: DataFrame) -> DataFrame:
    """(campaign_id, link_idx, url): one row per anchor href, in document order."""
    return explode_links(link_arrays(content))


def drop_non_ad_links(content: DataFrame) -> DataFrame:
    arr = link_arrays(content)
    return explode_links(arr.withColumn("links", drop_non_ad(F.col("links"))))


def _screened(content: DataFrame, blocked_hosts: DataFrame | None, keep: list[str] | None = None):
    """Ad links minus blocked hosts, still as arrays (or exploded rows for a huge blocklist)."""
    arr = link_arrays(content, keep).withColumn("links", drop_non_ad(F.col("links")))
    blocked = _blocked_array(blocked_hosts)
    if blocked is not None:
        return arr.withColumn("__blocked", blocked).withColumn(
            "links", drop_blocked(F.col("links"), F.col("__blocked"))).drop("__blocked"), True
    rows = explode_links(arr)
    hosts = blocked_hosts.select(F.col("host").alias("__host")).where(F.col("__host").isNotNull()).distinct()
    rows = (rows.join(hosts, link_host(F.col("url")) == F.col("__host"), "left_anti"))
    return rows, False


def exclude_domains(content: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    """(campaign_id, link_idx, url) of ad links whose host is not blocked."""
    out, as_array = _screened(content, blocked_hosts)
    return explode_links(out) if as_array else out


def kept_links(content: DataFrame, blocked_hosts: DataFrame | None, keep: list[str] | None = None) -> DataFrame:
    """Numbered kept links: (campaign_id, *keep, order, link_idx, url).

    Ad links, blocked hosts removed, first occurrence of each raw href, then
    numbered 1..n in document order so dropped links leave no gap.
    """
    keep = keep or []
    out, as_array = _screened(content, blocked_hosts, keep)
    if as_array:
        return explode_links(first_occurrences(out), numbered=True)
    first = Window.partitionBy("campaign_id", "url").orderBy("link_idx")
    firsts = out.withColumn("__r", F.row_number().over(first)).where(F.col("__r") == 1).drop("__r")
    numbering = Window.partitionBy("campaign_id").orderBy("link_idx")
    return firsts.select("campaign_id", *keep, F.row_number().over(numbering).cast("bigint").alias("order"),
                         "link_idx", "url")


def dedupe_links(content: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    """(campaign_id, link_idx, url): first occurrence of each raw href per campaign."""
    return kept_links(content, blocked_hosts).select("campaign_id", "link_idx", "url")


def assign_positions(content: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    """(campaign_id, order, link_idx, url) of each campaign's kept links."""
    return kept_links(content, blocked_hosts)
