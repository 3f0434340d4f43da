"""Main text of web pages: the contiguous region where words outweigh tags.

Each page becomes a sequence of scores: its words are positive, its tags
negative, and words inside a container that holds no articles on other pages
are negative too.  One linear scan finds the region with the highest sum.  The
weights of tags and containers come from the pages that label their article
themselves (``<article>`` or ``<main>``), counted over the whole table.  What
is wrapped around the article or around nearly the whole page says nothing
about its words.
"""

from __future__ import annotations

import html
import math
import re
from collections import ChainMap, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelens import tables
from placelens.llm.words import by_bytes
from placelens.session import cut_lineage

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|textarea|title|iframe)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that hold parts of a page, and those that start a new block of text.
CONTAINERS = {"article", "aside", "body", "dialog", "div", "fieldset", "footer", "form", "head", "header", "main",
              "menu", "nav", "section", "select", "button"}
BLOCKS = CONTAINERS | {"address", "blockquote", "caption", "dd", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3",
                       "h4", "h5", "h6", "hr", "li", "ol", "option", "p", "pre", "table", "td", "th", "tr", "ul"}
LABELS = {"article", "main"}
# Containers outside every article by the meaning of their name, whatever the pages at hand say.
BOILERPLATE = {"aside", "button", "dialog", "footer", "form", "head", "header", "menu", "nav", "select"}
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[-_ ])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|nav\w*|"
    r"newsletter|notice|notification|pagination|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|toolbar|widget)(?:$|[-_ ])", re.I)
# Elements that may be wrapped around a whole page, whatever their names.
WRAPPERS = {"div", "fieldset", "form", "section"}
FREQUENT = 5000   # tags and containers whose weights travel to every task; pages with others are joined to theirs

RARE = "_rare_keys"


class Weights(NamedTuple):
    """Weights of tags and containers: the frequent ones at hand, the others as a table (key, weight)."""

    frequent: dict[str, float]
    others: DataFrame | None = None    # None if there are no others


Path = tuple[tuple[str, int], ...]    # open containers, outermost first: key and number on the page


def _container(name: str, attributes: str) -> str:
    """A container's key: its element with its class, id and role names, digits apart."""
    names = " ".join(sorted(x.lower() for m in NAMES.findall(attributes) for x in "".join(m).split()))
    return re.sub(r"\d+", "0", f"{name}.{names}" if names else name)[:200]


def events(page: str) -> Iterator[tuple[str, str, Path]]:
    """The page in order: ("text", text, open containers) and ("tag", name, open containers)."""
    open_now: list[tuple[str, str, int]] = []
    path: Path = ()
    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            yield "text", page[at:m.start()], path
        at = m.end()
        if m[3] is None:
            continue
        name = m[3].lower()
        if name in CONTAINERS:
            if not m[2]:
                open_now.append((name, _container(name, m[4]), m.start()))
            elif any(n == name for n, _, _ in open_now):
                while open_now.pop()[0] != name:
                    pass
            path = tuple((key, number) for _, key, number in open_now)
        yield "tag", m[2] + name, path
    if at < len(page):
        yield "text", page[at:], path


def _label(path: Path) -> int:
    """Place of the innermost article or main in a path, or -1."""
    return max((k for k, (key, _) in enumerate(path) if key.partition(".")[0] in LABELS), default=-1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, inside, outside): words by container and tags by name, in and out of labelled articles."""
    for batch in batches:
        totals: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for page in batch.column("html").to_pylist():
            seen = list(events(page or ""))
            if all(_label(path) < 0 for _, _, path in seen):
                continue
            for kind, value, path in seen:
                inside = _label(path) >= 0
                if kind == "tag":
                    totals[f"<{value}>"][not inside] += 1
                else:
                    for key in {key for key, _ in path}:
                        totals[key][not inside] += len(value.split())
        yield pa.record_batch([pa.array(list(totals), pa.string()), *(
            pa.array([v[k] for v in totals.values()], pa.int64()) for k in (0, 1))], ["key", "inside", "outside"])


def learn_weights(pages: DataFrame) -> Weights:
    """Log-odds, from -1 to 1, that a container's words or a tag lie in a labelled article.

    Counted over all pages, and kept for every tag and container.
    """
    inside, outside = F.sum("inside"), F.sum("outside")
    odds = F.log((inside + 1) / (outside + 1))
    found = cut_lineage(pages.select("html").mapInArrow(_count, "key string, inside long, outside long").groupBy("key")
                        .agg(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), odds)).alias("weight"),
                             (inside + outside).alias("total")))
    top = found.orderBy(F.desc("total"), "key").limit(FREQUENT + 1).collect()
    frequent = {r["key"]: r["weight"] for r in top[:FREQUENT]}
    if len(top) <= FREQUENT:
        return Weights(frequent)
    last = top[FREQUENT]
    others = found.where((F.col("total") < last["total"]) | (F.col("total") == last["total"]) & (F.col("key") >= last["key"]))
    return Weights(frequent, others.select("key", "weight"))


def word_weight(path: Path, weights: dict[str, float], frame: dict[int, str]) -> float:
    """1 for a word, unless a container around it speaks against it.

    Containers of the page's frame don't, nor do others like them around an article.
    """
    value, label = 1.0, _label(path)
    for k, (key, number) in enumerate(path):
        name, _, names = key.partition(".")
        if name in LABELS or number in frame or k < label and key in frame.values():
            continue
        if name in BOILERPLATE or names and name != "body" and BOILERPLATE_NAMES.search(names):
            return -1.0
        if name != "body":
            value = min(value, weights.get(key, 1.0))
    return value if value < 0 else 1.0


def page_frame(words: dict[Path, int], weights: dict[str, float]) -> dict[int, str]:
    """The containers (number: key) wrapped around the page's main part, from its words by path.

    These are the ones around the longest article or main.  Without any, they are
    those that hold most of the page's words and leave few good ones outside.
    """
    articles: dict[Path, int] = defaultdict(int)
    held: dict[tuple[str, int], int] = defaultdict(int)
    for path, count in words.items():
        label = _label(path)
        if label >= 0 and word_weight(path[label + 1:], weights, {}) > 0:
            articles[path[:label + 1]] += count
        for container in path:
            held[container] += count
    if articles:
        return {number: key for key, number in max(articles, key=articles.get)[:-1]}
    frame: dict[int, str] = {}
    half = sum(words.values()) / 2
    for (key, number), count in sorted(held.items(), key=lambda x: x[0][1]):
        if count > half and key.partition(".")[0] in WRAPPERS:
            good = sum(n for path, n in words.items() if word_weight(path, weights, frame) > 0)
            if count > 4 * good:
                frame[number] = key
    return frame


def main_text(page: str, weights: dict[str, float]) -> str:
    """The text of the best region, one line per block; words that speak against it are left out."""
    blocks: list[list[str]] = [[]]
    scores: list[float] = [0.0]
    seen = list(events(page))
    words: dict[Path, int] = defaultdict(int)
    for kind, value, path in seen:
        if kind == "text" and not value.isspace():
            words[path] += len(value.split())
    frame = page_frame(words, weights)
    known: dict[Path, float] = {}
    for kind, value, path in seen:
        if kind == "text":
            weight = known.get(path)
            if weight is None:
                weight = known[path] = word_weight(path, weights, frame)
            if weight > 0:
                blocks[-1].append(value)
            elif _label(path) >= 0:
                continue    # an insertion into the article is left out but doesn't end it
            scores[-1] += weight * len(value.split())
            continue
        name = value.lstrip("/")
        if name in BLOCKS:
            blocks.append([])
            scores.append(0.0)
        elif name == "br":
            blocks[-1].append(" ")
        # Most tags cost a tenth of a word, so that short paragraphs are not cut off.
        scores[-1] -= 1.0 if name in LABELS else 0.1 if weights.get(f"<{value}>", 0.0) >= 0 else 0.2
    best, best_from, best_to, total, begin = 0.0, 0, 0, 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, begin = 0.0, k
        total += score
        if total > best:
            best, best_from, best_to = total, begin, k + 1
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks[best_from:best_to])
    return "\n".join(line for line in lines if line)


def _keys(page: str) -> set[str]:
    """The keys of a page's tags and containers."""
    seen = list(events(page))
    return {f"<{value}>" for kind, value, _ in seen if kind == "tag"} | {key for _, _, path in seen for key, _ in path}


def extract_text(pages: DataFrame, weights: Weights, column: str = "text") -> DataFrame:
    """``pages`` with the main text of their html in a new column (empty if there is none).

    Null html is an empty page.  A column of that name is replaced, all others stay.
    Only pages with infrequent tags or containers are shuffled, to meet the weights of these.
    """
    pages = pages.drop(column)
    frequent, others = weights
    others_exist = others is not None
    schema = T.StructType([*pages.schema, T.StructField(column, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "html"):
                html_pages = [page or "" for page in part.column("html").to_pylist()]
                if others_exist:
                    known = [_keys(page) <= frequent.keys() for page in html_pages]
                    part = part.filter(pa.array(known, pa.bool_()))
                    html_pages = [page for page, k in zip(html_pages, known) if k]
                texts = [main_text(page, frequent) for page in html_pages]
                yield part.append_column(column, pa.array(texts, pa.string()))

    def find_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "html"):
                rare = [sorted(_keys(page or "") - frequent.keys()) for page in part.column("html").to_pylist()]
                part = part.append_column(RARE, pa.array(rare, pa.list_(pa.string())))
                yield part.filter(pa.array([bool(r) for r in rare], pa.bool_()))

    def run_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "html"):
                texts = [main_text(page or "", ChainMap({x["key"]: x["weight"] for x in own or ()}, frequent))
                         for page, own in zip(part.column("html").to_pylist(), part.column(RARE).to_pylist())]
                yield part.drop_columns([RARE]).append_column(column, pa.array(texts, pa.string()))

    texts = pages.mapInArrow(run, schema)
    if not others_exist:
        return texts
    rare = pages.mapInArrow(find_rare, T.StructType([*pages.schema, T.StructField(RARE, T.ArrayType(T.StringType()))]))
    # Pages of one layout share their set of keys, so each set meets the weights once.
    sets = (rare.select(RARE).distinct().select(RARE, F.explode(RARE).alias("key")).join(others, "key")
            .groupBy(RARE).agg(F.collect_list(F.struct("key", "weight")).alias("_own")))
    joined = rare.join(sets, RARE, "left").select(*pages.columns, F.col("_own").alias(RARE))
    return texts.unionByName(joined.mapInArrow(run_rare, schema))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, text, n_chars) of every page of a folder's pages table."""
    pages = tables.load(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages, learn_weights(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
