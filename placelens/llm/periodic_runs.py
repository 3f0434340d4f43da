"""Passages that repeat themselves over and over, found exactly in every text.

A run is a stretch of consecutive words in which words one period apart are
equal, as long as it goes.  Such loops come from broken scrapers, templates and
generated text.

Texts are recompressed: blocks of one repeated symbol become one symbol, then
neighbouring pairs do, and so on in turn, until little is left.  Equal passages
get equal symbols (but for their edges), so that two passages are compared by
climbing the levels of this grammar and stepping down again, in few steps
however long they are.  A run of e periods must cover a grid point of every
(e - 1) periods together with the word one period on.  So the comparisons start
from these points only: n log n of them for all periods of n words.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelens.llm.words import by_bytes, mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXT_AT_ONCE = 2 << 20     # bytes of short texts that share a grammar
GRID_AT_ONCE = 1 << 20     # grid points looked at together
SYMBOLS_LEFT = 8           # per text, at which compression stops

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUN_DDL = "array<struct<start:long,length:long,period:long>>"


class Level(NamedTuple):
    """One string of the grammar; even levels go up by blocks, odd ones by pairs.

    Symbol k of the next level stands for symbols[first[k]:first[k + 1]], and
    above[i] is the symbol that holds i.  The last level has neither.
    """

    symbols: np.ndarray
    above: np.ndarray | None = None
    first: np.ndarray | None = None


def _named(keys: np.ndarray, free: int) -> tuple[np.ndarray, int]:
    """A new symbol for each distinct key, and the next free one."""
    distinct, names = np.unique(keys, return_inverse=True)
    return free + names, free + len(distinct)


def recompress(symbols: np.ndarray) -> list[Level]:
    """The levels above a string; its negative symbols are borders between texts and stay as they are."""
    levels: list[Level] = []
    free = int(symbols.max(initial=0)) + 1
    while np.diff(np.flatnonzero(symbols < 0)).max(initial=0) > SYMBOLS_LEFT:
        starts = np.ones(len(symbols), bool)
        if len(levels) % 2 == 0:
            np.not_equal(symbols[1:], symbols[:-1], out=starts[1:])
        else:
            # A pair is a left symbol before a right one; the sides are drawn anew on every level.
            right = mix(symbols.astype(np.uint64) + np.uint64(len(levels) << 40)) >> np.uint64(63) == 1
            inner = symbols >= 0
            starts[1:] = ~(right[1:] & ~right[:-1] & inner[1:] & inner[:-1])
        first = np.append(np.flatnonzero(starts), len(symbols))
        sizes = np.diff(first)
        upper = symbols[first[:-1]]
        joined = np.flatnonzero(sizes > 1)
        other = sizes[joined] if len(levels) % 2 == 0 else symbols[first[joined] + 1]
        upper[joined], free = _named(upper[joined] * (int(other.max(initial=0)) + 1) + other, free)
        levels.append(Level(symbols, np.cumsum(starts) - 1, first))
        symbols = upper
    return [*levels, Level(symbols)]


def mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar for the string read backwards."""
    out = []
    for level in levels:
        if level.above is None:
            out.append(Level(level.symbols[::-1]))
        else:
            out.append(Level(level.symbols[::-1], len(level.first) - 2 - level.above[::-1],
                             len(level.symbols) - level.first[::-1]))
    return out


def common_extensions(levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each pair of different places: how many symbols from there on are equal.

    Both places climb while the symbols agree.  Where they differ, the pair
    turns and steps down to the first difference of the lowest level.
    """
    x, y = i.copy(), j.copy()
    turned = np.zeros(len(x), np.int64)
    climbing = np.arange(len(x))
    for h, (symbols, above, first) in enumerate(levels):
        moving = climbing
        while len(moving):
            a, b = x[moving], y[moving]
            if above is not None:
                # A pair whose places both begin a symbol of the next level goes on from there.
                inside = (first[above[a]] != a) | (first[above[b]] != b)
                moving, a, b = moving[inside], a[inside], b[inside]
            same = symbols[a] == symbols[b]
            turned[moving[~same]] = -1 - h
            moving, a, b = moving[same], a[same], b[same]
            step = _steps(levels[h], h, a, b)
            x[moving], y[moving] = a + step, b + step
        climbing = climbing[turned[climbing] == 0]
        if above is not None:
            x[climbing], y[climbing] = above[x[climbing]], above[y[climbing]]
    turned = -1 - turned
    for h in range(len(levels) - 1, -1, -1):
        moving = down = np.flatnonzero(turned >= h)
        while len(moving):
            same = levels[h].symbols[x[moving]] == levels[h].symbols[y[moving]]
            moving = moving[same]
            step = _steps(levels[h], h, x[moving], y[moving])
            x[moving] += step
            y[moving] += step
        if h:
            x[down], y[down] = levels[h - 1].first[x[down]], levels[h - 1].first[y[down]]
    return x - i


def _steps(level: Level, h: int, a: np.ndarray, b: np.ndarray) -> np.ndarray | int:
    """How far two places with equal symbols may go at once: to the end of the shorter block."""
    if h % 2 or level.above is None:
        return 1
    return np.minimum(level.first[level.above[a] + 1] - a, level.first[level.above[b] + 1] - b)


def _grid(starts: np.ndarray, sizes: np.ndarray, periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which a run of at least so many periods can be noticed, for texts of the given sizes."""
    most = sizes // periods
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    step = period * (periods - 1)
    counts = -((period - sizes[text]) // step)
    ends = np.append(0, np.cumsum(counts))
    at = 0
    while at < len(text):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + GRID_AT_ONCE, side="right")) - 1)
        n = counts[at:stop]
        number = np.arange(n.sum()) - np.repeat(ends[at:stop] - ends[at], n)
        yield np.repeat(starts[text[at:stop]], n) + number * np.repeat(step[at:stop], n), np.repeat(period[at:stop], n)
        at = stop


def find_runs(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, periods: int, least: int) -> np.ndarray:
    """(start, end, period) of all runs, sorted; text k is symbols[starts[k]:starts[k] + sizes[k]].

    Every text stands between two negative symbols, each of which occurs once.
    """
    levels = recompress(symbols)
    back, size = mirrored(levels), len(symbols)
    found = [np.zeros((0, 3), np.int64)]
    for i, period in _grid(starts, sizes, periods):
        likely = symbols[i] == symbols[i + period]
        i, period = i[likely], period[likely]
        j = i + period
        end = j + common_extensions(levels, i, j)
        start = i - common_extensions(back, size - i, size - j)
        long = end - start >= np.maximum(least, periods * period)
        found.append(np.unique(np.stack([start[long], end[long], period[long]], 1), axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # Multiples of a period show the same stretch again.
    shortest = np.ones(len(runs), bool)
    shortest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[shortest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _describe(texts: list[str | None], periods: int, least: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without repeats."""
    words = [WORD.findall(text or "") for text in texts]
    codes = defaultdict(itertools.count().__next__)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes + 1) - sizes
    symbols = np.zeros(int(sizes.sum()) + len(words) + 1, np.int64)
    symbols[np.append(0, starts + sizes)] = -1 - np.arange(len(words) + 1)
    for start, ws in zip(starts.tolist(), words):
        symbols[start:start + len(ws)] = list(map(codes.__getitem__, ws))
    runs = find_runs(symbols, starts, sizes, periods, least)

    depth = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 1], -1)
    kept = np.cumsum(depth) == 0
    collapsed = []
    for start, ws in zip(starts.tolist(), words):
        keep = kept[start:start + len(ws)]
        collapsed.append(" ".join(ws if keep.all() else [ws[k] for k in np.flatnonzero(keep).tolist()]))

    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    fields = [pa.array(runs[:, 0] - starts[text]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])]
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return (pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, fields=list(RUN))),
            pa.array(collapsed, pa.string()))


def mark_runs(docs: DataFrame, periods: int = 4, least: int = 6) -> DataFrame:
    """``docs`` with two more columns: runs, and collapsed, the text without their repeats.

    A run has at least ``periods`` (two or more) of its smallest period and at
    least ``least`` words, and no neighbouring word would continue it.  Words are
    what stands between spaces and the control characters 0x09 to 0x0D, compared
    letter by letter and numbered from 0; runs come by start, then period, and
    may overlap.  ``collapsed`` keeps the first period of each run and joins the
    words that are left by one space.  A null or empty text has no runs and
    collapses to an empty text.  Columns of these names are replaced, all others
    stay.  Every text is handled by itself, in memory in proportion to its length.
    """
    docs = docs.drop("runs", "collapsed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text", TEXT_AT_ONCE):
                runs, collapsed = _describe(part.column("text").to_pylist(), periods, least)
                yield part.append_column("runs", runs).append_column("collapsed", collapsed)
    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("runs", T._parse_datatype_string(RUN_DDL)),
                                              T.StructField("collapsed", T.StringType())]))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the text without repeats.

    The longest run is the one with most words (ties: the first start, then the
    smallest period); its columns are null where there is none.
    ``exponent_milli`` is how many thousandths of its period it holds.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return (mark_runs(docs.select("doc_id", "text")).select("doc_id", "runs", "collapsed", longest.alias("longest"))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    "longest.length", (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
