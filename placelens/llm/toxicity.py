"""Toxicity scores from a small recurrent network that reads whole texts in overlapping windows.

A word enters the network as the sum of its own vector (if it was seen in
training) and the mean vector of its five-byte pieces, so inflected and unseen
forms are understood too.  Gated recurrent units read each window in both
directions, attention pools their states, and a text is as toxic as its worst
window.  Training and scoring both run in Arrow batches on the executors.
Training deals the labelled texts into parts, fits a copy of the network to each
part and goes on from the mean of the copies, so it learns from every one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelens import tables
from placelens.llm.words import PUNCTUATION, by_bytes, split_words
from placelens.session import cut_lineage

WINDOW, STRIDE = 32, 24          # words
STATE, INPUT = 8, 12             # sizes of a direction's state and of a word's vector
PIECE = 5                        # bytes of a piece of a word
PART_BYTES = 10 << 20            # labelled text that one task learns from, about
LEAST_SHARE = 0.01               # of the training texts in which a known word or piece occurs (2 at least)
STEPS, WORST_STEPS = 250, 60     # least number of steps over all windows, and over the worst ones in each of two rounds
BATCH, RATE = 128, 0.005
VALUES = 1024                    # parameters of a copy that travel as one row
BLOCK = 1 << 17                  # multiplications in one matrix product
FOLDS = 5                        # fold 0 is held out


class Windows(NamedTuple):
    """Windows of word numbers; number len(starts) stands for the padding."""

    words: np.ndarray      # (windows, WINDOW)
    owner: np.ndarray      # text of each window, ascending
    hashes: np.ndarray     # of each distinct word
    pieces: np.ndarray     # of all distinct words, end to end
    bounds: np.ndarray     # of each word's pieces


def cut_windows(column: pa.Array) -> Windows:
    """All overlapping windows of all texts; the last one of a text ends with it."""
    words = split_words(column, PUNCTUATION)
    hashes, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
    counts = np.diff(words.bounds)
    windows = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(counts)), windows)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    begin = np.minimum(turn * STRIDE, np.maximum(counts[owner] - WINDOW, 0))
    at = begin[:, None] + np.arange(WINDOW)
    inside = at < counts[owner][:, None]
    at = np.where(inside, at + words.bounds[:-1][owner][:, None], 0)
    table = np.where(inside, number[at] if len(number) else 0, len(hashes))
    return Windows(table, owner, hashes, *_pieces(words.data, words.starts[first], words.ends[first]))


def _pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's runs of PIECE bytes, with a mark before and after the word, as integers."""
    sizes = ends - starts
    counts = np.maximum(1, sizes + 2 - PIECE + 1)
    bounds = np.append(0, np.cumsum(counts))
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts) - 1
    starts, sizes = np.repeat(starts, counts), np.repeat(sizes, counts)
    codes = np.zeros(len(at), np.int64)
    for k in range(PIECE):
        inside = (at + k >= 0) & (at + k < sizes)
        letter = data[np.where(inside, starts + at + k, 0)].astype(np.int64) if len(data) else 0
        letter = np.where((letter >= 65) & (letter <= 90), letter + 32, letter)
        codes = codes * 256 + np.where(inside, letter, np.where(at + k < 0, 1, np.where(at + k == sizes, 2, 0)))
    return codes, bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _find(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in ``known`` (sorted), or len(known) if it is not there."""
    if not len(known):
        return np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, len(known))


def _sums(places: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows that belong to each place from 0 to size - 1."""
    out = np.zeros((size, rows.shape[1]), rows.dtype)
    order = np.argsort(places.astype(np.uint16) if size <= 1 << 16 else places, kind="stable")
    places = places[order]
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1])[:len(places)])
    if len(first):
        out[places[first]] = np.add.reduceat(rows[order], first, axis=0)
    return out


def _times(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """``rows @ matrix``, a block of rows at a time.

    For larger products numpy's linear algebra starts threads, which wait busily
    between calls, while Spark's tasks already use every core.
    """
    size = max(1, BLOCK // matrix.size)
    whole = len(rows) // size * size
    blocks = rows[:whole].reshape(-1, size, rows.shape[1]) @ matrix
    return np.concatenate([blocks.reshape(whole, matrix.shape[1]), rows[whole:] @ matrix])


def _crossed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b``, a block of rows at a time like :func:`_times`."""
    size = max(1, BLOCK // (a.shape[1] * b.shape[1]))
    whole = len(a) // size * size
    blocks = a[:whole].reshape(-1, size, a.shape[1]).transpose(0, 2, 1) @ b[:whole].reshape(-1, size, b.shape[1])
    return blocks.sum(0) + a[whole:].T @ b[whole:]


class Places(NamedTuple):
    """Where a network keeps the vectors of some words and of the pieces that it knows of them."""

    word: np.ndarray       # of each word
    piece: np.ndarray      # of all words' known pieces, end to end
    bounds: np.ndarray     # of each word's known pieces
    sizes: np.ndarray      # number of each word's pieces, known or not

    def of(self, words: np.ndarray) -> Places:
        """The places of the chosen words only."""
        sizes = self.bounds[words + 1] - self.bounds[words]
        bounds = np.append(0, np.cumsum(sizes))
        piece = self.piece[np.arange(bounds[-1]) + np.repeat(self.bounds[words] - bounds[:-1], sizes)]
        return Places(self.word[words], piece, bounds, self.sizes[words])


class Network:
    """Parameters and passes of the network; plain arrays, so it travels with the tasks."""

    def __init__(self, words: np.ndarray, pieces: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.known_words, self.known_pieces = words, pieces

        def some(*shape, scale):
            return (rng.standard_normal(shape) * scale).astype(np.float32)
        self.p = {"word": some(len(words) + 1, INPUT, scale=0.1), "piece": some(len(pieces) + 1, INPUT, scale=0.1),
                  "attend": some(2 * STATE, scale=0.3), "out": some(2 * STATE, scale=0.3),
                  "bias": np.zeros(1, np.float32)}
        for d in "fb":
            self.p |= {f"x{d}": some(INPUT, 3 * STATE, scale=0.4), f"h{d}": some(STATE, 3 * STATE, scale=0.3),
                       f"c{d}": np.zeros(3 * STATE, np.float32)}
        self.p["word"][-1] = self.p["piece"][-1] = 0

    def look_up(self, w: Windows) -> Places:
        """Where the vectors of each distinct word and of its known pieces stand."""
        piece = _find(self.known_pieces, w.pieces)
        known = piece < len(self.known_pieces)
        return Places(_find(self.known_words, w.hashes), piece[known], np.append(0, np.cumsum(known))[w.bounds],
                      np.diff(w.bounds))

    def vectors(self, at: Places) -> np.ndarray:
        """Vector of each word."""
        sums = np.zeros((len(at.word), INPUT), self.p["piece"].dtype)
        filled = at.bounds[1:] > at.bounds[:-1]
        if filled.any():
            sums[filled] = np.add.reduceat(self.p["piece"][at.piece], at.bounds[:-1][filled], axis=0)
        return self.p["word"][at.word] + sums / at.sizes[:, None].astype(np.float32)

    def _hidden(self) -> np.ndarray:
        """What both directions' states add to their gates, as one matrix: each direction reads its own state only."""
        both = np.zeros((3, 2, STATE, 2, STATE), self.p["hf"].dtype)
        for k, d in enumerate("fb"):
            both[:, k, :, k] = self.p[f"h{d}"].T.reshape(3, STATE, STATE)
        return both.reshape(6 * STATE, 2 * STATE)

    def _into(self, x: np.ndarray) -> list[np.ndarray]:
        """What each word adds to the gates of each direction, with a row of zeros for the padding."""
        return [np.vstack([_times(x, self.p[f"x{d}"]) + self.p[f"c{d}"], np.zeros((1, 3 * STATE), x.dtype)]) for d in "fb"]

    def _read(self, into: list[np.ndarray], table: np.ndarray, real: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States of both directions, (WINDOW, 2 * STATE, windows).

        Both are read in one loop: step t takes word t forwards and word t from the end backwards.
        """
        kind, count = into[0].dtype, len(table)
        gates = np.empty((WINDOW, 3, 2, STATE, count), kind)
        for k, turn in enumerate((1, -1)):
            gates[:, :, k] = np.take(into[k], table.T[::turn], axis=0).reshape(WINDOW, count, 3, STATE).transpose(0, 2, 3, 1)
        gates, hidden = gates.reshape(WINDOW, 6 * STATE, count), self._hidden()
        blank = ~real.T
        padded = blank.any(axis=1)
        h = np.zeros((2 * STATE, count), kind)
        states = np.empty((WINDOW, 2 * STATE, count), kind)
        for t in range(WINDOW):
            g, u = gates[t], hidden @ h
            zr = g[:4 * STATE] + u[:4 * STATE]
            np.exp(np.negative(zr, out=zr), out=zr)
            zr += 1
            np.reciprocal(zr, out=zr)
            z, r, u = zr[:2 * STATE], zr[2 * STATE:], u[4 * STATE:]
            n = r * u
            n += g[4 * STATE:]
            np.tanh(n, out=n)
            for half, at in ((z[:STATE], t), (z[STATE:], WINDOW - 1 - t)):
                if padded[at]:
                    np.copyto(half, 1, where=blank[at])   # a blank leaves the state as it is
            if trace is not None:
                trace.append((h, z, r, n, u))
            h = n + z * (h - n)
            states[t, :STATE], states[-1 - t, STATE:] = h[:STATE], h[STATE:]
        return states

    def _pool(self, states: np.ndarray, real: np.ndarray):
        score = np.where(real.T, self.p["attend"] @ states, -1e9)
        weight = np.exp(score - score.max(0))
        weight /= weight.sum(0)
        pooled = (weight[:, None] * states).sum(0)
        return weight, pooled, self.p["out"] @ pooled + self.p["bias"][0]

    def scores(self, w: Windows, at: Places | None = None, most: int = 256) -> np.ndarray:
        """The network's output for each window (above 0: toxic); ``at`` is what look_up gives for ``w``."""
        into = self._into(self.vectors(at or self.look_up(w)))
        out = [np.zeros(0, np.float32)]
        for k in range(0, len(w.words), most):
            table = w.words[k:k + most]
            real = table < len(w.hashes)
            out.append(self._pool(self._read(into, table, real), real)[2])
        return np.concatenate(out)

    def gradients(self, w: Windows, chosen: np.ndarray, target: np.ndarray,
                  at: Places | None = None) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss over the chosen windows; ``at`` as for :meth:`scores`."""
        words, table = np.unique(w.words[chosen], return_inverse=True)
        table = table.reshape(len(chosen), WINDOW)
        words = words[words < len(w.hashes)]
        real = table < len(words)
        at = (at or self.look_up(w)).of(words)
        x, trace = self.vectors(at), []
        states = self._read(self._into(x), table, real, trace)
        weight, pooled, out = self._pool(states, real)
        g = {}
        d_out = (_sigmoid(out) - target).astype(np.float32) / len(chosen)
        g["bias"], g["out"] = d_out.sum(keepdims=True), pooled @ d_out
        d_pooled = self.p["out"][:, None] * d_out
        d_weight = (states * d_pooled).sum(1)
        d_score = weight * (d_weight - (weight * d_weight).sum(0))
        g["attend"] = (states @ d_score[:, :, None]).sum((0, 2))
        d_states = weight[:, None] * d_pooled + d_score[:, None] * self.p["attend"][:, None]
        d_states[:, STATE:] = d_states[::-1, STATE:].copy()   # in the order in which the steps read
        d_h, back = np.zeros((2 * STATE, len(chosen)), x.dtype), self._hidden().T
        d_gates = np.empty((WINDOW, 6 * STATE, len(chosen)), x.dtype)
        d_hidden = np.empty_like(d_gates)
        for t in reversed(range(WINDOW)):
            h, z, r, n, u = trace[t]
            d_h += d_states[t]
            rest = d_h * (1 - z)
            d_n = rest * (1 - n * n)
            gates, hidden = d_gates[t], d_hidden[t]
            np.multiply(rest * z, h - n, out=gates[:2 * STATE])
            np.multiply(d_n * u, r * (1 - r), out=gates[2 * STATE:4 * STATE])
            gates[4 * STATE:] = d_n
            hidden[:4 * STATE] = gates[:4 * STATE]
            np.multiply(d_n, r, out=hidden[4 * STATE:])
            d_h = d_h * z + back @ hidden
        before = np.stack([h for h, *_ in trace])
        d_both = (before @ d_hidden.transpose(0, 2, 1)).sum(0).reshape(2, STATE, 3, 2, STATE)
        d_gates = d_gates.reshape(WINDOW, 3, 2, STATE, len(chosen)).transpose(2, 0, 4, 1, 3)
        d_gates = np.stack([d_gates[0], d_gates[1, ::-1]], axis=2)
        d_into = _sums(table.T.ravel(), d_gates.reshape(-1, 6 * STATE), len(words) + 1)[:len(words)]
        d_x = 0
        for k, d in enumerate("fb"):
            own = d_into[:, 3 * STATE * k:3 * STATE * (k + 1)]
            g[f"h{d}"] = d_both[k, :, :, k].reshape(STATE, 3 * STATE)
            g[f"x{d}"], g[f"c{d}"] = _crossed(x, own), own.sum(0)
            d_x = d_x + _times(own, self.p[f"x{d}"].T)
        g["word"] = _sums(at.word, d_x, len(self.p["word"]))
        shares = np.repeat(d_x / at.sizes[:, None].astype(np.float32), np.diff(at.bounds), axis=0)
        g["piece"] = _sums(at.piece, shares, len(self.p["piece"]))
        g["word"][-1] = g["piece"][-1] = 0
        return g


def _texts_with(values: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, and in how many different texts each occurs."""
    found, number = np.unique(values, return_inverse=True)
    pairs = np.unique(number * (owners.max(initial=0) + 1) + owners) // (owners.max(initial=0) + 1)
    return found, np.bincount(pairs, minlength=len(found))


def count_texts(w: Windows) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """The words and the pieces of words, each with the number of texts that hold it."""
    texts = w.owner.max(initial=0) + 1
    row, column = np.nonzero(w.words < len(w.hashes))
    pairs = np.unique(w.words[row, column] * texts + w.owner[row])
    used, owners = pairs // texts, pairs % texts
    spans = np.diff(w.bounds)[used]
    ends = np.append(0, np.cumsum(spans))
    pieces = w.pieces[np.arange(ends[-1]) + np.repeat(w.bounds[used] - ends[:-1], spans)]
    return _texts_with(w.hashes[used].view(np.int64), owners), _texts_with(pieces, np.repeat(owners, spans))


def learn(net: Network, w: Windows, labels: np.ndarray, steps: int, worst: bool, seed: int = 7) -> None:
    """Fit the network further to texts with a label each (1: toxic), in ``steps`` steps at least.

    The label belongs to a text, not to a window.  Learning from every window
    with its text's label finds the words that clean texts never use; with
    ``worst``, only each text's worst window counts, beside as many clean ones.
    Every text takes part, however many steps that needs.  The result is the mean
    over the second half of the steps, which single odd texts move less.
    """
    rng, step, kept, at = np.random.default_rng(seed), 0, 0, net.look_up(w)
    steady = {k: np.zeros_like(v) for k, v in net.p.items()}
    mean = {k: np.zeros_like(v) for k, v in net.p.items()}
    square = {k: np.zeros_like(v) for k, v in net.p.items()}
    while len(w.words) and (step == 0 or step < steps):
        chosen = np.arange(len(w.words))
        if worst:
            order = np.lexsort((net.scores(w, at), w.owner))
            chosen = order[np.append(w.owner[order][1:] != w.owner[order][:-1], True)]
            chosen = np.concatenate([chosen, rng.permutation(np.flatnonzero(labels[w.owner] == 0))[:len(chosen)]])
        rng.shuffle(chosen)
        for k in range(0, len(chosen), BATCH):
            batch = chosen[k:k + BATCH]
            step += 1
            for name, g in net.gradients(w, batch, labels[w.owner[batch]], at).items():
                mean[name] *= 0.9
                mean[name] += 0.1 * g
                square[name] *= 0.99
                square[name] += np.square(g, out=g) * 0.01
                size = np.sqrt(square[name] / (1 - 0.99 ** step))
                size += 1e-6
                net.p[name] -= np.divide(mean[name], size, out=size) * (RATE / (1 - 0.9 ** step))
            if step > max(steps, -(-len(chosen) // BATCH)) / 2:
                kept += 1
                for name, value in net.p.items():
                    steady[name] += value
    if kept:
        net.p = {name: value / np.float32(kept) for name, value in steady.items()}


def calibrate(net: Network, out: np.ndarray, labels: np.ndarray, texts: np.ndarray) -> None:
    """Move the network's zero to where it parts clean and toxic texts best.

    ``out`` are different worst outputs of texts, ``texts`` the number of texts
    with that output and label.  A long text has many windows, and its worst one
    counts, so training on single windows leaves the zero too low.  The zero makes
    the mean scores of toxic and of clean texts differ most; this depends less on
    a few odd texts than the plain number of errors.
    """
    weight = [texts * (labels == k) for k in (0, 1)]
    if all(w.sum() for w in weight):
        cuts = np.linspace(out.min(), out.max(), 1000)
        gain = [np.average(_sigmoid(out - cut), weights=weight[1]) - np.average(_sigmoid(out - cut), weights=weight[0])
                for cut in cuts]
        net.p["bias"] -= np.float32(cuts[np.argmax(gain)])


def worst_outputs(w: Windows, texts: int, net: Network) -> np.ndarray:
    """The highest output among each text's windows; minus infinity for a text without words."""
    out = np.full(texts, -np.inf)
    np.maximum.at(out, w.owner, net.scores(w))
    return out


def worst_windows(column: pa.Array, net: Network) -> np.ndarray:
    """Each text's score from 0 to 1: that of its worst window, 0 for a text without words."""
    out = worst_outputs(cut_windows(column), len(column), net)
    return np.where(np.isfinite(out), _sigmoid(out), 0.0)


def fold(doc_id: Column | str) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo FOLDS (null ids: fold 0)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS, F.lit(0))


def labelled_outputs(texts: DataFrame, net: Network) -> DataFrame:
    """(toxic, output): the label and the worst output of each whole text, computed where the texts are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text", 1 << 20):
                out = worst_outputs(cut_windows(part.column("text")), part.num_rows, net)
                yield pa.record_batch([part.column("toxic"), pa.array(out, pa.float64())], ["toxic", "output"])
    return texts.select(F.col("toxic").cast("int"), "text").mapInArrow(run, "toxic int, output double")


def _vocabulary(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The words and the pieces that occur in LEAST_SHARE of the texts, sorted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text", 1 << 20):
                for piece, (values, counts) in enumerate(count_texts(cut_windows(part.column("text")))):
                    yield pa.record_batch([pa.array(np.full(len(values), piece, np.int32)), pa.array(values),
                                           pa.array(counts.astype(np.int64))], ["piece", "value", "texts"])
    common = (texts.select("text").mapInArrow(run, "piece int, value long, texts long")
              .groupBy("piece", "value").agg(F.sum("texts").alias("texts"))
              .where(F.col("texts") >= max(2, LEAST_SHARE * texts.count())).toArrow())
    piece, value = (common.column(name).to_numpy() for name in ("piece", "value"))
    return np.sort(value[piece == 0].view(np.uint64)), np.sort(value[piece == 1])


def _learn_apart(texts: DataFrame, net: Network, steps: int, worst: bool = False, seed: int = 7) -> None:
    """Let each partition fit a copy of the network to its texts, then take the mean of the copies.

    A copy weighs as much as the texts it learned from.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if batches:
            rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
            learn(net, cut_windows(rows.column("text")), rows.column("toxic").to_numpy().astype(np.float32),
                  steps, worst, seed)
            values = np.concatenate([v.ravel() for v in net.p.values()])
            blocks = [values[k:k + VALUES] for k in range(0, len(values), VALUES)]
            yield pa.record_batch([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.list_(pa.float32())),
                                   pa.array([rows.num_rows] * len(blocks))], ["block", "values", "texts"])

    def mean(copies: pa.Table) -> pa.Table:
        texts = copies.column("texts").to_numpy().astype(np.float64)
        values = copies.column("values").combine_chunks().flatten().to_numpy().reshape(len(texts), -1)
        return pa.table({"block": copies.column("block")[:1],
                         "values": pa.array([(texts @ values / texts.sum()).astype(np.float32)], pa.list_(pa.float32()))})
    found = (texts.select("toxic", "text").mapInArrow(run, "block int, values array<float>, texts long")
             .groupBy("block").applyInArrow(mean, "block int, values array<float>").toArrow().sort_by("block"))
    values, at = found.column("values").combine_chunks().flatten().to_numpy(), 0
    if len(values):
        for name, old in net.p.items():
            net.p[name] = values[at:at + old.size].reshape(old.shape).copy()
            at += old.size


def deal_out(texts: DataFrame, known: DataFrame, parts: int) -> DataFrame:
    """The texts with their labels in ``parts`` partitions, by a hash of the id.

    Both tables are dealt out as the join needs them, so each text moves once.  A
    join has at least as many partitions as the session sets for a shuffle; they
    are put together afterwards, which moves nothing.
    """
    least = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = parts * -(-least // parts)
    return (texts.repartition(pieces, "doc_id").join(known.repartition(pieces, "doc_id"), "doc_id").coalesce(parts)
            .sortWithinPartitions(F.xxhash64("doc_id"), "text", "toxic"))


def fit(docs: DataFrame, labels: DataFrame, part_bytes: int = PART_BYTES) -> Network:
    """Train on every labelled text outside fold 0, whatever its length.

    A quarter of the texts, by a hash of the id, does not train the network but
    sets the zero of its output.  The others are dealt into parts of about
    ``part_bytes``.  The first part starts the network, since copies that start
    from random numbers have no useful mean; then all parts take it further.
    Without any labelled text the network stays untrained.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & (fold("doc_id") != 0)).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    texts = docs.select("doc_id", "text").where((F.octet_length("text") > 0) & (fold("doc_id") != 0))
    # Only sizes travel here, not texts.
    size = (texts.select("doc_id", F.octet_length("text").cast("long").alias("size")).join(known, "doc_id")
            .agg(F.sum("size")).first()[0] or 0)
    parts = -(-size // part_bytes) or 1
    texts = cut_lineage(deal_out(texts, known, parts))
    sets_zero = F.pmod(F.xxhash64("doc_id", F.lit("zero")), F.lit(4)) == 3
    learned = texts.where(~sets_zero)

    net = Network(*_vocabulary(learned))
    first = F.spark_partition_id() == 0
    _learn_apart(learned.where(first), net, STEPS)
    if parts > 1:
        _learn_apart(learned.where(~first), net, 1)
    for seed in (1, 2):
        _learn_apart(learned, net, WORST_STEPS, worst=True, seed=seed)

    # Outputs that differ by less than a thousandth count as equal, so few rows reach the driver.
    outputs = (labelled_outputs(texts.where(sets_zero), net).where(F.col("output") > float("-inf"))
               .groupBy("toxic", F.round("output", 3).alias("output")).count().toArrow())
    calibrate(net, *(outputs.column(name).to_numpy() for name in ("output", "toxic", "count")))
    return net


def score(docs: DataFrame, net: Network, column: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity of each whole text (0 to 1) in a new column.

    A null or empty text scores 0.  A column of that name is replaced; all
    others stay as they are.
    """
    docs = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text", 1 << 20):
                yield part.append_column(column, pa.array(worst_windows(part.column("text"), net), pa.float64()))
    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(column, T.DoubleType())]))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; learns from the folder's labels outside the held-out fold."""
    docs = tables.load(spark, folder, "documents").select("doc_id", "text")
    found = score(docs, fit(docs, tables.load(spark, folder, "labels")), "score")
    return found.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))
