"""Text quality by co-training: two classifiers that see different things teach each other.

One view is the text itself (symbols, capitals, repetition, vocabulary); the
other is the page's metadata (source, language, length).  Each is a logistic
regression.  Over several rounds, each view labels the documents that it is
most sure of for the other.  In the end both views are calibrated on labelled
documents that trained neither, and their combination scores every document.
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
from placelens.llm.logistic import fit_logistic, predict, sigmoid
from placelens.llm.words import PUNCTUATION, by_bytes, distinct, split_words

LABELLED, UNLABELLED = 4000, 8000   # documents learned from at most
ROUNDS = 4
TAUGHT = 0.05                       # share of the unlabelled documents that a view labels per round and class
PSEUDO_WEIGHT = 0.3                 # of a document labelled by the other view
BUCKETS = 32                        # for sources and for languages

TEXT_FEATURES = 12
FEATURES = TEXT_FEATURES + 2 + 2 * BUCKETS


def text_view(column: pa.Array) -> np.ndarray:
    """Features of each whole text; all zero but the last for a text without words."""
    w = split_words(column, PUNCTUATION)
    kinds = np.zeros((5, 256))
    for k, test in enumerate((str.isupper, str.islower, str.isdigit, str.isspace)):
        kinds[k, :128] = [test(chr(b)) for b in range(128)]
    kinds[4, :128] = [not chr(b).isalnum() and not chr(b).isspace() and chr(b) not in ".,;:'\"-()" for b in range(128)]
    out = np.zeros((len(column), TEXT_FEATURES))
    for i in range(len(column)):
        data = w.data[w.offsets[i]:w.offsets[i + 1]]
        words = w.hashes[w.bounds[i]:w.bounds[i + 1]]
        if not len(words):
            out[i, -1] = 1
            continue
        upper, lower, digit, space, symbol = kinds @ np.bincount(data, minlength=256) / len(data)
        pairs = words[:-1] * np.uint64(3) + words[1:]
        breaks = np.flatnonzero(data == 10)
        lines = np.diff(np.concatenate([[-1], breaks, [len(data)]]))
        sizes = w.ends[w.bounds[i]:w.bounds[i + 1]] - w.starts[w.bounds[i]:w.bounds[i + 1]]
        out[i, :-1] = (np.sqrt(symbol), upper / (upper + lower + 1e-9), np.sqrt(digit), space,
                       len(distinct(words)) / len(words), len(distinct(pairs)) / max(len(pairs), 1),
                       np.log(len(words)) / 10, min(sizes.mean(), 30) / 10, len(distinct(lines)) / len(lines),
                       np.log1p(len(lines)) / 10, symbol > 0.05)
    return out


def metadata_view(n_chars: pa.Array, lang: pa.Array, source: pa.Array) -> np.ndarray:
    """Length, and language and source as hashed indicators; nulls have none."""
    sizes = np.array([x or 0 for x in n_chars.to_pylist()], float)
    out = np.zeros((len(sizes), 2 + 2 * BUCKETS))
    out[:, 0] = np.log1p(np.maximum(sizes, 0)) / 10
    out[:, 1] = sizes < 100
    for k, names in enumerate((lang, source)):
        hashes = split_words(names.cast(pa.string()))
        for i, (a, b) in enumerate(zip(hashes.bounds, hashes.bounds[1:])):
            if b > a:
                out[i, 2 + k * BUCKETS + int(hashes.hashes[a] % np.uint64(BUCKETS))] = 1
    return out


def views(part: pa.RecordBatch) -> np.ndarray:
    return np.hstack([text_view(part.column("text")),
                      metadata_view(part.column("n_chars"), part.column("lang"), part.column("source"))])


class Model(NamedTuple):
    text: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray    # weights of the two views' outputs


def _both(x: np.ndarray, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
    return np.column_stack([predict(x[:, :TEXT_FEATURES], text), predict(x[:, TEXT_FEATURES:], metadata)])


def co_train(known: np.ndarray, labels: np.ndarray, unknown: np.ndarray) -> Model:
    """Train both views; every third labelled document only calibrates their combination."""
    held = np.arange(len(labels)) % 3 == 2
    x, y = known[~held], labels[~held]
    cuts = (slice(0, TEXT_FEATURES), slice(TEXT_FEATURES, FEATURES))
    given = [np.full(len(unknown), -1), np.full(len(unknown), -1)]   # labels that each view was taught
    fitted = [np.zeros(TEXT_FEATURES + 1), np.zeros(FEATURES - TEXT_FEATURES + 1)]
    for turn in range(ROUNDS + 1 if len(set(y.tolist())) == 2 else 0):
        for view, cut in enumerate(cuts):
            taught = given[view] >= 0
            fitted[view] = fit_logistic(
                np.vstack([x[:, cut], unknown[taught][:, cut]]), np.append(y, given[view][taught]),
                np.append(np.ones(len(y)), np.full(taught.sum(), PSEUDO_WEIGHT)), ridge=1e-4)
        for view, cut in enumerate(cuts if turn < ROUNDS else ()):
            p = sigmoid(predict(unknown[:, cut], fitted[view]))
            count, order = int(TAUGHT * len(p)), np.argsort(p)
            other = given[1 - view]
            for label, surest in ((0, order[:count]), (1, order[len(p) - count:])):
                sure = surest[(p[surest] > 0.95) if label else (p[surest] < 0.05)]
                other[sure[other[sure] < 0]] = label
    combined = np.array([1.0, 0.0, 0.0])
    if len(set(labels[held].tolist())) == 2:
        combined = fit_logistic(_both(known[held], *fitted), labels[held], ridge=1e-3)
    return Model(*fitted, combined)


def _features(docs: DataFrame, extra: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                rows = part.select(extra)
                yield rows.append_column("x", pa.array(list(views(part)), pa.list_(pa.float64())))
    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in extra),
                                              T.StructField("x", T.ArrayType(T.DoubleType()))]))


def fit(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, unlabelled: int = UNLABELLED) -> Model:
    """Co-train on at most so many labelled and unlabelled documents, taken in the order of a hash of their id."""
    marked = docs.join(labels.select("doc_id", "quality").dropDuplicates(["doc_id"]), "doc_id", "left")
    ids = marked.select("doc_id", "quality")
    first = [ids.where(test).orderBy(F.xxhash64("doc_id")).limit(count).select("doc_id", "quality")
             for test, count in (("quality in (0, 1)", labelled), ("quality is null", unlabelled))]
    sample = docs.join(F.broadcast(first[0].unionByName(first[1]).dropDuplicates(["doc_id"])), "doc_id")
    rows = _features(sample, ["doc_id", "quality"]).toPandas().sort_values("doc_id")
    x = np.array(rows["x"].tolist()).reshape(-1, FEATURES)
    known = rows["quality"].notna().to_numpy()
    return co_train(x[known], rows["quality"][known].to_numpy(float), x[~known])


def score(docs: DataFrame, model: Model, column: str = "quality_score") -> DataFrame:
    """``docs`` (text, n_chars, lang, source and others) with the probability of good quality in a new column.

    Nulls in any column count as missing, a text without words has features of
    its own, and a column of that name is replaced.
    """
    docs = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                value = sigmoid(predict(_both(views(part), model.text, model.metadata), model.combined))
                yield part.append_column(column, pa.array(value, pa.float64()))
    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(column, T.DoubleType())]))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, score, predicted): the quality of every document; 1 is good."""
    docs = tables.load(spark, folder, "documents")
    found = score(docs, fit(docs, tables.load(spark, folder, "labels")), "score")
    return found.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
