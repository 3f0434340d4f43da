"""Licence statements in texts: a trained paragraph classifier whose findings are confirmed by templates.

Paragraphs are scored by a multinomial logistic regression on hashed word
pairs and single words.  Its classes are licence families, statements of an
unknown licence, and other text.  A finding counts only if the paragraph also
holds most of the words of one of the family's templates; a licence statement
without such a template, or with a low calibrated probability, is "unknown".
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelens import tables
from placelens.llm.words import PUNCTUATION, by_bytes, distinct, mix, split_words

# Usual wordings of licence notices by family.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", "Released under the BSD License", "licensed under a BSD-style license"],
    "cc": ["Licensed under CC BY-NC 4.0", "Licensed under CC BY-SA 4.0", "Licensed under CC BY 4.0",
           "This work is licensed under a Creative Commons Attribution License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"],
    "mit": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a "
            "copy of this software and associated documentation files", "Licensed under the MIT license"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "unknown": ["All rights reserved. No part may be reproduced without written permission",
                "Licensed under the terms of the agreement with the publisher", "Released under a proprietary license",
                "Use of this work is subject to the license terms of its owner"],
}
FAMILIES = [*TEMPLATES, "none"]
BUCKETS = 1 << 15
WINDOW, STRIDE = 40, 20        # words of a piece; long paragraphs are read in overlapping pieces
LEARNED_TEXTS = 400            # documents that show the classifier other text, at most
BLANKS = np.frombuffer(b" \t\n\v\f\r", np.uint8)
CONFIRMED, CERTAIN = 0.75, 0.6 # least share of a template's words, least probability


class Model(NamedTuple):
    weights: np.ndarray        # (BUCKETS, classes)
    bias: np.ndarray
    temperature: float
    templates: list[list[np.ndarray]]


def pieces(column: pa.Array):
    """Cut texts into paragraphs and single lines, and long ones into overlapping pieces of words.

    Paragraphs end at blank lines, so a notice that is wrapped over several
    lines lies in one; its lines are pieces too, for short notices among other lines.
    Gives the words, and each piece's text, first and last word.
    """
    w = split_words(column, PUNCTUATION)
    lines = np.flatnonzero(w.data == 10)
    # A line is blank if there is nothing but white space since the line break before.
    filled = np.append(0, np.cumsum(~np.isin(w.data, BLANKS)))[lines]
    blank = lines[1:][filled[1:] == filled[:-1]]
    spans = []
    for breaks in (lines, blank):
        cuts = np.searchsorted(w.starts, np.concatenate([breaks, w.offsets]))
        cuts = np.unique(np.concatenate([cuts, [0, len(w.starts)]]))
        spans.append(np.column_stack([cuts[:-1], cuts[1:]]))
    begins, ends = np.unique(np.concatenate(spans), axis=0).T
    count = 1 + np.maximum(0, -(-(ends - begins - WINDOW) // STRIDE))
    which = np.repeat(np.arange(len(begins)), count)
    turn = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    first = begins[which] + turn * STRIDE
    last = np.minimum(first + WINDOW, ends[which])
    text = np.searchsorted(w.bounds, first, side="right") - 1
    return w, text, first, last


def _grams(words: np.ndarray) -> np.ndarray:
    """Buckets of each word and of the pair that it begins, (words, 2)."""
    after = np.append(words[1:], np.uint64(0))
    return np.column_stack([words % np.uint64(BUCKETS), mix(words * np.uint64(3) + after) % np.uint64(BUCKETS)]).astype(int)


def _outputs(words: np.ndarray, first: np.ndarray, last: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Class scores of each piece: the mean weight of its words and pairs, by running sums."""
    grams = _grams(words)
    sums = np.zeros((len(words) + 1, weights.shape[1]))
    np.cumsum(weights[grams[:, 0]] + weights[grams[:, 1]], axis=0, out=sums[1:])
    return (sums[last] - sums[first]) / np.sqrt(np.maximum(last - first, 1))[:, None] + bias


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _word_set(text: str) -> np.ndarray:
    return distinct(split_words(pa.array([text]), PUNCTUATION).hashes)


def _held(template: np.ndarray, words: np.ndarray) -> float:
    """The share of a template's words that are among ``words``."""
    return len(np.intersect1d(template, words, assume_unique=True)) / len(template)


def train(texts: list[str], seed: int = 5) -> Model:
    """Learn from the templates, whole and within other text, and from ``texts`` as other text."""
    rng = random.Random(seed)
    sets = [[_word_set(t) for t in TEMPLATES.get(f, [])] for f in FAMILIES]
    # Paragraphs without a notice, and their lines: a line of a wrapped notice is no other text.
    paragraphs = [x for text in texts for x in re.split(r"\n[ \t\v\f\r]*\n", text)
                  if all(_held(t, _word_set(x)) < CONFIRMED for ts in sets for t in ts)]
    other = [x for x in dict.fromkeys(y for p in paragraphs for y in [p, *p.split("\n")]) if x.strip()]
    other = other or ["plain text of no licence"]
    samples = [(rng.choice(other), "none") for _ in range(3000)]
    for family, templates in TEMPLATES.items():
        for _ in range(300):
            words, around = rng.choice(templates).split(), rng.choice(other).split()[:rng.choice([0, 0, 8, 25])]
            cut = rng.randrange(len(around) + 1)
            drop = rng.randrange(len(words)) if len(words) > 6 and rng.random() < 0.3 else len(words)
            samples.append((" ".join([*around[:cut], *words[:drop], *words[drop + 1:], *around[cut:]]), family))
    rng.shuffle(samples)
    w = split_words(pa.array([s.replace("\n", " ") for s, _ in samples]), PUNCTUATION)
    grams, target = _grams(w.hashes), np.eye(len(FAMILIES))[[FAMILIES.index(f) for _, f in samples]]
    weights, bias = np.zeros((BUCKETS, len(FAMILIES))), np.zeros(len(FAMILIES))
    held = len(samples) * 4 // 5
    squares = np.full((BUCKETS, 1), 1e-3)
    for _ in range(6):
        for k in range(0, held, 64):
            spans = list(zip(w.bounds[k:k + 64], w.bounds[k + 1:k + 65]))[:held - k]
            at = np.concatenate([grams[a:b] for a, b in spans])
            owner = np.repeat(np.arange(len(spans)), [b - a for a, b in spans])
            scale = 1 / np.sqrt(np.maximum([b - a for a, b in spans], 1))
            x = np.zeros((len(spans), len(FAMILIES)))
            np.add.at(x, owner, weights[at[:, 0]] + weights[at[:, 1]])
            wrong = _softmax(x * scale[:, None] + bias) - target[k:k + len(spans)]
            push = (wrong * scale[:, None])[owner]
            for column in at.T:
                np.add.at(squares, column, (push ** 2).sum(1, keepdims=True))
                np.add.at(weights, column, -0.3 * push / np.sqrt(squares[column]))
            bias -= 0.02 * wrong.sum(0)
    out = _outputs(w.hashes, w.bounds[held:-1], w.bounds[held + 1:], weights, bias)
    truth = target[held:].argmax(1)
    loss = {t: -np.log(_softmax(out / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in (0.5, 0.7, 1, 1.5, 2, 3)}
    return Model(weights, bias, min(loss, key=loss.get), sets)


def find_licences(column: pa.Array, model: Model) -> list[list[dict]]:
    """The licence statements of each text: the surest piece of each family, in order of place."""
    found: list[dict[str, dict]] = [{} for _ in range(len(column))]
    w, text, first, last = pieces(column)
    if not len(w.hashes):
        return [[] for _ in found]
    p = _softmax(_outputs(w.hashes, first, last, model.weights, model.bias) / model.temperature)
    confirmed, unknown = [], []
    for k in np.flatnonzero(p.argmax(1) != len(FAMILIES) - 1).tolist():
        words = distinct(w.hashes[first[k]:last[k]])
        family = int(p[k].argmax())
        match = max(_held(t, words) for t in model.templates[family])
        if match >= CONFIRMED and p[k, family] >= CERTAIN and FAMILIES[family] != "unknown":
            confirmed.append((k, FAMILIES[family], float(p[k, family]), match))
        elif 1 - p[k, -1] >= CERTAIN and match >= CONFIRMED / 2:
            # Not confirmed, but the piece reads like a licence.
            unknown.append((k, "unknown", float(p[k, family]), match))
    # A piece that shares words with a confirmed one shows a part of the same statement.
    taken = np.zeros(len(w.hashes) + 1, int)
    for k, *_ in confirmed:
        taken[first[k]:last[k]] = 1
    taken = np.append(0, np.cumsum(taken))
    unknown = [x for x in unknown if taken[first[x[0]]] == taken[last[x[0]]]]
    for k, name, probability, match in confirmed + unknown:
        into = found[int(text[k])]
        if name not in into or into[name]["probability"] < probability:
            into[name] = {"family": name, "probability": probability, "template_match": match,
                          "first_word": int(first[k] - w.bounds[text[k]])}
    return [sorted(f.values(), key=lambda x: (x["first_word"], x["family"])) for f in found]


LICENCES = T.ArrayType(T.StructType([
    T.StructField("family", T.StringType()), T.StructField("probability", T.DoubleType()),
    T.StructField("template_match", T.DoubleType()), T.StructField("first_word", T.LongType())]))


def mark_licences(docs: DataFrame, model: Model, column: str = "licences") -> DataFrame:
    """``docs`` with the licence statements of each whole text in a new array column.

    Null or empty texts have none.  A column of that name is replaced, all others stay.
    """
    docs = docs.drop(column)
    kind = pa.list_(pa.struct([("family", pa.string()), ("probability", pa.float64()),
                               ("template_match", pa.float64()), ("first_word", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text", 1 << 20):
                yield part.append_column(column, pa.array(find_licences(part.column("text"), model), kind))
    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(column, LICENCES)]))


def fit(docs: DataFrame, most: int = LEARNED_TEXTS) -> Model:
    """Train with at most ``most`` texts (of up to 4000 bytes) that name no licence as examples of other text."""
    plain = (docs.where("octet_length(text) <= 4000 and not lower(text) rlike 'licen[cs]e|copyright|permission'")
             .select("text", F.xxhash64("text").alias("place")))
    chosen = plain.select("place").distinct().orderBy("place").limit(most)
    return train([r["text"] for r in plain.join(F.broadcast(chosen), "place").select("text").distinct().collect()])


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, family, probability, template_match, first_word): a row per licence family that a document states."""
    docs = tables.load(spark, folder, "documents").select("doc_id", "text")
    marked = mark_licences(docs, fit(docs))
    return marked.select("doc_id", F.explode("licences").alias("l")).select("doc_id", "l.*")
