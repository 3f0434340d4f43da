"""Byte-pair encoding and decoding with a public word-level vocabulary.

Encoding speculates and verifies.  Each new word is first cut greedily into the
longest tokens of the vocabulary.  That cut is the right one exactly if every
adjacent pair of its tokens would also stay apart on its own, so all pairs of
all new words are tested together in numpy.  Only words with a failing pair are
merged step by step.  Runs of text between blanks that were seen before come
from a bounded cache.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from placelens import tables
from placelens.llm.words import by_bytes

CACHED_LETTERS = 4_000_000   # of the cached runs; about 100 MB of memory
NEVER = np.int64(1 << 40)


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe:
    """A vocabulary file (JSON of the tokenizers library, BPE model with a word-end suffix)."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = {b: letter for b, letter in enumerate(byte_letters())}
        # Splits runs with letters that are newer than this Python's Unicode tables.
        self.library = Tokenizer.from_str(text)

        size = max([*self.vocab.values(), *self.special.values()]) + 1
        self.tokens = [""] * size
        for token, i in [*self.vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        self.spelled = pa.array(self.tokens)
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            i, j, k = self.vocab[a], self.vocab[b], self.vocab[a + b]
            self.merges[i, j] = rank, k
            self.rank[k], self.left[k], self.right[k] = rank, i, j
        keys = np.array([i * size + j for i, j in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.array([r for r, _ in self.merges.values()], np.int64)[order], NEVER)
        self.longest: dict[str, int] = {}
        for token in self.vocab:
            n = len(token.removesuffix(self.end)) or len(token)
            self.longest[token[0]] = max(self.longest.get(token[0], 0), n)
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {"": 0}
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(2, np.int64)
        self.held = 0
        self.known: dict[str, list[int]] = {token: [i] for token, i in self.special.items()}

    # One word

    def _longest_tokens(self, word: str) -> list[int]:
        vocab, longest, end = self.vocab, self.longest, self.end
        out, at, size = [], 0, len(word)
        while at < size:
            stop = min(size, at + longest[word[at]])
            if stop == size:
                token = vocab.get(word[at:] + end)
                if token is not None:
                    out.append(token)
                    break
                stop -= 1
            while stop > at + 1 and word[at:stop] not in vocab:
                stop -= 1
            stop = max(stop, at + 1)
            out.append(vocab[word[at:stop]])
            at = stop
        return out

    def merge(self, word: str) -> list[int]:
        """Exact merging: always the earliest learned pair, the leftmost first."""
        ids = [self.vocab[c] for c in word[:-1]] + [self.vocab[word[-1] + self.end]]
        after = [*range(1, len(ids)), -1]
        before = list(range(-1, len(ids) - 1))
        heap = [(*self.merges[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        heap = [(rank, i, new, p) for rank, new, i, p in heap]
        heapq.heapify(heap)
        while heap:
            _, i, new, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (found := self.merges.get((ids[a], ids[b]))):
                    heapq.heappush(heap, (found[0], a, found[1], (ids[a], ids[b])))
        return [i for i in ids if i >= 0]

    # Many words

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of neighbouring tokens: would merging never have joined across their border?

        Undo the merges that formed both tokens, latest first.  At each step
        the two parts at the border must not have a merge that comes earlier
        than the one just undone (on a tie the leftmost merge wins).
        """
        good = np.ones(len(a), bool)
        a, b = a.astype(np.int64), b.astype(np.int64)
        limit = np.full(len(a), NEVER)
        live = np.arange(len(a))
        while len(live):
            keys = a * len(self.rank) + b
            at = np.searchsorted(self.pair_keys, keys)
            joined = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER) < limit
            good[live[joined]] = False
            ra, rb = self.rank[a], self.rank[b]
            go = ~joined & (np.maximum(ra, rb) >= 0)
            a, b, ra, rb, live = a[go], b[go], ra[go], rb[go], live[go]
            undo_right = rb >= ra
            limit = np.where(undo_right, rb + 1, ra)
            a, b = np.where(undo_right, a, self.right[a]), np.where(undo_right, self.left[b], b)
        return good

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word (in byte letters)."""
        guesses = [self._longest_tokens(w) for w in words]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter((t for g in guesses for t in g), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(flat[inner] * len(self.rank) + flat[inner + 1], return_inverse=True)
        apart = self.stay_apart(pairs // len(self.rank), pairs % len(self.rank))[where]
        for k in np.unique(owner[inner[~apart]]).tolist():
            guesses[k] = self.merge(words[k])
        return guesses

    def _words(self, run: str) -> list[str]:
        """The words of a run of text in byte letters; special tokens stand for themselves."""
        if "<|" in run:
            parts = self.specials.split(run)
            return [w for k, p in enumerate(parts) for w in ([p] if k % 2 else self._plain_words(p))]
        return self._plain_words(run)

    def _plain_words(self, run: str) -> list[str]:
        if not run.isascii() and "Cn" in map(unicodedata.category, run):
            spelled = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(run))
            return [w for w, _ in spelled]
        return [w.encode().decode("latin-1").translate(self.letters) for w in self.words.findall(normalize(run))]

    def _learn(self, runs: list[str]) -> None:
        words = [self._words(run) for run in runs]
        new = [w for w in dict.fromkeys(w for ws in words for w in ws) if w not in self.known]
        self.known.update(zip(new, self._encode_words(new)))
        lists = [[t for w in ws for t in self.known[w]] for ws in words]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        known = len(self.codes)
        self.codes.update(zip(runs, range(known, known + len(runs))))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))
        self.ids = np.append(self.ids, np.fromiter((t for ids in lists for t in ids), np.int32))
        self.held += sum(map(len, runs))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and the bounds of each text."""
        if self.held > CACHED_LETTERS:
            self._forget()
        runs, bounds = [], [0]
        for text in texts:
            runs += text.replace("\n", " ").split(" ")
            bounds.append(len(runs))
        new = [r for r in dict.fromkeys(runs) if r not in self.codes]
        if new:
            self._learn(new)
        codes = np.fromiter(map(self.codes.__getitem__, runs), np.int64, len(runs))
        begins, sizes = self.starts[codes], self.starts[codes + 1] - self.starts[codes]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], sizes)]
        return ids, ends[np.array(bounds)]


def normalize(text: str) -> str:
    """Composed Unicode in lower case, letter by letter (no special final sigma)."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


_LOADED: dict[str, WordBpe] = {}


def _loaded(text: str) -> WordBpe:
    """The vocabulary, parsed once per Python worker."""
    if text not in _LOADED:
        _LOADED.clear()
        _LOADED[text] = WordBpe(text)
    return _LOADED[text]


def read_vocabulary(path: str) -> str:
    """The content of a vocabulary file (a few MB, sent to every task)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(texts: pa.Array, bpe: WordBpe) -> pa.ListArray:
    """The token ids of each text (null is empty).

    Strings of special tokens in a text become those tokens; none are added.
    """
    flat, bounds = bpe.encode([t or "" for t in texts.to_pylist()])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))


def decode(ids: pa.ListArray, bpe: WordBpe) -> pa.Array:
    """The text that each list of token ids stands for: their tokens with one space between."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, bpe.spelled.take(ids.values)), " ")


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with two more columns: token_ids, and decoded, the text that they give back.

    ``vocabulary`` is the content of the vocabulary file.  Columns of these
    names are replaced, all others stay.  A null or empty text has no tokens and
    decodes to an empty text.
    """
    docs = docs.drop("token_ids", "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(vocabulary)
        for batch in batches:
            for part in by_bytes(batch, "text", 1 << 20):
                ids = encode(part.column("text"), bpe)
                yield part.append_column("token_ids", ids).append_column("decoded", decode(ids, bpe))
    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                                              T.StructField("decoded", T.StringType())]))


def encoded_documents(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Per document: number of tokens, and SHA-256 digests of its ids and of its decoded text."""
    docs = encode_documents(tables.load(spark, folder, "documents").select("doc_id", "text"),
                            read_vocabulary(vocabulary_path or default_vocabulary()))
    return docs.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
