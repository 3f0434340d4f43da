"""Token alignment equals comparing every pair of tokens, with counts over all texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from placelens import tables
from placelens.llm import token_alignment as ta
from placelens.llm.bpe import byte_letters
from placelens.llm.byte_bpe import load_ranks


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/piece_bpe_32k.model", "rb") as f:
        return load_ranks(f"{folder}/byte_bpe_50k.tiktoken"), f.read()


def plain_spans(text, letters, spelled_b):
    """(id, first byte, end) of the tokens of both sides, by the libraries' own spelling of each token."""
    folder = os.environ["TOKENIZER_DIR"]
    a = plain_spans.__dict__.setdefault("a", Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = plain_spans.__dict__.setdefault("b", sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model"))
    out = []
    for ids, spell in ((a.encode(" " + text, add_special_tokens=False).ids,
                        lambda i: bytes(letters[c] for c in a.id_to_token(i))),
                       (b.encode(text), lambda i: spelled_b[i])):
        at, spans = 0, []
        for i in ids:
            spans.append((i, at, at + len(spell(i))))
            at = spans[-1][2]
        if b"".join(spell(i) for i in ids) != b" " + text.encode():
            return [], []
        out.append(spans)
    return out


def plain_alignment(texts, spelled_b):
    letters = {c: byte for byte, c in enumerate(byte_letters())}
    rows, counts = [], Counter()
    for text in texts:
        a, b = plain_spans(text, letters, spelled_b) if text else ([], [])
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        counts.update(links)
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [(",".join(str(i) for i, _, e in a if s < e <= stop), ",".join(str(i) for i, _, e in b if s < e <= stop))
                  for s, stop in zip([0, *ends], ends)]
        rows.append((len(a), len(b), len(groups), links, ";".join(map("|".join, groups))))
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(most.get(j, 0), n)
    return [(n_a, n_b, n_groups, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
             groups and hashlib.sha256(groups.encode()).hexdigest()) for n_a, n_b, n_groups, links, groups in rows]


ODD = [None, "", " ", "a", "Thé ünïcode 😀😀 <|endoftext|> </s> <0x41>", "x\r\n\n\t y", "has ▁ inside", "\x00\x01",
       "repeated repeated repeated", "repeated repeated repeated", "ﬁne ½ Å 漢字かな", "a" * 300]


def test_small_and_odd_texts(spark, vocabularies, sf0001):
    texts = ODD + [r.text[:400] for r in tables.load(spark, sf0001, "documents").where("text <> ''").limit(40).collect()]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, row string, links int")
    got = [tuple(r)[1:] for r in ta.score_links(docs, *vocabularies).orderBy("doc_id").collect()]
    assert got == plain_alignment(texts, ta.Aligner(*vocabularies).spelled)


def test_galloping_places():
    rng = np.random.default_rng(3)
    sizes = [0, 1, 700, 3, 0, 5000, 64, 65]
    total = np.cumsum([10 * n + 10 for n in sizes])
    short, long = [], []
    for n, end in zip(sizes, total):
        start = end - 10 * n - 9
        short.append(np.append(np.sort(rng.choice(np.arange(start, end), n, replace=False)), end)[:n + 1])
        long.append(np.append(np.sort(rng.choice(np.arange(start, end), min(3 * n, 10 * n), replace=False)), end))
    counts = np.array(list(map(len, short)))
    begins, starts = np.cumsum(counts) - counts, np.append(0, np.cumsum(list(map(len, long))))[:-1]
    short, long = np.concatenate(short), np.concatenate(long)
    assert ta.places(short, begins, counts, long, starts).tolist() == np.searchsorted(long, short).tolist()


def test_empty_table_and_missing_ids(spark, vocabularies):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (7, None)], "doc_id long, text string")
    assert sorted((r.n_a, r.count_sum) for r in ta.score_links(docs, *vocabularies).collect()) == [(0, 0), (2, 4), (2, 4)]
    assert ta.score_links(docs.limit(0), *vocabularies).count() == 0
