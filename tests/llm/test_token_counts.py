"""Token counts per section add up to one encoding of the whole text."""

import os

import pytest
import tiktoken

from placelens import tables
from placelens.llm import token_counts as tc
from placelens.llm.byte_bpe import PATTERN


@pytest.fixture(scope="module")
def ranks():
    return tc.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_border_tokens_go_by_their_middle_byte(ranks):
    counter = tc.SectionCounter(ranks)
    text = "a\n\n\nb  \n"
    encoding = counter.bpe.encoding
    ends = [i + 1 for i, c in enumerate(text) if c == "\n"]
    expected, at = [0] * len(ends), 0
    for token in encoding.encode_ordinary(text):
        size = len(encoding.decode_single_token_bytes(token))
        middle = at + (size - 1) // 2
        expected[next(k for k, e in enumerate(ends) if middle < e)] += 1
        at += size
    assert [s["n_tokens"] for s in counter.count(text)] == expected


def test_every_document(spark, sf0001, ranks):
    whole = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r["doc_id"]: r["text"] or "" for r in tables.load(spark, sf0001, "documents").collect()}
    totals, size = {}, {}
    for r in tc.section_tokens(spark, sf0001).collect():
        totals[r["doc_id"]] = totals.get(r["doc_id"], 0) + r["n_tokens"]
        size[r["doc_id"]] = size.get(r["doc_id"], 0) + r["bytes"]
    assert totals == {i: len(whole.encode_ordinary(t)) for i, t in texts.items()}
    assert size == {i: len(t.encode()) for i, t in texts.items()}


def test_odd_rows_and_empty_table(spark, ranks):
    rows = [(1, None, 1), (2, "", 1), (3, "é\n" * 3000, 1), (3, "x", 1), (None, "\n", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sections int")
    got = tc.count_sections(docs, ranks).collect()
    assert [len(r["sections"]) for r in got] == [0, 0, 3000, 1, 1]
    assert tc.count_sections(docs.limit(0), ranks).collect() == []


def test_very_long_blank_runs(ranks):
    counter = tc.SectionCounter(ranks)
    for text in (" " * 2_000_000, "a" + "\t" * 2_000_000 + "b c"):
        assert counter.count(text)[0]["bytes"] == len(text)
    lines = counter.count("\n" * 1_500_000 + "x")
    assert len(lines) == 1_500_001 and lines[-1]["n_tokens"] == 1
