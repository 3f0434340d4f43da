"""Byte-pair encoding against the library that owns the vocabulary format."""

import hashlib
import os

import pytest
from tokenizers import Tokenizer

from placelens import tables
from placelens.llm import bpe

# Made up for the test: odd letters, special tokens, long words, unusual blanks.
ODD = ["a<|endoftext|>B <|startoftext|>", "<|endoftext|>", "x́ ΑΣ İ ǅ", " ", "", None, "a\r\n\tb\x85c d e\x1cf",
       "\0a\x7f", "supercalifragilistic" * 300, "1234 it's we'll ''S", "a" * 3000, "!?" * 999, "\U00010d50x ՘b"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary())


def test_encodes_and_decodes_like_the_library(spark, library):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)], "doc_id long, text string, token_ids int")
    got = bpe.encode_documents(docs, bpe.read_vocabulary(bpe.default_vocabulary())).orderBy("doc_id").collect()
    for row in got:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert list(row["token_ids"]) == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_every_document_has_the_library_digests(spark, library, sf0001):
    texts = {r["doc_id"]: r["text"] or "" for r in tables.load(spark, sf0001, "documents").collect()}
    rows = bpe.encoded_documents(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_documents(docs, bpe.read_vocabulary(bpe.default_vocabulary())).collect() == []


def test_vocabulary_folder_comes_from_the_environment():
    assert bpe.default_vocabulary().startswith(os.environ["TOKENIZER_DIR"])
