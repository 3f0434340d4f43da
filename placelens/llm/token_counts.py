"""Token counts per section of a text, from one encoding of the whole text.

Encoding sections one by one would cut tokens at their borders and count too
many.  Here the whole document is encoded once, each token's span follows from
the lengths of the tokens before it, and the spans are joined to the sections
that they fall into.  A token that crosses a border belongs to the section that
holds its middle byte, the left one of two.  So the counts of a document's
sections always add up to its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelens import tables
from placelens.llm.byte_bpe import ByteBpe, load_ranks
from placelens.llm.words import by_bytes

SECTIONS = "array<struct<section:int,first_byte:long,bytes:long,n_tokens:long>>"
KIND = pa.list_(pa.struct([("section", pa.int32()), ("first_byte", pa.int64()), ("bytes", pa.int64()),
                           ("n_tokens", pa.int64())]))


class SectionCounter:
    """Counts tokens between section borders; made once per task."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bpe = ByteBpe(ranks)

    def count(self, text: str) -> list[dict]:
        """One entry per line of the text; a line break belongs to the line that it ends."""
        data = np.frombuffer(text.encode(), np.uint8)
        if not len(data):
            return []
        ends = np.flatnonzero(data == 10) + 1
        if not len(ends) or ends[-1] < len(data):
            ends = np.append(ends, len(data))
        sizes = self.bpe.sizes[self.bpe.encode(text)]
        middle = np.cumsum(sizes) - sizes + (sizes - 1) // 2
        counts = np.bincount(np.searchsorted(ends, middle, side="right"), minlength=len(ends))
        starts = np.append(0, ends[:-1])
        return [{"section": k, "first_byte": s, "bytes": e - s, "n_tokens": n}
                for k, (s, e, n) in enumerate(zip(starts.tolist(), ends.tolist(), counts.tolist()))]


def count_sections(docs: DataFrame, ranks: dict[bytes, int], column: str = "sections") -> DataFrame:
    """``docs`` with an array of their text's lines and token counts in a new column.

    A null or empty text has no sections.  A column of that name is replaced, all others stay.
    """
    docs = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = SectionCounter(ranks)
        for batch in batches:
            for part in by_bytes(batch, "text"):
                found = [counter.count(text or "") for text in part.column("text").to_pylist()]
                yield part.append_column(column, pa.array(found, KIND))
    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(column, T._parse_datatype_string(SECTIONS))]))


def section_tokens(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """(doc_id, section, first_byte, bytes, n_tokens): a row per line of every document, one for an empty one."""
    ranks = load_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = count_sections(tables.load(spark, folder, "documents").select("doc_id", "text"), ranks)
    rows = docs.select("doc_id", F.explode_outer("sections").alias("s")).select("doc_id", "s.*")
    return rows.fillna(0, ["section", "first_byte", "bytes", "n_tokens"])
