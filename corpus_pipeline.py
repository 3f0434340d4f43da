"""From raw documents to token ids: the stages that make a training corpus.

Toxic documents go, then exact copies, near copies and documents that hold
benchmark items; what is left is encoded.  Every stage reads what the one
before it wrote, so a stopped run can go on from the last finished stage: give
:func:`run` the folder that it wrote to.

A null text counts as empty in all stages; it is neither toxic nor contaminated.
Texts are read whole, whatever their length.  Rows that repeat a document are
dropped as copies.  Rows without a doc_id are kept apart only by their text: they
take part in the search for copies, but are never dropped as near copies.  All
columns of the table stay until the last stage.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens import tables
from placelens.llm import bpe, decontamination, exact_dedup, jaccard_join, toxicity
from placelens.session import new_run_dir, path_exists


def new_name(docs: DataFrame, name: str) -> str:
    """``name``, or one made from it that no column of ``docs`` has."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below 0.5, by a network trained on the folder's labels."""
    network = toxicity.fit(docs, tables.load(spark, sf_dir, "labels"))
    score = new_name(docs, "toxicity")
    return toxicity.score(docs, network, score).where(F.col(score) < 0.5).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id (once, if its row is repeated)."""
    kept = exact_dedup.exact_groups(docs, keep="largest").where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha256")).distinct()
    digest = new_name(docs, "digest")
    rows = docs.withColumn(digest, F.sha2(F.coalesce("text", F.lit("")), 256))
    return (rows.join(kept, rows["doc_id"].eqNullSafe(kept["_id"]) & (rows[digest] == kept["_sha256"]), "left_semi")
            .dropDuplicates(["doc_id", digest]).drop(digest))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = jaccard_join.near_duplicate_groups(docs)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_id"], "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    items = new_name(docs, "items")
    marked = decontamination.mark_contaminated(docs, tables.load(spark, sf_dir, "benchmark"), items)
    return marked.where(F.size(items) == 0).drop(items)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document (token_ids, n_tokens) and the text that they give back (decoded).

    Of the documents' own columns, doc_id, lang and source stay.
    """
    encoded = bpe.encode_documents(docs, bpe.read_vocabulary(bpe.default_vocabulary()))
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"),
                          "token_ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to a folder's documents table; each stage's result is a Parquet table.

    They are written below ``folder`` (default: a new one in the shared folder).
    Stages that an earlier run finished there are read, not run again.  What a
    stopped stage left behind stays, and its next attempt is written beside it.
    """
    docs, folder = tables.load(spark, sf_dir, "documents"), folder or new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        for attempt in count(1):
            path = f"{folder}/{number}-{name.replace(' ', '-')}-{attempt}"
            if path_exists(spark, f"{path}/_SUCCESS"):
                break
            if not path_exists(spark, path):
                stage(spark, docs, sf_dir).write.parquet(path)
                break
        docs = spark.read.parquet(path)
    return docs
