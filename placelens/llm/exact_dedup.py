"""Exact deduplication: rows with the same text, found by a 128-bit hash and confirmed byte by byte."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens import tables
from placelens.session import cut_lineage


def exact_groups(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256): one row per row of ``docs``.

    Rows are equal if their texts have the same bytes; a null text counts as
    empty.  Of equal rows the one with the smallest doc_id stays (or the
    largest, with ``keep="largest"``).  If that id occurs on several equal rows,
    all of them are marked kept.  Columns other than doc_id and text are
    ignored, null ids never stay unless a whole group has none, and an empty
    table gives an empty result.

    Hashes are grouped first, with counts aggregated before the shuffle.  Only
    the texts of hashes that occur more than once are then compared with their
    group's chosen text, in a join that adaptive execution can split, so a text
    with very many copies never meets in one task.  A text that differs from
    the chosen one (a hash collision) forms a group of its own.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    texts = texts.select("doc_id", "text", F.unhex(F.md5("text")).alias("hash"))
    rows = cut_lineage(texts.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256")))
    repeated = cut_lineage(rows.groupBy("hash").agg(pick("doc_id").alias("chosen"), F.count("*").alias("n"))
                           .where("n > 1"))

    copies = cut_lineage(texts.join(repeated.drop("n"), "hash"))
    chosen = cut_lineage(copies.where("doc_id <=> chosen").groupBy("hash").agg(F.min("text").alias("sample")))
    same = F.col("text") == F.col("sample")
    compared = cut_lineage(copies.join(chosen, "hash").select(
        "hash", "doc_id", F.sha2("text", 256).alias("text_sha256"), same.alias("same"),
        F.when(same, "").otherwise(F.col("text")).alias("other")))
    groups = cut_lineage(compared.groupBy("hash", "same", "other").agg(
        pick("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    found = compared.join(groups, ["hash", "same", "other"]).select(
        "doc_id", "keep_id", "group_size", "text_sha256")
    single = rows.join(repeated, "hash", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    return found.unionByName(single).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def latest_of_equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document of a folder's documents table; the largest id of equal texts stays."""
    return exact_groups(tables.load(spark, folder, "documents"), keep="largest")
