"""The toxicity network: gradients, windows, and accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from placelens import tables
from placelens.llm import toxicity


def test_gradients_match_differences():
    w = toxicity.cut_windows(pa.array(["a bad word here", "good morning to you all " * 9, "x"]))
    net = toxicity.Network(w.hashes, np.unique(w.pieces))
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    chosen, target = np.arange(len(w.words)), np.arange(len(w.words)) % 2

    def loss():
        p = toxicity._sigmoid(net.scores(w))
        return -(target * np.log(p) + (1 - target) * np.log(1 - p)).mean()
    for name, g in net.gradients(w, chosen, target).items():
        at = np.unravel_index(np.argmax(np.abs(g)), g.shape)
        value, step = net.p[name][at], 1e-3
        net.p[name][at] = value + step
        above = loss()
        net.p[name][at] = value - step
        below = loss()
        net.p[name][at] = value
        assert abs((above - below) / (2 * step) - g[at]) < 1e-3, name


def test_windows_cover_every_word():
    texts = ["", None, "one", " ".join(map(str, range(32))), " ".join(map(str, range(33))), "w " * 1000]
    w = toxicity.cut_windows(pa.array(texts))
    words = [len((t or "").split()) for t in texts]
    assert [int((w.owner == i).sum()) for i in range(6)] == [0, 0, 1, 1, 2, 42]
    seen = w.words[w.owner == 4]
    assert len(set(seen[seen < len(w.hashes)])) == words[4]


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = toxicity.toxicity_scores(spark, folder).where("held_out").join(
        tables.load(spark, folder, "labels").where("toxic is not null"), "doc_id").join(
        tables.load(spark, folder, "documents").selectExpr("doc_id", "octet_length(text) > 4000 long"), "doc_id").collect()
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 for r in got)
    caught = [r["predicted"] for r in got if r["toxic"]]
    wrong = [r["predicted"] for r in got if not r["toxic"]]
    assert sum(caught) >= 0.9 * len(caught)
    assert sum(wrong) <= 0.03 * len(wrong)
    wrong = [r["predicted"] for r in got if not r["toxic"] and r["long"]]
    assert len(wrong) > 100 and sum(wrong) <= 0.05 * len(wrong)


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (None, "hello " * 9000, 5), (2, "?!", 5)],
                                 "doc_id long, text string, toxicity long")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    net = toxicity.fit(docs, labels)
    got = toxicity.score(docs, net).collect()
    assert len(got) == 4 and all(0 <= r["toxicity"] <= 1 for r in got)
    assert [r["toxicity"] for r in got if not r["text"] or r["text"] == "?!"] == [0, 0, 0]
    assert toxicity.score(docs.limit(0), net).collect() == []


def test_every_labelled_text_is_learned_from(spark):
    # Made-up texts: the bad words stand only in long ones, and most parts hold one of the two alone.
    def text(i, bad):
        words = [f"w{(i * 7 + k * k) % 60}" for k in range(1500 if bad else 100 + i % 50)]
        return " ".join(words[:700] + [bad] * 5 + words[700:] if bad else words)
    rows = [(i, text(i, ("", "", "vile", "foul")[i % 4]), int(i % 4 > 1)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    net = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), part_bytes=300_000)
    got = toxicity.score(docs.where(toxicity.fold("doc_id") == 0), net).collect()
    assert len(got) > 50 and all((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in got)
    assert toxicity.score(docs.limit(1).selectExpr("'w1 w5 vile vile vile w9' text"), net).first()["toxicity"] >= 0.5


def test_each_text_moves_once(spark):
    docs = spark.range(1000).selectExpr("id doc_id", "concat('word ', id) text")
    known = spark.range(0, 1000, 2).selectExpr("id doc_id", "cast(id % 4 = 0 as int) toxic")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for parts in (1, 5, 12):
            dealt = toxicity.deal_out(docs, known, parts)
            assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2   # one a table
            sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
            assert len(sizes) == parts and sum(sizes) == 500
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
