"""The corpus stages on planted rows, odd tables and an empty table."""

import random

import pytest

import corpus_pipeline as cp

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(rng, size):
    return " ".join(f"word{rng.randrange(500)}" for _ in range(size))


def apply(spark, rows, folder, stage):
    docs = spark.createDataFrame([(i, t, "en", None, None) for i, t in rows], COLUMNS)
    out = dict(cp.STAGES)[stage](spark, docs, folder)
    assert set(docs.columns) == set(out.columns)
    return sorted((r["doc_id"] is None, r["doc_id"]) for r in out.select("doc_id").collect())


def test_filters_drop_what_they_should(spark, sf0001):
    rng = random.Random(1)
    text = made_up(rng, 80)
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").first()["text"]
    rows = [(1, text), (2, text), (2, text), (3, text + " more"), (4, None), (5, made_up(rng, 50)), (None, "alone here"),
            (6, f"{made_up(rng, 30)} {item} {made_up(rng, 30)}")]
    assert [i for _, i in apply(spark, rows, sf0001, "exact dedup")] == [2, 3, 4, 5, 6, None]
    assert [i for _, i in apply(spark, rows, sf0001, "near duplicates")] == [1, 4, 5, 6, None]
    assert [i for _, i in apply(spark, rows, sf0001, "decontamination")] == [1, 2, 2, 3, 4, 5, None]


def test_whole_run_on_odd_rows(spark, odd_dir):
    out = cp.run(spark, odd_dir)
    assert {"doc_id", "token_ids", "n_tokens", "decoded"} <= set(out.columns)
    before = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert 0.5 * before < out.count() < before


def test_rows_without_id_and_clashing_columns(spark, sf0001):
    rng = random.Random(2)
    text = made_up(rng, 60)
    rows = [(1, text, 1), (None, text + " more", 2), (None, "something else", 3), (None, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int").selectExpr("*", "digest as items", "digest as toxicity")
    assert cp.new_name(docs, "Toxicity") == "Toxicity_"
    for name in ("exact dedup", "near duplicates", "decontamination"):
        out = dict(cp.STAGES)[name](spark, docs, sf0001)
        assert sorted(tuple(r)[2:] for r in out.collect()) == [(k, k, k) for k in range(1, 5)], name


def test_stopped_run_goes_on(spark, sf0001, tmp_path, monkeypatch):
    calls = []

    def stage(name, fails=False):
        def work(spark, docs, folder):
            calls.append(name)
            if fails and calls.count(name) == 1:
                (tmp_path / "run" / "2-b-1").mkdir()     # as a stopped write leaves it
                raise RuntimeError("stopped")
            return docs.selectExpr("*", f"1 as {name}")
        return name, work
    monkeypatch.setattr(cp, "STAGES", [stage("a"), stage("b", fails=True), stage("c")])
    with pytest.raises(RuntimeError):
        cp.run(spark, sf0001, str(tmp_path / "run"))
    out = cp.run(spark, sf0001, str(tmp_path / "run"))
    assert out.columns[-3:] == ["a", "b", "c"] and calls == ["a", "b", "b", "c"]


def test_every_stage_takes_an_empty_table(spark, sf0001):
    for name, stage in cp.STAGES:
        assert stage(spark, spark.createDataFrame([], COLUMNS), sf0001).collect() == [], name
