"""Streams give the batch answer whatever the arrival order and batch sizes."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from placelens import queries as q
from placelens.operators import click_map
from placelens.operators.click_map import select_campaigns
from placelens.plans.incremental import click_map_log, stored_click_map
from placelens.schemas import METRICS
from placelens.session import stored
from placelens.sources.click_map_io import read_click_map
from placelens.streaming import aggregates
from placelens.streaming.click_map_stream import run_click_map_stream, seed


def _land_in_pieces(src: str, dest, pieces: int, seed: int, repeat: float = 0.0) -> str:
    """Write the rows of ``src`` as ``pieces`` files in a shuffled order, some rows twice."""
    table = pq.read_table(src)
    rows = table.to_pylist()
    rng = random.Random(seed)
    rows += [r for r in rows if rng.random() < repeat]
    rng.shuffle(rows)
    dest.mkdir()
    size = max(1, len(rows) // pieces + 1)
    for i in range(0, len(rows), size):
        pq.write_table(pa.Table.from_pylist(rows[i:i + size], schema=table.schema), dest / f"part-{i:08d}.parquet")
    return str(dest)


def _stream(spark, folder, schema_src):
    schema = spark.read.parquet(schema_src).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_position_stats_any_order(spark, odd_dir, tmp_path, seed):
    src = f"{odd_dir}/link_placements.parquet"
    landing = _land_in_pieces(src, tmp_path / "landing", 5, seed)
    rows = read_click_map(spark, _stream(spark, landing, src))
    out = aggregates.run_to_table(aggregates.position_stats_stream(rows), str(tmp_path / "table"),
                                  str(tmp_path / "ckpt"), aggregates.POSITION_STATS)
    batch = aggregates.position_stats_stream(read_click_map(spark, spark.read.parquet(src)))
    got, want = _sorted(out), _sorted(batch.select(*out.columns))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(a == b or (isinstance(a, float) and abs(a - b) <= 1e-9 * max(1.0, abs(b))) for a, b in zip(g, w))


def test_daily_clicks_late_rows(spark, odd_dir, tmp_path):
    src = f"{odd_dir}/link_placements.parquet"
    landing = _land_in_pieces(src, tmp_path / "landing", 4, 7)
    rows = read_click_map(spark, _stream(spark, landing, src))
    out = aggregates.run_to_table(aggregates.daily_clicks_stream(rows), str(tmp_path / "table"),
                                  str(tmp_path / "ckpt"), aggregates.DAILY_CLICKS)
    batch = aggregates.daily_clicks_stream(read_click_map(spark, spark.read.parquet(src)))
    assert _sorted(out) == _sorted(batch)


def test_click_map_stream_equals_build(spark, sf0001, tmp_path):
    src = f"{sf0001}/click_pages.parquet"
    landing = _land_in_pieces(src, tmp_path / "landing", 4, 3, repeat=0.2)
    landed = q.landed_tables(spark, sf0001)
    out = run_click_map_stream(spark, landed, _stream(spark, landing, src), str(tmp_path / "cm"),
                               str(tmp_path / "ckpt"))
    assert _sorted(out) == _sorted(q.build_click_map(spark, sf0001))


def test_stream_resumes_from_its_checkpoint(spark, odd_dir, tmp_path):
    src = f"{odd_dir}/link_placements.parquet"
    table = pq.read_table(src)
    half = table.num_rows // 2
    landing = tmp_path / "landing"
    landing.mkdir()
    pq.write_table(table.slice(0, half), landing / "part-0.parquet")
    schema = spark.read.parquet(src).schema

    def run():
        rows = read_click_map(spark, spark.readStream.schema(schema).parquet(str(landing)))
        return aggregates.run_to_table(aggregates.daily_clicks_stream(rows), str(tmp_path / "table"),
                                       str(tmp_path / "ckpt"), aggregates.DAILY_CLICKS)

    run()
    pq.write_table(table.slice(half), landing / "part-1.parquet")
    out = run()
    batch = aggregates.daily_clicks_stream(read_click_map(spark, spark.read.parquet(src)))
    assert _sorted(out) == _sorted(batch)


def test_seed_holds_every_link_at_zero_and_makes_no_url_keys(spark, sf0001, tmp_path, monkeypatch):
    def unexpected(*args, **kwargs):
        raise AssertionError("URL keys made before any report page arrived")
    landed = q.landed_tables(spark, sf0001)
    selected = stored(select_campaigns(landed).select("campaign_id", "title"))
    expected = q.build_click_map(spark, sf0001).select("campaign_id", "campaign_name", "order", "url")
    monkeypatch.setattr(click_map, "with_url_key", unexpected)
    log = click_map_log(spark, str(tmp_path / "cm"))
    seed(log, landed, selected)
    rows = stored_click_map(log)
    assert _sorted(rows.select(*expected.columns)) == _sorted(expected)
    assert {tuple(r) for r in rows.select(*METRICS).distinct().collect()} == {(0, 0, 0.0, 0.0)}
