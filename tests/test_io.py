"""Click-map and report files: exact round trips, empty maps, source types."""

import glob

import pytest

from placelens import queries as q
from placelens.plans import reports
from placelens.schemas import CLICK_MAP
from placelens.sources.click_map_io import read_click_map, write_click_map, write_reports

# Made-up click-map rows with text that CSV easily mangles.
ODD_ROWS = [
    ("c1", "", 1, "", 0, 0, 0.0, 0.0),
    ("c1", "  padded  ", 2, " https://x.example/p\t", 3, 2, 0.001, 0.0005),
    ("c2", 'quote " and, comma', 1, "https://x.example/?a=1&b=\"2\"", 10, 9, 1e-300, 0.1),
    ("c3", "multi\nline", 1, "https://ü.example/größe", 5, 5, 0.3333333333333333, 2.5e-05),
    ("c4", "N/A", 1, "*|MERGE|*", 1, 1, 0.5, 0.25),
]


def test_exact_round_trip(spark, tmp_path):
    cm = spark.createDataFrame(ODD_ROWS, CLICK_MAP)
    back = write_click_map(spark, cm, str(tmp_path / "cm"))
    assert back.columns == CLICK_MAP.fieldNames()
    assert sorted(map(tuple, back.collect())) == sorted(ODD_ROWS)
    again = read_click_map(spark, str(tmp_path / "cm"))
    assert sorted(tuple(r) for r in again.select(*CLICK_MAP.fieldNames()).collect()) == sorted(ODD_ROWS)
    first = glob.glob(str(tmp_path / "cm" / "run=*" / "part-*.csv"))[0]
    assert open(first, encoding="utf-8").readline().startswith("campaign_id,campaign_name,order,url")


def test_writing_again_replaces(spark, tmp_path):
    loc = str(tmp_path / "cm")
    write_click_map(spark, spark.createDataFrame(ODD_ROWS, CLICK_MAP), loc)
    write_click_map(spark, spark.createDataFrame(ODD_ROWS[:2], CLICK_MAP), loc)
    assert read_click_map(spark, loc).count() == 2


def test_empty_map_writes_nothing(spark, tmp_path):
    out = write_click_map(spark, spark.createDataFrame([], CLICK_MAP), str(tmp_path / "cm"))
    assert out.count() == 0
    assert not (tmp_path / "cm").exists()


def test_source_types(spark):
    with pytest.raises(TypeError):
        read_click_map(spark, 42)
    df = spark.createDataFrame([("c", "3.0", "x"), ("d", "junk", "y")], "campaign_id string, order string, url string")
    assert [r["order"] for r in read_click_map(spark, df).orderBy("campaign_id").collect()] == [3, None]


def test_reports_written_and_counted(spark, sf0001, tmp_path):
    cm = q.saved_click_map(spark, sf0001)
    out = write_reports(spark, reports.position_reports(cm), str(tmp_path / "reports"))
    counts = {r["report"]: r["rows"] for r in out.collect()}
    assert counts["top_positions_stats"] == 3 and counts["position_comparison"] == 3
    assert counts["best_position"] == 1 and counts["position_drop"] == 1


def test_quarantine_split(spark, sf0001, tmp_path):
    pages = spark.read.parquet(f"{sf0001}/click_pages.parquet")
    tagged = reports.validate_and_quarantine(spark, pages, str(tmp_path / "v"))
    n_bad = tagged.where("NOT valid").count()
    bad = spark.read.parquet(glob.glob(str(tmp_path / "v" / "quarantine" / "run=*"))[0])
    good = spark.read.parquet(glob.glob(str(tmp_path / "v" / "valid" / "run=*"))[0])
    assert bad.count() == n_bad and good.count() + n_bad == tagged.count()


def test_a_click_map_is_built_once(spark, tmp_path):
    built = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            built.add(batch.num_rows)
            yield batch
    cm = spark.createDataFrame(ODD_ROWS, CLICK_MAP).coalesce(1)
    assert write_click_map(spark, cm.mapInArrow(count, CLICK_MAP), str(tmp_path / "cm")).count() == len(ODD_ROWS)
    assert built.value == len(ODD_ROWS)
