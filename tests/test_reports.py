"""Position reports, trends and distributions on small hand-derived inputs."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from placelens.operators import positions, trends

ROWS = [(1, 10), (1, 20), (1, 60), (2, 5), (2, 15), (3, 10)]


@pytest.fixture
def cm(spark):
    data = [("c", "n", o, "u", t, t, float(t), float(t), 1, "2025-01-01 00:00:00") for o, t in ROWS]
    return (spark.createDataFrame(data, "campaign_id string, campaign_name string, order bigint, url string, "
                                        "total_clicks bigint, unique_clicks bigint, click_percentage double, "
                                        "unique_click_percentage double, impressions bigint, date string")
            .selectExpr("*", "CAST(date AS TIMESTAMP_NTZ) AS ts").drop("date").withColumnRenamed("ts", "date"))


def by_order(df, col):
    return {r["order"]: r[col] for r in df.collect()}


def approx(a, b, tol=1e-6):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol))


def test_position_stats(cm):
    s = positions.position_stats(cm)
    assert by_order(s, "total_clicks_mean") == {1: 30.0, 2: 10.0, 3: 10.0}
    assert by_order(s, "total_clicks_median") == {1: 20.0, 2: 10.0, 3: 10.0}
    std = by_order(s, "total_clicks_std")
    assert approx(std[1], 26.457513) and approx(std[2], 7.071068) and std[3] is None
    assert by_order(s, "total_clicks_count") == {1: 3, 2: 2, 3: 1}
    assert by_order(positions.position_stats(cm, [2, 3, 3]), "total_clicks_count") == {2: 2, 3: 1}


def test_comparison_and_drop(cm):
    rel = by_order(positions.compare_positions(cm, [3, 1, 2]), "total_clicks_relative")
    assert approx(rel[1], 1.0) and approx(rel[2], 1 / 3) and approx(rel[3], 1 / 3)
    with pytest.raises(ValueError):
        positions.compare_positions(cm, [1])
    assert positions.compare_positions(cm, [7, 8]).count() == 0
    assert approx(positions.position_drop(cm).collect()[0]["drop_pct"], 66.666667)


def test_profile_top_and_frequent(cm):
    prof = positions.normalized_profile(cm, metrics=["total_clicks"])
    assert by_order(prof, "scaled") == {1: 1.0, 2: 0.0, 3: 0.0}
    assert by_order(positions.normalized_profile(cm, [2, 3], ["total_clicks"]), "scaled") == {2: 10.0, 3: 10.0}
    with pytest.raises(ValueError, match="impression_rate"):
        positions.normalized_profile(cm)
    top = positions.top_positions(cm, "total_clicks", 2).orderBy("rank").collect()
    assert [r["order"] for r in top] == [1, 2]
    freq = positions.frequent_positions(cm).orderBy("rank").collect()
    assert [(r["order"], r["rows"]) for r in freq] == [(1, 3), (2, 2), (3, 1)]


def test_smoothing_and_fit(cm):
    sm = by_order(trends.smoothed_trend(cm), "smoothed")
    assert approx(sm[1], 17.782860) and approx(sm[2], 16.665736) and approx(sm[3], 15.551405)
    fit = trends.efficiency_trend(cm).orderBy("point_index").collect()
    assert len(fit) == 100
    assert approx(fit[0]["a"], 10.0) and approx(fit[0]["b"], -50.0) and approx(fit[0]["c"], 70.0)
    assert approx(fit[0]["x"], 1.0) and approx(fit[-1]["x"], 3.0) and approx(fit[-1]["fitted"], 10.0)


def test_constant_means_stay_after_smoothing(spark):
    df = spark.createDataFrame([(o, 7) for o in range(1, 30)], "order bigint, total_clicks bigint")
    assert all(approx(v, 7.0) for v in by_order(trends.smoothed_trend(df), "smoothed").values())


def test_daily_and_moving_average(spark):
    data = [(dt.datetime(2025, 1, 1, 8), 1), (dt.datetime(2025, 1, 1, 20), 3), (dt.datetime(2025, 1, 2), 4),
            (dt.datetime(2025, 1, 9), 10), (None, 99)]
    df = spark.createDataFrame(data, "date timestamp_ntz, total_clicks bigint")
    daily = trends.daily_metric(df)
    moving = trends.moving_average(daily, 2).orderBy("day").collect()
    assert [r["mean"] for r in moving] == [2.0, 4.0, 10.0]
    assert [r["moving_avg"] for r in moving] == [2.0, 3.0, 7.0]


def test_funnel(spark):
    df = spark.createDataFrame([(50, 200, 10)], "impressions bigint, views bigint, conversions bigint")
    steps = ["impressions", "views", "clicks", "conversions"]
    got = [r["percentage"] for r in positions.funnel(df, steps).orderBy("step_index").collect()]
    assert got == [100.0, 400.0, None, 20.0]
    got = [r["percentage"] for r in positions.funnel(df, steps, normalize=False).orderBy("step_index").collect()]
    assert got == [25.0, 100.0, None, 5.0]


def _numpy_means(path):
    import pyarrow.parquet as pq
    rows = pq.read_table(path, columns=["order", "total_clicks"]).to_pylist()
    groups = {}
    for r in rows:
        if r["order"] is not None:
            groups.setdefault(r["order"], []).append(r["total_clicks"])
    return groups
