"""Position reports where one position holds most rows, or a matrix is very wide."""

from pyspark.sql import functions as F

from placelens.operators.positions import exact_medians, segment_pivot


def test_medians_of_a_position_with_most_rows(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 10 < 8, 1).otherwise(F.col("id") % 7 + 2).alias("order"),
        (F.pmod(F.xxhash64("id"), F.lit(10**9)) / 7).alias("a"),        # all distinct
        F.when(F.col("id") % 3 > 0, F.col("id") % 2).alias("b"))        # two values and NULLs
    rows = rows.unionByName(spark.createDataFrame([(50, 4.0, None), (51, 1.0, 3), (51, 2.0, 8)], rows.schema))
    found = {r["order"]: (r["a_median"], r["b_median"]) for r in exact_medians(rows, ["order"], ["a", "b"]).collect()}
    expected = rows.groupBy("order").agg(F.percentile("a", F.lit(0.5)).alias("a"), F.percentile("b", F.lit(0.5)).alias("b"))
    assert found == {r["order"]: (r["a"], r["b"]) for r in expected.collect()}
    assert found[50] == (4.0, None) and found[51] == (1.5, 5.5)


def test_pivot_returns_every_segment(spark):
    rows = spark.range(10_001).select(
        (F.col("id") % 2 + 1).alias("order"), F.concat(F.lit("s"), "id").alias("segment"), F.lit(3).alias("total_clicks"))
    out = segment_pivot(rows).agg(F.count("*"), F.countDistinct("segment"), F.sum("mean")).first()
    assert tuple(out) == (20_002, 10_001, 30_003.0)
