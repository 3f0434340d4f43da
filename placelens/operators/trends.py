"""Series over days and positions: daily means, moving averages, smoothing, fits.

Each series is first reduced to one row per day or per position with a
grouped aggregate; windows and the small self-joins below only ever see that
reduced series.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelens.operators.positions import _require, position_efficiency, position_means

SIGMA = 2.0
RADIUS = int(4 * SIGMA + 0.5)
FIT_POINTS = 100


def daily_metric(df: DataFrame, metric: str = "total_clicks", time_col: str = "date") -> DataFrame:
    """Mean of ``metric`` per calendar day of ``time_col`` (or per raw value if it is not a time)."""
    _require(df, time_col, metric)
    dtype = df.schema[time_col].dataType
    day = (F.to_date(time_col) if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType))
           else F.col(time_col))
    return (df.where(F.col(time_col).isNotNull())
            .groupBy(day.alias("day")).agg(F.avg(metric).alias("mean")))


def moving_average(daily: DataFrame, window: int = 7, order_col: str = "day") -> DataFrame:
    """Trailing mean over the last ``window`` observed rows (gaps ignored, partial at the start)."""
    if window < 1:
        raise ValueError("window must be at least 1")
    w = Window.partitionBy(F.lit(0)).orderBy(order_col).rowsBetween(-(window - 1), 0)
    return daily.select(order_col, "mean", F.avg("mean").over(w).alias("moving_avg"))


def gaussian_weights(sigma: float = SIGMA, radius: int = RADIUS) -> list[float]:
    raw = [math.exp(-(k * k) / (2 * sigma * sigma)) for k in range(-radius, radius + 1)]
    total = sum(raw)
    return [w / total for w in raw]


def smoothed_trend(df: DataFrame, metric: str = "total_clicks", sigma: float = SIGMA) -> DataFrame:
    """Per-position mean smoothed by a Gaussian kernel over the ranked positions.

    The kernel runs over the rank of the sorted positions (gaps ignored) and
    reflects at the edges with the edge value repeated.  An output is NULL
    when any mean it uses is NULL.
    """
    radius = int(4 * sigma + 0.5)
    weights = gaussian_weights(sigma, radius)
    means = position_means(df, [metric]).select("order", F.col(metric).alias("mean"))
    whole = Window.partitionBy(F.lit(0))
    ranked = means.select("order", "mean",
                          (F.row_number().over(whole.orderBy("order")) - 1).alias("i"),
                          F.count(F.lit(1)).over(whole).alias("n"))
    taps = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(w).alias("w"))
                     for k, w in zip(range(-radius, radius + 1), weights)])
    p = F.pmod(F.col("i") + F.col("t.k"), 2 * F.col("n"))
    reach = (ranked.select("order", "i", "n", F.explode(taps).alias("t"))
             .select("order", F.when(p < F.col("n"), p).otherwise(2 * F.col("n") - 1 - p).alias("j"),
                     F.col("t.w").alias("w")))
    source = ranked.select(F.col("i").alias("j"), F.col("mean").alias("m"))
    smoothed = (reach.join(source, "j")
                .groupBy("order")
                .agg(F.sum(F.col("w") * F.col("m")).alias("s"), F.count("m").alias("used"),
                     F.count(F.lit(1)).alias("taps"))
                .select("order", F.when(F.col("used") == F.col("taps"), F.col("s")).alias("smoothed")))
    return ranked.select("order", "mean").join(smoothed, "order")


def efficiency_trend(df: DataFrame, points: int = FIT_POINTS) -> DataFrame:
    """Least-squares quadratic of position efficiency against position, on ``points`` x values.

    One aggregate collects centred power sums; the 3x3 normal equations are
    solved by Cramer's rule in column expressions.  Fewer than three
    positions with an efficiency give no rows.
    """
    pts = position_efficiency(df).where(F.col("efficiency").isNotNull()).select(
        F.col("order").cast("double").alias("x"), F.col("efficiency").alias("y"))
    centred = pts.withColumn("xc", pts.select(F.avg("x")).scalar()).withColumn("u", F.col("x") - F.col("xc"))
    sums = centred.agg(
        F.count(F.lit(1)).alias("s0"), F.sum("u").alias("s1"), F.sum(F.pow("u", 2)).alias("s2"),
        F.sum(F.pow("u", 3)).alias("s3"), F.sum(F.pow("u", 4)).alias("s4"),
        F.sum("y").alias("t0"), F.sum(F.col("y") * F.col("u")).alias("t1"),
        F.sum(F.col("y") * F.pow("u", 2)).alias("t2"),
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.first("xc").alias("xc"))
    s0, s1, s2, s3, s4 = (F.col(f"s{k}") for k in range(5))
    t0, t1, t2 = (F.col(f"t{k}") for k in range(3))

    def det3(a, b, c, d, e, f, g, h, i):
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    # Normal equations for y = A u^2 + B u + C.
    d = det3(s4, s3, s2, s3, s2, s1, s2, s1, s0)
    A = det3(t2, s3, s2, t1, s2, s1, t0, s1, s0) / d
    B = det3(s4, t2, s2, s3, t1, s1, s2, t0, s0) / d
    C = det3(s4, s3, t2, s3, s2, t1, s2, s1, t0) / d
    # Centred coefficients (qa, qb, qc) are evaluated directly; a, b, c are
    # the same curve expanded back to the raw position.
    coef = sums.where(F.col("s0") >= 3).select(
        A.alias("qa"), B.alias("qb"), C.alias("qc"), "xc", "lo", "hi")
    xc = F.col("xc")
    coef = coef.select("qa", "qb", "qc", "xc", "lo", "hi",
                       F.col("qa").alias("a"), (F.col("qb") - 2 * F.col("qa") * xc).alias("b"),
                       (F.col("qa") * xc * xc - F.col("qb") * xc + F.col("qc")).alias("c"))
    grid = coef.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    x = F.when(F.col("k") == points - 1, F.col("hi")).otherwise(F.col("lo") + F.col("k") * step)
    uu = x - F.col("xc")
    return grid.select(F.col("k").cast("bigint").alias("point_index"), x.alias("x"),
                       (F.col("qa") * uu * uu + F.col("qb") * uu + F.col("qc")).alias("fitted"), "a", "b", "c")
