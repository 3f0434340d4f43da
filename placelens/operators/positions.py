"""Position reports over a click map.

Every operator takes a click map conformed by
:func:`placelens.sources.click_map_io.read_click_map` (NaN already NULL) and
returns a small keyed DataFrame.  Rows with a NULL position are left out of
every per-position report.  Aggregates run as partial (map-side) plus final
aggregation, so a position or host holding a large share of the rows costs one
partial row per map task, not a skewed shuffle; windows run only over the
per-position aggregates, never over the fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions.numeric import safe_ratio
from placelens.functions.urls import link_host
from placelens.schemas import METRICS
from placelens.session import cut_lineage

FUNNEL_STEPS = ["impressions", "views", "clicks", "unique_clicks", "conversions"]
PROFILE_METRICS = ["click_percentage", "unique_click_percentage", "impression_rate", "engagement_score"]
PIVOT_BUCKETS = 32
MEDIAN_SALTS = 8
MEDIAN_SKETCHED = 16         # one value in so many helps to place the cuts
MEDIAN_CUTS = (0.25, 0.45, 0.49, 0.51, 0.55, 0.75)   # ranks that part a position's values


def _positioned(df: DataFrame) -> DataFrame:
    return df.where(F.col("order").isNotNull())


def _require(df: DataFrame, *cols: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"click map has no column(s): {', '.join(missing)}")


def select_positions(df: DataFrame, positions: Sequence[int] | None = None) -> DataFrame:
    """Keep rows whose position is listed; None or an empty list keeps every row."""
    if not positions:
        return df
    wanted = sorted({int(p) for p in positions})
    return df.where(F.col("order").isin(wanted))


def exact_medians(df: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Exact median of each metric per ``keys`` (the two middle values averaged), NULLs skipped.

    The metrics are stacked into (metric, value) pairs.  Sketches of some of
    the values, built per salt and then merged, cut each (key, metric) into
    value ranges that are narrow around the median.  Exact counts of all
    values per range tell which one or two ranges hold the middle ranks, and
    only their values are sorted, so a key that holds most rows never has all
    its values in one task.  The sketches decide how narrow the ranges are, not
    the result; as they differ from run to run, the cuts are written once, when
    this function is called.  Rows with a NULL key are left out.  Returns keys plus one ``<metric>_median`` column per metric.
    """
    group = [*keys, "m"]
    stacked = F.explode(F.array(*[F.struct(F.lit(i).alias("m"), F.col(m).cast("double").alias("v"))
                                  for i, m in enumerate(metrics)]))
    values = (df.select(*keys, stacked.alias("p")).where(F.col("p.v").isNotNull())
              .select(*keys, "p.m", "p.v", F.pmod(F.xxhash64("p.v"), F.lit(MEDIAN_SALTS)).alias("salt")))
    sketches = (values.where(F.pmod(F.hash("v"), F.lit(MEDIAN_SKETCHED)) == 0).groupBy(*group, "salt").agg(F.kll_sketch_agg_double("v", 1_000).alias("sketch"))
                .groupBy(*group).agg(F.kll_merge_agg_double("sketch", 1_000).alias("sketch")))
    cuts = sketches.select(
        *group, F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, MEDIAN_CUTS))).alias("cuts"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(MEDIAN_SALTS - 1).cast("bigint"))).alias("salt"))
    cuts = cut_lineage(cuts)
    counts = values.groupBy(*group, "salt", "v").agg(F.count(F.lit(1)).alias("c"))
    ranged = counts.join(cuts, [*group, "salt"], "left").select(
        *group, "v", "c",
        F.when(F.col("cuts").isNull(), 0).otherwise(F.size(F.filter("cuts", lambda cut: cut < F.col("v")))).alias("part"))

    whole = Window.partitionBy(*group)
    ranges = ranged.groupBy(*group, "part").agg(F.sum("c").alias("size")).select(
        *group, "part", "size", F.sum("size").over(whole).alias("n"),
        (F.sum("size").over(whole.orderBy("part")) - F.col("size")).alias("before"))
    lo, hi = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    middle = ranges.where((F.col("before") <= hi) & (F.col("before") + F.col("size") > lo)).drop("size")
    running = ranged.join(middle, [*group, "part"]).select(
        *group, "v", "c", "n",
        (F.col("before") + F.sum("c").over(Window.partitionBy(*group, "part").orderBy("v"))).alias("upto"))

    def at(rank):
        return F.min(F.when((F.col("upto") - F.col("c") <= rank) & (rank < F.col("upto")), F.col("v")))

    medians = running.groupBy(*group).agg(((at(lo) + at(hi)) / 2).alias("median"))
    return medians.groupBy(*keys).agg(*[F.max(F.when(F.col("m") == i, F.col("median"))).alias(f"{m}_median")
                                        for i, m in enumerate(metrics)])


def position_stats(df: DataFrame, positions: Sequence[int] | None = None,
                   metrics: Sequence[str] = METRICS) -> DataFrame:
    """Per position: mean, exact median, sample deviation and non-NULL count of each metric.

    Means, deviations and counts are one grouped aggregate; the medians come
    from :func:`exact_medians`, joined on the position (one row per position).
    """
    _require(df, "order", *metrics)
    rows = select_positions(_positioned(df), positions)
    aggs = []
    for m in metrics:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_samp(m).alias(f"{m}_std"), F.count(m).alias(f"{m}_count")]
    out = rows.groupBy("order").agg(*aggs).join(exact_medians(rows, ["order"], metrics), "order", "left")
    cols = ["order"] + [f"{m}_{s}" for m in metrics for s in ("mean", "median", "std", "count")]
    return out.select(*cols)


def click_map_summary(df: DataFrame) -> DataFrame:
    """One row: records, distinct campaigns, links per campaign, mean clicks per link."""
    return (df.agg(F.count(F.lit(1)).alias("records"),
                   F.countDistinct("campaign_id").alias("campaigns"),
                   F.avg("total_clicks").alias("mean_total_clicks"),
                   F.avg("unique_clicks").alias("mean_unique_clicks"))
            .select("records", "campaigns",
                    safe_ratio(F.col("records"), F.col("campaigns")).alias("links_per_campaign"),
                    "mean_total_clicks", "mean_unique_clicks"))


def position_means(df: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Mean of each metric per non-NULL position (the building block of the reports)."""
    _require(df, "order", *metrics)
    return _positioned(df).groupBy("order").agg(*[F.avg(m).alias(m) for m in metrics])


def metric_matrix(df: DataFrame, limit: int = 10) -> DataFrame:
    """Position-by-metric means for the ``limit`` lowest positions that have any value."""
    means = position_means(df)
    has_value = F.lit(False)
    for m in METRICS:
        has_value = has_value | F.col(m).isNotNull()
    return means.where(has_value).orderBy("order").limit(limit)


def segment_pivot(df: DataFrame, segment_col: str = "segment", metric: str = "total_clicks") -> DataFrame:
    """Position by segment matrix of a metric's mean in long form, empty cells as 0.

    Positions and segments are those with at least one non-NULL value.  The
    grid pairs every such position with every segment: the segments are dealt
    into buckets and each position joins every bucket, so no task or row holds
    the whole list.  Cells are one grouped aggregate.
    """
    _require(df, "order", segment_col, metric)
    valued = (_positioned(df).where(F.col(segment_col).isNotNull() & F.col(metric).isNotNull())
              .select("order", F.col(segment_col).alias("segment"), F.col(metric).alias("value")))
    cells = valued.groupBy("order", "segment").agg(F.avg("value").alias("mean"))
    segments = cells.select("segment").distinct().withColumn(
        "bucket", F.pmod(F.xxhash64("segment"), F.lit(PIVOT_BUCKETS)).cast("int"))
    grid = (cells.select("order").distinct()
            .withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(PIVOT_BUCKETS - 1))))
            .join(segments, "bucket"))
    return (grid.join(cells, ["order", "segment"], "left")
            .select("order", "segment", F.coalesce("mean", F.lit(0.0)).alias("mean")))


def _step_total(df: DataFrame, step: str) -> Column:
    if step not in df.columns:
        return F.lit(None).cast("bigint")
    return F.coalesce(F.sum(step), F.lit(0)).cast("bigint")


def funnel(df: DataFrame, steps: Sequence[str] | None = None, normalize: bool = True) -> DataFrame:
    """Step totals and each as a percentage of the first (or the largest) step."""
    steps = list(steps or FUNNEL_STEPS)
    totals = df.agg(F.array(*[F.struct(F.lit(s).alias("step"), _step_total(df, s).alias("total"))
                              for s in steps]).alias("steps"))
    exploded = totals.select(F.posexplode("steps").alias("step_index", "s"))
    w = Window.partitionBy(F.lit(0))
    base = (F.first(F.when(F.col("step_index") == 0, F.col("s.total")), ignorenulls=True).over(w)
            if normalize else F.max("s.total").over(w))
    return exploded.select(F.col("step_index").cast("bigint"), F.col("s.step").alias("step"),
                           F.col("s.total").alias("total"),
                           (safe_ratio(F.col("s.total"), base) * 100).alias("percentage"))


def position_funnel(df: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Per position, step totals as a percentage of that position's first step."""
    _require(df, "order", *steps)
    per = _positioned(df).groupBy("order").agg(
        F.array(*[F.struct(F.lit(s).alias("step"), F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias("total"))
                  for s in steps]).alias("steps"))
    ex = per.select("order", F.posexplode("steps").alias("step_index", "s"))
    first = F.first(F.when(F.col("step_index") == 0, F.col("s.total")), ignorenulls=True).over(
        Window.partitionBy("order"))
    return ex.select("order", F.col("step_index").cast("bigint"), F.col("s.step").alias("step"),
                     F.col("s.total").alias("total"),
                     (safe_ratio(F.col("s.total"), first) * 100).alias("percentage"))


def position_efficiency(df: DataFrame) -> DataFrame:
    """Per position, the mean of row-level clicks per impression and its share of the best."""
    if "efficiency" in df.columns:
        ratio = F.col("efficiency")
    else:
        _require(df, "total_clicks", "impressions")
        ratio = safe_ratio(F.col("total_clicks"), F.col("impressions"))
    per = _positioned(df).groupBy("order").agg(F.avg(ratio).alias("efficiency"))
    best = per.select(F.max("efficiency")).scalar()
    return per.select("order", "efficiency", safe_ratio(F.col("efficiency"), best).alias("share"))


def _check_position_list(positions) -> list[int]:
    if not isinstance(positions, (list, tuple)) or len(positions) < 2:
        raise ValueError("positions must be a list of at least two positions")
    return [int(p) for p in positions]


def compare_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Mean metrics of at least two listed positions, each relative to the lowest one present."""
    return relative_means(df, _check_position_list(positions))


def first_positions(top_n: int) -> list[int]:
    """Positions 1..top_n; an error below 1, as an empty list would mean all positions."""
    if top_n < 1:
        raise ValueError("the number of positions must be at least 1")
    return list(range(1, int(top_n) + 1))


def relative_means(df: DataFrame, wanted: Sequence[int]) -> DataFrame:
    """Mean metrics of the wanted positions (one or more), each relative to the lowest one present."""
    means = position_means(select_positions(df, wanted))
    base_w = Window.partitionBy(F.lit(0)).orderBy("order").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return means.select("order", *METRICS, *[
        safe_ratio(F.col(m), F.first(m).over(base_w)).alias(f"{m}_relative") for m in METRICS])


def segment_position_comparison(df: DataFrame, positions: Sequence[int] = (1, 2, 3),
                                segment_col: str = "segment") -> DataFrame:
    """Mean total clicks per (segment, listed position), relative to the segment's lowest position."""
    _require(df, "order", segment_col, "total_clicks")
    per = (select_positions(_positioned(df), list(positions))
           .where(F.col(segment_col).isNotNull())
           .groupBy(F.col(segment_col).alias("segment"), "order")
           .agg(F.avg("total_clicks").alias("mean")))
    w = Window.partitionBy("segment").orderBy("order").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return per.select("segment", "order", "mean", safe_ratio(F.col("mean"), F.first("mean").over(w)).alias("relative"))


def position_drop(df: DataFrame, metric: str = "total_clicks") -> DataFrame:
    """Percent drop of the mean metric from position 1 to 2; no row unless both exist."""
    pair = select_positions(_positioned(df), [1, 2]).agg(
        F.count(F.when(F.col("order") == 1, 1)).alias("n1"),
        F.count(F.when(F.col("order") == 2, 1)).alias("n2"),
        F.avg(F.when(F.col("order") == 1, F.col(metric))).alias("mean1"),
        F.avg(F.when(F.col("order") == 2, F.col(metric))).alias("mean2"))
    return (pair.where((F.col("n1") > 0) & (F.col("n2") > 0))
            .select(((F.lit(1.0) - safe_ratio(F.col("mean2"), F.col("mean1"))) * 100).alias("drop_pct")))


def top_positions(df: DataFrame, metric: str = "total_clicks", n: int = 3) -> DataFrame:
    """The n positions with the highest mean metric (ties to the lower position)."""
    ranking = [F.col(metric).desc(), F.col("order").asc()]
    # A distributed top-n first; the rank window then sees at most n rows.
    top = position_means(df, [metric]).where(F.col(metric).isNotNull()).orderBy(*ranking).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*ranking)).cast("bigint").alias("rank"), "order",
                      F.col(metric).alias("mean"))


def frequent_positions(df: DataFrame, n: int = 5) -> DataFrame:
    """The n positions holding the most rows (ties to the lower position)."""
    ranking = [F.col("rows").desc(), F.col("order").asc()]
    top = _positioned(df).groupBy("order").agg(F.count(F.lit(1)).alias("rows")).orderBy(*ranking).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*ranking)).cast("bigint").alias("rank"), "order", "rows")


def normalized_profile(df: DataFrame, positions: Sequence[int] | None = None,
                       metrics: Sequence[str] | None = None, default_count: int = 5) -> DataFrame:
    """Metric means across chosen positions, min-max scaled per metric (the radar table)."""
    metrics = list(metrics or PROFILE_METRICS)
    _require(df, "order", *metrics)
    rows = _positioned(df)
    if positions:
        rows = select_positions(rows, positions)
    else:
        lowest = rows.select("order").distinct().orderBy("order").limit(default_count)
        rows = rows.join(F.broadcast(lowest), "order", "left_semi")
    per = rows.groupBy("order").agg(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.avg(m).cast("double").alias("mean")) for m in metrics]).alias("ms"))
    long = per.select("order", F.explode("ms").alias("m")).select("order", "m.metric", "m.mean")
    w = Window.partitionBy("metric")
    lo, hi = F.min("mean").over(w), F.max("mean").over(w)
    scaled = (F.when(F.col("mean").isNull(), F.lit(None))
              .when(hi > lo, (F.col("mean") - lo) / (hi - lo))
              .otherwise(F.col("mean")))
    return long.select("order", "metric", "mean", scaled.alias("scaled"))


def monthly_position_stats(df: DataFrame, time_col: str = "date") -> DataFrame:
    """Row count and mean total clicks per calendar month of send and position."""
    _require(df, "order", time_col, "total_clicks")
    return (_positioned(df).where(F.col(time_col).isNotNull())
            .groupBy(F.trunc(F.to_date(time_col), "month").alias("month"), "order")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("total_clicks").alias("mean")))


def host_click_totals(df: DataFrame) -> DataFrame:
    """Rows, total clicks and mean position per link host across a click map."""
    return (df.groupBy(link_host(F.col("url")).alias("host"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("total_clicks"), F.lit(0)).cast("bigint").alias("total_clicks"),
                 F.avg("order").alias("mean_order")))


def approx_campaign_count(df: DataFrame, rsd: float = 0.02, buckets: int = 64) -> DataFrame:
    """Exact record count and a HyperLogLog++ estimate of distinct campaigns.

    Campaign ids are hashed into ``buckets`` disjoint groups, each estimated
    with its own sketch, and the estimates are summed.  Distinct sets of
    different buckets do not overlap, so the sum estimates the total; its
    relative error is about ``rsd / sqrt(buckets)`` (0.25% by default), the
    sketches merge in parallel across reducers instead of in one task, and a
    campaign holding many rows still adds one partial sketch per map task.
    """
    bucket = F.pmod(F.xxhash64("campaign_id"), F.lit(int(buckets)))
    per = df.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("records"), F.approx_count_distinct("campaign_id", rsd).alias("campaigns"))
    est = per.agg(F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
                  F.coalesce(F.sum("campaigns"), F.lit(0)).cast("bigint").alias("campaigns"))
    return est.select("records", "campaigns",
                      safe_ratio(F.col("records"), F.col("campaigns")).alias("links_per_campaign"))


def dedupe_placements(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows (NULL equals NULL, NaN equals NaN)."""
    return df.distinct()


def position_click_share(df: DataFrame) -> DataFrame:
    """Per position, the share of its campaign's clicks, averaged over campaigns with clicks.

    Exact repeated rows are dropped first so an archive appended twice does
    not count twice.  Clicks are summed per (campaign, position) before the
    per-campaign total is taken with a window, so the window sees one row per
    link position (bounded by a campaign's links), never the fact table.
    ``click_share`` is the position's part of all clicks; ``mean_share``
    weighs every campaign equally, so large campaigns do not dominate.
    """
    _require(df, "campaign_id", "order", "total_clicks")
    per = (dedupe_placements(df).where(F.col("order").isNotNull())
           .groupBy("campaign_id", "order")
           .agg(F.coalesce(F.sum("total_clicks"), F.lit(0)).alias("clicks")))
    share = per.withColumn("campaign_clicks", F.sum("clicks").over(Window.partitionBy("campaign_id")))
    overall = per.select(F.sum("clicks")).scalar()
    return (share.groupBy("order")
            .agg(F.count(F.when(F.col("campaign_clicks") > 0, 1)).alias("campaigns"),
                 F.avg(safe_ratio(F.col("clicks"), F.col("campaign_clicks"))).alias("mean_share"),
                 F.sum("clicks").alias("clicks"))
            .select("order", "campaigns", "mean_share",
                    safe_ratio(F.col("clicks"), overall).alias("click_share")))
