"""What a position does to a metric, apart from what its campaigns do.

Long emails have low positions and often other clicks than short ones, so plain
means per position mix the two.  Here every value is explained by one number per
campaign plus one per position, fitted by least squares over all rows.

The campaigns' numbers follow from the positions', so only the latter are
unknown: one per position, a list as long as the longest email.  This list lives
on the driver.  Conjugate gradients improve it, and each step is one aggregation
over the campaigns, which stay spread over the executors with one small row each
(counts and sums per position).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions.urls import with_url_key
from placelens.session import cut_lineage

TOLERANCE = 1e-12       # of the right-hand side, at which the steps end
MOST_STEPS = 1000


def _campaign_cells(df: DataFrame, metric: str) -> DataFrame:
    """One row per campaign: its positions, with the rows n and the sum s of each."""
    value = F.nanvl(F.col(metric).cast("double"), F.lit(None).cast("double"))
    rows = df.select("campaign_id", "order", value.alias("v")).where("order is not null and v is not null")
    cells = rows.groupBy("campaign_id", "order").agg(F.count("*").cast("double").alias("n"), F.sum("v").alias("s"))
    return cut_lineage(cells.groupBy("campaign_id").agg(F.collect_list(F.struct("order", "n", "s")).alias("cells")).select(
        F.col("cells.order").alias("order"), F.col("cells.n").alias("n"), F.col("cells.s").alias("s")))


def _per_position(campaigns: DataFrame, orders: np.ndarray,
                  part: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all campaigns of ``part(campaign, position, n, s)``, per position.

    ``part`` gets the cells of many campaigns as flat arrays; each task sends one row of sums per position.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(orders))
        for batch in batches:
            if len(batch):
                campaign = np.repeat(np.arange(len(batch)), batch["order"].map(len))
                position = np.searchsorted(orders, np.concatenate(batch["order"].to_list()))
                n, s = np.concatenate(batch["n"].to_list()), np.concatenate(batch["s"].to_list())
                total += np.bincount(position, part(campaign, position, n, s), len(orders))
        yield pd.DataFrame({"position": np.arange(len(orders)), "part": total})

    sums = campaigns.mapInPandas(run, "position long, part double").groupBy("position").agg(F.sum("part").alias("part"))
    out = np.zeros(len(orders))
    for position, value in sums.collect():
        out[position] = value
    return out


def _apart_from_campaign(values: np.ndarray, campaign: np.ndarray, n: np.ndarray) -> np.ndarray:
    """n times the distance of each value from its campaign's mean, in which a value counts n times."""
    means = np.bincount(campaign, n * values) / np.bincount(campaign, n)
    return n * (values - means[campaign])


def _linked_to_first(campaigns: DataFrame, orders: np.ndarray) -> np.ndarray:
    """Which positions a chain of campaigns that share positions links to the lowest one."""
    linked = np.arange(len(orders)) == 0
    while True:
        known = linked
        reached = _per_position(campaigns, orders, lambda campaign, position, n, s: np.bincount(
            campaign, known[position])[campaign]) > 0
        if (reached | known).sum() == known.sum():
            return known
        linked = reached | known


def solve_effects(campaigns: DataFrame, orders: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The fitted number of each position less that of the lowest one; NaN where the rows do not determine it."""
    linked = _linked_to_first(campaigns, orders)
    free = linked & (np.arange(len(orders)) > 0)

    def product(x: np.ndarray) -> np.ndarray:
        return np.where(free, _per_position(
            campaigns, orders, lambda campaign, position, n, s: _apart_from_campaign(x[position], campaign, n)), 0)

    rest = np.where(free, _per_position(
        campaigns, orders, lambda campaign, position, n, s: _apart_from_campaign(s / n, campaign, n)), 0)
    effects, goal = np.zeros(len(orders)), TOLERANCE * np.abs(rest).max(initial=0)
    scaled = rest / rows
    direction, size = scaled, rest @ scaled
    for _ in range(MOST_STEPS):
        if np.abs(rest).max(initial=0) <= goal:
            break
        moved = product(direction)
        step = size / (direction @ moved)
        effects, rest = effects + step * direction, rest - step * moved
        scaled = rest / rows
        size, before = rest @ scaled, size
        direction = scaled + size / before * direction
    return np.where(linked, effects, np.nan)


def campaign_adjusted_effect(df: DataFrame, metric: str = "total_clicks") -> DataFrame:
    """(order, rows, mean, effect): the effect of each position on ``metric`` with the campaign held equal.

    Rows need a position and a metric that is neither NULL nor NaN; repeated
    rows count.  ``effect`` is relative to the lowest position, and NULL for
    positions that no chain of campaigns with common positions links to it.
    """
    campaigns = _campaign_cells(df, metric)
    cells = campaigns.select(F.explode(F.arrays_zip("order", "n", "s")).alias("c")).select("c.*")
    means = [tuple(r) for r in cells.groupBy("order").agg(F.sum("n"), F.sum("s")).orderBy("order").collect()]
    orders, n = np.array([r[0] for r in means], np.int64), np.array([r[1] for r in means])
    effects = solve_effects(campaigns, orders, n) if means else []
    rows = [(order, int(count), total / count, None if np.isnan(effect) else float(effect))
            for (order, count, total), effect in zip(means, effects)]
    return df.sparkSession.createDataFrame(rows, "order long, rows long, mean double, effect double")


def page_lift(df: DataFrame) -> DataFrame:
    """(page, rows, mean_order, actual, expected, lift): clicks of landing pages against those of their positions.

    A page is a link's URL key without its query.  ``actual`` is the mean click
    percentage of its rows, ``expected`` the mean that their positions have over
    all pages; ``lift`` is NULL where nothing is expected.  Rows need a position
    and a click percentage; repeated rows count.
    """
    value = F.nanvl(F.col("click_percentage"), F.lit(None).cast("double"))
    rows = df.select("url", "order", value.alias("v")).where("order is not null and v is not null")
    # Equal links are added up first, so that each URL is parsed once per position.
    links = rows.groupBy("url", "order").agg(F.count("*").alias("n"), F.sum("v").alias("s"))
    usual = rows.groupBy("order").agg(F.avg("v").alias("usual"))
    pages = with_url_key(links).select(F.substring_index("url_key", "?", 1).alias("page"), "order", "n", "s")
    total = F.sum("n")
    return (pages.join(usual, "order").groupBy("page")
            .agg(total.alias("rows"), (F.sum(F.col("n") * F.col("order")) / total).alias("mean_order"),
                 (F.sum("s") / total).alias("actual"), (F.sum(F.col("n") * F.col("usual")) / total).alias("expected"))
            .withColumn("lift", F.when(F.col("expected") != 0, F.col("actual") / F.col("expected"))))
