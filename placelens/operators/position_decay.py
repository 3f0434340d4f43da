"""How clicks fall with the position, with intervals that tell decay from chance.

The intervals come from a bootstrap over campaigns: a resample draws as many
campaigns as the segment has, with replacement.  Campaigns are dealt into blocks,
and each block draws its own campaigns for all resamples at once.  How many
draws fall to a block follows from halving the list of blocks again and again,
with a random number that depends on the seed and on the halves alone.  So all
blocks agree without talking to each other, and together they draw exactly the
right number, however many machines share the work.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.session import cut_lineage

BLOCK = 1024          # campaigns in a block, about
TOGETHER = 8          # blocks whose resamples one task adds up before they are shuffled
POSITIONS = 64        # positions resampled at once
RESAMPLES = 2000
TAIL = 0.027          # share of resamples beyond each end of the interval; a bit inside of 2.5%


def _draws(sizes: np.ndarray, block: int, resamples: int, seed: list[int]) -> np.ndarray:
    """How many draws fall to one of the blocks, for each resample of all their campaigns."""
    low, high = 0, len(sizes)
    draws = np.full(resamples, sizes.sum())
    while high - low > 1:
        middle = (low + high) // 2
        left = np.random.default_rng([*seed, low, high]).binomial(draws, sizes[low:middle].sum() / sizes[low:high].sum())
        draws, low, high = (left, low, middle) if block < middle else (draws - left, middle, high)
    return draws


def _resample(cells: pd.DataFrame, sizes: np.ndarray, resamples: int, seed: int) -> pd.DataFrame:
    """Rows and clicks per position of one block's campaigns in each resample."""
    segment, block = cells["segment"].iloc[0], int(cells["block"].iloc[0])
    key = [seed, crc32(segment.encode())]
    cells = cells.sort_values(["campaign_id", "order"])
    campaign = pd.factorize(cells["campaign_id"], use_na_sentinel=False)[0]
    count = campaign.max() + 1
    drawn = np.random.default_rng([*key, block]).multinomial(
        _draws(sizes, block, resamples, key), np.full(count, 1 / count)).T.astype(float)
    orders, row = np.unique(cells["order"], return_inverse=True)
    found = []
    for start in range(0, len(orders), POSITIONS):
        at = np.flatnonzero((row >= start) & (row < start + POSITIONS))
        sums = []
        for column in ("n", "s"):
            table = np.zeros((min(POSITIONS, len(orders) - start), count))
            table[row[at] - start, campaign[at]] = cells[column].to_numpy()[at]
            sums.append(table @ drawn)
        found += [(segment, order, n, s) for order, n, s in zip(orders[start:start + POSITIONS], *sums)]
    return pd.DataFrame(found, columns=["segment", "order", "n", "s"])


def position_decay(df: DataFrame, seed: int = 0, resamples: int = RESAMPLES) -> DataFrame:
    """(segment, order, campaigns, mean, relative, low, high): mean clicks against those of position 1.

    Rows need a segment, a position and total_clicks; repeated rows count, and
    segments compare exactly.  ``low`` and ``high`` enclose 95% of the resamples
    in which the ratio is defined.  ``relative`` and the interval are NULL where
    position 1 has no rows or no clicks.  Equal seeds give equal rows.

    The driver holds one number per block of about a thousand campaigns.
    """
    rows = df.where("segment is not null and order is not null and total_clicks is not null")
    cells = rows.groupBy("segment", "campaign_id", "order").agg(
        F.count("*").cast("double").alias("n"), F.sum("total_clicks").cast("double").alias("s"))
    sizes = (rows.groupBy("segment").agg(F.approx_count_distinct("campaign_id").alias("campaigns"))
             .select("segment", F.ceil(F.col("campaigns") / BLOCK).alias("blocks")))
    sizes = cut_lineage(sizes)
    cells = cut_lineage(cells.join(sizes, "segment").withColumn(
        "block", F.pmod(F.xxhash64("campaign_id"), F.greatest("blocks", F.lit(1)))))
    dealt: dict[str, dict[int, int]] = {}
    for segment, block, count in (cells.select("segment", "block", "campaign_id").distinct()
                                  .groupBy("segment", "block").count().collect()):
        dealt.setdefault(segment, {})[block] = count
    blocks = {segment: np.array([found.get(b, 0) for b in range(max(found) + 1)]) for segment, found in dealt.items()}

    def run(group: pd.DataFrame) -> pd.DataFrame:
        segment, sums = group["segment"].iloc[0], {}
        for _, cells in group.groupby("block"):
            for _, order, n, s in _resample(cells, blocks[segment], resamples, seed).itertuples(index=False):
                before = sums.get(order)
                sums[order] = (n, s) if before is None else (before[0] + n, before[1] + s)
        return pd.DataFrame([(segment, order, n, s) for order, (n, s) in sums.items()],
                            columns=["segment", "order", "n", "s"])

    drawn = (cells.groupBy("segment", F.floor(F.col("block") / TOGETHER)).applyInPandas(
        run, "segment string, order long, n array<double>, s array<double>")
        .select("segment", "order", F.posexplode(F.arrays_zip("n", "s")).alias("resample", "c"))
        .where("c.n > 0").groupBy("segment", "order", "resample").agg(F.sum("c.n").alias("n"), F.sum("c.s").alias("s"))
        .select("segment", "order", "resample", (F.col("s") / F.col("n")).alias("mean")))
    drawn = cut_lineage(drawn)
    first = drawn.where("order = 1 and mean <> 0").select("segment", "resample", F.col("mean").alias("first"))
    ends = (drawn.join(first, ["segment", "resample"]).groupBy("segment", "order")
            .agg(F.percentile(F.col("mean") / F.col("first"), F.array(F.lit(TAIL), F.lit(1 - TAIL))).alias("ends")))

    means = cells.groupBy("segment", "order").agg(
        F.count("campaign_id").alias("campaigns"), (F.sum("s") / F.sum("n")).alias("mean"))
    top = means.where("order = 1 and mean <> 0").select("segment", F.col("mean").alias("first"))
    relative = F.col("mean") / F.col("first")
    return means.join(top, "segment", "left").join(ends, ["segment", "order"], "left").select(
        "segment", "order", "campaigns", "mean", relative.alias("relative"),
        F.when(relative.isNotNull(), F.col("ends")[0]).alias("low"),
        F.when(relative.isNotNull(), F.col("ends")[1]).alias("high"))
