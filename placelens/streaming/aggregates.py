"""Running position aggregates over click-map rows that arrive as a stream.

Rows may arrive in any order and long after their send date, so no
watermark drops them: the state holds one small row per key (per position,
or per day and position), which grows with the calendar and the number of
positions, not with the number of rows.  Each micro-batch writes the whole
small table as a new version, and readers take the newest complete one.  Every
aggregate is a count or a sum, so the final result does not depend on arrival
order or batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelens.functions.numeric import nan_to_null
from placelens.schemas import METRICS
from placelens.sources.click_map_io import current_run, write_dataset

POSITION_STATS = T.StructType([T.StructField("order", T.LongType()), T.StructField("rows", T.LongType())] + [
    f for m in METRICS for f in (
        T.StructField(f"{m}_count", T.LongType()),
        T.StructField(f"{m}_sum", T.LongType() if m in ("total_clicks", "unique_clicks") else T.DoubleType()),
        T.StructField(f"{m}_mean", T.DoubleType()))])

DAILY_CLICKS = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("order", T.LongType()),
    T.StructField("rows", T.LongType()), T.StructField("total_clicks", T.LongType())])


def position_stats_stream(rows: DataFrame) -> DataFrame:
    """Per position: row count and count, sum and mean of each click metric (NaN and NULL skipped)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in METRICS:
        v = nan_to_null(F.col(m)) if m.endswith("percentage") else F.col(m)
        aggs += [F.count(v).alias(f"{m}_count"), F.sum(v).alias(f"{m}_sum"), F.avg(v).alias(f"{m}_mean")]
    return rows.where(F.col("order").isNotNull()).groupBy("order").agg(*aggs)


def daily_clicks_stream(rows: DataFrame, time_col: str = "date") -> DataFrame:
    """Per (calendar day, position): row count and total clicks (NULL counts 0)."""
    return (rows.where(F.col(time_col).isNotNull() & F.col("order").isNotNull())
            .groupBy(F.to_date(time_col).alias("day"), "order")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("total_clicks"), F.lit(0)).cast("bigint").alias("total_clicks")))


def run_to_table(agg: DataFrame, location: str, checkpoint: str, schema: T.StructType,
                 trigger: dict | None = None) -> DataFrame:
    """Run a streaming aggregate into a table below ``location``; return the table.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    what is available now and stop).  The checkpoint makes a restarted query
    continue where it stopped, with its aggregation state; a micro-batch that
    Spark replays writes the same table again.
    """
    spark: SparkSession = agg.sparkSession
    query = (agg.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, epoch: write_dataset(df, location))
             .trigger(**(trigger or {"availableNow": True}))
             .start())
    query.awaitTermination()
    newest = current_run(spark, location)
    return spark.read.schema(schema).parquet(newest) if newest else spark.createDataFrame([], schema)
