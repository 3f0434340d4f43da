"""A click-map table kept as a log of per-campaign batches.

Jobs that build a click map a piece at a time (a restartable build, a refresh
after new report fetches, a stream of report pages) write each piece as one
*batch*.  A batch holds one or more parts and a manifest:

    <location>/<part>/batch=<n>/       e.g. rows, pages
    <location>/campaigns/batch=<n>/    manifest: campaign_id plus caller columns

The manifest is written last; its ``_SUCCESS`` marker commits the batch.  A
campaign's current data is that of the newest committed batch naming it, so
writing a batch replaces the campaigns it names and leaves every other
campaign as it was (an upsert by campaign_id).  A batch that stopped part way
has no committed manifest and is never read: a partially written campaign
cannot show up, and the next writer simply supersedes it with a new batch.
Nothing is ever deleted or rewritten in place.

Readers use partition discovery on the ``batch`` column, so reading the
current state is a pruned scan plus one aggregate over the (small) manifest
and a join of the parts to it on (campaign_id, batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "campaigns"
_WIDTH = 10


class CampaignLog:
    """A log of campaign batches below ``location`` (see the module docstring)."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.location).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ------------------------------------------------------------ listing

    def _batches(self, part: str) -> list[tuple[int, bool]]:
        base = self._Path(f"{self.location}/{part}")
        if not self._fs.exists(base):
            return []
        out = []
        for status in self._fs.listStatus(base):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("batch="):
                done = self._fs.exists(self._Path(f"{self.location}/{part}/{name}/_SUCCESS"))
                out.append((int(name.split("=", 1)[1]), done))
        return sorted(out)

    def committed(self) -> list[int]:
        """Ids of the committed batches, oldest first."""
        return [b for b, done in self._batches(MANIFEST) if done]

    def next_batch(self) -> int:
        """An id above every batch started so far, committed or not."""
        seen = [b for part in self._parts() for b, _ in self._batches(part)]
        return max(seen, default=0) + 1

    def _parts(self) -> list[str]:
        base = self._Path(self.location)
        if not self._fs.exists(base):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(base) if s.isDirectory()]

    # ------------------------------------------------------------ writing

    def _path(self, part: str, batch: int) -> str:
        return f"{self.location}/{part}/batch={batch:0{_WIDTH}d}"

    def write_part(self, batch: int, part: str, df: DataFrame) -> None:
        """Write one part of a batch (not yet visible to readers)."""
        df.write.mode("errorifexists").parquet(self._path(part, batch))

    def commit(self, batch: int, manifest: DataFrame) -> None:
        """Write the manifest, making the batch and its parts visible."""
        manifest.write.mode("errorifexists").parquet(self._path(MANIFEST, batch))

    def write(self, parts: dict[str, DataFrame], manifest: DataFrame) -> int:
        """Write a whole batch: every part, then the manifest. Returns its id."""
        batch = self.next_batch()
        for name, df in parts.items():
            self.write_part(batch, name, df)
        self.commit(batch, manifest)
        return batch

    # ------------------------------------------------------------ reading

    def _read(self, part: str, schema: T.StructType, batches: list[int]) -> DataFrame:
        full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
        if not batches:
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).parquet(f"{self.location}/{part}")
        return df.where(F.col("batch").isin(batches))

    def manifest(self, schema: T.StructType) -> DataFrame:
        """Every committed manifest row, with its batch id."""
        return self._read(MANIFEST, schema, self.committed())

    def latest(self, schema: T.StructType) -> DataFrame:
        """Per campaign: its newest committed batch and that batch's manifest columns."""
        m = self.manifest(schema)
        others = [c for c in schema.fieldNames() if c != "campaign_id"]
        newest = F.max_by(F.struct("batch", *others), F.col("batch"))
        return m.groupBy("campaign_id").agg(newest.alias("v")).select("campaign_id", "v.*")

    def current(self, part: str, schema: T.StructType, manifest_schema: T.StructType,
                campaigns: DataFrame | None = None) -> DataFrame:
        """Rows of ``part`` from each campaign's newest committed batch.

        With ``campaigns`` (a DataFrame with campaign_id), only those
        campaigns are returned and only the batches holding their current
        data are scanned (the batch ids, one small integer per batch, are
        resolved first).
        """
        newest = self.latest(manifest_schema).select("campaign_id", "batch")
        batches = self.committed()
        if campaigns is not None:
            newest = newest.join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
            batches = [r[0] for r in newest.select("batch").distinct().collect()]
        rows = self._read(part, schema, batches)
        return rows.join(newest, ["campaign_id", "batch"], "left_semi").drop("batch")
