"""Spark session settings the jobs are tuned for, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Adaptive execution re-plans joins and coalesces
# shuffle partitions from runtime sizes; HTML bodies can be hundreds of KB, so
# Arrow batches going to the link extractor are kept small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
}


def build_session(master: str | None = None, app_name: str = "placelens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs and stream checkpoints.

    It is the folder named by ``spark.checkpoint.dir``; jobs that must write
    (saved click maps, reports, restart records, stream state) write below it.
    A local-mode session without one gets a fresh folder; on a cluster the
    setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        # A context whose reliable checkpoint folder was set in code.
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = current.get() if current.isDefined() else None
    if not path and spark.sparkContext.master.partition("[")[0] == "local":
        # In local mode this machine is the whole cluster, so a folder of its
        # own is shared by every executor thread.
        path = tempfile.mkdtemp(prefix="placelens-shared-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/placelens/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system of its path."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's reliable checkpoints at the shared folder."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    path = f"{shared_dir(spark)}/placelens/rdd-checkpoints"
    sc.setCheckpointDir(path)
    return path


def cut_lineage(df):
    """Materialize ``df`` as a reliable checkpoint in the shared folder.

    Used where one expensive intermediate feeds several branches of a plan:
    it is computed once, survives the loss of executors, and later stages
    start from the written files instead of recomputing the lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """``df`` written once as a table in the shared folder and read back.

    Used for the small side of a join whose other side is large (HTML bodies,
    report pages).  Spark knows the size in bytes of a written table, so the
    planner broadcasts it where it fits ``spark.sql.autoBroadcastJoinThreshold``
    and the large side is then not shuffled.
    """
    path = new_run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
