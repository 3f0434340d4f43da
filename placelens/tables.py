"""Access to the landed tables of a data folder (one Parquet dataset each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CAMPAIGN_PAGES = "campaign_pages"
CAMPAIGN_HTML = "campaign_html"
CLICK_PAGES = "click_pages"
BLOCKED_HOSTS = "blocked_hosts"
LINK_PLACEMENTS = "link_placements"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a stream of its files (schema taken from the table).

    The path is a one-name glob, which the file stream source accepts for a
    single file as well as for a folder of files.
    """
    schema = load(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")
