"""Reading and writing click maps and position reports.

A saved click map is a dataset of one row per ad link per campaign.  Readers
bind columns by name to the declared types, so a CSV written by an earlier
run, a Parquet table or an in-memory DataFrame all come out the same.

Writers never remove an existing dataset.  Each write lands in a new
``run=<id>`` folder below the target location and the newest complete run is
the current version, so writing again replaces what readers see while a
half-written run stays invisible.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelens.functions.numeric import nan_to_null
from placelens.schemas import CLICK_MAP_COLUMNS, ENRICHED_CLICK_MAP
from placelens.session import stored

_SUCCESS = "_SUCCESS"

# CSV written with a header, RFC 4180 quoting ('"' doubled inside quotes) and
# values kept exactly: no trimming of leading or trailing white space.  An
# empty string is written quoted ("") and NULL as an empty field; the reader
# keeps the two apart by treating only the unquoted empty field as NULL (its
# null marker is set to a character that never occurs in the data).
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": True, "nullValue": "\u0000"}


def csv_reader(spark: SparkSession):
    """A CSV reader for files written with :data:`CSV_OPTIONS`."""
    return spark.read.options(**CSV_READ_OPTIONS)


def _typed(col: str, dtype: T.DataType, source_type: T.DataType, nan_as_null: bool = True) -> F.Column:
    c = F.col(f"`{col}`")
    if source_type == dtype:
        out = c
    elif isinstance(source_type, T.StringType) and isinstance(dtype, (T.LongType, T.IntegerType)):
        # Text such as "3.0" is a number; junk becomes NULL instead of failing.
        as_double = F.trim(c).try_cast("double")
        out = F.when(as_double == F.floor(as_double), as_double).cast(dtype)
    else:
        out = c.try_cast(dtype)
    if nan_as_null and isinstance(dtype, T.DoubleType):
        out = nan_to_null(out)
    return out.alias(col)


def conform(df: DataFrame, schema: T.StructType = ENRICHED_CLICK_MAP, nan_as_null: bool = True) -> DataFrame:
    """Bind columns by name to ``schema``; absent ones are skipped, extra ones pass through."""
    source = {f.name: f.dataType for f in df.schema.fields}
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for name in df.columns:
        if name in declared:
            cols.append(_typed(name, declared[name], source[name], nan_as_null))
        else:
            cols.append(F.col(f"`{name}`"))
    return df.select(*cols)


def read_click_map(spark: SparkSession, source, fmt: str | None = None) -> DataFrame:
    """Load a saved (enriched) click map with declared column types.

    ``source`` is a DataFrame (passed through), a dataset path, or a location
    written by :func:`write_click_map` (its current run is read).  CSV is read
    with a header, RFC 4180 quoting and multi-line values.  NaN in a double
    column becomes NULL; every other value is kept unchanged.
    """
    if isinstance(source, DataFrame):
        df = source
    elif isinstance(source, str):
        path = current_run(spark, source) or source
        kind = fmt or ("csv" if path.endswith(".csv") or _has_csv(spark, path) else "parquet")
        if kind == "csv":
            df = csv_reader(spark).csv(path)
        else:
            df = spark.read.parquet(path)
    else:
        raise TypeError(f"a click map source is a DataFrame or a path, not {type(source).__name__}")
    return conform(df)


# ---------------------------------------------------------------- run folders

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def _has_csv(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return False
    return any(s.getPath().getName().endswith(".csv") for s in fs.listStatus(hpath))


def current_run(spark: SparkSession, location: str) -> str | None:
    """The newest complete ``run=`` folder below ``location``, or None."""
    fs, hpath = _fs(spark, location)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return None
    runs = sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                  if s.isDirectory() and s.getPath().getName().startswith("run="))
    for name in reversed(runs):
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/{name}/{_SUCCESS}")
        if fs.exists(done):
            return f"{location.rstrip('/')}/{name}"
    return None


def _new_run(location: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{location.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def write_dataset(df: DataFrame, location: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new run below ``location``; return the run folder."""
    path = _new_run(location)
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.parquet(path)
    return path


def write_click_map(spark: SparkSession, click_map: DataFrame, location: str,
                    fmt: str = "csv") -> DataFrame:
    """Save a click map with a header row and return it read back.

    The eight click-map columns are written in their declared order with no
    index column.  An empty click map writes nothing and returns no rows.  The
    rows are stored first, so the test for an empty one does not build them twice.
    """
    ordered = stored(click_map.select(*[F.col(f"`{c}`") for c in CLICK_MAP_COLUMNS]))
    if ordered.isEmpty():
        return ordered.limit(0)
    path = write_dataset(ordered, location, fmt)
    return read_click_map(spark, path, fmt).select(*[F.col(f"`{c}`") for c in CLICK_MAP_COLUMNS])


def write_reports(spark: SparkSession, reports: dict[str, DataFrame], location: str,
                  fmt: str = "csv") -> DataFrame:
    """Write each report as its own dataset below ``location``.

    Returns one row per dataset written, with its name and its row count as
    read back from storage.
    """
    rows = []
    for name, df in reports.items():
        path = write_dataset(df, f"{location.rstrip('/')}/{name}", fmt)
        back = csv_reader(spark).csv(path) if fmt == "csv" else spark.read.parquet(path)
        rows.append(back.select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
