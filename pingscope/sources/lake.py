"""The raw ping lake and the metrics lake.

Both lakes are Parquet folders written by streaming file sinks.  A folder
read honours the sink's commit log, so half-written or uncommitted files
are not seen; an explicit file list bypasses the log.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from pingscope.functions.health import uptime_pct
from pingscope.schemas import METRIC
from pingscope.session import new_run_dir

log = logging.getLogger(__name__)


def read_lake(spark: SparkSession, path: str, schema: T.StructType = METRIC,
              skip_bad: bool = False) -> DataFrame:
    """Read a whole lake with its fixed schema.

    ``skip_bad`` skips files that cannot be read (zero-byte, truncated, not
    Parquet) instead of failing.  A missing or empty folder gives an empty
    result with the schema.
    """
    reader = spark.read.schema(schema)
    if skip_bad:
        reader = reader.option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) \
                or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


#: Write options with which a lake's row groups can tell that they lack an endpoint.
#: The filter's size follows the number of endpoints in the row group, up to the stated bytes.
ENDPOINT_LOOKUP = {"parquet.bloom.filter.enabled#url": "true", "parquet.bloom.filter.adaptive.enabled": "true", "parquet.bloom.filter.max.bytes": str(1 << 20)}


def endpoint_history(spark: SparkSession, path: str, url: str, schema: T.StructType = METRIC) -> DataFrame:
    """One endpoint's rows of a lake; row groups whose filter on ``url`` lacks it are not read."""
    return read_lake(spark, path, schema).where(F.col("url") == url)


def with_uptime(metrics: DataFrame) -> DataFrame:
    """Metric rows with ``uptime_pct`` derived on read."""
    return metrics.withColumn("uptime_pct", uptime_pct())


def read_recent_files(spark: SparkSession, path: str, n_files: int,
                      schema: T.StructType = METRIC, pattern: str = "{*.parquet,*/*.parquet}") -> DataFrame:
    """Rows of only the ``n_files`` newest Parquet files of a lake folder.

    Files matching ``pattern`` in the folder (by default its own Parquet
    files and those one partition folder down, such as ``date=...``) are
    listed without reading their contents, ranked by modification time (then path) and read by
    explicit path.  Listing through a glob bypasses a streaming sink's
    commit log, as a plain file listing does, so uncommitted files can be
    read.  Zero-byte files are skipped.  Only the ``n_files`` chosen paths
    reach the driver.
    """
    try:
        listing = (spark.read.format("binaryFile").load(f"{path.rstrip('/')}/{pattern}")
                   .select("path", "modificationTime", "length"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    chosen = [r["path"] for r in listing.where(F.col("length") > 0)
              .orderBy(F.desc("modificationTime"), F.desc("path")).limit(int(n_files)).collect()]
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("ignoreCorruptFiles", "true").parquet(*chosen)


def rows_in_newest_files(rows: DataFrame, listing: DataFrame, n_files: int,
                         file_col: str = "file_name") -> DataFrame:
    """Lake rows held in the ``n_files`` newest listed files.

    ``listing`` has one row per file with ``file_name`` and ``modified_at``;
    files of any size or commit state are ranked by modification time, then
    name, both descending.  The chosen list has at most ``n_files`` rows, so
    it is broadcast to the scan of the rows.
    """
    newest = (listing.select(F.col("file_name").alias("_f"), "modified_at")
              .orderBy(F.desc("modified_at"), F.desc("_f")).limit(int(n_files)).select("_f"))
    return rows.join(F.broadcast(newest), rows[file_col] == newest["_f"], "left_semi")


def readable_listing(listing: DataFrame) -> DataFrame:
    """Files that are committed and hold a complete Parquet file."""
    return listing.where(
        (F.col("size_bytes") > 0) & (F.col("header") == "PAR1") & (F.col("footer") == "PAR1")
        & F.col("committed"))


def readable_rows(rows: DataFrame, listing: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Lake rows whose file is listed, readable and committed."""
    good = readable_listing(listing).select(F.col("file_name").alias("_f"))
    return rows.join(good, rows[file_col] == good["_f"], "left_semi")


def skipped_files(listing: DataFrame) -> DataFrame:
    """Listed files a tolerant scan leaves out, with the reason."""
    reason = (F.when(F.col("size_bytes") <= 0, F.lit("empty"))
              .when(F.coalesce(F.col("header"), F.lit("")) != "PAR1", F.lit("not_parquet"))
              .when(F.coalesce(F.col("footer"), F.lit("")) != "PAR1", F.lit("truncated"))
              .when(~F.col("committed"), F.lit("uncommitted")))
    return listing.select("file_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def union_fragments(*frames: DataFrame) -> DataFrame:
    """UNION ALL of lake fragments, matched by column name, keeping repeats.

    Columns missing from a fragment are filled with nulls.
    """
    if not frames:
        raise ValueError("union_fragments needs at least one DataFrame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def move_files(spark: SparkSession, folder: str, target: str, prefix: str) -> None:
    """Move the files of ``folder`` into the folder ``target``, with ``prefix`` before their names."""
    fs, source = _hadoop_fs(spark, folder)
    jvm = spark.sparkContext._jvm
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(target))
    for status in fs.listStatus(source):
        path = status.getPath()
        if not fs.rename(path, jvm.org.apache.hadoop.fs.Path(f"{target}/{prefix}{path.getName()}")):
            raise OSError(f"cannot move {path.toString()} to {target}")


def write_table_version(df: DataFrame, root: str, partition_by: Sequence[str] = (),
                        mode_compression: str = "snappy") -> str:
    """Write ``df`` as a new version folder of the table at ``root``.

    The new version becomes current only once Spark has committed all of its
    files (its ``_SUCCESS`` marker exists), so readers never see a partly
    written table; earlier versions are left in place.  Returns the path.
    """
    version = f"{root.rstrip('/')}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").option("compression", mode_compression).options(**ENDPOINT_LOOKUP if "url" in df.columns else {})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def finished_folders(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Folders under ``root`` that match ``pattern`` and that Spark has written completely, sorted by path."""
    fs, _ = _hadoop_fs(spark, root)
    jvm = spark.sparkContext._jvm
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{pattern}/_SUCCESS"))
    return sorted(s.getPath().getParent().toString() for s in statuses or [])


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest completely written version folder of a table, if any."""
    versions = finished_folders(spark, root, "v=*")
    return versions[-1] if versions else None


def read_current_version(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the current version of a versioned table."""
    path = current_version(spark, root)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no complete version under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_side_tables(spark: SparkSession, job: str, **tables: DataFrame) -> str:
    """Write what a job yields beside its result, one Parquet table per name.

    The tables go to a new folder ``<job>-<run>`` under the shared folder,
    whose path is returned and logged.
    """
    folder = new_run_dir(spark, job)
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    log.info("%s wrote %s to %s", job, ", ".join(tables), folder)
    return folder
