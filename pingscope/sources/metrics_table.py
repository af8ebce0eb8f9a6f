"""A metrics table kept in buckets by window and endpoint, so that upserts never move it.

An upsert only appends its windows, each marked with the time of the upsert.
Readers take the newest row of each window and endpoint.  As both lie in one
bucket, the stored rows are neither shuffled nor rewritten.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession, functions as F

from pingscope.schemas import METRIC, METRIC_COLUMNS

KEY = ("start_time", "url")


def open_metrics_table(spark: SparkSession, path: str, buckets: int) -> str:
    """Name of the metrics table stored under ``path``, which is created if new.

    A table keeps its number of buckets.  Choose it so that a bucket fits in a
    task's memory for as long as the table grows before :func:`compact_metrics_table`.
    """
    name = f"metric_windows_{hashlib.md5(path.encode()).hexdigest()[:16]}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in METRIC.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, upserted_us BIGINT) USING parquet "
              f"CLUSTERED BY ({', '.join(KEY)}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def upsert_metrics(windows: DataFrame, table: str, buckets: int) -> None:
    """Add ``windows`` (one row per window and endpoint) to the table; they replace earlier rows of their keys.

    A null endpoint is a key like any other.  Upserts come from one writer at
    a time; one that failed can be repeated.
    """
    marked = windows.select(*METRIC_COLUMNS, F.lit(time.time_ns() // 1000).alias("upserted_us"))
    marked.repartition(buckets, *KEY).write.insertInto(table)


def current_metrics(spark: SparkSession, table: str) -> DataFrame:
    """The newest row of each window and endpoint."""
    values = [c for c in METRIC_COLUMNS if c not in KEY]
    newest = spark.table(table).groupBy(*KEY).agg(F.max_by(F.struct(*values), "upserted_us").alias("newest"))
    return newest.select(*KEY, "newest.*").select(*METRIC_COLUMNS)


def compact_metrics_table(spark: SparkSession, table: str, path: str, buckets: int) -> str:
    """Write the current rows as a new table under ``path`` and return its name; the old table stays."""
    compact = open_metrics_table(spark, path, buckets)
    upsert_metrics(current_metrics(spark, table), compact, buckets)
    return compact
