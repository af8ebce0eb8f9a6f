"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "pingscope",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job expects.

    Sessions run in UTC, with adaptive execution on so that shuffle widths,
    join strategies and skewed partitions are re-planned at run time, and
    with microsecond Parquet timestamps so that lake filters push down.
    Streaming state (open windows, sessions, dedup keys for every endpoint)
    is kept in RocksDB on local disk instead of the JVM heap, with changelog
    checkpoints so each micro-batch uploads only what changed.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC: hours, days and clock texts are UTC ones."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    It is the one named by ``spark.checkpoint.dir``.  Only when the session
    names none (a local run) is a fresh folder created and registered.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="pingscope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialize(df):
    """Write ``df`` to the shared checkpoint folder now and return a
    DataFrame that reads it back.

    Use it where several branches of a plan read the same costly input (an
    aggregate joined back to its own input, a model's features read for
    training, scoring and baselines): the input is computed once, its
    lineage is cut, and a lost executor does not lose it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
