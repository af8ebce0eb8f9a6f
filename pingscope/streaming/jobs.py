"""Streaming queries over pings and topic messages.

Windows close when the watermark (largest event time seen minus the
allowed lateness) passes their end; each closed window is appended once.
Rows for an already closed window are dropped from the metrics but kept in
the raw lake.  The watermark is shared by all endpoints.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from pingscope.functions.health import is_error, uptime_pct
from pingscope.functions.timefmt import floor_time, utc_day
from pingscope.operators.probes import to_messages, to_pings
from pingscope.operators.reports import newest_per_url
from pingscope.operators.outages import window_status
from pingscope.operators.windows import window_metrics
from pingscope.schemas import LATENESS, MESSAGE, METRIC, OK_CODES, PING, PING_COLUMNS, WINDOW
from pingscope.sources.lake import ENDPOINT_LOOKUP, move_files, read_current_version, read_lake, write_table_version
from pingscope.sources.topic import decode_pings, read_message_files, topic_records
from pingscope.streaming.progress import BATCH, BatchLog, read_batches


def stream_metrics(pings: DataFrame, size: str = WINDOW, lateness: str = LATENESS,
                   keys: Sequence[str] = ("url",), ok_codes: Sequence[int] = OK_CODES,
                   slide: str | None = None) -> DataFrame:
    """Watermarked window metrics; in append mode each window is emitted once,
    when the watermark passes its end.

    The watermark is shared by all endpoints: one ping stamped in the future
    closes every endpoint's open windows early, and later rows for those
    windows are dropped from the metrics (the raw lake keeps them; a batch
    backfill recovers the complete windows).
    """
    return window_metrics(pings.withWatermark("timestamp", lateness), size, keys, ok_codes, slide)


def down_alerts(pings: DataFrame, size: str = WINDOW, lateness: str = LATENESS) -> DataFrame:
    """One alert per closed window in which an endpoint had an error."""
    m = stream_metrics(pings, size, lateness)
    return (m.where(F.col("error_count") > 0)
            .select("start_time", "end_time", "url", "total_pings", "error_count", uptime_pct().alias("uptime_pct")))


def failure_sessions(pings: DataFrame, gap: str = "2 minutes", lateness: str = LATENESS,
                     ok_codes: Sequence[int] = OK_CODES) -> DataFrame:
    """Sessions of failing pings per endpoint: a session lasts while each
    failure follows the previous one by less than ``gap`` and ends ``gap``
    after its last failure.  Closed sessions are emitted once."""
    # A session window also takes events exactly one gap apart, hence a gap
    # that is one microsecond shorter.
    # The watermark must follow every ping, not only failures, so that quiet
    # periods still close sessions.  Catalyst pushes filters that do not
    # mention the event time below the watermark, so the failure test is
    # written as one predicate over the event time, which stays above it.
    failing = F.when(F.col("timestamp").isNotNull(),
                     F.col("url").isNotNull() & is_error("status_code", ok_codes)).otherwise(F.lit(False))
    fails = pings.withWatermark("timestamp", lateness).where(failing)
    return (fails
            .groupBy(F.session_window("timestamp", f"{gap} -1 microseconds").alias("_s"), "url")
            .agg(F.count(F.lit(1)).alias("failures"))
            .select("url", F.col("_s.start").alias("session_start"), (F.col("_s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
                    "failures"))


def dedup_pings(pings: DataFrame, horizon: str = "10 minutes") -> DataFrame:
    """Drop copies of a ping (all five fields equal).  State for a ping is
    kept until the watermark, ``horizon`` behind the largest time seen,
    passes it, which bounds the state.  A ping arriving later than the
    horizon is dropped with the state, so pick a horizon that covers the
    expected lateness (the stream job's raw lake keeps every row)."""
    return (pings.where(F.col("timestamp").isNotNull())
            .withWatermark("timestamp", horizon)
            .dropDuplicates(PING_COLUMNS))


def append_parquet(df: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                   processing_time: str | None = None, name: str | None = None,
                   partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Start an append-mode Parquet file sink with its own checkpoint,
    optionally partitioned into folders by ``partition_by`` columns."""
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("path", path).option("checkpointLocation", checkpoint)
         .options(**ENDPOINT_LOOKUP if "url" in df.columns else {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


@dataclass
class Pipeline:
    """The two queries of the stream job."""
    raw: StreamingQuery
    metrics: StreamingQuery

    def await_any(self, timeout: float | None = None) -> bool:
        """Block until either query ends, then stop the other: the job ends
        when either does.  Raises the failure that ended it, if any.  Returns
        False if both still run after ``timeout`` seconds.

        Other queries of the session are left alone.
        """
        return self._await(any, timeout)

    def await_all(self) -> None:
        """Block until both queries have finished; a failure of one stops the other and is raised."""
        self._await(all, None)

    def _await(self, enough, timeout: float | None) -> bool:
        queries = (self.raw, self.metrics)
        deadline = None if timeout is None else time.monotonic() + timeout
        while True:
            ended = [not q.isActive for q in queries]
            failed = next((q.exception() for q, over in zip(queries, ended) if over and q.exception() is not None), None)
            if failed is not None or enough(ended):
                self.stop()
                if failed is not None:
                    raise failed
                return True
            if deadline is not None and time.monotonic() >= deadline:
                return False
            time.sleep(0.2)

    def stop(self) -> None:
        for q in (self.raw, self.metrics):
            q.stop()


def stream_lake(spark: SparkSession, path: str, schema: T.StructType = PING, by_date: bool = True) -> DataFrame:
    """A lake that another query writes, as a stream: files come in the order, and as often, as that query committed them."""
    stored = T.StructType([*schema.fields, T.StructField("date", T.DateType())]) if by_date else schema
    return spark.readStream.schema(stored).parquet(path).select(*schema.fieldNames())


def start_pipeline(messages: DataFrame, raw_path: str, metrics_path: str, checkpoint_root: str,
                   size: str = WINDOW, lateness: str = LATENESS, available_now: bool = False,
                   processing_time: str | None = None, by_date: bool = True, metrics_checkpoint: str = "metrics") -> Pipeline:
    """The stream job: decode topic records, append every ping (bad ones as
    null rows) to the raw lake, and each closed window per endpoint to the
    metrics lake.  One checkpoint folder per query.

    The metrics query reads the raw lake as a stream.  So each message is
    decoded once, and after any restart the metrics rest on exactly the pings
    that the raw lake holds.  With ``available_now`` it starts when the raw
    lake is complete, and this call returns then.

    With ``by_date`` both lakes are partitioned into ``date=`` folders (UTC
    date of the ping, or of the window start), so time-range reads prune
    whole days; pings without a time go to the null partition.

    A checkpoint fixes the window size, keys, measures and state partition
    count (``spark.sql.shuffle.partitions`` at first start).  To change any of
    them, give the metrics query another lake and another checkpoint folder
    under ``checkpoint_root``: it then starts from the first ping of the raw
    lake, while the raw lake goes on where it stopped.
    """
    raw = start_raw_lake(messages, raw_path, f"{checkpoint_root}/raw", available_now, processing_time, by_date)
    if available_now:
        raw.awaitTermination()
    return Pipeline(raw, start_metrics_lake(messages.sparkSession, raw_path, metrics_path, f"{checkpoint_root}/{metrics_checkpoint}", size, lateness,
                                            available_now, processing_time, by_date))


def start_raw_lake(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None, by_date: bool = True) -> StreamingQuery:
    """The first query of :func:`start_pipeline`: topic records to the raw lake."""
    pings = decode_pings(messages)
    if by_date:
        pings = pings.withColumn("date", utc_day("timestamp"))
    return append_parquet(pings, path, checkpoint, available_now, processing_time, partition_by=("date",) if by_date else ())


def start_metrics_lake(spark: SparkSession, raw_path: str, path: str, checkpoint: str, size: str = WINDOW, lateness: str = LATENESS,
                       available_now: bool = False, processing_time: str | None = None, by_date: bool = True) -> StreamingQuery:
    """The second query of :func:`start_pipeline`: closed windows of the raw lake's pings to the metrics lake."""
    metrics = stream_metrics(stream_lake(spark, raw_path, PING, by_date), size, lateness)
    if by_date:
        metrics = metrics.withColumn("date", utc_day("start_time"))
    return append_parquet(metrics, path, checkpoint, available_now, processing_time, partition_by=("date",) if by_date else ())


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Metrics so far of the windows that a metrics query still holds open.

    They are read from the state in its ``checkpoint`` folder, as of the last
    micro-batch; the query is not disturbed and emits them when they close.
    """
    state = spark.read.format("statestore").load(checkpoint)
    sums = F.col("value").cast("struct<latency: double, known: long, total_pings: long, error_count: long>").alias("sums")
    return state.select("key", sums).select(
        F.col("key.window.start").alias("start_time"), F.col("key.window.end").alias("end_time"), "key.url",
        F.try_divide("sums.latency", F.col("sums.known").cast("double")).alias("avg_latency"), "sums.total_pings", "sums.error_count")


def live_windows(spark: SparkSession, metrics_path: str, checkpoint: str) -> DataFrame:
    """Closed windows of the metrics lake and open ones of its query, told apart by ``is_open``."""
    closed = read_back(spark, metrics_path, METRIC)
    return closed.withColumn("is_open", F.lit(False)).unionByName(open_windows(spark, checkpoint).withColumn("is_open", F.lit(True)))


@dataclass
class Replay:
    """Lakes after a replay, and what each delivery's metrics batch reported: ``delivery`` with the columns of a batch log."""
    raw: DataFrame
    metrics: DataFrame
    batches: DataFrame


#: Records of a delivery for each file and each state partition of a replay: enough that a task is worth its start, few enough to share out a delivery.
TASK_ROWS = 25_000


@contextmanager
def state_partitions(spark: SparkSession, rows: int) -> Iterator[None]:
    """Streaming queries first started within keep their state in as many partitions as micro-batches of ``rows`` rows need, at most the session's number."""
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(usual), max(1, math.ceil(rows / TASK_ROWS)))))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def replay_topic(messages: DataFrame, folder: str, hours: int = 1, size: str = WINDOW, lateness: str = LATENESS, delivery: Column | None = None,
                 restart: bool = False) -> Replay:
    """Run the stream job over stored topic records as they came, so many hours at a time.

    Each delivery holds the records that the broker stored in one such span
    (UTC).  It is one micro-batch of the metrics, and all windows it closes are
    written before the next one comes.  ``delivery``, a time in whole seconds,
    tells otherwise which records arrive together.  With ``restart`` the whole
    job stops after each delivery and goes on from its checkpoints; else the
    metrics query keeps running.  Everything is written under ``folder``.
    """
    spark = messages.sparkSession
    at = floor_time("broker_time", 3600 * hours) if delivery is None else delivery
    records = messages.select(*MESSAGE.fieldNames(), F.unix_seconds(at).alias("delivery"))
    # Ranges divide large deliveries between tasks and keep small ones in few files.
    (records.repartitionByRange("delivery", "partition", "offset")
     .write.partitionBy("delivery").option("maxRecordsPerFile", TASK_ROWS).parquet(f"{folder}/deliveries"))
    deliveries = spark.read.parquet(f"{folder}/deliveries").groupBy("delivery").count().orderBy("delivery").collect()
    largest = max((d["count"] for d in deliveries), default=0)
    first_batch, metrics = [], None
    with BatchLog(spark, f"{folder}/batches") as log:
        try:
            for at in [d.delivery for d in deliveries]:
                move_files(spark, f"{folder}/deliveries/delivery={at}", f"{folder}/topic", f"{at}-")
                start_raw_lake(read_message_files(spark, f"{folder}/topic"), f"{folder}/raw", f"{folder}/checkpoints/raw", available_now=True).awaitTermination()
                if metrics is None or restart:
                    with state_partitions(spark, largest):
                        metrics = start_metrics_lake(spark, f"{folder}/raw", f"{folder}/metrics", f"{folder}/checkpoints/metrics", size, lateness, available_now=restart)
                if restart:
                    metrics.awaitTermination()
                else:
                    metrics.processAllAvailable()
                log.finish(metrics)
                done = first_batch[-1][1] if first_batch else -1
                first_batch += [(at, p.batchId) for p in metrics.recentProgress if p.numInputRows and p.batchId > done]
        finally:
            if metrics is not None:
                metrics.stop()
    batches = spark.createDataFrame(first_batch, "at long, batch_id long").select(F.timestamp_seconds("at").alias("delivery"), "batch_id")
    reported = read_batches(spark, f"{folder}/batches", str(metrics.id)) if metrics is not None else spark.createDataFrame([], BATCH)
    return Replay(read_back(spark, f"{folder}/raw", PING), read_back(spark, f"{folder}/metrics", METRIC), batches.join(reported, "batch_id").drop("query_id"))


def late_ping_losses(run: Replay, size: str = WINDOW, lateness: str = LATENESS) -> DataFrame:
    """Closed windows whose metrics lack late pings: start_time, url, ``raw_pings`` (in
    the raw lake) and ``missing`` (of them, not in the metrics lake)."""
    closed_by = run.raw.select(F.max("timestamp") - F.expr(f"INTERVAL {lateness}")).scalar()
    whole = window_metrics(run.raw, size).where(F.col("end_time") <= closed_by).select("start_time", "url", F.col("total_pings").alias("raw_pings"))
    counted = run.metrics.select(F.col("start_time").alias("_start"), F.col("url").alias("_url"), "total_pings")
    both = whole.join(counted, (F.col("start_time") == F.col("_start")) & F.col("url").eqNullSafe(F.col("_url")), "left")
    missing = F.col("raw_pings") - F.coalesce("total_pings", F.lit(0))
    return both.where(missing > 0).select("start_time", "url", "raw_pings", missing.alias("missing"))


def late_pings(messages: DataFrame, run: Replay, hours: int = 1, size_seconds: int = 60) -> DataFrame:
    """Pings that came after their window had closed, by the watermark that the
    stream reported for the batch that took them."""
    pings = decode_pings(messages, keep=("partition", "offset", "broker_time")).where(F.col("timestamp").isNotNull())
    end = F.timestamp_micros(F.unix_micros(floor_time("timestamp", size_seconds)) + F.lit(1_000_000 * size_seconds))
    batches = run.batches.select("delivery", "batch_id", "watermark")
    taken = pings.withColumn("window_end", end).withColumn("delivery", floor_time("broker_time", 3600 * hours)).join(F.broadcast(batches), "delivery")
    return taken.where(F.col("window_end") <= F.col("watermark")).select("partition", "offset", "timestamp", "url", "broker_time", "window_end", "batch_id", "watermark")


def publish_attempts(attempts: DataFrame, topic_folder: str, dropped_folder: str, checkpoint_root: str, available_now: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Turn a stream of probe attempts into topic records, and log the attempts that yield none.

    Records are keyless and lie in a folder that :func:`pingscope.sources.topic.read_message_files`
    reads; the attempt's id is their offset.
    """
    out = to_messages(attempts)
    records = topic_records(out.messages, F.lit(0), F.col("attempt_id"))
    return (append_parquet(records, topic_folder, f"{checkpoint_root}/topic", available_now),
            append_parquet(out.dropped, dropped_folder, f"{checkpoint_root}/dropped", available_now))


def start_latest_status(pings: DataFrame, table_root: str, checkpoint: str, size: str = WINDOW,
                        lateness: str = LATENESS, available_now: bool = False) -> StreamingQuery:
    """Keep a table of each endpoint's newest closed window and its status.

    Each micro-batch of closed windows is merged with the current table
    (newest window per endpoint wins) and written as a new table version,
    which becomes current only once complete.
    """
    closed = stream_metrics(pings, size, lateness).where(F.col("url").isNotNull())

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        current = read_current_version(spark, table_root, schema=METRIC)
        both = current.select(*METRIC.fieldNames()).unionByName(batch.select(*METRIC.fieldNames()))
        write_table_version(newest_per_url(both).select(*METRIC.fieldNames()), table_root)

    w = closed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def latest_status_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current status table: newest closed window and status per endpoint."""
    t = read_current_version(spark, table_root, schema=METRIC)
    return window_status(t).select("url", "end_time", "avg_latency", "total_pings", "error_count", "status")


def probe_pings(attempts: DataFrame) -> DataFrame:
    """Stream of recorded probe attempts shaped into pings (no lateness limit)."""
    return to_pings(attempts)


def read_back(spark: SparkSession, path: str, schema=METRIC) -> DataFrame:
    """Batch read of a streaming sink folder, trusting its commit log, with
    the lake's own columns (partition columns such as ``date`` left out)."""
    return read_lake(spark, path, schema).select(*schema.fieldNames())

