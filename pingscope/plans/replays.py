"""The stream job run again over the stored topic, to see what late pings and restarts do.

Each job takes the topic in deliveries of some hours of broker time, as if the
stream job were started that often, and leaves its lakes, checkpoints and the
table of what each micro-batch reported under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pingscope.functions.timefmt import utc_literal
from pingscope.plans.ingest import _DECODE_CTE
from pingscope.plans.maintenance import read_metrics_table, write_closed_windows
from pingscope.plans.streams import STREAM_RAW_LAKE_SQL
from pingscope.schemas import MESSAGE, PING
from pingscope.session import new_run_dir, use_utc
from pingscope.sources.tables import read_table
from pingscope.sources.topic import distinct_records, read_message_files
from pingscope.streaming import jobs as S

#: Hours of broker time between two runs of the stream job in :func:`late_data`.
SCHEDULE_HOURS = 6
#: When the stream job stops in :func:`checkpoint_resume` and :func:`change_window_size` (broker time, UTC).
STOP = "2025-04-06 00:00:00"


def late_data(spark: SparkSession, root: str) -> DataFrame:
    """Pings that the metrics dropped as late when the stream job runs every six hours."""
    messages = distinct_records(read_table(use_utc(spark), root, "ping_messages"))
    run = S.replay_topic(messages, new_run_dir(spark, "late-data"), SCHEDULE_HOURS)
    return S.late_pings(messages, run, SCHEDULE_HOURS).select("partition", "offset", "timestamp", "url", "broker_time", "window_end")


def late_ping_losses(spark: SparkSession, root: str) -> DataFrame:
    """Windows whose metrics lack late pings when the stream job runs hourly."""
    messages = read_table(use_utc(spark), root, "ping_messages")
    return S.late_ping_losses(S.replay_topic(messages, new_run_dir(spark, "late-ping-losses"), 1))


def resume_after_stop(spark: SparkSession, messages: DataFrame) -> S.Replay:
    """Lakes of a stream job that stopped at :data:`STOP` and was started again on its checkpoints."""
    stop = utc_literal(STOP)
    arrival = F.when(F.col("broker_time") < stop, F.timestamp_seconds(F.lit(0))).otherwise(stop)
    return S.replay_topic(messages, new_run_dir(spark, "checkpoint-resume"), delivery=arrival, restart=True)


def checkpoint_resume(spark: SparkSession, root: str) -> DataFrame:
    """The raw lake after a stop and restart of the stream job: each message once."""
    return resume_after_stop(spark, read_table(use_utc(spark), root, "ping_messages")).raw


CHECKPOINT_RESUME_SQL = STREAM_RAW_LAKE_SQL


def change_window_size(spark: SparkSession, root: str) -> DataFrame:
    """The metrics history after the stream job went from one-minute to five-minute windows.

    The raw lake goes on from its checkpoint.  The metrics query starts anew
    into a lake of its own, and the one-minute lake stays.  Both metrics lakes
    lack pings that came after their window had closed, so the history is
    computed from the raw lake and written as a table.
    """
    messages = read_table(use_utc(spark), root, "ping_messages").select(*MESSAGE.fieldNames())
    folder = new_run_dir(spark, "change-window-size")
    early = F.coalesce(F.col("broker_time") < utc_literal(STOP), F.lit(False))
    for records, minutes in ((messages.where(early), 1), (messages.where(~early), 5)):
        records.write.mode("append").parquet(f"{folder}/topic")
        name = f"metrics-{minutes}min"
        S.start_pipeline(read_message_files(spark, f"{folder}/topic"), f"{folder}/raw", f"{folder}/{name}", f"{folder}/checkpoints",
                         f"{minutes} minutes", available_now=True, metrics_checkpoint=name).await_all()
    write_closed_windows(spark, S.read_back(spark, f"{folder}/raw", PING), f"{folder}/history", "5 minutes")
    return read_metrics_table(spark, f"{folder}/history")


CHANGE_WINDOW_SIZE_SQL = f"""
WITH r AS ({STREAM_RAW_LAKE_SQL}),
w AS (SELECT make_timestamp(epoch_us(timestamp) // 300000000 * 300000000) AS start_time, url, avg(latency_ms) AS avg_latency, count(*)::BIGINT AS total_pings,
             count(*) FILTER (WHERE status_code <> 200)::BIGINT AS error_count FROM r WHERE timestamp IS NOT NULL GROUP BY 1, 2)
SELECT start_time, start_time + INTERVAL 5 MINUTE AS end_time, url, avg_latency, total_pings, error_count
FROM w WHERE epoch_us(start_time) + 300000000 <= (SELECT max(epoch_us(timestamp)) FROM r) - 60000000
"""


def _late_sql(hours: int, records: str) -> str:
    """Messages ``l`` with ``late``: their window ended by the newest event time of earlier deliveries less a minute."""
    return "WITH " + _DECODE_CTE + f""",
p AS (SELECT *, epoch_us(broker_time) // ({hours} * 3600000000) AS delivery, (epoch_us(d_ts) // 60000000 + 1) * 60000000 AS end_us FROM {records}),
b AS (SELECT delivery, max(epoch_us(d_ts)) AS newest FROM p GROUP BY delivery),
w AS (SELECT delivery, max(newest) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000000 AS mark FROM b),
l AS (SELECT p.*, coalesce(end_us <= mark, false) AS late FROM p JOIN w USING (delivery))
"""


LATE_DATA_SQL = _late_sql(SCHEDULE_HOURS, '(SELECT DISTINCT ON (partition, "offset") * FROM d)') + """
SELECT partition, "offset", d_ts AS timestamp, d_url AS url, timezone('UTC', broker_time) AS broker_time, make_timestamp(end_us) AS window_end FROM l WHERE late
"""

LATE_PING_LOSSES_SQL = _late_sql(1, "d") + """
SELECT make_timestamp(end_us - 60000000) AS start_time, d_url AS url, count(*)::BIGINT AS raw_pings, count(*) FILTER (WHERE late)::BIGINT AS missing
FROM l WHERE d_ts IS NOT NULL GROUP BY 1, 2 HAVING count(*) FILTER (WHERE late) > 0
"""
