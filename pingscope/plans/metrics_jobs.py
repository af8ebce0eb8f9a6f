"""Jobs that build and maintain the metrics lake from the raw lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pingscope.functions.timefmt import utc_day
from pingscope.operators import windows as W
from pingscope.plans.maintenance import age_raw_lake, backfill_metrics_table, compact_raw_lake, read_metrics_table, refresh_metrics_table
from pingscope.session import new_run_dir, use_utc
from pingscope.sources.lake import read_current_version, write_table_version
from pingscope.sources.tables import read_table

PINGS = ("timestamp", "url", "status_code", "latency_ms", "db_status")

# DuckDB twin of epoch-aligned window bucketing: bucket start as a UTC timestamp.
_MINUTE = "make_timestamp(epoch_us(timestamp) // 60000000 * 60000000)"


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "raw_pings").select(*PINGS)


def _windows_sql(width_us: int) -> str:
    start = f"make_timestamp((epoch_us(timestamp) // {width_us}) * {width_us})"
    return f"""
SELECT {start} AS start_time,
       {start} + INTERVAL {width_us // 1000000} SECOND AS end_time,
       url,
       avg(latency_ms) AS avg_latency,
       count(*)::BIGINT AS total_pings,
       count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200)::BIGINT AS error_count
FROM raw_pings
WHERE timestamp IS NOT NULL
GROUP BY ALL
"""


def window_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One-minute window metrics per endpoint from the raw lake."""
    return W.window_metrics(_raw(spark, root), "1 minute")


WINDOW_METRICS_SQL = _windows_sql(60_000_000)


def window_metrics_5min(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute window metrics per endpoint from the raw lake."""
    return W.window_metrics(_raw(spark, root), "5 minutes")


WINDOW_METRICS_5MIN_SQL = _windows_sql(300_000_000)


def window_metrics_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly window metrics per endpoint from the raw lake."""
    return W.window_metrics(_raw(spark, root), "1 hour")


WINDOW_METRICS_HOURLY_SQL = _windows_sql(3_600_000_000)


def metrics_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The complete one-minute metrics recomputed from the raw lake in batch,
    including windows a stream dropped as late or withheld.

    They are written as a table partitioned by date under the shared folder
    and read back from it.
    """
    target = new_run_dir(spark, "metrics-backfill")
    backfill_metrics_table(spark, _raw(spark, root), target)
    return read_metrics_table(spark, target)


METRICS_BACKFILL_SQL = WINDOW_METRICS_SQL


def sliding_window_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute windows advancing every minute, per endpoint."""
    return W.sliding_window_metrics(_raw(spark, root), length=300, slide=60)


SLIDING_WINDOW_METRICS_SQL = """
WITH p AS (SELECT *, epoch_us(timestamp) // 60000000 AS m FROM raw_pings WHERE timestamp IS NOT NULL),
x AS (SELECT p.*, m - k AS s FROM p, range(0, 5) r(k))
SELECT make_timestamp(s * 60000000) AS start_time,
       make_timestamp(s * 60000000) + INTERVAL 5 MINUTE AS end_time,
       url, avg(latency_ms) AS avg_latency, count(*)::BIGINT AS total_pings,
       count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200)::BIGINT AS error_count,
       (count(*) - count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200)) / count(*) * 100 AS uptime_pct
FROM x GROUP BY s, url
"""


def _metric_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "metric_windows")


def metrics_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The metrics lake collapsed to one row per window and endpoint."""
    return W.dedup_windows(_metric_table(spark, root))


_DEDUP_CTE = """
d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT start_time, end_time, url, avg_latency, total_pings, error_count,
           row_number() OVER (PARTITION BY start_time, url ORDER BY total_pings DESC, error_count DESC,
             (avg_latency IS NOT NULL AND NOT isnan(avg_latency)) DESC,
             CASE WHEN NOT isnan(avg_latency) THEN avg_latency END DESC NULLS LAST) AS rn
    FROM metric_windows) WHERE rn = 1)
"""

METRICS_DEDUP_SQL = "WITH " + _DEDUP_CTE + """
SELECT timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time, url,
       avg_latency, total_pings, error_count FROM d
"""


def hourly_rollup_from_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Hourly metrics per endpoint rolled up from the deduplicated minute lake."""
    return W.rollup_windows(W.dedup_windows(_metric_table(spark, root)), 3600)


HOURLY_ROLLUP_FROM_MINUTES_SQL = "WITH " + _DEDUP_CTE + """
SELECT make_timestamp(epoch_us(start_time) // 3600000000 * 3600000000) AS start_time,
       make_timestamp(epoch_us(start_time) // 3600000000 * 3600000000) + INTERVAL 1 HOUR AS end_time,
       url, count(*)::BIGINT AS windows,
       sum(avg_latency * total_pings) FILTER (WHERE avg_latency IS NOT NULL AND NOT isnan(avg_latency))
         / sum(total_pings) FILTER (WHERE avg_latency IS NOT NULL AND NOT isnan(avg_latency)) AS avg_latency,
       sum(total_pings)::BIGINT AS total_pings, sum(error_count)::BIGINT AS error_count
FROM d GROUP BY 1, 2, 3
"""


def throughput(spark: SparkSession, root: str) -> DataFrame:
    """Pings per second of window length for every metric window."""
    return W.with_throughput(_metric_table(spark, root)).select("start_time", "url", "total_pings", "pings_per_s")


THROUGHPUT_SQL = """
SELECT timezone('UTC', start_time) AS start_time, url, total_pings,
       CASE WHEN epoch_us(end_time) <> epoch_us(start_time)
            THEN total_pings / ((epoch_us(end_time) - epoch_us(start_time)) / 1e6) END AS pings_per_s
FROM metric_windows
"""


def latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ping counts per endpoint and 50 ms latency bucket."""
    return W.latency_histogram(_raw(spark, root), 50.0)


LATENCY_HISTOGRAM_SQL = """
SELECT url, (floor(latency_ms / 50) * 50)::DOUBLE AS bucket_ms, count(*)::BIGINT AS pings
FROM raw_pings WHERE latency_ms IS NOT NULL AND NOT isnan(latency_ms)
GROUP BY ALL
"""


def raw_ping_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The raw lake without the rows replays wrote twice."""
    return _raw(spark, root).dropDuplicates()


RAW_PING_DEDUP_SQL = """
SELECT DISTINCT timezone('UTC', timestamp) AS timestamp, url, status_code, latency_ms, db_status FROM raw_pings
"""


def raw_lake_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the raw lake into date-partitioned files and read it back.

    The new files go to a new version folder under the shared folder; the
    version becomes readable only once every file is committed.
    """
    version = compact_raw_lake(spark, _raw(spark, root), new_run_dir(spark, "raw-compaction"))
    return spark.read.parquet(version).select(*PINGS, "day")


RAW_LAKE_COMPACTION_SQL = """
SELECT timezone('UTC', timestamp) AS timestamp, url, status_code, latency_ms, db_status,
       CAST(timezone('UTC', timestamp) AS DATE) AS day FROM raw_pings
"""


def lake_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Windows where the metrics lake and a recomputation from the raw lake
    disagree: only in the lake, only recomputed, or with other counts."""
    from pingscope.operators.quality import reconcile_windows
    lake = _metric_table(spark, root)
    recomputed = W.window_metrics(_raw(spark, root), "1 minute")
    return reconcile_windows(lake, recomputed)


LAKE_RECONCILIATION_SQL = """
WITH r AS (
  SELECT make_timestamp(epoch_us(timestamp) // 60000000 * 60000000) AS start_time, url,
         count(*)::BIGINT AS tp,
         count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200)::BIGINT AS ec
  FROM raw_pings WHERE timestamp IS NOT NULL GROUP BY ALL),
l AS (SELECT timezone('UTC', start_time) AS start_time, url, total_pings, error_count FROM metric_windows),
la AS (SELECT start_time, url, count(*)::BIGINT AS lake_rows, max(total_pings)::BIGINT AS lake_pings
       FROM l GROUP BY ALL),
m AS (SELECT DISTINCT l.start_time, l.url FROM l JOIN r
        ON l.start_time = r.start_time AND l.url IS NOT DISTINCT FROM r.url
       AND l.total_pings = r.tp AND l.error_count = r.ec),
k AS (SELECT coalesce(la.start_time, r.start_time) AS start_time,
             CASE WHEN la.start_time IS NOT NULL THEN la.url ELSE r.url END AS url,
             coalesce(la.lake_rows, 0)::BIGINT AS lake_rows, la.lake_pings, r.tp AS raw_pings
      FROM la FULL OUTER JOIN r ON la.start_time = r.start_time AND la.url IS NOT DISTINCT FROM r.url)
SELECT k.start_time, k.url,
       CASE WHEN k.lake_rows = 0 THEN 'raw_only' WHEN k.raw_pings IS NULL THEN 'lake_only' ELSE 'differs' END AS state,
       k.lake_rows, k.lake_pings, k.raw_pings
FROM k WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.start_time = k.start_time AND m.url IS NOT DISTINCT FROM k.url)
"""


def metrics_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The metrics lake merged with windows recomputed from the raw lake:
    one row per window and endpoint, recomputed rows winning.

    The merged table is written as a new version, current once complete, and
    read back.
    """
    target = new_run_dir(spark, "metrics-upsert")
    files = read_table(spark, root, "metric_files")
    refresh_metrics_table(spark, _metric_table(spark, root), files, _raw(spark, root), target)
    return read_metrics_table(spark, target)


METRICS_UPSERT_SQL = """
WITH r AS (
  SELECT make_timestamp(epoch_us(timestamp) // 60000000 * 60000000) AS start_time,
         make_timestamp(epoch_us(timestamp) // 60000000 * 60000000) + INTERVAL 1 MINUTE AS end_time, url,
         avg(latency_ms) AS avg_latency, count(*)::BIGINT AS total_pings,
         count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200)::BIGINT AS error_count
  FROM raw_pings WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3),
l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT timezone('UTC', w.start_time) AS start_time, timezone('UTC', w.end_time) AS end_time, w.url,
           w.avg_latency, w.total_pings, w.error_count,
           row_number() OVER (PARTITION BY w.start_time, w.url ORDER BY f.modified_at DESC, f.file_name DESC,
               w.total_pings DESC, w.error_count DESC, w.avg_latency DESC NULLS LAST) AS rn
    FROM metric_windows w JOIN metric_files f ON w.file_name = f.file_name AND f.committed) WHERE rn = 1)
SELECT * FROM r
UNION ALL
SELECT * FROM l WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.start_time = l.start_time AND r.url IS NOT DISTINCT FROM l.url)
"""


def minute_status(spark: SparkSession, root: str) -> DataFrame:
    """For each endpoint and minute: mean latency, pings, errors, uptime and
    whether the service was OK, SLOW or DOWN."""
    from pingscope.operators.reports import with_status
    return with_status(W.window_metrics(_raw(spark, root), "1 minute"))


MINUTE_STATUS_SQL = """
SELECT *, (total_pings - error_count) / total_pings * 100 AS uptime_pct,
       CASE WHEN (total_pings - error_count) / total_pings * 100 < 100 THEN 'DOWN'
            WHEN avg_latency > 300 AND NOT isnan(avg_latency) THEN 'SLOW' ELSE 'OK' END AS status
FROM (""" + WINDOW_METRICS_SQL + ")"


RETENTION_CUTOFF = "2025-04-06 00:00:00"


def lake_retention(spark: SparkSession, root: str) -> DataFrame:
    """The metrics history after old raw pings gave way to hourly metrics.

    The history and the remaining raw lake are written under the shared folder.
    """
    folder = new_run_dir(spark, "lake-retention")
    age_raw_lake(spark, _raw(spark, root), RETENTION_CUTOFF, f"{folder}/history", f"{folder}/raw")
    return read_metrics_table(spark, f"{folder}/history")


LAKE_RETENTION_SQL = f"""
SELECT * FROM ({_windows_sql(3_600_000_000).replace("WHERE timestamp", f"WHERE timezone('UTC', timestamp) < TIMESTAMP '{RETENTION_CUTOFF}' AND timestamp")})
UNION ALL
SELECT * FROM ({_windows_sql(60_000_000).replace("WHERE timestamp", f"WHERE timezone('UTC', timestamp) >= TIMESTAMP '{RETENTION_CUTOFF}' AND timestamp")})
"""


def latency_summary_lake(spark: SparkSession, root: str) -> DataFrame:
    """Daily latency percentiles per endpoint and over the fleet, from a metrics lake that holds a latency sketch per minute.

    The lake is written under the shared folder; the percentiles read nothing else.
    """
    lake = f"{new_run_dir(spark, 'latency-summaries')}/metrics"
    windows = W.summarised_windows(_raw(spark, root)).withColumn("day", utc_day("start_time"))
    write_table_version(windows, lake, partition_by=("day",))
    probs = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    by_url = W.merged_percentiles(read_current_version(spark, lake), ["day", "url"], probs)
    fleet = W.merged_percentiles(by_url.select("day", "latencies"), ["day"], probs).withColumn("url", F.lit(None).cast("string"))
    both = by_url.withColumn("scope", F.lit("endpoint")).unionByName(fleet.withColumn("scope", F.lit("fleet")))
    return both.select("scope", "day", "url", "pings", *probs)
