"""Jobs behind the terminal and web views and the ad-hoc lake analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingscope.functions.health import uptime_pct as uptime
from pingscope.operators import reports as R
from pingscope.operators import uptime as U
from pingscope.session import materialize, use_utc
from pingscope.sources import lake as L
from pingscope.sources.tables import read_table
from pingscope.schemas import METRIC_COLUMNS

PINGS = ("timestamp", "url", "status_code", "latency_ms", "db_status")


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "metric_windows")


def _lake(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root).select(*METRIC_COLUMNS)


# Reusable DuckDB fragments: UTC timestamps, uptime, status and the newest-first order.
_UP = "(total_pings - error_count) / total_pings * 100"
_STATUS = (f"CASE WHEN {_UP} < 100 THEN 'DOWN' WHEN avg_latency > 300 AND NOT isnan(avg_latency) "
           "THEN 'SLOW' ELSE 'OK' END")
_NEWEST = ("end_time DESC, url ASC NULLS LAST, total_pings DESC, error_count DESC, "
           "avg_latency DESC NULLS LAST, start_time DESC")
_M6 = ("timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time, url, "
       "avg_latency, total_pings, error_count")


def _r(x: str, d: int) -> str:
    return f"round_even(({x}) * {10 ** d}, 0) / {10 ** d}"


def lake_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole metrics lake with its fixed schema and derived uptime."""
    return L.with_uptime(_lake(spark, root))


LAKE_SCAN_SQL = f"SELECT {_M6}, {_UP} AS uptime_pct FROM metric_windows"


def uptime_pct(spark: SparkSession, root: str) -> DataFrame:
    """Per window, the share of pings that succeeded, in percent."""
    return _lake(spark, root).select("start_time", "url", "total_pings", "error_count", uptime().alias("uptime_pct"))


UPTIME_PCT_SQL = f"""
SELECT timezone('UTC', start_time) AS start_time, url, total_pings, error_count,
       CASE WHEN total_pings <> 0 THEN {_UP} END AS uptime_pct FROM metric_windows
"""


def service_status(spark: SparkSession, root: str) -> DataFrame:
    """OK / SLOW / DOWN of every window."""
    return R.with_status(_lake(spark, root)).select("start_time", "url", "avg_latency", "uptime_pct", "status")


SERVICE_STATUS_SQL = f"""
SELECT timezone('UTC', start_time) AS start_time, url, avg_latency, {_UP} AS uptime_pct, {_STATUS} AS status
FROM metric_windows
"""


def status_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display texts of every window's status and latency."""
    return R.with_labels(_lake(spark, root)).select("start_time", "url", "status", "status_text", "latency_text")


STATUS_LABELS_SQL = f"""
SELECT timezone('UTC', start_time) AS start_time, url, {_STATUS} AS status,
       CASE WHEN {_UP} < 100 THEN 'DOWN (uptime ' || printf('%.1f', {_r(_UP, 1)}) || '%)'
            ELSE {_STATUS} END AS status_text,
       CASE WHEN {_UP} < 100 AND avg_latency = 0 THEN 'N/A (Timeout)'
            WHEN avg_latency IS NULL OR isnan(avg_latency) THEN NULL
            ELSE printf('%.2f', {_r('avg_latency', 2)}) || ' ms' END AS latency_text
FROM metric_windows
"""


def uptime_delta(spark: SparkSession, root: str) -> DataFrame:
    """Every window's uptime and KPI delta text."""
    return R.with_delta(_lake(spark, root)).select("start_time", "url", "uptime_pct", "delta")


UPTIME_DELTA_SQL = f"""
SELECT timezone('UTC', start_time) AS start_time, url, {_UP} AS uptime_pct,
       CASE WHEN {_UP} < 100 THEN printf('%.1f', {_r(_UP + ' - 100', 1)}) || '%' ELSE 'OK' END AS delta
FROM metric_windows
"""


def filter_status(spark: SparkSession, root: str) -> DataFrame:
    """All DOWN and SLOW windows."""
    return R.having_status(_lake(spark, root), ("DOWN", "SLOW")).select(*METRIC_COLUMNS, "status")


FILTER_STATUS_SQL = f"SELECT * FROM (SELECT {_M6}, {_STATUS} AS status FROM metric_windows) WHERE status IN ('DOWN', 'SLOW')"


def filter_time_range(spark: SparkSession, root: str) -> DataFrame:
    """Windows ending in [2025-04-06 00:00, 2025-04-06 06:00) UTC."""
    return R.between(_lake(spark, root), "2025-04-06 00:00:00", "2025-04-06 06:00:00")


FILTER_TIME_RANGE_SQL = f"""
SELECT {_M6} FROM metric_windows
WHERE end_time >= TIMESTAMPTZ '2025-04-06 00:00:00+00' AND end_time < TIMESTAMPTZ '2025-04-06 06:00:00+00'
"""


def overall_uptime(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of per-window uptime over the whole lake."""
    return U.overall_uptime(_lake(spark, root))


OVERALL_UPTIME_SQL = f"SELECT count(*)::BIGINT AS windows, {_r(f'avg({_UP})', 2)} AS overall_uptime FROM metric_windows"


def weighted_uptime(spark: SparkSession, root: str) -> DataFrame:
    """Good pings over all pings, per endpoint and in total."""
    return U.weighted_uptime(_lake(spark, root))


WEIGHTED_UPTIME_SQL = """
SELECT url, false AS is_total, sum(total_pings)::BIGINT AS pings, sum(error_count)::BIGINT AS errors,
       (sum(total_pings) - sum(error_count)) / sum(total_pings) * 100 AS uptime_pct
FROM metric_windows GROUP BY url
UNION ALL
SELECT NULL, true, sum(total_pings)::BIGINT, sum(error_count)::BIGINT,
       (sum(total_pings) - sum(error_count)) / sum(total_pings) * 100 FROM metric_windows
"""


def uptime_per_url(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of per-window uptime for every endpoint."""
    return U.overall_uptime(_lake(spark, root), by=("url",)).select("url", "windows", "overall_uptime")


UPTIME_PER_URL_SQL = f"SELECT url, count(*)::BIGINT AS windows, {_r(f'avg({_UP})', 2)} AS overall_uptime FROM metric_windows GROUP BY url"


def uptime_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Ping-weighted uptime per endpoint and UTC hour of day, 24 columns."""
    return U.uptime_heatmap(_lake(spark, root))


UPTIME_HEATMAP_SQL = "SELECT url, " + ", ".join(
    f"(sum(total_pings) FILTER (WHERE hour(timezone('UTC', start_time)) = {h}) - "
    f"sum(error_count) FILTER (WHERE hour(timezone('UTC', start_time)) = {h})) / "
    f"sum(total_pings) FILTER (WHERE hour(timezone('UTC', start_time)) = {h}) * 100 AS h{h:02d}"
    for h in range(24)) + " FROM metric_windows GROUP BY url"


def describe_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of the three measures of the metrics lake."""
    return R.describe_metrics(_lake(spark, root))


DESCRIBE_METRICS_SQL = """
WITH v AS (
  SELECT 'avg_latency' AS measure, avg_latency AS value FROM metric_windows WHERE avg_latency IS NOT NULL AND NOT isnan(avg_latency)
  UNION ALL SELECT 'total_pings', total_pings::DOUBLE FROM metric_windows WHERE total_pings IS NOT NULL
  UNION ALL SELECT 'error_count', error_count::DOUBLE FROM metric_windows WHERE error_count IS NOT NULL)
SELECT measure, count(*)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM v GROUP BY measure
"""


def window_count(spark: SparkSession, root: str) -> DataFrame:
    """The terminal's 'windows processed' figure."""
    return R.window_count(_lake(spark, root))


WINDOW_COUNT_SQL = "SELECT least(count(*), 10)::BIGINT AS windows FROM metric_windows"


def recent_windows(spark: SparkSession, root: str) -> DataFrame:
    """The 10 newest windows over all endpoints, oldest first."""
    return R.recent_windows(_lake(spark, root), 10)


RECENT_WINDOWS_SQL = f"SELECT * FROM (SELECT {_M6} FROM metric_windows ORDER BY {_NEWEST} LIMIT 10) ORDER BY end_time, url DESC NULLS FIRST, total_pings, error_count, avg_latency NULLS FIRST, start_time"


def latest_window(spark: SparkSession, root: str) -> DataFrame:
    """The newest window."""
    return R.latest_window(_lake(spark, root))


LATEST_WINDOW_SQL = f"SELECT {_M6} FROM metric_windows ORDER BY {_NEWEST} LIMIT 1"


def recent_table(spark: SparkSession, root: str) -> DataFrame:
    """The web view's table: 10 newest rows with uptime, newest first."""
    return R.recent_table(_lake(spark, root), 10)


RECENT_TABLE_SQL = f"SELECT {_M6}, {_UP} AS uptime_pct FROM metric_windows ORDER BY {_NEWEST} LIMIT 10"


def qos_report(spark: SparkSession, root: str) -> DataFrame:
    """The terminal's quality-of-service table."""
    return R.qos_report(_lake(spark, root), 10)


QOS_REPORT_SQL = f"""
SELECT timezone('UTC', end_time) AS end_time, {_r('avg_latency', 2)} AS avg_latency, total_pings, error_count,
       {_r(_UP, 2)} AS uptime_pct
FROM (SELECT * FROM metric_windows ORDER BY {_NEWEST} LIMIT 10)
ORDER BY end_time, url DESC NULLS FIRST, total_pings, error_count, avg_latency NULLS FIRST, start_time
"""


def kpi_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Formatted KPIs of the newest window."""
    return R.kpi_snapshot(_lake(spark, root))


KPI_SNAPSHOT_SQL = f"""
SELECT strftime(timezone('UTC', end_time), '%H:%M:%S') AS last_update, {_r('avg_latency', 2)} AS latency,
       error_count AS errors, {_r(_UP, 1)} AS uptime,
       CASE WHEN {_UP} < 100 THEN printf('%.1f', {_r(_UP + ' - 100', 1)}) || '%' ELSE 'OK' END AS delta
FROM (SELECT * FROM metric_windows ORDER BY {_NEWEST} LIMIT 1)
"""


def latency_series(spark: SparkSession, root: str) -> DataFrame:
    """Latency chart data of the 60 newest windows."""
    return R.latency_series(_lake(spark, root), 60)


LATENCY_SERIES_SQL = f"SELECT timezone('UTC', end_time) AS end_time, url, avg_latency, 300.0::DOUBLE AS threshold_ms FROM metric_windows ORDER BY {_NEWEST} LIMIT 60"


def uptime_series(spark: SparkSession, root: str) -> DataFrame:
    """Uptime chart data of the 60 newest windows."""
    return R.uptime_series(_lake(spark, root), 60)


UPTIME_SERIES_SQL = f"SELECT timezone('UTC', end_time) AS end_time, url, {_UP} AS uptime_pct, error_count FROM metric_windows ORDER BY {_NEWEST} LIMIT 60"


def recent_windows_per_url(spark: SparkSession, root: str) -> DataFrame:
    """The 10 newest windows of every endpoint."""
    return R.recent_windows_per_url(_lake(spark, root), 10)


RECENT_WINDOWS_PER_URL_SQL = """
SELECT * FROM (
  SELECT url, row_number() OVER (PARTITION BY url ORDER BY end_time DESC, total_pings DESC, error_count DESC,
                                 avg_latency DESC NULLS LAST, start_time DESC)::INTEGER AS rank,
         timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time,
         avg_latency, total_pings, error_count
  FROM metric_windows) WHERE rank <= 10
"""


def fleet_status_board(spark: SparkSession, root: str) -> DataFrame:
    """Current status of every endpoint from its newest window."""
    return R.fleet_status_board(_lake(spark, root))


FLEET_STATUS_BOARD_SQL = f"""
SELECT url, timezone('UTC', end_time) AS end_time, avg_latency, error_count, {_UP} AS uptime_pct,
       {_STATUS} AS status,
       CASE WHEN {_UP} < 100 AND avg_latency = 0 THEN 'N/A (Timeout)'
            WHEN avg_latency IS NULL OR isnan(avg_latency) THEN NULL
            ELSE printf('%.2f', {_r('avg_latency', 2)}) || ' ms' END AS latency_text
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY end_time DESC, total_pings DESC, error_count DESC,
                                   avg_latency DESC NULLS LAST, start_time DESC) AS rn
      FROM metric_windows WHERE url IS NOT NULL) WHERE rn = 1
"""


def stale_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints whose newest window lags the lake's newest by over 5 minutes."""
    return R.stale_endpoints(_lake(spark, root), 5.0)


STALE_ENDPOINTS_SQL = """
WITH l AS (SELECT max(end_time) AS le FROM metric_windows),
u AS (SELECT url, max(end_time) AS last_end FROM metric_windows WHERE url IS NOT NULL GROUP BY url)
SELECT url, timezone('UTC', last_end) AS last_end, (epoch_us(le) - epoch_us(last_end)) / 60e6 AS lag_min
FROM u, l WHERE last_end < le - INTERVAL 5 MINUTE
"""


def terminal_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The terminal view's current state row; its report table is written
    beside it.  Both come from one pass over the lake for the newest rows."""
    view = R.terminal_dashboard(materialize(R.newest_rows(_lake(spark, root), R.TABLE_ROWS)))
    L.write_side_tables(spark, "terminal-dashboard", report=view.report)
    return view.state


TERMINAL_DASHBOARD_SQL = f"""
SELECT (SELECT least(count(*), 10) FROM metric_windows)::BIGINT AS windows_processed,
       timezone('UTC', end_time) AS end_time, {_STATUS} AS status, {_r(_UP, 1)} AS uptime_pct,
       CASE WHEN {_UP} < 100 AND avg_latency = 0 THEN 'N/A (Timeout)'
            WHEN avg_latency IS NULL OR isnan(avg_latency) THEN NULL
            ELSE printf('%.2f', {_r('avg_latency', 2)}) || ' ms' END AS latency_text,
       error_count AS errors
FROM (SELECT * FROM metric_windows ORDER BY {_NEWEST} LIMIT 1)
"""


def web_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The web view's KPI row for the newest window; its two chart series and
    its table are written beside it.  All come from one pass over the lake."""
    view = R.web_dashboard(materialize(R.newest_rows(_lake(spark, root), R.SERIES_ROWS)))
    L.write_side_tables(spark, "web-dashboard", latency=view.latency, uptime=view.uptime, recent=view.table)
    return view.kpis


WEB_DASHBOARD_SQL = f"""
SELECT strftime(timezone('UTC', end_time), '%H:%M:%S') AS last_update,
       CASE WHEN avg_latency IS NULL OR isnan(avg_latency) THEN NULL
            ELSE printf('%.2f', {_r('avg_latency', 2)}) || ' ms' END AS latency_text,
       error_count AS errors, printf('%.1f', {_r(_UP, 1)}) || ' %' AS uptime_text,
       CASE WHEN {_UP} < 100 THEN printf('%.1f', {_r(_UP + ' - 100', 1)}) || '%' ELSE 'OK' END AS delta
FROM (SELECT * FROM metric_windows ORDER BY {_NEWEST} LIMIT 1)
"""


def lake_analysis_report(spark: SparkSession, root: str) -> DataFrame:
    """Summary row of the ad-hoc lake analysis; the preview of raw pings and
    the metric statistics are written beside it."""
    pings = read_table(use_utc(spark), root, "raw_pings").select(*PINGS)
    report = R.lake_analysis_report(pings, _lake(spark, root))
    L.write_side_tables(spark, "lake-analysis", preview=report.preview, statistics=report.statistics)
    return report.summary


LAKE_ANALYSIS_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM raw_pings)::BIGINT AS raw_rows, count(*)::BIGINT AS windows,
       {_r(f'avg({_UP})', 2)} AS overall_uptime FROM metric_windows
"""


def raw_preview(spark: SparkSession, root: str) -> DataFrame:
    """Five-row repeatable preview of the raw lake."""
    return R.raw_preview(read_table(use_utc(spark), root, "raw_pings").select(*PINGS), 5)


RAW_PREVIEW_SQL = """
SELECT timezone('UTC', timestamp) AS timestamp, url, status_code, latency_ms, db_status FROM raw_pings
ORDER BY timestamp ASC NULLS LAST, url ASC NULLS LAST, status_code ASC NULLS LAST, latency_ms ASC NULLS LAST,
         db_status ASC NULLS LAST LIMIT 5
"""


def recent_files_scan(spark: SparkSession, root: str) -> DataFrame:
    """Metric rows held in the 20 newest lake files, as the terminal reads them."""
    use_utc(spark)
    rows = read_table(spark, root, "metric_windows")
    files = read_table(spark, root, "metric_files")
    return L.rows_in_newest_files(rows, files, 20).select(*METRIC_COLUMNS, "file_name")


RECENT_FILES_SCAN_SQL = f"""
SELECT {_M6}, file_name FROM metric_windows
WHERE file_name IN (SELECT file_name FROM metric_files ORDER BY modified_at DESC, file_name DESC LIMIT 20)
"""


def tolerant_scan(spark: SparkSession, root: str) -> DataFrame:
    """Metric rows of readable, committed files only; the names of skipped
    files are written beside them, with the reason."""
    use_utc(spark)
    rows = read_table(spark, root, "metric_windows")
    files = read_table(spark, root, "metric_files")
    L.write_side_tables(spark, "tolerant-scan", skipped=L.skipped_files(files))
    return L.readable_rows(rows, files).select(*METRIC_COLUMNS)


TOLERANT_SCAN_SQL = f"""
SELECT {_M6} FROM metric_windows
WHERE file_name IN (SELECT file_name FROM metric_files
                    WHERE size_bytes > 0 AND header = 'PAR1' AND footer = 'PAR1' AND committed)
"""


def skipped_lake_files(spark: SparkSession, root: str) -> DataFrame:
    """Listed lake files a tolerant scan skips, with the reason."""
    return L.skipped_files(read_table(use_utc(spark), root, "metric_files"))


SKIPPED_LAKE_FILES_SQL = """
SELECT file_name, CASE WHEN size_bytes <= 0 THEN 'empty'
                       WHEN coalesce(header, '') <> 'PAR1' THEN 'not_parquet'
                       WHEN coalesce(footer, '') <> 'PAR1' THEN 'truncated'
                       WHEN NOT committed THEN 'uncommitted' END AS reason
FROM metric_files
WHERE size_bytes <= 0 OR coalesce(header, '') <> 'PAR1' OR coalesce(footer, '') <> 'PAR1' OR NOT committed
"""
