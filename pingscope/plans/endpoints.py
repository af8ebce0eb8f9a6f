"""Per-endpoint analytics over the raw lake and the monitor registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pingscope.operators import endpoints as E
from pingscope.operators import outages as O
from pingscope.operators import sketches as S
from pingscope.operators import uptime as U
from pingscope.operators.quantiles import approx_quantiles, exact_quantiles
from pingscope.operators.windows import window_metrics
from pingscope.functions.timefmt import hour_start
from pingscope.session import use_utc
from pingscope.sources.lake import write_side_tables
from pingscope.sources.tables import read_table

PINGS = ("timestamp", "url", "status_code", "latency_ms", "db_status")
SPAN_START, SPAN_END = "2025-04-05 00:00:00", "2025-04-07 00:00:00"


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "raw_pings").select(*PINGS)


def _minutes(spark: SparkSession, root: str) -> DataFrame:
    return window_metrics(_raw(spark, root), "1 minute")


# DuckDB twin of the one-minute windows over the raw lake.
_MIN_CTE = """
w AS (
  SELECT make_timestamp(epoch_us(timestamp) // 60000000 * 60000000) AS start_time,
         make_timestamp(epoch_us(timestamp) // 60000000 * 60000000) + INTERVAL 1 MINUTE AS end_time, url,
         avg(latency_ms) AS avg_latency, count(*)::BIGINT AS total_pings,
         count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200)::BIGINT AS error_count
  FROM raw_pings WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3)
"""
_HOUR = "make_timestamp(epoch_us(timestamp) // 3600000000 * 3600000000)"


def first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last ping, pings and last success per endpoint."""
    return E.first_last_seen(_raw(spark, root))


FIRST_LAST_SEEN_SQL = """
SELECT url, timezone('UTC', min(timestamp)) AS first_seen, timezone('UTC', max(timestamp)) AS last_seen,
       count(*)::BIGINT AS pings, timezone('UTC', max(timestamp) FILTER (WHERE status_code = 200)) AS last_ok
FROM raw_pings WHERE timestamp IS NOT NULL GROUP BY url
"""


def status_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pings per status code, per endpoint and in total."""
    return E.status_code_counts(_raw(spark, root))


STATUS_CODE_COUNTS_SQL = """
SELECT CASE grouping(url, status_code) WHEN 0 THEN 'code' WHEN 1 THEN 'url' ELSE 'all' END AS level,
       url, status_code, count(*)::BIGINT AS pings
FROM raw_pings GROUP BY ROLLUP (url, status_code)
"""


def db_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Database health values per endpoint and hour, as columns."""
    return E.db_status_mix(_raw(spark, root))


DB_STATUS_MIX_SQL = f"""
SELECT url, {_HOUR} AS hour,
""" + ",\n".join(f"  count(*) FILTER (WHERE db_status = '{s}')::BIGINT AS {s}" for s in E.DB_STATES) + """,
  count(*) FILTER (WHERE db_status IS NULL OR db_status NOT IN ('ok','degraded','down','error','disconnected','unknown'))::BIGINT AS other
FROM raw_pings WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""


def daily_endpoint_sla(spark: SparkSession, root: str) -> DataFrame:
    """Daily service level per endpoint from minute windows."""
    return U.daily_sla(_minutes(spark, root))


DAILY_ENDPOINT_SLA_SQL = "WITH " + _MIN_CTE + """
SELECT url, CAST(start_time AS DATE) AS day, count(*)::BIGINT AS windows, sum(total_pings)::BIGINT AS pings,
       sum(error_count)::BIGINT AS errors,
       (sum(total_pings) - sum(error_count)) / sum(total_pings) * 100 AS uptime_weighted,
       avg((total_pings - error_count) / total_pings * 100) AS uptime_mean,
       count(*) FILTER (WHERE error_count > 0)::BIGINT AS down_minutes,
       count(*) FILTER (WHERE error_count = 0 AND avg_latency > 300 AND NOT isnan(avg_latency))::BIGINT AS slow_minutes
FROM w GROUP BY 1, 2
"""


def outage_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive down minutes per endpoint."""
    return O.outage_episodes(_minutes(spark, root)).select("url", "started", "ended", "minutes", "pings", "errors")


_EPISODES_CTE = _MIN_CTE + """,
d AS (SELECT *, epoch_us(start_time) // 60000000
              - row_number() OVER (PARTITION BY url ORDER BY start_time) AS g
      FROM w WHERE error_count > 0 AND url IS NOT NULL),
e AS (SELECT url, min(start_time) AS started, max(end_time) AS ended, count(*)::BIGINT AS minutes,
             sum(total_pings)::BIGINT AS pings, sum(error_count)::BIGINT AS errors FROM d GROUP BY url, g)
"""

OUTAGE_EPISODES_SQL = "WITH " + _EPISODES_CTE + "SELECT * FROM e"


def outage_mttr(spark: SparkSession, root: str) -> DataFrame:
    """Outage count, down minutes, MTTR and MTBF per endpoint."""
    return O.outage_mttr(O.outage_episodes(_minutes(spark, root)))


OUTAGE_MTTR_SQL = "WITH " + _EPISODES_CTE + """
SELECT url, count(*)::BIGINT AS episodes, sum(minutes)::BIGINT AS down_minutes, avg(minutes) AS mttr_min,
       avg(gap) AS mtbf_min
FROM (SELECT *, (epoch_us(started) - epoch_us(lag(ended) OVER (PARTITION BY url ORDER BY started))) / 60e6 AS gap FROM e)
GROUP BY url
"""


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Every change of an endpoint's status between consecutive windows."""
    return O.status_transitions(_minutes(spark, root))


STATUS_TRANSITIONS_SQL = "WITH " + _MIN_CTE + """,
s AS (SELECT url, start_time, CASE WHEN error_count > 0 THEN 'DOWN'
                                   WHEN avg_latency > 300 AND NOT isnan(avg_latency) THEN 'SLOW' ELSE 'OK' END AS st
      FROM w WHERE url IS NOT NULL),
l AS (SELECT *, lag(st) OVER (PARTITION BY url ORDER BY start_time) AS prev FROM s)
SELECT url, start_time, prev AS from_status, st AS to_status FROM l WHERE prev IS NOT NULL AND prev <> st
"""


def ping_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Silences longer than five minutes per endpoint."""
    return O.ping_gaps(_raw(spark, root), 300)


PING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT url, timestamp FROM raw_pings WHERE url IS NOT NULL AND timestamp IS NOT NULL),
n AS (SELECT url, timestamp, lead(timestamp) OVER (PARTITION BY url ORDER BY timestamp) AS nxt FROM t)
SELECT url, timezone('UTC', timestamp) AS gap_start, timezone('UTC', nxt) AS gap_end,
       (epoch_us(nxt) - epoch_us(timestamp)) / 1e6 AS gap_s
FROM n WHERE nxt IS NOT NULL AND epoch_us(nxt) - epoch_us(timestamp) > 300000000
"""


def _latency_rows(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).where(F.col("timestamp").isNotNull() & F.col("url").isNotNull()) \
        .select("url", hour_start("timestamp").alias("hour"), "latency_ms")


def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact latency median, 90th and 99th percentile per endpoint and hour."""
    q = exact_quantiles(_latency_rows(spark, root), ["url", "hour"], "latency_ms",
                        [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return q.select("url", "hour", F.col("n").alias("pings"), "p50", "p90", "p99")


LATENCY_PERCENTILES_SQL = f"""
SELECT url, {_HOUR} AS hour, count(*)::BIGINT AS pings, quantile_cont(latency_ms, 0.5) AS p50,
       quantile_cont(latency_ms, 0.9) AS p90, quantile_cont(latency_ms, 0.99) AS p99
FROM raw_pings WHERE timestamp IS NOT NULL AND url IS NOT NULL AND latency_ms IS NOT NULL AND NOT isnan(latency_ms)
GROUP BY 1, 2
"""


def approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Latency percentiles per endpoint and hour from a bounded-size sketch."""
    q = approx_quantiles(_latency_rows(spark, root), ["url", "hour"], "latency_ms",
                         [0.5, 0.9, 0.99], ["p50", "p90", "p99"], rank_error=0.001)
    return q.select("url", "hour", F.col("n").alias("pings"), "p50", "p90", "p99")


def approx_distinct_urls(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct endpoints reporting per hour."""
    return S.approx_distinct_urls(_raw(spark, root))


def approx_top_failing_urls(spark: SparkSession, root: str) -> DataFrame:
    """The ten endpoints with the most failed pings."""
    return S.top_failing_urls(_raw(spark, root), 10)


def sampled_uptime_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Per-endpoint uptime estimated from a one percent sample."""
    return S.sampled_uptime(_raw(spark, root), 0.01)


def latency_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Minute windows far above the endpoint's recent latency baseline."""
    return O.latency_anomalies(_minutes(spark, root), 60, 10, 3.0)


LATENCY_ANOMALIES_SQL = "WITH " + _MIN_CTE + """,
v AS (SELECT * FROM w WHERE url IS NOT NULL AND avg_latency IS NOT NULL AND NOT isnan(avg_latency)),
b AS (SELECT url, start_time, avg_latency,
             avg(avg_latency) OVER win AS baseline_mean, stddev_samp(avg_latency) OVER win AS baseline_std,
             count(*) OVER win AS n
      FROM v WINDOW win AS (PARTITION BY url ORDER BY start_time ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT url, start_time, avg_latency, baseline_mean, baseline_std FROM b
WHERE n >= 10 AND avg_latency > baseline_mean + 3 * baseline_std
"""


def worst_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """The twenty endpoints with the lowest ping-weighted uptime."""
    return U.worst_endpoints(_raw(spark, root), 20)


WORST_ENDPOINTS_SQL = """
SELECT row_number() OVER (ORDER BY uptime_pct, pings DESC, url)::INTEGER AS rank, url, pings, errors, uptime_pct FROM (
  SELECT url, count(*)::BIGINT AS pings,
         count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200)::BIGINT AS errors,
         (count(*) - count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200)) / count(*) * 100 AS uptime_pct
  FROM raw_pings WHERE url IS NOT NULL AND timestamp IS NOT NULL GROUP BY url)
ORDER BY uptime_pct, pings DESC, url LIMIT 20
"""


def team_uptime(spark: SparkSession, root: str) -> DataFrame:
    """Ping-weighted uptime and mean latency per owning team."""
    monitors = read_table(use_utc(spark), root, "monitors")
    return U.team_uptime(_raw(spark, root), monitors)


TEAM_UPTIME_SQL = """
WITH t AS (SELECT DISTINCT url, coalesce(team, 'unassigned') AS team FROM monitors WHERE url IS NOT NULL),
p AS (SELECT r.*, coalesce(t.team, 'unregistered') AS team FROM raw_pings r LEFT JOIN t ON r.url = t.url
      WHERE r.url IS NOT NULL)
SELECT team, count(DISTINCT url)::BIGINT AS endpoints, count(*)::BIGINT AS pings,
       count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200)::BIGINT AS errors,
       (count(*) - count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200)) / count(*) * 100 AS uptime_pct,
       avg(latency_ms) AS avg_latency
FROM p GROUP BY team
"""


def probe_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Received pings of each active monitor against its promised count."""
    monitors = read_table(use_utc(spark), root, "monitors")
    return E.probe_coverage(monitors, _raw(spark, root), SPAN_START, SPAN_END)


PROBE_COVERAGE_SQL = """
SELECT m.monitor_id, m.url, 172800.0 / m.interval_s AS expected, coalesce(c.n, 0)::BIGINT AS received,
       coalesce(c.n, 0) / (172800.0 / m.interval_s) AS coverage
FROM monitors m LEFT JOIN (
  SELECT url, count(*) AS n FROM raw_pings
  WHERE timestamp >= TIMESTAMPTZ '2025-04-05 00:00:00+00' AND timestamp < TIMESTAMPTZ '2025-04-07 00:00:00+00'
  GROUP BY url) c ON m.url = c.url
WHERE NOT m.paused
"""


def silent_monitors(spark: SparkSession, root: str) -> DataFrame:
    """Active monitors silent in the last hour of the data."""
    monitors = read_table(use_utc(spark), root, "monitors")
    return E.silent_monitors(monitors, _raw(spark, root), "2025-04-06 23:00:00", "2025-04-07 00:00:00")


SILENT_MONITORS_SQL = """
SELECT m.monitor_id, m.url,
       (SELECT timezone('UTC', max(r.timestamp)) FROM raw_pings r
         WHERE r.url = m.url AND r.timestamp < TIMESTAMPTZ '2025-04-07 00:00:00+00') AS last_seen
FROM monitors m
WHERE NOT m.paused AND NOT EXISTS (
  SELECT 1 FROM raw_pings r WHERE r.url = m.url
    AND r.timestamp >= TIMESTAMPTZ '2025-04-06 23:00:00+00' AND r.timestamp < TIMESTAMPTZ '2025-04-07 00:00:00+00')
"""


def duplicate_monitors(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints registered by several monitors under different spellings."""
    return E.duplicate_monitors(read_table(use_utc(spark), root, "monitors"))


DUPLICATE_MONITORS_SQL = """
SELECT norm_url, count(*)::BIGINT AS monitors, list_sort(list(monitor_id)) AS monitor_ids FROM (
  SELECT monitor_id, regexp_replace(lower(trim(url, E' \\t\\n\\r\\x0B\\x0C')), '/$', '') AS norm_url FROM monitors)
GROUP BY norm_url HAVING count(*) >= 2
"""


def status_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes each endpoint spent OK, SLOW and DOWN, and its DOWN share."""
    return U.status_minutes(_minutes(spark, root))


STATUS_MINUTES_SQL = "WITH " + _MIN_CTE + """
SELECT url, count(*)::BIGINT AS windows,
       count(*) FILTER (WHERE error_count = 0 AND NOT coalesce(avg_latency > 300 AND NOT isnan(avg_latency), false))::BIGINT AS ok_minutes,
       count(*) FILTER (WHERE error_count = 0 AND avg_latency > 300 AND NOT isnan(avg_latency))::BIGINT AS slow_minutes,
       count(*) FILTER (WHERE error_count > 0)::BIGINT AS down_minutes,
       count(*) FILTER (WHERE error_count > 0) / count(*) AS down_share
FROM w WHERE url IS NOT NULL GROUP BY url
"""


def sla_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Endpoint-days below a 99.9 % uptime target, with error budget spent."""
    return U.sla_breaches(_minutes(spark, root), 99.9)


SLA_BREACHES_SQL = "WITH " + _MIN_CTE + """,
d AS (SELECT url, CAST(start_time AS DATE) AS day, sum(total_pings)::BIGINT AS pings,
             sum(error_count)::BIGINT AS errors FROM w WHERE url IS NOT NULL GROUP BY 1, 2)
SELECT url, day, pings, errors, (pings - errors) / pings * 100 AS uptime_pct,
       errors / (pings * (1.0 - 99.9 / 100.0)) AS budget_used
FROM d WHERE (pings - errors) / pings * 100 < 99.9
"""


def outage_causes(spark: SparkSession, root: str) -> DataFrame:
    """What mostly failed in each outage: connection, database or service."""
    return O.outage_causes(_raw(spark, root))


OUTAGE_CAUSES_SQL = "WITH " + _EPISODES_CTE + """,
f AS (SELECT e.url, started, ended, errors, status_code, db_status, count(*) AS n
      FROM raw_pings p JOIN e ON p.url = e.url AND timezone('UTC', timestamp) >= started AND timezone('UTC', timestamp) < ended
      WHERE status_code <> 200 GROUP BY ALL)
SELECT url, started, ended, errors, status_code, db_status, n / errors AS share
FROM f QUALIFY row_number() OVER (PARTITION BY url, started ORDER BY n DESC, status_code, db_status NULLS LAST) = 1
"""


def burn_rate_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for endpoints that spend a 99.9 % target's error budget too fast."""
    return O.burn_rate_alerts(_minutes(spark, root))


BURN_RATE_ALERTS_SQL = "WITH " + _MIN_CTE + """,
m AS (SELECT url, epoch_us(start_time) // 60000000 AS m, total_pings AS p, error_count AS e FROM w WHERE url IS NOT NULL),
t AS (SELECT DISTINCT url, m + k AS t FROM m, range(1, 6) r(k)),
b AS (SELECT t.url, t, sum(p) AS p60, sum(e) AS e60, sum(p) FILTER (WHERE m >= t - 5) AS p5, sum(e) FILTER (WHERE m >= t - 5) AS e5
      FROM t JOIN m ON t.url = m.url AND m BETWEEN t - 60 AND t - 1 GROUP BY ALL),
a AS (SELECT *, t - row_number() OVER (PARTITION BY url ORDER BY t) AS g FROM b WHERE e5 * 10000 >= p5 * 144 AND e60 * 10000 >= p60 * 144)
SELECT url, make_timestamp((min(t) * 60000000)::BIGINT) AS fired_at, make_timestamp(((max(t) + 1) * 60000000)::BIGINT) AS cleared_at,
       max(e60 / p60 / 0.001::DOUBLE) AS peak_burn
FROM a GROUP BY url, g
"""


def registry_sync(spark: SparkSession, root: str) -> DataFrame:
    """The monitor registry in line with the endpoints that report, written as
    a table and read back."""
    synced = E.sync_registry(read_table(use_utc(spark), root, "monitors"), _raw(spark, root))
    return spark.read.parquet(f"{write_side_tables(spark, 'registry-sync', registry=synced)}/registry")


_NORM = "regexp_replace(lower(trim(url, E' \\t\\n\\r\\x0B\\x0C')), '/$', '')"

REGISTRY_SYNC_SQL = f"""
WITH m AS (SELECT {_NORM} AS norm_url, first(monitor_id ORDER BY created_at NULLS LAST, monitor_id) AS monitor_id,
                  list_sort(list(DISTINCT monitor_id)) AS ids, bool_and(paused) AS paused FROM monitors GROUP BY 1),
p AS (SELECT {_NORM} AS norm_url, count(*) AS pings FROM raw_pings WHERE url IS NOT NULL GROUP BY 1)
SELECT coalesce(m.norm_url, p.norm_url) AS norm_url, monitor_id, coalesce(list_filter(ids, lambda i: i <> monitor_id), []) AS merged_ids,
       paused, coalesce(pings, 0)::BIGINT AS pings
FROM m FULL JOIN p ON m.norm_url = p.norm_url
"""


def latency_shifts(spark: SparkSession, root: str) -> DataFrame:
    """When each endpoint's latency level changed most, such as after a release."""
    return E.latency_shifts(_raw(spark, root))


LATENCY_SHIFTS_SQL = f"""
WITH p AS (SELECT url, latency_ms AS x, {_HOUR} AS hour FROM raw_pings
           WHERE timestamp IS NOT NULL AND url IS NOT NULL AND latency_ms > 0 AND isfinite(latency_ms)),
t AS (SELECT DISTINCT url, hour + INTERVAL 1 HOUR AS t FROM p),
s AS (SELECT url, t, avg(x) FILTER (WHERE hour < t) AS before_ms, avg(x) FILTER (WHERE hour >= t) AS after_ms,
             var_pop(x) FILTER (WHERE hour < t) * count(*) FILTER (WHERE hour < t)
               + var_pop(x) FILTER (WHERE hour >= t) * count(*) FILTER (WHERE hour >= t) AS rest,
             var_pop(x) * count(*) AS spread, min(x) = max(x) AS flat
      FROM t JOIN p USING (url) GROUP BY url, t
      HAVING count(DISTINCT hour) FILTER (WHERE hour < t) >= 6 AND count(DISTINCT hour) FILTER (WHERE hour >= t) >= 6),
e AS (SELECT *, CASE WHEN flat THEN 0.0::DOUBLE ELSE 1 - rest / spread END AS explained FROM s)
SELECT url, t AS shifted_at, before_ms, after_ms, explained FROM e
QUALIFY row_number() OVER (PARTITION BY url ORDER BY round(explained, 12) DESC, t) = 1
"""
