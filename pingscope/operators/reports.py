"""Dashboard reports over the metrics lake: top-k, KPIs, series, status.

Top-k reports use Spark's distributed top-k (each task keeps its best N
rows before anything is shuffled), so they read the whole lake yet move
only N rows per task.  ``newest_order`` makes the order total, breaking
ties between endpoints that close a window at the same time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

from pingscope.functions.health import (
    latency_text, service_status, status_text, uptime_delta, uptime_pct,
)
from pingscope.functions.numeric import is_valid_number, round_half_even
from pingscope.functions.timefmt import clock_text, utc_day, utc_literal
from pingscope.operators.quantiles import approx_quantiles, exact_quantiles
from pingscope.schemas import METRIC_COLUMNS, SERIES_ROWS, SLOW_MS, TABLE_ROWS, UPTIME_FLOOR


def newest_order(with_url: bool = True) -> list[Column]:
    """Newest first: end time, then url (nulls last), then the most complete
    row; the start time makes the order total."""
    order = [F.desc("end_time")]
    if with_url:
        order.append(F.asc_nulls_last("url"))
    order += [F.desc("total_pings"), F.desc("error_count"), F.desc_nulls_last("avg_latency"),
              F.desc("start_time")]
    return order


def oldest_order(with_url: bool = True) -> list[Column]:
    """The exact reverse of ``newest_order``."""
    order = [F.asc("end_time")]
    if with_url:
        order.append(F.desc_nulls_first("url"))
    order += [F.asc("total_pings"), F.asc("error_count"), F.asc_nulls_first("avg_latency"),
              F.asc("start_time")]
    return order


def with_status(metrics: DataFrame, slow_ms: float = SLOW_MS, uptime_floor: float = UPTIME_FLOOR) -> DataFrame:
    """Metric rows with ``uptime_pct`` and OK / SLOW / DOWN ``status``."""
    return (metrics.withColumn("uptime_pct", uptime_pct())
            .withColumn("status", service_status("uptime_pct", "avg_latency", slow_ms, uptime_floor)))


def with_labels(metrics: DataFrame) -> DataFrame:
    """Status and latency display texts of each window."""
    s = with_status(metrics)
    return (s.withColumn("status_text", status_text("status", "uptime_pct"))
            .withColumn("latency_text", latency_text("avg_latency", "status")))


def with_delta(metrics: DataFrame) -> DataFrame:
    """Uptime and its KPI delta text against 100 percent."""
    return metrics.withColumn("uptime_pct", uptime_pct()).withColumn("delta", uptime_delta("uptime_pct"))


def having_status(metrics: DataFrame, statuses: Iterable[str] = ("DOWN", "SLOW")) -> DataFrame:
    """Windows whose status is in ``statuses``."""
    return with_status(metrics).where(F.col("status").isin(list(statuses)))


def between(df: DataFrame, start, end, col: str = "end_time", date_col: str = "date",
            date_slack_days: int | None = None) -> DataFrame:
    """Rows with ``start <= col < end`` (text bounds are UTC); the filter
    pushes down to Parquet.

    On a lake partitioned by ``date_col``, a caller who knows that every row's
    date lies within ``date_slack_days`` of ``col`` (1 for the start date of
    minute windows) can say so; Spark then skips whole date folders.
    """
    c = F.col(col)
    lo = utc_literal(start) if isinstance(start, str) else F.lit(start)
    hi = utc_literal(end) if isinstance(end, str) else F.lit(end)
    out = df.where((c >= lo) & (c < hi))
    if date_slack_days is not None:
        out = out.where((F.col(date_col) >= F.date_sub(utc_day(lo), int(date_slack_days)))
                        & (F.col(date_col) <= F.date_add(utc_day(hi), int(date_slack_days))))
    return out


def newest_rows(metrics: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` newest rows overall (``by=()``) or per group of ``by``.

    Overall it is a distributed top-k; per group a row number that Spark
    limits to ``n`` per group inside each task before the shuffle.
    """
    if not by:
        return metrics.orderBy(*newest_order()).limit(int(n))
    w = Window.partitionBy(*by).orderBy(*newest_order())
    return metrics.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= int(n)).drop("_rn")


def recent_windows(metrics: DataFrame, n: int = TABLE_ROWS, newest_first: bool = False,
                   by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` newest windows (overall, or per group of ``by``), oldest
    first by default."""
    top = newest_rows(metrics, n, by)
    return top.orderBy(*by, *(newest_order() if newest_first else oldest_order()))


def latest_window(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The newest window (overall, or per group of ``by``), which defines
    current state; no freshness check."""
    return newest_rows(metrics, 1, by)


def recent_windows_per_url(metrics: DataFrame, n: int = TABLE_ROWS) -> DataFrame:
    """The ``n`` newest windows of every endpoint with their rank.

    Spark limits each partition to ``n`` rows per endpoint before the
    shuffle, so a busy endpoint ships at most ``n`` rows per task.
    """
    w = Window.partitionBy("url").orderBy(*newest_order(with_url=False))
    return (metrics.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= int(n))
            .select("url", "rank", "start_time", "end_time", "avg_latency", "total_pings", "error_count"))


def newest_per_url(metrics: DataFrame) -> DataFrame:
    """Each endpoint's newest window (null url excluded), as a max over a
    struct so that it aggregates partially before the shuffle."""
    best = F.max(F.struct("end_time", "total_pings", "error_count", "avg_latency", "start_time")).alias("_b")
    return (metrics.where(F.col("url").isNotNull()).groupBy("url").agg(best)
            .select("url", *[F.col(f"_b.{c}").alias(c) for c in
                             ("start_time", "end_time", "avg_latency", "total_pings", "error_count")]))


def fleet_status_board(metrics: DataFrame) -> DataFrame:
    """Current status of every endpoint with display texts."""
    s = with_status(newest_per_url(metrics))
    return s.select("url", "end_time", "avg_latency", "error_count", "uptime_pct", "status",
                    latency_text("avg_latency", "status").alias("latency_text"))


def stale_endpoints(metrics: DataFrame, max_lag_minutes: float = 5.0) -> DataFrame:
    """Endpoints whose newest window lags the lake's newest window.

    The lake's newest end time is a scalar subquery, so no cross join.
    """
    lake_end = metrics.select(F.max("end_time")).scalar()
    per_url = metrics.where(F.col("url").isNotNull()).groupBy("url").agg(F.max("end_time").alias("last_end"))
    lag = (F.unix_micros(lake_end) - F.unix_micros("last_end")).cast("double") / F.lit(60e6)
    return per_url.select("url", "last_end", lag.alias("lag_min")).where(F.col("lag_min") > float(max_lag_minutes))


def qos_report(metrics: DataFrame, n: int = TABLE_ROWS) -> DataFrame:
    """The terminal's table: ``n`` newest windows, oldest first, rounded."""
    return (recent_windows(metrics, n)
            .select("end_time", round_half_even("avg_latency", 2).alias("avg_latency"),
                    "total_pings", "error_count", round_half_even(uptime_pct(), 2).alias("uptime_pct")))


def window_count(metrics: DataFrame, n: int = TABLE_ROWS) -> DataFrame:
    """The terminal's 'windows processed': rows shown after the ``n``-row limit."""
    return metrics.agg(F.least(F.count(F.lit(1)), F.lit(int(n)).cast("long")).alias("windows"))


def kpi_snapshot(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Formatted KPIs of the newest window (overall, or per group of ``by``)."""
    u = uptime_pct()
    return latest_window(metrics, by).select(
        *by,
        clock_text("end_time").alias("last_update"),
        round_half_even("avg_latency", 2).alias("latency"),
        F.col("error_count").alias("errors"),
        round_half_even(u, 1).alias("uptime"),
        uptime_delta(u).alias("delta"))


def latency_series(metrics: DataFrame, n: int = SERIES_ROWS, slow_ms: float = SLOW_MS,
                   by: Sequence[str] = ()) -> DataFrame:
    """Latency chart data: the ``n`` newest windows (overall, or per group of
    ``by``) and the slow threshold."""
    extra = [c for c in by if c != "url"]
    return (newest_rows(metrics, n, by)
            .select(*extra, "end_time", "url", "avg_latency", F.lit(float(slow_ms)).alias("threshold_ms")))


def uptime_series(metrics: DataFrame, n: int = SERIES_ROWS, by: Sequence[str] = ()) -> DataFrame:
    """Uptime chart data: the ``n`` newest windows (overall, or per group of
    ``by``) with their errors."""
    extra = [c for c in by if c != "url"]
    return (newest_rows(metrics, n, by)
            .select(*extra, "end_time", "url", uptime_pct().alias("uptime_pct"), "error_count"))


def recent_table(metrics: DataFrame, n: int = TABLE_ROWS) -> DataFrame:
    """The web view's table: ``n`` newest rows, newest first, with uptime."""
    return recent_windows(metrics.select(*METRIC_COLUMNS), n, newest_first=True).withColumn("uptime_pct", uptime_pct())


def raw_preview(pings: DataFrame, n: int = 5) -> DataFrame:
    """A repeatable preview of the raw lake: the first ``n`` rows by time."""
    return pings.orderBy(F.asc_nulls_last("timestamp"), F.asc_nulls_last("url"),
                         F.asc_nulls_last("status_code"), F.asc_nulls_last("latency_ms"),
                         F.asc_nulls_last("db_status")).limit(int(n))


MEASURES = ("avg_latency", "total_pings", "error_count")


def describe_metrics(metrics: DataFrame, measures: Sequence[str] = MEASURES, exact: bool = True,
                     rank_error: float = 0.001) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per measure.

    Null and NaN values are left out.  Quartiles interpolate linearly and
    are exact, computed without gathering a measure into one task.  With
    ``exact=False`` they come from a sketch instead (each is a measured
    value within ``rank_error * count`` ranks of the exact position): one
    pass, for quick looks at very large lakes.
    """
    long = metrics.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ])).alias("_m")).select("_m.measure", "_m.value").where(is_valid_number("value"))
    moments = long.groupBy("measure").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    if exact:
        # Three groups over the whole lake afford large sketches, which leave few values to rank.
        quarts = exact_quantiles(long, ["measure"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"],
                                 sketch_size=20_000).drop("n")
    else:
        quarts = approx_quantiles(long, ["measure"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"],
                                  rank_error=rank_error).drop("n")
    names = metrics.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    return (names.join(moments, "measure", "left").join(quarts, "measure", "left")
            .select("measure", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                    "mean", "std", "min", "q1", "median", "q3", "max"))


class TerminalView(NamedTuple):
    state: DataFrame
    report: DataFrame


def terminal_dashboard(metrics: DataFrame, n: int = TABLE_ROWS) -> TerminalView:
    """The terminal view: the current state row and the report table.

    The state row gives the windows shown (at most ``n``), and status,
    uptime to one decimal, latency text and errors of the newest window.
    """
    shown = metrics.select(F.least(F.count(F.lit(1)), F.lit(int(n)).cast("long"))).scalar()
    # One projection over the limit: Spark then keeps the newest row of each task instead of sorting the lake.
    uptime = uptime_pct()
    status = service_status(uptime, "avg_latency")
    state = latest_window(metrics).select(
        shown.alias("windows_processed"), "end_time", status.alias("status"),
        round_half_even(uptime, 1).alias("uptime_pct"),
        latency_text("avg_latency", status).alias("latency_text"),
        F.col("error_count").alias("errors"))
    return TerminalView(state, qos_report(metrics, n))


class WebView(NamedTuple):
    kpis: DataFrame
    latency: DataFrame
    uptime: DataFrame
    table: DataFrame


def web_dashboard(metrics: DataFrame, n_series: int = SERIES_ROWS, n_table: int = TABLE_ROWS,
                  slow_ms: float = SLOW_MS) -> WebView:
    """The web view: KPI row of the newest window, two chart series and the table."""
    u = uptime_pct()
    kpis = latest_window(metrics).select(
        clock_text("end_time").alias("last_update"),
        latency_text("avg_latency", None).alias("latency_text"),
        F.col("error_count").alias("errors"),
        F.format_string("%.1f %%", round_half_even(u, 1)).alias("uptime_text"),
        uptime_delta(u).alias("delta"))
    return WebView(kpis, latency_series(metrics, n_series, slow_ms), uptime_series(metrics, n_series),
                   recent_table(metrics, n_table))


class LakeAnalysis(NamedTuple):
    summary: DataFrame
    preview: DataFrame
    statistics: DataFrame


def lake_summary(pings: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row: raw lake rows, metric windows and the mean uptime over all
    windows (every row counts, repeats included), to two decimals."""
    raw_rows = pings.select(F.count(F.lit(1))).scalar()
    summary = metrics.agg(
        F.lit(raw_rows).alias("raw_rows"),
        F.count(F.lit(1)).alias("windows"),
        round_half_even(F.avg(uptime_pct()), 2).alias("overall_uptime"))
    return summary.select("raw_rows", "windows", "overall_uptime")


def lake_analysis_report(pings: DataFrame, metrics: DataFrame) -> LakeAnalysis:
    """The ad-hoc lake analysis: the summary row, a raw preview and the
    metric statistics."""
    return LakeAnalysis(lake_summary(pings, metrics), raw_preview(pings, 5), describe_metrics(metrics))
