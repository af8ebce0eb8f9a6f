"""Outages, status changes and silences per endpoint.

These operators order events in time per endpoint.  None of them sorts an
endpoint's raw pings in one task: they first reduce pings to minute windows
or to time buckets (a partial aggregation that bounds the rows per endpoint
by the length of the history, not by its ping volume), and only then order
those per endpoint.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window, functions as F

from pingscope.functions.health import is_error
from pingscope.functions.numeric import is_valid_number
from pingscope.schemas import SLOW_MS

_MINUTE_US = 60_000_000


def window_status(windows: DataFrame, slow_ms: float = SLOW_MS) -> DataFrame:
    """Minute windows with OK / SLOW / DOWN: DOWN on any error, SLOW when the
    mean latency is above ``slow_ms``."""
    slow = is_valid_number("avg_latency") & (F.col("avg_latency") > float(slow_ms))
    status = (F.when(F.col("error_count") > 0, F.lit("DOWN")).when(slow, F.lit("SLOW")).otherwise(F.lit("OK")))
    return windows.withColumn("status", status)


def outage_episodes(windows: DataFrame, size_us: int = _MINUTE_US) -> DataFrame:
    """Maximal runs of consecutive down windows of each endpoint.

    A window is down when it has an error.  Among down windows only, a run
    of consecutive minutes has a constant ``minute index - row number``
    (gaps and islands); a missing or up minute breaks the run.
    """
    down = windows.where((F.col("error_count") > 0) & F.col("url").isNotNull())
    idx = F.floor(F.unix_micros("start_time") / F.lit(size_us))
    w = Window.partitionBy("url").orderBy("start_time")
    islands = down.withColumn("_grp", idx - F.row_number().over(w))
    return (islands.groupBy("url", "_grp")
            .agg(F.min("start_time").alias("started"), F.max("end_time").alias("ended"),
                 F.count(F.lit(1)).alias("minutes"), F.sum("total_pings").alias("pings"),
                 F.sum("error_count").alias("errors"))
            .drop("_grp"))


def outage_causes(pings: DataFrame) -> DataFrame:
    """For each outage, the status and database health that most failures carry.

    Outages are those of :func:`outage_episodes`.  Failures are first counted
    per minute and pair of values; only these counts are ordered in time.
    Ties go to the smaller status, then to the first health text, null last.
    """
    fails = pings.where(F.col("url").isNotNull() & F.col("timestamp").isNotNull() & is_error("status_code"))
    counts = (fails.groupBy("url", F.date_trunc("minute", "timestamp").alias("_start"), "status_code", "db_status")
              .agg(F.count(F.lit(1)).alias("_n")))
    minute = F.floor(F.unix_micros("_start") / F.lit(_MINUTE_US))
    islands = counts.withColumn("_grp", minute - F.dense_rank().over(Window.partitionBy("url").orderBy("_start")))
    pairs = (islands.groupBy("url", "_grp", "status_code", "db_status")
             .agg(F.sum("_n").alias("_n"), F.min("_start").alias("_first"), F.max("_start").alias("_last")))
    main = F.min(F.struct((-F.col("_n")).alias("less"), "status_code", F.col("db_status").isNull().alias("unset"), "db_status"))
    return (pairs.groupBy("url", "_grp")
            .agg(F.min("_first").alias("started"), F.max("_last").alias("_last"), F.sum("_n").alias("errors"), main.alias("_main"))
            .select("url", "started", (F.col("_last") + F.expr("INTERVAL 1 MINUTE")).alias("ended"), "errors",
                    "_main.status_code", "_main.db_status", (-F.col("_main.less") / F.col("errors")).alias("share")))


def burn_rate_alerts(windows: DataFrame, budget: Decimal = Decimal("0.001"), rate: Decimal = Decimal("14.4"),
                     short_minutes: int = 5, long_minutes: int = 60) -> DataFrame:
    """Spans in which an endpoint spends its error budget too fast.

    At every whole minute the share of failed pings, divided by the
    ``budget``, is the burn rate of the minutes before it.  An alert is on
    while both the short and the long span burn at ``rate`` or more.  Only
    the minutes that follow an error within the short span can be on, so only
    they are added to the one-minute ``windows`` for the running sums.
    """
    none = F.lit(0).cast("long")
    minutes = windows.where(F.col("url").isNotNull()).select(
        "url", F.floor(F.unix_micros("start_time") / F.lit(_MINUTE_US)).alias("_t"), "total_pings", "error_count")
    checks = minutes.where(F.col("error_count") > 0).select(
        "url", F.explode(F.sequence(F.col("_t") + 1, F.col("_t") + int(short_minutes))).alias("_t"),
        none.alias("total_pings"), none.alias("error_count"))
    times = minutes.unionByName(checks).groupBy("url", "_t").agg(
        F.sum("total_pings").alias("total_pings"), F.sum("error_count").alias("error_count"))
    w = Window.partitionBy("url").orderBy("_t")
    short, long = w.rangeBetween(-int(short_minutes), -1), w.rangeBetween(-int(long_minutes), -1)
    burns = times.select(
        "url", "_t", F.sum("total_pings").over(short).alias("_short"), F.sum("error_count").over(short).alias("_short_errors"),
        F.sum("total_pings").over(long).alias("_long"), F.sum("error_count").over(long).alias("_long_errors"))
    share = F.lit(budget * rate)
    on = burns.where((F.col("_short") > 0) & (F.col("_short_errors") >= share * F.col("_short"))
                     & (F.col("_long_errors") >= share * F.col("_long")))
    return (on.withColumn("_grp", F.col("_t") - F.row_number().over(w)).groupBy("url", "_grp")
            .agg(F.timestamp_micros(F.min("_t") * _MINUTE_US).alias("fired_at"),
                 F.timestamp_micros((F.max("_t") + 1) * _MINUTE_US).alias("cleared_at"),
                 F.max(F.col("_long_errors") / F.col("_long") / F.lit(float(budget))).alias("peak_burn"))
            .drop("_grp"))


def outage_mttr(episodes: DataFrame) -> DataFrame:
    """Outage count, down minutes, mean time to recover and mean time between
    outages (end of one to start of the next) per endpoint."""
    w = Window.partitionBy("url").orderBy("started")
    gaps = episodes.withColumn(
        "_between", (F.unix_micros("started") - F.unix_micros(F.lag("ended").over(w))).cast("double") / F.lit(60e6))
    return (gaps.groupBy("url")
            .agg(F.count(F.lit(1)).alias("episodes"), F.sum("minutes").alias("down_minutes"),
                 F.avg("minutes").alias("mttr_min"), F.avg("_between").alias("mtbf_min")))


def status_transitions(windows: DataFrame, slow_ms: float = SLOW_MS) -> DataFrame:
    """Every change of an endpoint's status from one window to its next."""
    s = window_status(windows.where(F.col("url").isNotNull()), slow_ms)
    w = Window.partitionBy("url").orderBy("start_time")
    prev = s.withColumn("from_status", F.lag("status").over(w))
    return (prev.where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status")))
            .select("url", "start_time", "from_status", F.col("status").alias("to_status")))


def ping_gaps(pings: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Silences longer than ``gap_seconds`` between an endpoint's pings.

    Pings are bucketed into ``gap_seconds``-wide buckets and reduced to the
    first and last time of each (endpoint, bucket).  No gap longer than the
    bucket width fits inside a bucket, so every silence lies between the
    last ping of one non-empty bucket and the first of the next one.
    """
    width = int(gap_seconds) * 1_000_000
    t = pings.where(F.col("url").isNotNull() & F.col("timestamp").isNotNull())
    buckets = (t.groupBy("url", F.floor(F.unix_micros("timestamp") / F.lit(width)).alias("_b"))
               .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")))
    w = Window.partitionBy("url").orderBy("_b")
    nxt = buckets.withColumn("gap_end", F.lead("_first").over(w))
    gap_s = (F.unix_micros("gap_end") - F.unix_micros("_last")).cast("double") / F.lit(1e6)
    return (nxt.select("url", F.col("_last").alias("gap_start"), "gap_end", gap_s.alias("gap_s"))
            .where(F.col("gap_s") > float(gap_seconds)))


def failure_sessions(pings: DataFrame, gap_seconds: int = 120, ok_codes=(200,)) -> DataFrame:
    """Bursts of failing pings per endpoint, split by ``gap_seconds`` of quiet.

    A session ends ``gap_seconds`` after its last failure.  Failures are
    reduced to (endpoint, bucket) summaries first: within a bucket as wide
    as the gap two consecutive failures are always closer than the gap, so
    sessions only ever break between buckets.
    """
    width = int(gap_seconds) * 1_000_000
    fails = pings.where(F.col("url").isNotNull() & F.col("timestamp").isNotNull()
                        & F.col("status_code").isNotNull() & ~F.col("status_code").isin(list(ok_codes)))
    buckets = (fails.groupBy("url", F.floor(F.unix_micros("timestamp") / F.lit(width)).alias("_b"))
               .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"),
                    F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("url").orderBy("_b")
    prev_last = F.lag("_last").over(w)
    starts = buckets.withColumn(
        "_new", F.when(prev_last.isNull(), 1).when(
            F.unix_micros("_first") - F.unix_micros(prev_last) >= F.lit(width), 1).otherwise(0))
    sid = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (sid.groupBy("url", "_sid")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("_end"),
                 F.sum("_n").alias("failures"))
            .select("url", "session_start",
                    (F.col("_end") + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")).alias("session_end"),
                    "failures"))


def latency_anomalies(windows: DataFrame, baseline: int = 60, min_baseline: int = 10,
                      sigmas: float = 3.0) -> DataFrame:
    """Windows whose mean latency is far above the endpoint's recent baseline.

    The baseline is the same endpoint's previous ``baseline`` windows with a
    numeric mean; a window is anomalous above ``mean + sigmas * std`` (sample
    standard deviation) when at least ``min_baseline`` windows back it.
    """
    valid = windows.where(F.col("url").isNotNull() & is_valid_number("avg_latency"))
    w = Window.partitionBy("url").orderBy("start_time").rowsBetween(-int(baseline), -1)
    b = (valid.withColumn("baseline_mean", F.avg("avg_latency").over(w))
         .withColumn("baseline_std", F.stddev_samp("avg_latency").over(w))
         .withColumn("_n", F.count(F.lit(1)).over(w)))
    return (b.where((F.col("_n") >= int(min_baseline))
                    & (F.col("avg_latency") > F.col("baseline_mean") + F.lit(float(sigmas)) * F.col("baseline_std")))
            .select("url", "start_time", "avg_latency", "baseline_mean", "baseline_std"))
