"""Per-endpoint summaries of the raw lake and checks against the registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from pingscope.functions.timefmt import hour_start, utc_literal

# Database health values the probers report, in display order.
DB_STATES = ("ok", "degraded", "down", "error", "disconnected", "unknown")


def first_last_seen(pings: DataFrame, ok_codes: Sequence[int] = (200,)) -> DataFrame:
    """First and last ping, ping count and last success per endpoint."""
    t = pings.where(F.col("timestamp").isNotNull())
    return (t.groupBy("url")
            .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.count(F.lit(1)).alias("pings"),
                 F.max(F.when(F.col("status_code").isin(list(ok_codes)), F.col("timestamp"))).alias("last_ok")))


def status_code_counts(pings: DataFrame) -> DataFrame:
    """Pings per (endpoint, status code), per endpoint and in total.

    Detail counts are computed first; the subtotals are rolled up from that
    small result, so the rollup's row expansion never touches raw pings.
    """
    detail = pings.groupBy("url", "status_code").agg(F.count(F.lit(1)).alias("pings"))
    rolled = detail.rollup("url", "status_code").agg(F.sum("pings").alias("pings"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "code").when(F.col("_g") == 1, "url").otherwise("all")
    return rolled.select(level.alias("level"), "url", "status_code", F.col("pings").cast("long").alias("pings"))


def db_status_mix(pings: DataFrame, states: Sequence[str] = DB_STATES) -> DataFrame:
    """Pings per database health value, endpoint and UTC hour, as columns.

    One conditional count per value (exact, case-sensitive match) plus
    ``other`` for everything else, null included.
    """
    db = F.col("db_status")
    t = pings.where(F.col("timestamp").isNotNull())
    aggs = [F.count_if(db == s).alias(s) for s in states]
    aggs.append(F.count_if(db.isNull() | ~db.isin(list(states))).alias("other"))
    return t.groupBy("url", hour_start("timestamp").alias("hour")).agg(*aggs)


def normal_url(url) -> F.Column:
    """Normal form of a url: outer white space removed, lower case by
    Unicode rules, one trailing ``/`` removed."""
    trimmed = F.regexp_replace(url, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), "/$", "")


def duplicate_monitors(monitors: DataFrame) -> DataFrame:
    """Normal forms of urls registered by two or more monitors, with ids."""
    return (monitors.groupBy(normal_url(F.col("url")).alias("norm_url"))
            .agg(F.count(F.lit(1)).alias("monitors"), F.sort_array(F.collect_list("monitor_id")).alias("monitor_ids"))
            .where(F.col("monitors") >= 2))


def sync_registry(monitors: DataFrame, pings: DataFrame) -> DataFrame:
    """One registry row for each endpoint that is registered or reports.

    The earliest registration of an endpoint stays and lists the others in
    ``merged_ids``; endpoints nobody registered have no ``monitor_id``, and
    silent ones no pings.  Monitors without a url share a row without one.
    """
    ids = F.sort_array(F.collect_set("monitor_id"))
    first = F.min(F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "monitor_id"))["monitor_id"]
    registered = (monitors.groupBy(normal_url(F.col("url")).alias("norm_url"))
                  .agg(first.alias("monitor_id"), ids.alias("_ids"), F.bool_and("paused").alias("paused")))
    seen = pings.where(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("pings"))
    seen = seen.groupBy(normal_url(F.col("url")).alias("norm_url")).agg(F.sum("pings").alias("pings"))
    merged = F.filter("_ids", lambda i: i != F.col("monitor_id"))
    return registered.join(seen, "norm_url", "full").select(
        "norm_url", "monitor_id", F.coalesce(merged, F.array().cast("array<bigint>")).alias("merged_ids"), "paused",
        F.coalesce("pings", F.lit(0)).cast("long").alias("pings"))


def probe_coverage(monitors: DataFrame, pings: DataFrame, span_start: str, span_end: str) -> DataFrame:
    """Received pings of each active monitor against what its interval promises.

    Pings are reduced to per-url counts before they meet the registry.
    """
    seconds = (F.unix_micros(utc_literal(span_end)) - F.unix_micros(utc_literal(span_start))).cast("double") / F.lit(1e6)
    ts = F.col("timestamp")
    counts = (pings.where((ts >= utc_literal(span_start)) & (ts < utc_literal(span_end))
                          & F.col("url").isNotNull())
              .groupBy("url").agg(F.count(F.lit(1)).alias("received")))
    active = monitors.where(~F.col("paused")).select("monitor_id", "url", "interval_s")
    return (active.join(counts, "url", "left")
            .select("monitor_id", "url", (seconds / F.col("interval_s")).alias("expected"),
                    F.coalesce(F.col("received"), F.lit(0)).cast("long").alias("received"))
            .withColumn("coverage", F.col("received") / F.col("expected")))


def silent_monitors(monitors: DataFrame, pings: DataFrame, window_start: str, window_end: str) -> DataFrame:
    """Active monitors with no ping in ``[window_start, window_end)``, with
    their last ping before ``window_end``."""
    ts = F.col("timestamp")
    start, end = utc_literal(window_start), utc_literal(window_end)
    per_url = (pings.where(F.col("url").isNotNull() & (ts < end))
               .groupBy("url")
               .agg(F.count_if(ts >= start).alias("_recent"), F.max("timestamp").alias("last_seen")))
    active = monitors.where(~F.col("paused")).select("monitor_id", "url")
    return (active.join(per_url, "url", "left")
            .where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
            .select("monitor_id", "url", "last_seen"))


def latency_shifts(pings: DataFrame, min_hours: int = 6) -> DataFrame:
    """The whole hour at which each endpoint's latency level changed most.

    It splits the endpoint's pings in two so that latencies differ least from
    the mean of their side (ties: the earliest hour), with pings in at least
    ``min_hours`` hours on each side.  ``explained`` is the share of the
    latencies' variance that the split accounts for, 0 if all are equal.
    Only positive, finite latencies count.

    Pings are summed by hour first, so an endpoint's window holds one row per hour of its history.
    """
    latency = F.col("latency_ms")
    hours = (pings.where(F.col("timestamp").isNotNull() & F.col("url").isNotNull() & (latency > 0) & (latency < float("inf")))
             .groupBy("url", hour_start("timestamp").alias("hour"))
             .agg(F.count(F.lit(1)).alias("n"), F.avg(latency).alias("mean"), F.var_pop(latency).alias("variance"),
                  F.min(latency).alias("low"), F.max(latency).alias("high")))
    by_hour = Window.partitionBy("url").orderBy("hour")
    endpoint = by_hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = (hours.withColumn("flat", F.min("low").over(endpoint) == F.max("high").over(endpoint))
            .withColumn("all_n", F.sum("n").over(endpoint))
            .withColumn("level", F.sum(F.col("n") * F.col("mean")).over(endpoint) / F.col("all_n"))
            .withColumn("off", F.col("mean") - F.col("level"))
            .withColumn("spread", F.sum(F.col("n") * (F.col("variance") + F.col("off") * F.col("off"))).over(endpoint))
            .withColumn("left_n", F.sum("n").over(so_far)).withColumn("left_off", F.sum(F.col("n") * F.col("off")).over(so_far))
            .withColumn("before", F.row_number().over(by_hour)).withColumn("after", F.count(F.lit(1)).over(endpoint) - F.col("before")))
    right_n = F.col("all_n") - F.col("left_n")
    between = F.col("left_off") * F.col("left_off") * F.col("all_n") / (F.col("left_n") * right_n)
    splits = sums.where((F.col("before") >= min_hours) & (F.col("after") >= min_hours)).select(
        "url", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("shifted_at"),
        (F.col("level") + F.col("left_off") / F.col("left_n")).alias("before_ms"), (F.col("level") - F.col("left_off") / right_n).alias("after_ms"),
        F.when(F.col("flat"), 0.0).otherwise(between / F.col("spread")).alias("explained"))
    # Shares that differ by rounding errors only are ties.
    rank = F.struct(F.round("explained", 12), -F.unix_seconds("shifted_at"))
    best = splits.groupBy("url").agg(F.max_by(F.struct("shifted_at", "before_ms", "after_ms", "explained"), rank).alias("best"))
    return best.select("url", "best.*")
