"""Uptime aggregates over the metrics lake and the raw lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from pingscope.functions.health import is_error, uptime_pct
from pingscope.functions.numeric import is_valid_number, round_half_even
from pingscope.functions.timefmt import utc_day, utc_hour_of_day
from pingscope.schemas import OK_CODES, SLOW_MS


def overall_uptime(metrics: DataFrame, by: Sequence[str] = (), digits: int | None = 2,
                   weighted: bool = False) -> DataFrame:
    """Mean uptime over windows.

    By default the unweighted mean of per-window uptime: every window weighs
    the same, whatever its ping count (repeated windows included).  With
    ``weighted`` it is good pings over all pings instead.
    """
    if weighted:
        mean = uptime_pct(F.sum("total_pings"), F.sum("error_count"))
    else:
        mean = F.avg(uptime_pct())
    if digits is not None:
        mean = round_half_even(mean, digits)
    return metrics.groupBy(*by).agg(F.count(F.lit(1)).alias("windows"), mean.alias("overall_uptime"))


def weighted_uptime(metrics: DataFrame) -> DataFrame:
    """Good pings over all pings, per endpoint and in total.

    Per-endpoint sums are computed first (partial aggregation), then the
    total is rolled up from those small sums; ``is_total`` tells the total
    row from the null-url group.
    """
    per_url = metrics.groupBy("url").agg(F.sum("total_pings").alias("pings"),
                                         F.sum("error_count").alias("errors"))
    rolled = (per_url.rollup("url")
              .agg(F.sum("pings").alias("pings"), F.sum("errors").alias("errors"),
                   F.grouping_id().alias("_g")))
    return rolled.select("url", (F.col("_g") == 1).alias("is_total"),
                         F.col("pings").cast("long").alias("pings"),
                         F.col("errors").cast("long").alias("errors"),
                         uptime_pct("pings", "errors").alias("uptime_pct"))


def uptime_heatmap(metrics: DataFrame) -> DataFrame:
    """Ping-weighted uptime per endpoint and UTC hour of day, one column per
    hour (``h00`` .. ``h23``), for a heat map.  One shuffle: the 24 hourly
    sums are conditional aggregates of a single group-by."""
    hour = utc_hour_of_day("start_time")
    aggs = []
    for h in range(24):
        aggs.append(F.sum(F.when(hour == h, F.col("total_pings"))).alias(f"t{h:02d}"))
        aggs.append(F.sum(F.when(hour == h, F.col("error_count"))).alias(f"e{h:02d}"))
    sums = metrics.groupBy("url").agg(*aggs)
    return sums.select("url", *[uptime_pct(f"t{h:02d}", f"e{h:02d}").alias(f"h{h:02d}") for h in range(24)])


def daily_sla(windows: DataFrame, slow_ms: float = SLOW_MS) -> DataFrame:
    """Daily service level per endpoint from minute windows.

    Pings and errors are summed; uptime is given weighted by pings and as the
    mean of per-window uptime; a down minute has any error, a slow minute has
    none and a mean latency above ``slow_ms``.
    """
    slow = (F.col("error_count") == 0) & is_valid_number("avg_latency") & (F.col("avg_latency") > slow_ms)
    return (windows.groupBy("url", utc_day("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.sum("total_pings").alias("pings"),
                 F.sum("error_count").alias("errors"),
                 F.avg(uptime_pct()).alias("uptime_mean"),
                 F.count_if(F.col("error_count") > 0).alias("down_minutes"),
                 F.count_if(slow).alias("slow_minutes"))
            .select("url", "day", "windows", "pings", "errors",
                    uptime_pct("pings", "errors").alias("uptime_weighted"),
                    "uptime_mean", "down_minutes", "slow_minutes"))


def endpoint_totals(pings: DataFrame, ok_codes: Sequence[int] = OK_CODES) -> DataFrame:
    """Per-endpoint partial sums of pings, errors and latency.

    Small (one row per endpoint) and additive, so it can be joined to
    registries and regrouped without moving the pings themselves.
    """
    return (pings.groupBy("url")
            .agg(F.count(F.lit(1)).alias("pings"),
                 F.count_if(is_error("status_code", ok_codes)).alias("errors"),
                 F.sum("latency_ms").alias("lat_sum"),
                 F.count("latency_ms").alias("lat_n")))


def team_uptime(pings: DataFrame, monitors: DataFrame, ok_codes: Sequence[int] = OK_CODES) -> DataFrame:
    """Ping-weighted uptime and mean latency per owning team.

    A ping belongs to every distinct team of the monitors registered for
    exactly its url (no team: ``'unassigned'``); pings of unregistered urls
    go to ``'unregistered'``.  Pings are first reduced to per-url sums, so
    the join moves one row per endpoint rather than every ping.
    """
    totals = endpoint_totals(pings.where(F.col("url").isNotNull()), ok_codes)
    teams = (monitors.select("url", F.coalesce(F.col("team"), F.lit("unassigned")).alias("team"))
             .where(F.col("url").isNotNull()).distinct())
    joined = (totals.join(teams, "url", "left")
              .withColumn("team", F.coalesce(F.col("team"), F.lit("unregistered"))))
    return (joined.groupBy("team")
            .agg(F.count(F.lit(1)).alias("endpoints"),
                 F.sum("pings").alias("pings"), F.sum("errors").alias("errors"),
                 F.sum("lat_sum").alias("_ls"), F.sum("lat_n").alias("_ln"))
            .select("team", "endpoints", F.col("pings").cast("long").alias("pings"),
                    F.col("errors").cast("long").alias("errors"),
                    uptime_pct("pings", "errors").alias("uptime_pct"),
                    F.try_divide(F.col("_ls"), F.col("_ln").cast("double")).alias("avg_latency")))


def worst_endpoints(pings: DataFrame, k: int = 20, ok_codes: Sequence[int] = OK_CODES) -> DataFrame:
    """The ``k`` endpoints with the lowest ping-weighted uptime, ranked.

    Ties go to more pings, then to the url in binary order.
    """
    per_url = (pings.where(F.col("url").isNotNull() & F.col("timestamp").isNotNull())
               .groupBy("url")
               .agg(F.count(F.lit(1)).alias("pings"),
                    F.count_if(is_error("status_code", ok_codes)).alias("errors"))
               .withColumn("uptime_pct", uptime_pct("pings", "errors")))
    top = per_url.orderBy(F.asc("uptime_pct"), F.desc("pings"), F.asc("url")).limit(int(k))
    # The window ranks only the k rows the distributed top-k kept.
    order = Window.orderBy(F.asc("uptime_pct"), F.desc("pings"), F.asc("url"))
    return top.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "rank", "url", "pings", "errors", "uptime_pct")


def status_minutes(windows: DataFrame, slow_ms: float = SLOW_MS) -> DataFrame:
    """Per endpoint, how many minute windows were OK, SLOW and DOWN (DOWN on
    any error; SLOW above ``slow_ms`` mean latency), and the DOWN share."""
    w = windows.where(F.col("url").isNotNull())
    down = F.col("error_count") > 0
    slow = ~down & is_valid_number("avg_latency") & (F.col("avg_latency") > float(slow_ms))
    return (w.groupBy("url")
            .agg(F.count(F.lit(1)).alias("windows"), F.count_if(~down & ~slow).alias("ok_minutes"),
                 F.count_if(slow).alias("slow_minutes"), F.count_if(down).alias("down_minutes"))
            .withColumn("down_share", F.col("down_minutes") / F.col("windows")))


def sla_breaches(windows: DataFrame, target_pct: float = 99.9) -> DataFrame:
    """Days on which an endpoint's ping-weighted uptime fell below
    ``target_pct``, with the share of the day's error budget spent (errors
    over the errors the target allows; above 1 means a breach)."""
    daily = (windows.where(F.col("url").isNotNull())
             .groupBy("url", utc_day("start_time").alias("day"))
             .agg(F.sum("total_pings").alias("pings"), F.sum("error_count").alias("errors")))
    allowed = F.col("pings").cast("double") * F.lit(1.0 - float(target_pct) / 100.0)
    return (daily.withColumn("uptime_pct", uptime_pct("pings", "errors"))
            .withColumn("budget_used", F.try_divide(F.col("errors").cast("double"), allowed))
            .where(F.col("uptime_pct") < float(target_pct))
            .select("url", "day", F.col("pings").cast("long").alias("pings"),
                    F.col("errors").cast("long").alias("errors"), "uptime_pct", "budget_used"))
