"""Event-time window metrics.

``window_metrics`` is the heart of the pipeline: pings grouped by an
epoch-aligned tumbling window and endpoint, with mean latency, ping count
and error count.  Each task pre-aggregates its pings before the shuffle, so
an endpoint that sends a third of all pings still ships one partial row per
window and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from pingscope.functions.health import is_error, uptime_pct
from pingscope.functions.numeric import is_valid_number
from pingscope.functions.timefmt import floor_time, utc_literal
from pingscope.schemas import OK_CODES, WINDOW


def ping_measures(ok_codes: Sequence[int] = OK_CODES) -> list[Column]:
    """The three window measures.

    ``avg_latency`` is the mean of non-null latencies (failures' zeros
    included, NaN propagates); ``total_pings`` counts every row, repeats
    included; ``error_count`` counts known statuses other than success.
    """
    return [
        F.avg("latency_ms").alias("avg_latency"),
        F.count(F.lit(1)).alias("total_pings"),
        F.count_if(is_error("status_code", ok_codes)).alias("error_count"),
    ]


def window_metrics(pings: DataFrame, size: str = WINDOW, keys: Sequence[str] = ("url",),
                   ok_codes: Sequence[int] = OK_CODES, slide: str | None = None) -> DataFrame:
    """Tumbling (or, with ``slide``, hopping) window metrics per key.

    Rows without an event time are dropped; a null key is its own group;
    windows without pings have no row.  Works on batch and streaming
    DataFrames alike (add a watermark first when streaming).
    """
    w = F.window("timestamp", size, slide) if slide else F.window("timestamp", size)
    return (pings.where(F.col("timestamp").isNotNull())
            .groupBy(w.alias("_w"), *keys)
            .agg(*ping_measures(ok_codes))
            .select(F.col("_w.start").alias("start_time"), F.col("_w.end").alias("end_time"),
                    *keys, "avg_latency", "total_pings", "error_count"))


def sliding_window_metrics(pings: DataFrame, length: int = 300, slide: int = 60,
                           keys: Sequence[str] = ("url",), ok_codes: Sequence[int] = OK_CODES) -> DataFrame:
    """Rolling window metrics: each ping counts in every window that covers it.

    ``length`` and ``slide`` are seconds, and ``length`` is a multiple of
    ``slide``.  Pings are first summed per slide.  Each window is then one row at
    its start, empty where that slide has no pings, which adds up the slides that
    follow; so sums are never copied into all windows that cover them.
    """
    if length % slide:
        raise ValueError(f"a window of {length} s does not consist of whole slides of {slide} s")
    step, reach = slide * 1_000_000, (length - slide) * 1_000_000
    at = F.unix_micros(floor_time("timestamp", slide))
    slides = (pings.where(F.col("timestamp").isNotNull())
              .groupBy(at.alias("_slide"), *keys)
              .agg(F.sum("latency_ms").alias("_lat_sum"), F.count("latency_ms").alias("_lat_n"),
                   F.count(F.lit(1)).alias("_pings"),
                   F.count_if(is_error("status_code", ok_codes)).alias("_errors")))
    earlier = F.lag("_slide").over(Window.partitionBy(*keys).orderBy("_slide"))
    first = F.greatest(F.col("_slide") - reach, earlier + step)
    starts = slides.withColumn("_first", first).select(
        "*", F.explode(F.sequence("_first", "_slide", F.lit(step))).alias("_start"))
    sums = [F.when(F.col("_start") == F.col("_slide"), F.col(c)).alias(c) for c in ("_lat_sum", "_lat_n", "_pings", "_errors")]
    covered = Window.partitionBy(*keys).orderBy("_start").rangeBetween(0, reach)
    return (starts.select("_start", *keys, *sums)
            .select(F.timestamp_micros("_start").alias("start_time"), F.timestamp_micros(F.col("_start") + length * 1_000_000).alias("end_time"), *keys,
                    F.try_divide(F.sum("_lat_sum").over(covered), F.sum("_lat_n").over(covered).cast("double")).alias("avg_latency"),
                    F.sum("_pings").over(covered).alias("total_pings"), F.sum("_errors").over(covered).alias("error_count"))
            .withColumn("uptime_pct", uptime_pct()))


def dedup_windows(metrics: DataFrame) -> DataFrame:
    """One row per (start_time, url), keeping the most complete version.

    Greatest ``total_pings`` wins, then greatest ``error_count``, then
    greatest ``avg_latency`` with null and NaN last.  Done as a max over a
    struct, which aggregates partially before the shuffle.
    """
    lat_ok = is_valid_number("avg_latency")
    best = F.max(F.struct(
        F.col("total_pings"), F.col("error_count"), lat_ok.alias("lat_ok"),
        F.when(lat_ok, F.col("avg_latency")).alias("lat_key"),
        F.col("avg_latency"), F.col("end_time"),
    )).alias("_b")
    return (metrics.groupBy("start_time", "url").agg(best)
            .select("start_time", F.col("_b.end_time").alias("end_time"), "url",
                    F.col("_b.avg_latency").alias("avg_latency"),
                    F.col("_b.total_pings").alias("total_pings"),
                    F.col("_b.error_count").alias("error_count")))


def rollup_windows(metrics: DataFrame, seconds: int = 3600) -> DataFrame:
    """Roll minute windows up into coarser windows without rereading pings.

    Counts add up; the mean latency is the ping-weighted mean over windows
    whose mean is a number (null when there is none).
    """
    lat_ok = is_valid_number("avg_latency")
    start = floor_time("start_time", seconds)
    return (metrics.groupBy(start.alias("start_time"), "url")
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.sum(F.when(lat_ok, F.col("avg_latency") * F.col("total_pings"))).alias("_lat_sum"),
                 F.sum(F.when(lat_ok, F.col("total_pings"))).alias("_lat_n"),
                 F.sum("total_pings").alias("total_pings"),
                 F.sum("error_count").alias("error_count"))
            .select("start_time",
                    (F.col("start_time") + F.expr(f"INTERVAL {int(seconds)} SECONDS")).alias("end_time"),
                    "url", "windows",
                    F.try_divide(F.col("_lat_sum"), F.col("_lat_n").cast("double")).alias("avg_latency"),
                    "total_pings", "error_count"))


def with_throughput(metrics: DataFrame) -> DataFrame:
    """Pings per second of window length; null for a zero-length window."""
    seconds = (F.unix_micros("end_time") - F.unix_micros("start_time")).cast("double") / F.lit(1e6)
    return metrics.withColumn("pings_per_s", F.try_divide(F.col("total_pings").cast("double"),
                                                          F.when(seconds != 0, seconds)))


def latency_histogram(pings: DataFrame, width_ms: float = 50.0, keys: Sequence[str] = ("url",)) -> DataFrame:
    """Ping count per key and latency bucket of ``width_ms``.

    Buckets are ``floor(latency / width) * width``; null and NaN latencies
    are left out, negative latencies fall in negative buckets.
    """
    w = float(width_ms)
    bucket = (F.floor(F.col("latency_ms") / F.lit(w)) * F.lit(w)).cast("double")
    return (pings.where(is_valid_number("latency_ms"))
            .groupBy(*keys, bucket.alias("bucket_ms"))
            .agg(F.count(F.lit(1)).alias("pings")))


def aged_windows(pings: DataFrame, cutoff: str) -> DataFrame:
    """Metrics per endpoint: hourly before ``cutoff`` (UTC, a whole hour), per minute from it on."""
    at = F.unix_micros("timestamp")
    width = F.when(F.col("timestamp") < utc_literal(cutoff), F.lit(3_600_000_000)).otherwise(F.lit(60_000_000))
    return (pings.where(F.col("timestamp").isNotNull())
            .groupBy((at - F.pmod(at, width)).alias("_start"), width.alias("_width"), "url").agg(*ping_measures())
            .select(F.timestamp_micros("_start").alias("start_time"), F.timestamp_micros(F.col("_start") + F.col("_width")).alias("end_time"),
                    "url", "avg_latency", "total_pings", "error_count"))


#: Size of a window's latency sketch.  Merged over any number of windows it keeps ranks within about half a percent.
LATENCY_SKETCH = 1000


def summarised_windows(pings: DataFrame, seconds: int = 60) -> DataFrame:
    """Window metrics per endpoint with ``latencies``: a mergeable sketch of the window's latencies.

    Null and NaN latencies are not in it; it is null where there are no others.
    A sketch of few latencies holds them all, so quiet minutes stay small.
    """
    start = floor_time("timestamp", seconds)
    known = F.when(is_valid_number("latency_ms"), F.col("latency_ms"))
    rows = pings.where(F.col("timestamp").isNotNull()).groupBy(start.alias("start_time"), "url").agg(
        *ping_measures(), F.count(known).alias("_known"), F.kll_sketch_agg_double(known, LATENCY_SKETCH).alias("latencies"))
    return rows.select("start_time", (F.col("start_time") + F.expr(f"INTERVAL {int(seconds)} SECONDS")).alias("end_time"), "url",
                       "avg_latency", "total_pings", "error_count", F.when(F.col("_known") > 0, F.col("latencies")).alias("latencies"))


def merged_percentiles(windows: DataFrame, keys: Sequence[Column | str], probs: dict[str, float]) -> DataFrame:
    """Latency quantiles over any groups of :func:`summarised_windows`, without their pings.

    Returns the keys, ``pings`` (latencies counted, exact), a column for each of
    ``probs``, and ``latencies``, the group's own sketch, to merge further.
    """
    merged = windows.where(F.col("latencies").isNotNull()).groupBy(*keys).agg(F.kll_merge_agg_double("latencies", LATENCY_SKETCH).alias("latencies"))
    values = F.kll_sketch_get_quantile_double("latencies", F.array(*[F.lit(float(q)) for q in probs.values()]))
    names = [c for c in merged.columns if c != "latencies"]
    found = merged.select(*names, F.kll_sketch_get_n_double("latencies").alias("pings"), values.alias("_q"), "latencies")
    return found.select(*names, "pings", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)], "latencies")
