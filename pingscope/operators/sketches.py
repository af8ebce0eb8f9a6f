"""Approximate and sampled answers for histories too large to scan exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from pingscope.functions.health import is_error
from pingscope.functions.timefmt import hour_start


def approx_distinct_urls(pings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct endpoints per UTC hour (HyperLogLog++), with the
    exact ping count."""
    t = pings.where(F.col("timestamp").isNotNull() & F.col("url").isNotNull())
    return (t.groupBy(hour_start("timestamp").alias("hour"))
            .agg(F.approx_count_distinct("url", rsd).alias("endpoints"), F.count(F.lit(1)).alias("pings")))


def top_failing_urls(pings: DataFrame, k: int = 10, ok_codes: Sequence[int] = (200,)) -> DataFrame:
    """The ``k`` endpoints with the most failed pings, in one pass.

    Per-endpoint failure counts are summed map-side before the shuffle and
    only each task's ``k`` best reach the final top-k, so the answer is exact
    and its cost is one scan plus a shuffle of one row per endpoint and task.
    """
    fails = pings.where(F.col("url").isNotNull() & is_error("status_code", ok_codes))
    counts = fails.groupBy("url").agg(F.count(F.lit(1)).alias("errors"))
    return counts.orderBy(F.desc("errors"), F.asc("url")).limit(int(k))


def sampled_uptime(pings: DataFrame, fraction: float = 0.01, seed: int = 17,
                   ok_codes: Sequence[int] = (200,)) -> DataFrame:
    """Per-endpoint ping-weighted uptime estimated from a Bernoulli sample:
    each ping is kept independently with probability ``fraction``."""
    s = pings.where(F.col("url").isNotNull()).sample(withReplacement=False, fraction=float(fraction), seed=seed)
    return (s.groupBy("url")
            .agg(F.count(F.lit(1)).alias("sampled"),
                 F.count_if(~is_error("status_code", ok_codes)).alias("_ok"))
            .select("url", "sampled", (F.col("_ok") / F.col("sampled") * F.lit(100.0)).alias("uptime_est")))
