"""Learned views of endpoint behaviour, trained and scored with Spark.

All features come from minute windows, ordered per endpoint: an endpoint
has at most one row per minute, so per-endpoint windows stay bounded by the
length of the history however many pings it sends.  Models are small
tables (a probability per feature cell, a forecaster per endpoint) learned
with group-bys and applied with joins.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window, functions as F

from pingscope.functions.numeric import is_valid_number
from pingscope.session import materialize
from pingscope.functions.timefmt import utc_hour_of_day, utc_literal

_MIN = 60_000_000


def _by_url():
    return Window.partitionBy("url").orderBy("start_time")


def down_features(windows: DataFrame, history: int = 10) -> DataFrame:
    """Per window: whether it is down, how many of the last ``history``
    windows were down, whether the previous minute had a window, how many
    pings it holds (a proxy for probe frequency), the endpoint's down rate
    so far, and the label (next minute has a window with an error).  Only
    windows that ended by the window's end feed the features."""
    w = _by_url()
    down = (F.col("error_count") > 0).cast("int")
    f = (windows.where(F.col("url").isNotNull())
         .withColumn("_down", down)
         .withColumn("_recent", F.sum("_down").over(w.rowsBetween(-(int(history) - 1), 0)))
         .withColumn("_rate", F.avg("_down").over(w.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("_prev_start", F.lag("start_time").over(w))
         .withColumn("_next_start", F.lead("start_time").over(w))
         .withColumn("_next_down", F.lead("_down").over(w)))
    nxt_is_next_minute = (F.unix_micros("_next_start") - F.unix_micros("start_time")) == F.lit(_MIN)
    label = F.when(F.col("_next_start").isNull(), F.lit(None).cast("int")).when(
        nxt_is_next_minute & (F.col("_next_down") == 1), F.lit(1)).otherwise(F.lit(0))
    prev_minute = F.coalesce(((F.unix_micros("start_time") - F.unix_micros("_prev_start")) == F.lit(_MIN)).cast("int"),
                             F.lit(0))
    pings_band = F.least(F.floor(F.log2(F.col("total_pings").cast("double"))), F.lit(3))
    return f.select("url", "start_time", F.col("_down").alias("down_now"),
                    F.least(F.col("_recent"), F.lit(3)).cast("int").alias("recent_down"),
                    prev_minute.alias("prev_minute"), pings_band.cast("int").alias("pings_band"),
                    F.least(F.floor(F.col("_rate") * 20), F.lit(3)).cast("int").alias("rate_band"),
                    label.alias("label"))


CELL_KEYS = ("down_now", "recent_down", "prev_minute", "pings_band", "rate_band")


def down_risk(windows: DataFrame, cutoff: str, prior: float = 5.0) -> DataFrame:
    """Probability that an endpoint's next minute is down, for every labelled
    window starting at or after ``cutoff``.

    Trained on labelled windows before ``cutoff``: the share of windows whose
    next minute was down per feature cell, smoothed with ``prior``
    pseudo-counts towards the share in the coarser cell of (down now)
    alone.  The cell table has at most 2 * 4 * 2 * 4 * 4 rows, so it is
    broadcast to the scoring join.
    """
    # Features feed training counts, a baseline rate and scoring: computed once.
    feats = materialize(down_features(windows).where(F.col("label").isNotNull()))
    cut = utc_literal(cutoff)
    # The next minute gives the label, so it has to start before the cutoff too.
    train = feats.where(F.col("start_time") + F.expr("INTERVAL 1 MINUTE") < cut)
    test = feats.where(F.col("start_time") >= cut)
    coarse = train.groupBy("down_now").agg(F.avg("label").alias("_p0"))
    keys = list(CELL_KEYS)
    cells = train.groupBy(*keys).agg(F.sum("label").alias("_pos"), F.count(F.lit(1)).alias("_n"))
    overall = train.select(F.avg("label")).scalar()
    scored = (test.join(F.broadcast(cells), keys, "left").join(F.broadcast(coarse), "down_now", "left")
              .withColumn("_p0", F.coalesce(F.col("_p0"), overall, F.lit(0.0))))
    p = ((F.coalesce(F.col("_pos"), F.lit(0)) + F.lit(float(prior)) * F.col("_p0"))
         / (F.coalesce(F.col("_n"), F.lit(0)) + F.lit(float(prior))))
    return scored.select("url", "start_time", p.alias("p_down"))


FORECASTERS = ("last", "mean_5", "mean_15", "blend")


def forecast_candidates(windows: DataFrame) -> DataFrame:
    """Per window with a numeric mean latency: its predecessor's value and
    means of the previous 5 and 15 windows of the same endpoint."""
    w = _by_url()
    valid = windows.where(F.col("url").isNotNull() & is_valid_number("avg_latency"))
    return (valid
            .withColumn("last", F.lag("avg_latency").over(w))
            .withColumn("mean_5", F.avg("avg_latency").over(w.rowsBetween(-5, -1)))
            .withColumn("mean_15", F.avg("avg_latency").over(w.rowsBetween(-15, -1)))
            .withColumn("blend", (F.col("last") + F.col("mean_15")) / 2)
            .where(F.col("last").isNotNull()))


def latency_forecast(windows: DataFrame, cutoff: str) -> DataFrame:
    """Forecast each minute's mean latency from the endpoint's earlier minutes.

    Each endpoint learns, on windows before ``cutoff``, which of a few
    forecasters (last value, recent means, a blend) had the lowest mean
    absolute error; windows at or after ``cutoff`` are forecast with it.
    Endpoints without training windows use the best forecaster overall.
    """
    # Candidates feed per-endpoint errors, the overall choice and scoring: computed once.
    cand = materialize(forecast_candidates(windows))
    cut = utc_literal(cutoff)
    train = cand.where(F.col("start_time") < cut)
    errs = train.groupBy("url").agg(*[F.avg(F.abs(F.col(c) - F.col("avg_latency"))).alias(c) for c in FORECASTERS])
    best = errs.select("url", F.array_min(F.array(*[F.struct(F.col(c).alias("e"), F.lit(i).alias("i"))
                                                    for i, c in enumerate(FORECASTERS)])).alias("_b"))
    overall = train.agg(*[F.avg(F.abs(F.col(c) - F.col("avg_latency"))).alias(c) for c in FORECASTERS])
    overall_best = overall.select(F.array_min(F.array(*[F.struct(F.col(c).alias("e"), F.lit(i).alias("i"))
                                                         for i, c in enumerate(FORECASTERS)]))["i"]).scalar()
    chosen = best.select("url", F.col("_b.i").alias("_i"))
    test = cand.where(F.col("start_time") >= cut).join(chosen, "url", "left") \
        .withColumn("_i", F.coalesce(F.col("_i"), overall_best, F.lit(0)))
    pick = F.coalesce(F.element_at(F.array(*[F.col(c) for c in FORECASTERS]), F.col("_i") + 1), F.col("last"))
    return test.select("url", "start_time", pick.alias("forecast"))


def hourly_profiles(pings: DataFrame) -> DataFrame:
    """Each endpoint's mean latency per UTC hour of day, relative to its own
    overall mean, as 24 columns (missing hours at 1.0)."""
    valid = pings.where(F.col("url").isNotNull() & F.col("timestamp").isNotNull() & is_valid_number("latency_ms"))
    hour = utc_hour_of_day("timestamp")
    sums = valid.groupBy("url").agg(
        F.avg("latency_ms").alias("mean_latency"),
        *[F.avg(F.when(hour == h, F.col("latency_ms"))).alias(f"_h{h:02d}") for h in range(24)])
    rel = [F.coalesce(F.try_divide(F.col(f"_h{h:02d}"), F.col("mean_latency")), F.lit(1.0)).alias(f"h{h:02d}")
           for h in range(24)]
    return sums.select("url", "mean_latency", *rel)


def latency_profile_clusters(pings: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster endpoints by the shape of their hour-of-day latency profile
    with k-means (Spark MLlib).  Returns each endpoint's cluster, mean
    latency, busiest hour and its distance to the cluster centre."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    # Profiles feed the size check, every k-means pass and the assignment:
    # computed once from the raw lake (one row per endpoint).
    prof = materialize(hourly_profiles(pings).where(F.col("mean_latency").isNotNull()))
    cols = [f"h{h:02d}" for h in range(24)]
    n = prof.count()
    if n == 0:
        return prof.select("url", F.lit(0).alias("cluster"), "mean_latency",
                           F.lit(0).alias("peak_hour"), F.lit(0.0).alias("distance"))
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(prof)
    model = KMeans(k=max(1, min(int(k), n)), seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(vec)
    out = model.transform(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    centre_col = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres])
    dist = F.sqrt(F.aggregate(
        F.zip_with(F.array(*cols), F.element_at(centre_col, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    peak = F.array_position(F.array(*cols), F.array_max(F.array(*cols))) - 1
    return out.select("url", F.col("cluster").cast("int").alias("cluster"), "mean_latency",
                      peak.cast("int").alias("peak_hour"), dist.alias("distance"))
