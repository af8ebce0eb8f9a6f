"""Learned jobs judged on held-out windows (after the training cutoff)."""

import pandas as pd
from pyspark.sql import functions as F

from pingscope.operators.models import down_features, forecast_candidates
from pingscope.operators.windows import window_metrics
from pingscope.plans import models
from tests.helpers import data_root


def _auc(labels, scores):
    r = pd.Series(list(scores)).rank(method="average")
    y = pd.Series(list(labels))
    pos, neg = (y == 1).sum(), (y == 0).sum()
    return (r[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_down_risk_ranks_better_than_current_state(spark):
    root = data_root("sf0.01")
    scored = models.down_risk_model(spark, root)
    feats = (down_features(window_metrics(models._raw(spark, root)))
             .where(F.col("label").isNotNull() & (F.col("start_time") >= models.CUTOFF)))
    j = scored.join(feats, ["url", "start_time"]).toPandas()
    assert len(j) == feats.count() == scored.count()
    assert j.p_down.between(0, 1).all()
    assert _auc(j.label, j.p_down) >= _auc(j.label, j.down_now)


def test_forecast_beats_persistence(spark):
    root = data_root("sf0.01")
    f = models.latency_forecast(spark, root)
    c = forecast_candidates(window_metrics(models._raw(spark, root))).where(F.col("start_time") >= models.CUTOFF)
    row = f.join(c, ["url", "start_time"]).agg(
        F.avg(F.abs(F.col("forecast") - F.col("avg_latency"))).alias("mae"),
        F.avg(F.abs(F.col("last") - F.col("avg_latency"))).alias("persist"), F.count(F.lit(1)).alias("n")).collect()[0]
    assert row.n == c.count() == f.count()
    assert row.mae <= row.persist


def test_profile_clusters_cover_every_endpoint(spark):
    root = data_root("sf0.01")
    out = models.latency_profile_clusters(spark, root).collect()
    urls = {r.url for r in models._raw(spark, root).where("url is not null and timestamp is not null "
                                                          "and latency_ms is not null and not isnan(latency_ms)")
            .select("url").distinct().collect()}
    assert {r.url for r in out} == urls
    assert all(0 <= r.cluster < 4 and 0 <= r.peak_hour < 24 and r.distance >= 0 for r in out)


def test_down_labels_need_the_next_minute(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 1, 1)
    schema = ("start_time timestamp, end_time timestamp, url string, avg_latency double, "
              "total_pings long, error_count long")

    def w(minute, errors, url="a"):
        s = t0 + dt.timedelta(minutes=minute)
        return (s, s + dt.timedelta(minutes=1), url, 10.0, 4, errors)

    rows = [w(0, 0), w(1, 2), w(2, 0), w(5, 1), w(6, 0), w(0, 1, "b"), w(3, 1, None)]
    f = {(r.url, r.start_time.minute): r for r in down_features(spark.createDataFrame(rows, schema)).collect()}
    assert f[("a", 0)].label == 1          # minute 1 follows and is down
    assert f[("a", 1)].label == 0          # minute 2 follows and is up
    assert f[("a", 2)].label == 0          # the next window is three minutes later
    assert f[("a", 5)].label == 0 and f[("a", 6)].label is None   # last window: unlabeled
    assert f[("b", 0)].label is None and ("None", 3) not in f and all(k[0] is not None for k in f)
    assert (f[("a", 1)].down_now, f[("a", 1)].recent_down, f[("a", 1)].prev_minute) == (1, 1, 1)
    assert (f[("a", 5)].recent_down, f[("a", 5)].prev_minute) == (2, 0)
