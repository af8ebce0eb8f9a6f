"""Learned jobs: next-minute down risk, latency forecasts, profile clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingscope.operators import models as MD
from pingscope.operators.windows import window_metrics
from pingscope.session import use_utc
from pingscope.sources.tables import read_table

PINGS = ("timestamp", "url", "status_code", "latency_ms", "db_status")
CUTOFF = "2025-04-06 12:00:00"


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "raw_pings").select(*PINGS)


def down_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each endpoint's next minute is down, learned from
    minute windows before the cutoff and scored after it."""
    return MD.down_risk(window_metrics(_raw(spark, root), "1 minute"), CUTOFF)


def latency_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of each minute's mean latency from earlier minutes."""
    return MD.latency_forecast(window_metrics(_raw(spark, root), "1 minute"), CUTOFF)


def latency_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints clustered by their hour-of-day latency profile."""
    return MD.latency_profile_clusters(_raw(spark, root), k=4)
