"""Keeping the two lakes consistent: reconciliation and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pingscope.functions.numeric import is_valid_number
from pingscope.schemas import METRIC_COLUMNS


def reconcile_windows(lake: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Windows where the metrics lake and recomputed windows disagree.

    Keys are (start_time, url), a null url being one key.  A key is left out
    when some lake row carries exactly the recomputed ping and error counts;
    otherwise its state is ``lake_only``, ``raw_only`` or ``differs``.

    Both sides are tagged and unioned, then grouped twice (by key and count
    version, then by key); no join is needed and null urls group naturally.
    """
    tagged = (lake.select("start_time", "url", "total_pings", "error_count",
                          F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(recomputed.select("start_time", "url", "total_pings", "error_count",
                                             F.lit(0).alias("_l"), F.lit(1).alias("_r"))))
    versions = (tagged.groupBy("start_time", "url", "total_pings", "error_count")
                .agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r")))
    per_key = versions.groupBy("start_time", "url").agg(
        F.sum("_l").alias("lake_rows"),
        F.max(F.when(F.col("_l") > 0, F.col("total_pings"))).alias("lake_pings"),
        F.max(F.when(F.col("_r") > 0, F.col("total_pings"))).alias("raw_pings"),
        F.max((F.col("_l") > 0) & (F.col("_r") > 0)).alias("_match"))
    state = (F.when(F.col("lake_rows") == 0, F.lit("raw_only"))
             .when(F.col("raw_pings").isNull(), F.lit("lake_only"))
             .otherwise(F.lit("differs")))
    return (per_key.where(~F.col("_match"))
            .select("start_time", "url", state.alias("state"), F.col("lake_rows").cast("long").alias("lake_rows"),
                    "lake_pings", "raw_pings"))


def upsert_windows(lake: DataFrame, files: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Merge recomputed windows into the metrics lake, one row per key.

    A recomputed window replaces the lake's rows for its key.  Other keys
    keep the lake row from the committed file with the latest modification
    time (then the greatest file name); rows of uncommitted or unlisted
    files are ignored.  Chosen with a max over a priority struct, which
    aggregates partially before the shuffle.
    """
    committed = files.where(F.col("committed")).select(F.col("file_name").alias("_f"), "modified_at")
    lake_rows = (lake.join(committed, lake["file_name"] == committed["_f"], "inner")
                 .select(*METRIC_COLUMNS, F.lit(0).alias("_p"), "modified_at", F.col("_f").alias("_fn")))
    new_rows = recomputed.select(*METRIC_COLUMNS, F.lit(1).alias("_p"),
                                 F.lit(None).cast("timestamp").alias("modified_at"),
                                 F.lit(None).cast("string").alias("_fn"))
    ok = is_valid_number("avg_latency")
    best = F.max(F.struct("_p", "modified_at", "_fn", "total_pings", "error_count",
                          ok.alias("_ok"), F.when(ok, F.col("avg_latency")).alias("_lk"),
                          "avg_latency", "end_time")).alias("_b")
    return (lake_rows.unionByName(new_rows).groupBy("start_time", "url").agg(best)
            .select("start_time", F.col("_b.end_time").alias("end_time"), "url",
                    F.col("_b.avg_latency").alias("avg_latency"),
                    F.col("_b.total_pings").alias("total_pings"),
                    F.col("_b.error_count").alias("error_count")))
