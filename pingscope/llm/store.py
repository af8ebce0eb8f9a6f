"""Intermediate tables in the folder that the cluster shares, and small ones."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from pingscope.session import new_run_dir


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    It is computed once for all its readers, each of which reads only its
    columns, and a lost executor costs a re-read.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of a few thousand rows worked out by the driver."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))
