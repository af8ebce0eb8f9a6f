"""Loading the monitoring tables from a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters push down to the scan."""
    return spark.read.parquet(table_path(root, name))
