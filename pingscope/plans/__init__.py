"""Ready-to-run jobs.

Each job takes a SparkSession and the folder holding the monitoring tables
(``<root>/<table>.parquet``) and returns a DataFrame; nothing is collected.
Jobs whose result has an exact definition carry a DuckDB SQL twin as a
module constant (``<NAME>_SQL``) over views named after the tables, which
the test suite compares against.
"""
