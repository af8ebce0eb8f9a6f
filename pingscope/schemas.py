"""Schemas and default parameters shared by every job."""

from pyspark.sql import types as T

# A ping as it travels on the topic: the five fields the prober writes.
WIRE_PING = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("db_status", T.StringType()),
])

# A ping in the raw lake: the same fields with the event time parsed.
PING = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("db_status", T.StringType()),
])
PING_COLUMNS = [f.name for f in PING.fields]

# One row of the metrics lake: a closed window of one endpoint.
METRIC = T.StructType([
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("avg_latency", T.DoubleType()),
    T.StructField("total_pings", T.LongType()),
    T.StructField("error_count", T.LongType()),
])
METRIC_COLUMNS = [f.name for f in METRIC.fields]

# A record of the ping topic, as a broker hands it out.
MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("broker_time", T.TimestampType()),
])

# One HTTP attempt of a prober, as recorded before it is shaped into a ping.
PROBE_ATTEMPT = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("monitor_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# A registered monitor.
MONITOR = T.StructType([
    T.StructField("monitor_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("interval_s", T.IntegerType()),
    T.StructField("team", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("paused", T.BooleanType()),
])

# One file of the metrics lake folder, as listed with its commit state.
LAKE_FILE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("committed", T.BooleanType()),
    T.StructField("header", T.StringType()),
    T.StructField("footer", T.StringType()),
])

# Default parameters of the monitoring pipeline.
TOPIC = "eventos_raw"            # topic the probers publish to
WINDOW = "1 minute"              # tumbling window of the metrics lake
LATENESS = "1 minute"            # allowed lateness before a window closes
OK_CODES = (200,)                # the only HTTP status that counts as success
SLOW_MS = 300.0                  # mean latency above this is SLOW
UPTIME_FLOOR = 100.0             # uptime below this is DOWN
PROBER_ZONE = "America/Santiago"  # zone the probers write local time in
HEALTH_KEY = "database"          # key of the health body that is kept
HEALTH_DEFAULT = "unknown"       # db_status when the key is absent
TABLE_ROWS = 10                  # rows in the terminal and web tables
SERIES_ROWS = 60                 # points in the web charts
TERMINAL_FILES = 20              # newest lake files the terminal reads
WEB_FILES = 50                   # newest lake files the web view reads
