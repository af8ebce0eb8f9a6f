"""pingscope: service-availability analytics on Spark.

Health checks of HTTP endpoints arrive as probe attempts or as JSON ping
messages on a topic.  pingscope turns them into a raw ping lake and into
event-time window metrics per endpoint (mean latency, ping count, error
count), and derives uptime, OK / SLOW / DOWN status, dashboards, outage
analytics and data-quality reports from those two lakes.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so the same code serves batch jobs and Structured
Streaming queries and scales with the cluster.

Subpackages:

* ``functions``  Column helpers: rounding, uptime, status rules, time texts, JSON fields.
* ``sources``    Readers and writers for tables, lakes and the ping topic.
* ``operators``  Batch operators: window metrics, uptime, reports, outages, quality, sketches, models.
* ``streaming``  Structured Streaming jobs with watermarks, state and checkpoints.
* ``plans``      Ready-to-run jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
