"""What streaming queries report about their micro-batches, kept as a table."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

#: One row per micro-batch.  Rows with an event time below ``watermark`` may no longer count; ``late_rows`` did not
#: (after each task has added up its rows by group, so that many pings may be one late row).
BATCH = "query_id string, batch_id long, started_at timestamp, input_rows long, watermark timestamp, late_rows long"


class BatchLog(StreamingQueryListener):
    """Appends a row for each micro-batch of the session's queries to the Parquet table at ``path``.

    Rows are written in groups of ``every``, and by :meth:`finish`.  Use it as
    a context: ``with BatchLog(spark, path) as log: ...``.
    """

    def __init__(self, spark: SparkSession, path: str, every: int = 1000):
        self.spark, self.path, self.every = spark, path, every
        self.waiting: dict[tuple[str, int], tuple] = {}
        self.seen: dict[str, int] = {}

    def __enter__(self) -> BatchLog:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *error) -> None:
        self.spark.streams.removeListener(self)
        self._write()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        late = sum(s.numRowsDroppedByWatermark for s in p.stateOperators)
        self.waiting[str(p.id), p.batchId] = (str(p.id), p.batchId, p.timestamp, p.numInputRows, p.eventTime.get("watermark"), late)
        self.seen[str(p.id)] = p.batchId
        if len(self.waiting) >= self.every:
            self._write()

    def finish(self, query: StreamingQuery, timeout: float = 60) -> None:
        """Wait until the last micro-batch of ``query`` has been reported, as reports come a moment after the batch."""
        last = query.lastProgress
        deadline = time.monotonic() + timeout
        while last is not None and self.seen.get(str(query.id), -1) < last.batchId:
            if time.monotonic() > deadline:
                raise TimeoutError(f"micro-batch {last.batchId} of query {query.id} was not reported")
            time.sleep(0.01)

    def _write(self) -> None:
        rows, self.waiting = list(self.waiting.values()), {}
        if rows:
            texts = self.spark.createDataFrame(rows, BATCH.replace("timestamp", "string"))
            texts.selectExpr(*[f"cast({c.split()[0]} as {c.split()[1]})" for c in BATCH.split(", ")]).coalesce(1).write.mode("append").parquet(self.path)


def read_batches(spark: SparkSession, path: str, query_id: str | None = None) -> DataFrame:
    """The table a :class:`BatchLog` wrote, of one query or all."""
    rows = spark.read.schema(BATCH).parquet(path)
    return rows if query_id is None else rows.where(rows["query_id"] == query_id)
