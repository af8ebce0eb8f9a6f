"""The ping topic: decoding, encoding and the broker connectors.

Messages are UTF-8 JSON objects with five fields.  Decoding is done by
Spark's JSON reader in permissive mode, so a bad message becomes nulls
instead of failing the job: broken or non-object JSON gives an all-null
ping, a wrongly typed field nulls only that field, and an event time that
is not ISO-8601 text with an offset gives a null timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pingscope.functions.jsonfields import sole_object
from pingscope.functions.timefmt import parse_iso_instant, zoned_iso_text
from pingscope.schemas import MESSAGE, PING_COLUMNS, PROBER_ZONE, TOPIC


#: Fields of a message; those whose JSON type matters are read as variants.
_WIRE = "struct<timestamp: variant, url: variant, status_code: int, latency_ms: double, db_status: variant>"


def _text_only(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def parse_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """``messages`` with a struct ``ping``, null unless the value (bytes or text) is one JSON object.

    It has the five fields of a ping and ``ts_text``, the timestamp as written.
    Timestamp and url must be JSON text and the latency a JSON number, a bare
    ``NaN`` included; others are null.  ``db_type`` names the JSON type of
    ``db_status``, which is kept as text.
    """
    text = F.col(value).cast("string")
    # Spark repeats a projected expression wherever it is used, but computes a generated column once.
    found = messages.select("*", F.explode(F.array(sole_object(text, _WIRE))).alias("_wire"))
    latency = F.col("_wire.latency_ms")
    quoted = (F.isnan(latency) | (F.abs(latency) == float("inf"))) & text.rlike(r'"latency_ms"\s*:\s*"')
    ping = F.struct(
        _text_only(F.col("_wire.timestamp")).alias("ts_text"), _text_only(F.col("_wire.url")).alias("url"), F.col("_wire.status_code").alias("status_code"),
        F.when(~quoted, latency).alias("latency_ms"), F.try_variant_get("_wire.db_status", "$", "string").alias("db_status"),
        F.schema_of_variant("_wire.db_status").alias("db_type"))
    fields = found.select(*messages.columns, F.explode(F.array(F.when(F.col("_wire").isNotNull(), ping))).alias("ping"))
    return fields.withColumn("ping", F.when(F.col("ping").isNotNull(), F.struct(parse_iso_instant("ping.ts_text").alias("timestamp"), "ping.*")))


def decode_pings(messages: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Message bytes to the five-field ping schema, one row per message.

    Broker columns are dropped unless named in ``keep``; unknown JSON keys
    are ignored and key names are case-sensitive.
    """
    return parse_messages(messages.select(*dict.fromkeys([*keep, value])), value).select(*keep, *[f"ping.{c}" for c in PING_COLUMNS])


def with_event_time(df: DataFrame, col: str = "timestamp") -> DataFrame:
    """Replace ISO-8601 text in ``col`` by the instant it denotes (null when
    the text is not a date-time with an offset); never fails."""
    return df.withColumn(col, parse_iso_instant(F.col(col)))


def encode_pings(pings: DataFrame, zone: str = PROBER_ZONE, keep: Sequence[str] = ()) -> DataFrame:
    """Typed pings to UTF-8 JSON message values, one per ping.

    The object has exactly the five keys; nulls are written as JSON null and
    NaN latency as ``NaN``.  The event time is written as local ISO-8601
    text in ``zone`` with its offset, as the probers do.
    """
    body = F.struct(
        zoned_iso_text("timestamp", zone).alias("timestamp"),
        F.col("url"), F.col("status_code"), F.col("latency_ms"), F.col("db_status"),
    )
    text = F.to_json(body, {"ignoreNullFields": "false"})
    # Spark quotes numbers that are not finite; quotes inside texts are escaped, so only the field itself matches.
    text = F.regexp_replace(text, '"latency_ms":"(NaN|-?Infinity)"', '"latency_ms":$1')
    return pings.select(*keep, text.cast("binary").alias("value"))


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per topic record: (partition, offset) identifies a record, and
    rows that repeat it are copies."""
    return messages.dropDuplicates(["partition", "offset"])


def read_topic(spark: SparkSession, servers: str, topic: str = TOPIC, starting: str = "latest",
               fail_on_data_loss: bool = False, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the topic as a stream of broker records.

    A new query starts at ``starting``; offsets that expired before they
    were read are tolerated unless ``fail_on_data_loss``.  A backlog is
    consumed in micro-batches of at most ``max_offsets_per_trigger``
    records, so a restart after an outage does not read it all at once.
    Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("failOnDataLoss", str(bool(fail_on_data_loss)).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load().withColumnRenamed("timestamp", "broker_time")


def read_message_files(spark: SparkSession, folder: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of topic records exported as Parquet files (the broker's
    record schema), for replays and for running without a broker."""
    reader = spark.readStream.schema(MESSAGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def publish_messages(values: DataFrame, servers: str, topic: str = TOPIC) -> None:
    """Append keyless messages (a ``value`` column) to the topic in batch."""
    (values.select(F.col("value").cast("binary").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .save())


def topic_records(values: DataFrame, partition: Column, offset: Column, topic: str = TOPIC) -> DataFrame:
    """Keyless records, as a broker hands them out, of the messages in column ``value``."""
    return values.select(
        F.lit(topic).alias("topic"), partition.cast("int").alias("partition"), offset.cast("long").alias("offset"), F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"), F.current_timestamp().alias("broker_time"))


def write_message_files(values: DataFrame, folder: str, topic: str = TOPIC) -> None:
    """Write keyless messages (a ``value`` column) as a new folder of topic
    records, which :func:`read_message_files` replays.

    Every task fills a topic partition of its own, with offsets from 0.
    """
    position = F.monotonically_increasing_id()
    topic_records(values, F.shiftright(position, 33), position.bitwiseAND(F.lit((1 << 33) - 1)), topic).write.parquet(folder)


def publish_stream(values: DataFrame, servers: str, checkpoint: str, topic: str = TOPIC):
    """Continuously append keyless messages from a streaming DataFrame."""
    return (values.select(F.col("value").cast("binary").alias("value"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start())

