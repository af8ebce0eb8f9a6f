"""Readers and writers: tables, the ping topic and the two lakes."""

from pingscope.sources.tables import read_table
from pingscope.sources.topic import (
    decode_pings, encode_pings, read_topic, read_message_files, publish_messages,
    publish_stream, distinct_records,
)
from pingscope.sources.lake import (
    read_lake, read_recent_files, rows_in_newest_files, readable_rows, skipped_files,
    union_fragments, write_table_version, read_current_version,
)

__all__ = [
    "read_table", "read_topic", "read_message_files",
    "publish_messages", "publish_stream", "distinct_records", "read_lake", "read_recent_files",
    "rows_in_newest_files", "readable_rows", "skipped_files",
    "write_table_version", "read_current_version",
]
