"""Readers for the feed tables, text files, line streams and topics."""

from eddyflow.sources.tables import read_table, stream_folder, stream_table
from eddyflow.sources.text import line_stream, text_scan
from eddyflow.sources.kafka import (
    KAFKA_COLUMNS,
    kafka_frame,
    kafka_sink_options,
    kafka_stream,
    topic_frame,
)

__all__ = [
    "read_table",
    "stream_folder",
    "stream_table",
    "line_stream",
    "text_scan",
    "KAFKA_COLUMNS",
    "kafka_frame",
    "kafka_sink_options",
    "kafka_stream",
    "topic_frame",
]
