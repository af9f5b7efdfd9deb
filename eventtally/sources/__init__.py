"""Readers for topic dumps, topic streams and exported report files."""

from eventtally.sources.topics import (
    CHANGELOG_SCHEMA,
    METRIC_TOPICS,
    PROFILE_SCHEMA,
    RECORD_SCHEMA,
    kafka_records,
    kafka_topic,
    kafka_topic_stream,
    read_table,
    read_table_stream,
    read_topic,
    read_topic_stream,
    read_topics,
    table_path,
)
from eventtally.sources.snapshots import read_snapshot_export

__all__ = [
    "CHANGELOG_SCHEMA",
    "METRIC_TOPICS",
    "PROFILE_SCHEMA",
    "RECORD_SCHEMA",
    "kafka_records",
    "kafka_topic",
    "kafka_topic_stream",
    "read_snapshot_export",
    "read_table",
    "read_table_stream",
    "read_topic",
    "read_topic_stream",
    "read_topics",
    "table_path",
]
