"""Topic dumps as DataFrames, read with declared schemas.

A topic record is ``(seq, key, value, sent_at, recv_at)``: keys and values are
text, ``seq`` is the arrival number and the only order that counts.  The same
schema is used for stored dumps (Parquet), file streams and Kafka topics, so
every job downstream is source-agnostic.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schema of a raw topic record (command, amount, activity and line topics).
RECORD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("sent_at", T.TimestampType(), True),
    T.StructField("recv_at", T.TimestampType(), False),
])

# Schema of a profile topic record: no send time.
PROFILE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("recv_at", T.TimestampType(), False),
])

# Schema of the merged metric changelogs a report consumer reads.
CHANGELOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("topic", T.StringType(), False),
    T.StructField("key", T.StringType(), False),
    T.StructField("value", T.StringType(), False),
    T.StructField("recv_at", T.TimestampType(), False),
])

# Output topics of the metrics application, in report order: shares,
# averages, counters.
SHARE_TOPIC = "command-percent-output"
AVERAGE_TOPIC = "average-output"
COUNTER_TOPIC = "counters-output"
WORDCOUNT_TOPIC = "wordcount-output"
METRIC_TOPICS = (SHARE_TOPIC, AVERAGE_TOPIC, COUNTER_TOPIC)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table of a folder with the schema stored in its files."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_topic(spark: SparkSession, path: str,
               schema: T.StructType = RECORD_SCHEMA, fmt: str = "parquet") -> DataFrame:
    """Read a stored topic dump with a declared schema (no inference).

    ``fmt`` is ``parquet`` or ``json`` (one JSON record per line).  The
    declared schema is enforced by the reader: a Parquet file whose column
    types do not match fails, and missing nullable columns read as null.
    """
    return spark.read.schema(schema).format(fmt).load(path)


def read_topics(spark: SparkSession, paths: dict[str, str],
                schema: T.StructType = RECORD_SCHEMA, fmt: str = "parquet") -> DataFrame:
    """Several topic dumps as one table, each record tagged with its topic.

    The union keeps every column as stored (values stay text, so counters
    above 2^53 are not widened to doubles).
    """
    parts = [read_topic(spark, path, schema, fmt).withColumn("topic", F.lit(topic))
             for topic, path in paths.items()]
    if not parts:
        raise ValueError("no topics given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_topic_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                      schema: T.StructType = RECORD_SCHEMA,
                      max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A topic dump folder as a stream: each new file is new records.

    ``file_glob`` selects the files of one topic when several share a folder;
    ``fmt`` is ``parquet`` or ``json``.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(folder)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType = RECORD_SCHEMA,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of a folder of ``<name>.parquet`` tables as a stream of its files.

    A table is one file or a folder of part files.  Spark streams folders, not
    files, but takes a pattern for either; the name is written as one that
    matches only itself.
    """
    folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", tables_dir.rstrip("/"))
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder}/{name}.parque[t]")


def kafka_records(df: DataFrame, seq: Column | None = None) -> DataFrame:
    """Kafka source rows as records ``(seq, topic, key, value, recv_at)``.

    Keys and values arrive as bytes and are decoded as UTF-8 text; the
    broker timestamp is the arrival time.  ``seq`` defaults to the offset.
    """
    seq_col = seq if seq is not None else F.col("offset")
    return df.select(
        seq_col.cast("long").alias("seq"),
        F.col("topic"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("recv_at"),
    )


def kafka_topic(spark: SparkSession, bootstrap_servers: str, topics: str | list[str],
                seq: Column | None = None, options: dict | None = None) -> DataFrame:
    """Read Kafka topics as records ``(seq, topic, key, value, recv_at)``.

    Keys and values are decoded as UTF-8 text, like the string serdes of the
    producing application.  ``seq`` defaults to the partition offset, which is
    an arrival order per partition; pass a column when a single global order
    across partitions is needed.  Needs Spark's Kafka connector on the class
    path.
    """
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", names))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return kafka_records(reader.load(), seq)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str,
                       topics: str | list[str], seq: Column | None = None,
                       options: dict | None = None) -> DataFrame:
    """The streaming twin of :func:`kafka_topic`."""
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", names))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return kafka_records(reader.load(), seq)
