"""The streaming applications: metrics kept current over topic streams.

Each application is a Structured Streaming query with its own checkpoint:

* records are deduplicated on ``seq`` in Spark's state store, so a replayed
  record arriving in a later batch counts once;
* cumulative per-key aggregates live in the state store (use the RocksDB
  provider for large key sets: keys never expire, since the jobs read no
  event time and no record is ever late);
* every micro-batch is published through ``foreachBatch``, by default into a
  changelog folder partitioned by batch id; rewriting a batch replaces its
  partition, so a batch replayed after a failure leaves the changelog unchanged;
* stopping and restarting from the checkpoint resumes where the last
  committed batch ended, without recounting.

Shares need the total over all keys, which changes with every record, so the
share query runs its counts in ``complete`` mode and derives every key's share
of the true total inside ``foreachBatch``.  The other metrics publish only the
keys that changed (``update`` mode).  Tables that keep the newest row per key
need no state at all: a batch is reduced to its newest rows, and readers let the
largest ``seq`` win.

A query fixes its number of state partitions, the session's
``spark.sql.shuffle.partitions``, in its checkpoint at the first start.

The ``*_stream`` functions take ``(spark, tables_dir)``, stream the tables'
Parquet files until all of them are processed, restart once from the checkpoint
to show that nothing is recounted, and return the final published table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventtally.functions.amounts import exact_sum
from eventtally.functions.numbers import java_double_string, long_string
from eventtally.functions.tokens import DEFAULT_STOP_WORDS
from eventtally.operators import metrics, profiles, snapshot, words
from eventtally.operators.records import distinct_records, newest_rows
from eventtally.session import checkpoint_dir, new_run_dir
from eventtally.sinks.writers import (
    latest_batch,
    read_changelog,
    read_if_written,
    write_changelog_batch,
    write_kafka,
    write_lines_by_metric,
)
from eventtally.sources.topics import (
    AVERAGE_TOPIC,
    CHANGELOG_SCHEMA,
    COUNTER_TOPIC,
    METRIC_TOPICS,
    PROFILE_SCHEMA,
    SHARE_TOPIC,
    WORDCOUNT_TOPIC,
    read_table_stream,
)

# Takes a batch of ``(key, value)`` text records, their topic and the batch id.
Sender = Callable[[DataFrame, str, int], None]


# --- building blocks ---------------------------------------------------------

def dedupe_stream(stream: DataFrame, cols: list[str]) -> DataFrame:
    """Each seq once, across all batches and restarts, in whatever order they arrive.

    Every seq seen stays in the state store.
    """
    return stream.select("seq", *[c for c in cols if c != "seq"]).dropDuplicates(["seq"])


def stream_records(stream: DataFrame, *cols: str) -> DataFrame:
    """Streamed records with non-null key and value, each seq once."""
    return dedupe_stream(stream.where(F.col("key").isNotNull() & F.col("value").isNotNull()), list(cols))


def into_changelog(path: str) -> Callable[[DataFrame, int], None]:
    """A batch writer that lands each batch in the changelog at ``path``."""
    return lambda batch, batch_id: write_changelog_batch(batch, path, batch_id)


def send_to_folder(root: str) -> Sender:
    """Keep the records of each topic in the changelog ``<root>/<topic>/changelog``."""
    return lambda records, topic, batch_id: write_changelog_batch(records, f"{root}/{topic}/changelog", batch_id)


def send_to_kafka(bootstrap_servers: str, options: dict | None = None) -> Sender:
    """Publish the records to the Kafka topic of that name."""
    return lambda records, topic, batch_id: write_kafka(records, bootstrap_servers, topic, options=options)


def publish(df: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None], mode: str,
            to_records: Callable[[DataFrame], DataFrame] | None = None,
            trigger: dict | None = None, reuse: bool = False, name: str | None = None) -> StreamingQuery:
    """Start a query that hands each micro-batch, with its id, to ``write``.

    ``reuse`` caches the batch when ``to_records`` reads it more than once
    (shares read the counts for the total and for each key).
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not reuse:
            write(to_records(batch) if to_records else batch, batch_id)
            return
        batch.persist()
        try:
            write(to_records(batch), batch_id)
        finally:
            batch.unpersist()

    writer = (df.writeStream.outputMode(mode)
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def quarantine(df: DataFrame, checkpoint: str, path: str,
               trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Append rejected records to a Parquet quarantine (exactly once)."""
    writer = (df.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", path))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def shares_of_counts(counts: DataFrame) -> DataFrame:
    """Every key's share of the total of a complete counts table."""
    return metrics.with_share(counts).select("key", "count", "pct")


def _mean(agg: DataFrame) -> DataFrame:
    return agg.withColumn("mean", F.col("sum").cast("double") / F.col("count").cast("double")).select(
        "key", "sum", "count", "mean")


def _amount_streams(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sums of the valid amounts, and the invalid ones; each remembers only its own seqs."""
    parsed = metrics.parse_amounts(stream.where(F.col("key").isNotNull() & F.col("value").isNotNull()))
    valid = dedupe_stream(parsed.where(F.col("valid")), ["key", "amount"])
    invalid = dedupe_stream(parsed.where(~F.col("valid")), ["key", "value"])
    sums = valid.groupBy("key").agg(exact_sum("amount", "amounts").alias("sum"), F.count("amount").alias("count"))
    return sums, invalid


# --- the applications --------------------------------------------------------

def start_command_shares(stream: DataFrame, out: str, trigger: dict | None = None,
                         publish_mode: str = "shares") -> StreamingQuery:
    """Command shares over the true total.

    ``publish_mode="shares"`` republishes every key's share after each batch
    (complete mode): each record changes the total, so every share changes.
    With very many keys that rewrites the whole key set per batch;
    ``publish_mode="counts"`` publishes only the changed counts (update mode)
    and :func:`read_command_shares` derives every key's share of the true
    total when the table is read.
    """
    counts = metrics.key_counts(stream_records(stream, "key"))
    if publish_mode == "counts":
        return publish(counts, f"{out}/checkpoint", into_changelog(f"{out}/counts"), "update", None, trigger)
    if publish_mode != "shares":
        raise ValueError("publish_mode must be 'shares' or 'counts'")
    return publish(counts, f"{out}/checkpoint", into_changelog(f"{out}/changelog"), "complete",
                   shares_of_counts, trigger, reuse=True)


def read_command_shares(spark: SparkSession, out: str, publish_mode: str = "shares") -> DataFrame:
    """Current ``(key, count, pct)`` of a share stream started with ``publish_mode``."""
    if publish_mode == "counts":
        return shares_of_counts(read_changelog(spark, f"{out}/counts", ["key"]).select("key", "count"))
    return _published(spark, lambda: latest_batch(spark, f"{out}/changelog").select("key", "count", "pct"),
                      "key string, count bigint, pct double")


def start_keyed_averages(stream: DataFrame, out: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keyed averages of valid amounts; invalid ones go to a quarantine."""
    sums, invalid = _amount_streams(stream)
    return [publish(sums, f"{out}/checkpoint", into_changelog(f"{out}/changelog"), "update", _mean, trigger),
            quarantine(invalid, f"{out}/quarantine_checkpoint", f"{out}/quarantine", trigger)]


def start_activity_counts(stream: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Activity counters; changed keys are republished each batch."""
    counts = metrics.key_counts(stream_records(stream, "key"))
    return publish(counts, f"{out}/checkpoint", into_changelog(f"{out}/changelog"), "update", None, trigger)


def _word_counts(stream: DataFrame, stop_words) -> DataFrame:
    lines = dedupe_stream(stream.where(F.col("value").isNotNull()), ["value"])
    return words.word_counts(lines, stop_words=stop_words)


def start_word_counts(stream: DataFrame, out: str, stop_words=DEFAULT_STOP_WORDS,
                      trigger: dict | None = None) -> StreamingQuery:
    """The word-count application; changed words are republished each batch."""
    return publish(_word_counts(stream, stop_words), f"{out}/checkpoint", into_changelog(f"{out}/changelog"),
                   "update", None, trigger)


def start_metrics_snapshot(stream: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Latest value per metric topic and key, upserted batch by batch.

    Each batch lands as its newest row per key; :func:`read_metrics_snapshot`
    lets the largest seq win, so a late row never replaces a newer one.
    """
    return publish(stream, f"{out}/checkpoint", into_changelog(f"{out}/changelog"), "append",
                   snapshot.metrics_snapshot, trigger, reuse=True)


def read_metrics_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The current snapshot table ``(topic, key, value, seq)``."""
    return _published(spark, lambda: read_changelog(spark, f"{out}/changelog", ["topic", "key"], "seq").select(
        "topic", "key", "value", "seq"), "topic string, key string, value string, seq bigint")


# A profile's row is found by its Id, a malformed record's by its seq.
_PROFILE_KEYS = ["Id", "rejected"]


def _newest_profiles(batch: DataFrame) -> DataFrame:
    """Each Id's newest profile of a batch, and its malformed records with their text."""
    parsed = profiles.parse_profiles(distinct_records(batch, "key", "value"))
    bad = F.col("status") == "malformed"
    kept = parsed.where(bad | F.col("Id").isNotNull()).withColumns(
        {"rejected": F.when(bad, F.col("seq")), "key": F.when(bad, F.col("key")), "value": F.when(bad, F.col("value"))})
    return newest_rows(kept.select(*_PROFILE_KEYS, "seq", "key", "value", *profiles.PROFILE_COLUMNS[1:]), _PROFILE_KEYS)


def start_profile_upserts(stream: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Current profile per Id, upserted batch by batch; malformed records are kept apart.

    One parse serves both: :func:`read_profiles` reads the profiles and
    :func:`read_rejected_profiles` the malformed records.
    """
    return publish(stream, f"{out}/checkpoint", into_changelog(f"{out}/changelog"), "append", _newest_profiles,
                   trigger, reuse=True)


def read_profiles(spark: SparkSession, out: str) -> DataFrame:
    """The current profile table, one row per Id."""
    return _published(spark, lambda: read_changelog(spark, f"{out}/changelog", _PROFILE_KEYS, "seq").where(
        "rejected is null").select("seq", "Id", *profiles.PROFILE_COLUMNS[1:]),
        "seq bigint, Id string, ChatId bigint, Menu string, AdminFlag int, AmountOfMoney int, "
        "TrialsDict map<string,int>, ProductsPurchaced map<string,int>")


def read_rejected_profiles(spark: SparkSession, out: str) -> DataFrame:
    """``(seq, key, value)`` of the malformed profile records, unchanged."""
    return _published(spark, lambda: read_changelog(spark, f"{out}/changelog", _PROFILE_KEYS, "seq").where(
        "rejected is not null").select("seq", "key", "value"), "seq bigint, key string, value string")


def start_metric_changelogs(commands: DataFrame, amounts: DataFrame, activities: DataFrame, out: str,
                            trigger: dict | None = None, send: Sender | None = None) -> list[StreamingQuery]:
    """The metrics application: shares, averages and counters, sent as text records.

    ``send`` gets every batch's changed records and their topic; by default they
    are kept in changelogs under ``out``, where the checkpoints are too.
    """
    send = send or send_to_folder(out)

    def start(df, topic, mode, to_records, reuse=False):
        return publish(df, f"{out}/{topic}/checkpoint", lambda records, batch: send(records, topic, batch), mode,
                       to_records, trigger, reuse)

    sums, invalid = _amount_streams(amounts)
    return [
        start(metrics.key_counts(stream_records(commands, "key")), SHARE_TOPIC, "complete",
              lambda b: shares_of_counts(b).select("key", java_double_string("pct").alias("value")), reuse=True),
        start(sums, AVERAGE_TOPIC, "update", lambda b: _mean(b).select("key", java_double_string("mean").alias("value"))),
        quarantine(invalid, f"{out}/{AVERAGE_TOPIC}/quarantine_checkpoint", f"{out}/{AVERAGE_TOPIC}/quarantine", trigger),
        start(metrics.key_counts(stream_records(activities, "key")), COUNTER_TOPIC, "update",
              lambda b: b.select("key", long_string("count").alias("value"))),
    ]


def start_word_count_records(lines: DataFrame, out: str, trigger: dict | None = None,
                             send: Sender | None = None) -> StreamingQuery:
    """The word-count application, its changed counts sent as text records keyed by word."""
    send = send or send_to_folder(out)
    return publish(_word_counts(lines, DEFAULT_STOP_WORDS), f"{out}/{WORDCOUNT_TOPIC}/checkpoint",
                   lambda records, batch: send(records, WORDCOUNT_TOPIC, batch), "update",
                   lambda b: b.select(F.col("word").alias("key"), long_string("count").alias("value")), trigger)


def read_metric_changelogs(spark: SparkSession, out: str, topics: tuple = METRIC_TOPICS) -> DataFrame:
    """``(topic, key, value)``: latest value of each key; a topic without records adds none."""
    return reduce(DataFrame.unionByName, [
        _published(spark, lambda topic=topic: read_changelog(spark, f"{out}/{topic}/changelog", ["key"]).select(
            "key", "value"), "key string, value string").select(F.lit(topic).alias("topic"), "key", "value")
        for topic in topics])


# --- runs over a folder of tables ----------------------------------------------

def run_to_end(starter: Callable[[], StreamingQuery | list[StreamingQuery]], runs: int = 2) -> None:
    """Start, run to the end of the input, stop; ``runs`` times from one checkpoint.

    If one query of an application fails, the others are stopped.
    """
    for _ in range(runs):
        started = starter()
        queries = started if isinstance(started, list) else [started]
        try:
            for q in queries:
                q.awaitTermination()
        finally:
            for q in queries:
                q.stop()


def _published(spark: SparkSession, read: Callable[[], DataFrame], schema: str) -> DataFrame:
    """The published table, or an empty one with ``schema`` if no batch ran yet."""
    found = read_if_written(read)
    return spark.createDataFrame([], schema) if found is None else found


def prepared(spark: SparkSession, name: str) -> str:
    """A new folder for a run's output, in a session that has its checkpoint folder."""
    checkpoint_dir(spark)
    return new_run_dir(spark, name)


def command_share_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Command shares kept current over the command topic, resuming after a stop."""
    out = prepared(spark, "command_share_stream")
    stream = read_table_stream(spark, tables_dir, "command_log", max_files_per_trigger=max_files_per_trigger)
    run_to_end(lambda: start_command_shares(stream, out))
    return read_command_shares(spark, out)


def keyed_average_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keyed averages kept current over the amount topic; invalid amounts quarantined."""
    out = prepared(spark, "keyed_average_stream")
    stream = read_table_stream(spark, tables_dir, "amount_log", max_files_per_trigger=max_files_per_trigger)
    run_to_end(lambda: start_keyed_averages(stream, out))
    return _published(spark, lambda: read_changelog(spark, f"{out}/changelog", ["key"]).select(
        "key", "sum", "count", "mean"), "key string, sum bigint, count bigint, mean double")


def activity_counts_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Activity counters kept current over the activity topic, resuming after a stop."""
    out = prepared(spark, "activity_counts_stream")
    stream = read_table_stream(spark, tables_dir, "activity_log", max_files_per_trigger=max_files_per_trigger)
    run_to_end(lambda: start_activity_counts(stream, out))
    return _published(spark, lambda: read_changelog(spark, f"{out}/changelog", ["key"]).select("key", "count"),
                      "key string, count bigint")


def word_count_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts kept current over the line topic, resuming after a stop."""
    out = prepared(spark, "word_count_stream")
    stream = read_table_stream(spark, tables_dir, "chat_lines", max_files_per_trigger=max_files_per_trigger)
    run_to_end(lambda: start_word_counts(stream, out))
    return _published(spark, lambda: read_changelog(spark, f"{out}/changelog", ["word"]).select("word", "count"),
                      "word string, count bigint")


def metrics_snapshot_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest value per metric and key kept current from the changelog stream."""
    out = prepared(spark, "metrics_snapshot_stream")
    stream = read_table_stream(spark, tables_dir, "metric_updates", CHANGELOG_SCHEMA, max_files_per_trigger)
    run_to_end(lambda: start_metrics_snapshot(stream, out))
    return read_metrics_snapshot(spark, out)


def profile_upsert_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Profiles kept current from the profile topic, upserted by Id."""
    out = prepared(spark, "profile_upsert_stream")
    stream = read_table_stream(spark, tables_dir, "profile_records", PROFILE_SCHEMA, max_files_per_trigger)
    run_to_end(lambda: start_profile_upserts(stream, out))
    return read_profiles(spark, out)


def _metric_topics(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> list[DataFrame]:
    return [read_table_stream(spark, tables_dir, t, max_files_per_trigger=max_files_per_trigger)
            for t in ("command_log", "amount_log", "activity_log")]


def metric_changelogs_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Shares, averages and counters computed side by side, each as a changelog."""
    out = prepared(spark, "metric_changelogs_stream")
    topics = _metric_topics(spark, tables_dir, max_files_per_trigger)
    run_to_end(lambda: start_metric_changelogs(*topics, out))
    return read_metric_changelogs(spark, out)


def live_metrics_report(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The report and its text export, built only from what the metrics application published."""
    out = prepared(spark, "live_metrics_report")
    topics = _metric_topics(spark, tables_dir, max_files_per_trigger)
    run_to_end(lambda: start_metric_changelogs(*topics, out))
    current = read_metric_changelogs(spark, out)
    write_lines_by_metric(snapshot.export_lines(current), f"{out}/export")
    return snapshot.report_lines(*snapshot.snapshot_values(current))


def output_topics_publish(spark: SparkSession, tables_dir: str, send: Sender | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Both applications send their results to the four output topics; the last value per topic and key.

    Without ``send``, folders stand in for the topics.  A caller's ``send`` gets
    every record beside them.
    """
    out = prepared(spark, "output_topics_publish")
    keep = send_to_folder(out)

    def send_and_keep(records: DataFrame, topic: str, batch_id: int) -> None:
        if send:
            send(records, topic, batch_id)
        keep(records, topic, batch_id)

    topics = _metric_topics(spark, tables_dir, max_files_per_trigger)
    lines = read_table_stream(spark, tables_dir, "chat_lines", max_files_per_trigger=max_files_per_trigger)
    run_to_end(lambda: start_metric_changelogs(*topics, out, send=send_and_keep)
         + [start_word_count_records(lines, out, send=send_and_keep)])
    return read_metric_changelogs(spark, out, (*METRIC_TOPICS, WORDCOUNT_TOPIC))
