"""Table-level jobs: each reads a folder of ``<name>.parquet`` topic dumps.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; jobs
that also write tables (quarantines, clean tables, exports) take an optional
``out_dir`` and otherwise write under a fresh folder of the session's working
folder (see :mod:`eventtally.session`).  The logic lives in
:mod:`eventtally.operators`; these functions only wire sources to it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.functions.numbers import java_double_string, long_string
from eventtally.functions.tokens import DEFAULT_STOP_WORDS
from eventtally.operators import audits, history, journeys, metrics, participants, profiles, snapshot, words
from eventtally.operators.records import counted_records, distinct_records
from eventtally.session import new_run_dir
from eventtally.sinks.writers import write_lines_by_metric, write_table
from eventtally.sources.snapshots import export_lines_of, read_snapshot_export
from eventtally.sources.topics import (
    AVERAGE_TOPIC,
    CHANGELOG_SCHEMA,
    COUNTER_TOPIC,
    PROFILE_SCHEMA,
    RECORD_SCHEMA,
    SHARE_TOPIC,
    read_table,
    read_topic,
    table_path,
)

COMMANDS = "command_log"
AMOUNTS = "amount_log"
ACTIVITIES = "activity_log"
LINES = "chat_lines"
CHANGELOG = "metric_updates"
PROFILES = "profile_records"


def _topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    schema = {PROFILES: PROFILE_SCHEMA, CHANGELOG: CHANGELOG_SCHEMA}.get(name, RECORD_SCHEMA)
    return read_topic(spark, table_path(tables_dir, name), schema)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, name)


# --- ingestion and audits -------------------------------------------------

def record_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the command topic dump as a clean table: declared schema, one row per seq.

    Nothing else changes: null keys and values, empty strings, odd send times
    and producer retries are kept.  Returns the written table.
    """
    out = _out(spark, out_dir, "record_ingest") + "/command_records"
    # Rows sharing a seq are identical copies, so distinct rows are records.
    clean = _topic(spark, tables_dir, COMMANDS).distinct()
    write_table(clean, out)
    return spark.read.schema(RECORD_SCHEMA).parquet(out)


def retry_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer retries in the command log: distinct records with equal key, value and send time."""
    return audits.retry_groups(_topic(spark, tables_dir, COMMANDS))


def key_variant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Command and activity keys that differ exactly but agree once folded."""
    return audits.key_variants(_topic(spark, tables_dir, COMMANDS), COMMANDS).unionByName(
        audits.key_variants(_topic(spark, tables_dir, ACTIVITIES), ACTIVITIES))


def null_record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input topic, records skipped for a null key or a null value."""
    parts = [audits.null_record_counts(_topic(spark, tables_dir, t), t) for t in (COMMANDS, AMOUNTS, ACTIVITIES)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def send_delay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input topic, records with no send time, sent "in the future", or sent late."""
    parts = [audits.send_delays(_topic(spark, tables_dir, t), t) for t in (COMMANDS, AMOUNTS, ACTIVITIES, LINES)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- command shares --------------------------------------------------------

def _commands(spark, tables_dir):
    return counted_records(_topic(spark, tables_dir, COMMANDS), "key")


def command_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each command's count and current percentage share of all counted records."""
    return metrics.command_share(_commands(spark, tables_dir))


def command_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each command's share of the counted records of its UTC arrival day."""
    recs = counted_records(_topic(spark, tables_dir, COMMANDS), "key", "recv_at")
    return metrics.daily_shares(recs)


def command_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The total of counted command records and the number of distinct commands."""
    return metrics.command_total(_commands(spark, tables_dir))


def event_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event type's share of all rows of the shared events table."""
    events = read_table(spark, tables_dir, "events").where(
        F.col("event_type").isNotNull() & F.col("props").isNotNull())
    return metrics.command_share(events.select("event_type"), key="event_type")


def event_amount_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average event value per event type in whole cents, with an exact integer mean.

    The amount is ``value * 100`` rounded half away from zero; NaN, infinite
    and out-of-range amounts are left out.
    """
    events = read_table(spark, tables_dir, "events").where(
        F.col("event_type").isNotNull() & F.col("value").isNotNull()
        & ~F.isnan("value") & (F.abs("value") != float("inf")))
    cents = F.round(F.col("value") * F.lit(100.0), 0)
    amounts = (events.select(F.col("event_type").alias("key"), cents.alias("__c"))
               .where((F.col("__c") >= -9.223372036854775808e18) & (F.col("__c") < 9.223372036854775808e18))
               .select("key", F.col("__c").cast("long").alias("amount")))
    return metrics.average_of(amounts)


def running_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A command's share at the moment each of its records arrives."""
    splits = history.seq_splits(_topic(spark, tables_dir, COMMANDS))
    return history.running_share(_commands(spark, tables_dir), splits)


def share_as_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each command's share at its last record: what the changelog leaves behind."""
    splits = history.seq_splits(_topic(spark, tables_dir, COMMANDS))
    return history.share_as_published(_commands(spark, tables_dir), splits)


def next_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each command, which commands the same sender gives right after it, and how often."""
    commands = _topic(spark, tables_dir, COMMANDS)
    return journeys.next_commands(commands, history.seq_splits(commands))


def returning_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the participants of each first week come back in each later week."""
    both = [_topic(spark, tables_dir, t).select("key", "value", "recv_at") for t in (COMMANDS, ACTIVITIES)]
    return journeys.returning_participants(both[0].unionByName(both[1]))


def usage_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each participant's visits to the bot, which end after 30 idle minutes."""
    commands = _topic(spark, tables_dir, COMMANDS)
    return participants.usage_sessions(commands, history.seq_splits(commands))


def menu_funnel(spark: SparkSession, tables_dir: str, steps: tuple[str, ...] = participants.FUNNEL) -> DataFrame:
    """How many participants get through a series of commands in order, and where the others stop."""
    return participants.menu_funnel(_topic(spark, tables_dir, COMMANDS), steps)


def profile_at_command(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each command with the balance and menu that its sender had at the time."""
    return participants.profile_at_command(_topic(spark, tables_dir, COMMANDS), _profiles_raw(spark, tables_dir))


def participants_any_period(spark: SparkSession, tables_dir: str, pairs: list | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Different participants of any two ranges of days, and of both; by default of every two months.

    One small summary per day is written; the answers come from these alone.
    """
    out = _out(spark, out_dir, "participants") + "/daily"
    both = [_topic(spark, tables_dir, t).select("key", "value", "recv_at") for t in (COMMANDS, ACTIVITIES)]
    write_table(participants.daily_participants(both[0].unionByName(both[1])), out)
    daily = spark.read.parquet(out)
    return participants.participants_in_ranges(daily, participants.month_pairs(daily) if pairs is None else pairs)


def participant_overview(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Everything known about each participant in one row: contacts, commands, activities, menu, balance.

    The current profiles are written as a table first, since they are read twice.
    """
    logs = [_topic(spark, tables_dir, t) for t in (COMMANDS, ACTIVITIES)]
    return participants.participant_overview(*logs, profile_latest(spark, tables_dir, out_dir))


def participant_erasure(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        chat_ids: tuple[str, ...] = ("100000001", "100000002", "100000003")) -> DataFrame:
    """Rewrite the stored records without the given participants; returns the records left.

    The four tables are written with all their columns to a new folder, laid out
    like ``tables_dir``, so every job can read it in its place.  The old folder is
    not touched: switch to the new one, then delete the old one with its erased
    records.  A run that was interrupted is repeated into another new folder.
    """
    out = _out(spark, out_dir, "participant_erasure") + "/store"
    left = []
    for name in (COMMANDS, ACTIVITIES, LINES, PROFILES):
        write_table(participants.without_participants(read_table(spark, tables_dir, name), list(chat_ids)), f"{out}/{name}.parquet")
        left.append(distinct_records(_topic(spark, out, name), "key", "value").withColumn("source", F.lit(name)))
    return reduce(DataFrame.unionByName, left).select("source", "seq", "key", "value")


# --- amounts ---------------------------------------------------------------

def amount_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The median and the 99th percentile of the amounts per kind and week."""
    return participants.amount_percentiles(_topic(spark, tables_dir, AMOUNTS))


def _amount_records(spark, tables_dir):
    # The amount topic never repeats a seq, so every row is a record as it is.
    return _topic(spark, tables_dir, AMOUNTS).where("key is not null and value is not null").select("seq", "key", "value")


def amount_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each amount record with its value read as a strict 64-bit integer, or marked invalid."""
    return metrics.parse_amounts(_amount_records(spark, tables_dir)).select(
        "seq", "key", "value", "amount", "valid")


def amount_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Amount records failing strict integer validation, written unchanged to a quarantine table."""
    out = _out(spark, out_dir, "amount_quarantine") + "/quarantine"
    bad = metrics.parse_amounts(_amount_records(spark, tables_dir)).where(~F.col("valid"))
    write_table(bad.select("seq", "key", "value"), out)
    return spark.read.parquet(out)


def keyed_average(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean of valid amounts per kind; invalid records go to a quarantine table."""
    amount_quarantine(spark, tables_dir, _out(spark, out_dir, "keyed_average"))
    return metrics.keyed_average(metrics.parse_amounts(_amount_records(spark, tables_dir)))


def keyed_average_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed average in default mode: any invalid amount fails the job."""
    return metrics.keyed_average_strict(_amount_records(spark, tables_dir))


def running_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kind's exact running mean as of every valid amount record."""
    valid = metrics.parse_amounts(_amount_records(spark, tables_dir)).where(F.col("valid"))
    splits = history.seq_splits(_topic(spark, tables_dir, AMOUNTS))
    return history.running_average(valid.select("seq", "key", "amount"), splits).select(
        "seq", "key", "amount", "running_sum", "running_count", "running_mean")


# --- activities ------------------------------------------------------------

def _activities(spark, tables_dir):
    return counted_records(_topic(spark, tables_dir, ACTIVITIES), "key", "value")


def activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per activity key; retries and repeats count."""
    return metrics.key_counts(_activities(spark, tables_dir))


def activity_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of different users per activity."""
    return metrics.distinct_users(_activities(spark, tables_dir))


def activity_distinct_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of different users per activity, from HLL sketches."""
    return metrics.distinct_users_estimate(_activities(spark, tables_dir))


def activity_share_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's share of all counted activity records."""
    return metrics.user_shares(_activities(spark, tables_dir))


def user_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per user and activity."""
    return metrics.user_activity_counts(_activities(spark, tables_dir))


def running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each activity's count as of every record."""
    recs = _activities(spark, tables_dir).select("seq", "key")
    splits = history.seq_splits(_topic(spark, tables_dir, ACTIVITIES))
    return history.running_count(recs, splits).select("seq", "key", "running_count")


# --- words -----------------------------------------------------------------

def _lines(spark, tables_dir):
    return distinct_records(_topic(spark, tables_dir, LINES), "value")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences in the chat lines, split the way Java's Pattern.split does, without 'the'."""
    return words.word_counts(_lines(spark, tables_dir))


def word_count_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences where a word is a run of Unicode letters, marks, numbers or underscore."""
    return words.word_counts(_lines(spark, tables_dir), unicode=True)


def word_count_stopwords(spark: SparkSession, tables_dir: str,
                         stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """The word count with a configurable list of stop words."""
    return words.word_counts(_lines(spark, tables_dir), stop_words=stop_words)


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words of the chat lines."""
    return words.top_words(word_count(spark, tables_dir), k)


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every chat line with its position, 'the' kept."""
    return words.line_tokens(_lines(spark, tables_dir))


def line_tokens_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Unicode word of every chat line with its position."""
    return words.line_tokens(_lines(spark, tables_dir), unicode=True)


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ASCII word count over the shared document texts, one line per document."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("text").alias("value"))
    return words.word_counts(docs)


# --- changelogs, snapshots and reports ---------------------------------------

def _changelog(spark, tables_dir):
    return _topic(spark, tables_dir, CHANGELOG)


def metrics_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value per metric topic and key of the merged changelogs."""
    return snapshot.metrics_snapshot(_changelog(spark, tables_dir))


def changelog_compact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The newest whole row per topic and key, written as a table."""
    out = _out(spark, out_dir, "changelog_compact") + "/compacted"
    write_table(snapshot.compact_changelog(_changelog(spark, tables_dir)), out)
    return spark.read.parquet(out)


def changelog_split(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route the changelog into typed share, average and counter tables.

    One job writes all three, partitioned by topic: each ``topic=<name>``
    folder is one typed table.
    """
    out = _out(spark, out_dir, "changelog_split") + "/by_topic"
    split = snapshot.split_changelog(_changelog(spark, tables_dir))
    write_table(split, out, partition_by=["topic"])
    # Read back with the written schema: with no rows there are no partition
    # folders to infer it from.
    return spark.read.schema(split.schema).parquet(out).select("topic", "seq", "key", "dvalue", "lvalue")


def activity_counts_across_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time count per activity from a counter changelog that restarted from zero at times."""
    changelog = _changelog(spark, tables_dir)
    return journeys.counts_across_restarts(changelog, history.seq_splits(changelog))


def metric_history_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metric's value on every day, days without updates carrying the last one forward."""
    return journeys.metric_history_daily(_changelog(spark, tables_dir))


def metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The console report from the changelogs: shares ascending, averages, counters."""
    shares, averages, counters = snapshot.snapshot_values(metrics_snapshot(spark, tables_dir))
    return snapshot.report_lines(shares, averages, counters)


def snapshot_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export each metric's latest values as text lines, one folder per metric.

    Returns the lines written, read back from the export.
    """
    root = _out(spark, out_dir, "snapshot_export") + "/export"
    lines = snapshot.export_lines(metrics_snapshot(spark, tables_dir))
    write_lines_by_metric(lines, root)
    return export_lines_of(spark, root).select("metric", F.col("value").alias("line"))


def read_export(spark: SparkSession, root: str) -> DataFrame:
    """Read an export root back as ``(metric, key, value)``."""
    return read_snapshot_export(spark, root)


def _log_metrics(spark, tables_dir):
    commands = _commands(spark, tables_dir)
    averages = metrics.keyed_average(metrics.parse_amounts(_amount_records(spark, tables_dir)))
    counters = metrics.key_counts(_activities(spark, tables_dir))
    return commands, averages.select("key", F.col("mean").alias("value")), counters.select(
        "key", F.col("count").alias("value"))


def events_to_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report straight from the three logs, with current shares of the true total."""
    commands, averages, counters = _log_metrics(spark, tables_dir)
    shares = metrics.command_share(commands).select("key", F.col("pct").alias("value"))
    return snapshot.report_lines(shares, averages, counters)


def published_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report as the streaming system leaves it: each share as of its key's last record."""
    _, averages, counters = _log_metrics(spark, tables_dir)
    shares = share_as_published(spark, tables_dir).select("key", F.col("share").alias("value"))
    return snapshot.report_lines(shares, averages, counters)


def metric_changelog_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changelog records the metrics application emits, one per counted input record."""
    shares = running_share(spark, tables_dir).select(
        F.lit(SHARE_TOPIC).alias("topic"), "key", java_double_string("share").alias("value"), "seq")
    means = running_average(spark, tables_dir).select(
        F.lit(AVERAGE_TOPIC).alias("topic"), "key", java_double_string("running_mean").alias("value"), "seq")
    counts = running_count(spark, tables_dir).select(
        F.lit(COUNTER_TOPIC).alias("topic"), "key", long_string("running_count").alias("value"), "seq")
    return shares.unionByName(means).unionByName(counts)


# --- profiles ----------------------------------------------------------------

def _profiles_raw(spark, tables_dir):
    return _topic(spark, tables_dir, PROFILES)


def profile_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load JSON profiles into a typed table; malformed records go to a quarantine table."""
    out = _out(spark, out_dir, "profile_load") + "/records"
    # One write of one parse, a folder per status.  The raw text is kept only
    # where it could not be read.
    parsed = profiles.parse_profiles(distinct_records(_profiles_raw(spark, tables_dir), "key", "value"))
    bad = F.col("status") == "malformed"
    records = parsed.withColumn("value", F.when(bad, F.col("value")))
    write_table(records, out, partition_by=["status"])
    written = spark.read.schema(records.schema).parquet(out)
    return written.where(~bad).select("seq", "key", *profiles.PROFILE_COLUMNS)


def profile_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile records whose JSON cannot be read, written unchanged to a quarantine table."""
    out = _out(spark, out_dir, "profile_quarantine") + "/quarantine"
    write_table(profiles.profile_quarantine(_profiles_raw(spark, tables_dir)), out)
    return spark.read.parquet(out)


def profile_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export loaded profiles as JSON records with capitalized names, written as text."""
    out = _out(spark, out_dir, "profile_export")
    write_table(profiles.export_profiles(profiles.load_profiles(_profiles_raw(spark, tables_dir))), out + "/records")
    exported = spark.read.parquet(out + "/records")
    # The JSON lines alone, as a producer would publish them.
    exported.where(F.col("value").isNotNull()).select("value").write.text(out + "/json")
    return exported


def profile_latest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current profile per Id, written as the profile table."""
    out = _out(spark, out_dir, "profile_latest") + "/profiles"
    latest = profiles.latest_profiles(profiles.load_profiles(_profiles_raw(spark, tables_dir)))
    write_table(latest, out)
    return spark.read.parquet(out)


def _latest(spark, tables_dir):
    return profiles.latest_profiles(profiles.load_profiles(_profiles_raw(spark, tables_dir)))


def profile_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every state a profile has been in, from when to when, written as a table."""
    out = _out(spark, out_dir, "profile_history") + "/versions"
    raw = _profiles_raw(spark, tables_dir)
    write_table(journeys.profile_history(raw, history.seq_splits(raw)), out)
    return spark.read.parquet(out)


def profile_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user and activity of the current profiles' trial maps."""
    return profiles.profile_trials(_latest(spark, tables_dir))


def profile_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, how many current profiles hold it and how many units in total."""
    return profiles.profile_products(_latest(spark, tables_dir))


def profile_trials_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild each current profile's trial map from the activity log; write the result."""
    out = _out(spark, out_dir, "profile_trials_refresh") + "/profiles"
    refreshed = profiles.refresh_trials(_latest(spark, tables_dir), user_trials(spark, tables_dir))
    write_table(refreshed, out)
    return spark.read.parquet(out)
