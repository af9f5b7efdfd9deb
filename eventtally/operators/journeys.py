"""What happens one after the other: menu steps, returning users, restarts, versions, days.

The record before or after another one of the same key needs an order within
the key.  As in :mod:`eventtally.operators.history`, no window ever holds a whole
key: ``seq`` is cut into buckets, windows run per ``(key, bucket)``, and one row
per key and bucket carries the value across a bucket's edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventtally.functions.amounts import strict_long_or_fail, wide
from eventtally.operators import history, profiles
from eventtally.operators.records import distinct_records
from eventtally.session import checkpoint_dir
from eventtally.sources.topics import COUNTER_TOPIC, METRIC_TOPICS

# A chat id in decimal text; \A and \z anchor the whole text.
CHAT_ID = r"\A-?[0-9]+\z"
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str) -> Column:
    """Days since 1970-01-01 UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def with_neighbour(records: DataFrame, splits: list[float], key: str, cols: list[str], out: str,
                   step: int = 1, seq: str = "seq", dealt: bool = False) -> DataFrame:
    """Add ``out``, a struct of ``cols`` of the key's next record (``step=-1``: previous).

    It is null for the key's last (first) record.  ``seq`` must be unique.
    ``dealt`` records come from :func:`history.deal`; they keep their bucket and place.
    """
    bucket = "bucket" if dealt else "__bucket"
    r = records if dealt else history.with_bucket(records, splits, seq, bucket)
    r = r.withColumn("__own", F.struct(*cols))
    edge = (F.min_by if step > 0 else F.max_by)("__own", seq).alias("__edge")
    beyond = F.lead("__edge", step).over(Window.partitionBy(key).orderBy(bucket)).alias("__own")
    edges = r.groupBy(key, bucket).agg(edge).select(key, bucket, beyond).where("__own is not null")
    # The record beyond a bucket's edge joins its rows without a seq, after the last or before the first.
    rows = r.unionByName(history.deal(edges, splits, key) if dealt else edges, allowMissingColumns=True)
    order = F.asc_nulls_last(seq) if step > 0 else F.asc_nulls_first(seq)
    return ((rows if dealt else history.spread(rows, splits, key, bucket))
            .withColumn(out, F.lead("__own", step).over(Window.partitionBy(key, bucket).orderBy(order)))
            .where(F.col(seq).isNotNull()).drop("__bucket", "__own"))


def next_commands(records: DataFrame, splits: list[float]) -> DataFrame:
    """``(command, next, count, pct)``: what senders do right after each command.

    Only records whose value is a chat id count.  ``pct`` is the share among the
    command's records that have a successor.
    """
    chat = records.where(F.col("key").isNotNull() & F.col("value").rlike(CHAT_ID)).select("seq", "key", "value")
    dealt = history.deal(history.with_bucket(chat, splits), splits, "value")
    sent = distinct_records(dealt, "key", "value", "bucket", dealt_by=("value", "bucket"))
    steps = with_neighbour(sent, splits, "value", ["key"], "after", dealt=True).where("after is not null")
    counts = steps.groupBy(F.col("key").alias("command"), F.col("after.key").alias("next")).agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy(F.col("command").alias("c")).agg(F.sum("count").alias("total"))
    pct = F.col("count").cast("double") / F.col("total").cast("double") * F.lit(100.0)
    return counts.join(totals, counts["command"] == totals["c"]).select("command", "next", "count", pct.alias("pct"))


def returning_participants(records: DataFrame) -> DataFrame:
    """``(first_week, weeks_after, users)``: participants of a first week active so many weeks later.

    Weeks start on Monday, UTC.  A participant's weeks are a small set, however
    many records they have.
    """
    day = utc_day("recv_at")
    monday = (day - F.pmod(day + 3, F.lit(7))).alias("week")
    active = records.where(F.col("key").isNotNull() & F.col("value").rlike(CHAT_ID)).select("value", monday)
    weeks = active.groupBy("value").agg(F.collect_set("week").alias("weeks")).select(
        F.array_min("weeks").alias("first"), F.explode("weeks").alias("week"))
    return weeks.groupBy(F.date_from_unix_date("first").alias("first_week"),
                         ((F.col("week") - F.col("first")) / 7).cast("int").alias("weeks_after")).agg(
        F.count(F.lit(1)).alias("users"))


def counts_across_restarts(changelog: DataFrame, splits: list[float]) -> DataFrame:
    """``(key, restarts, total)`` of a counter changelog that restarted from zero at times.

    A restart is a value below the one before it.  The total adds up the values
    reached before each restart and the last one.
    """
    recs = distinct_records(changelog.where(F.col("topic") == COUNTER_TOPIC), "key", "value")
    recs = recs.select("seq", "key", strict_long_or_fail(F.col("value"), F.col("seq")).alias("count"))
    ahead = with_neighbour(recs, splits, "key", ["count"], "after")
    restarts = F.col("after.count") < F.col("count")
    reached = F.when(F.col("after").isNull() | restarts, wide("count"))
    return ahead.groupBy("key").agg(F.count_if(restarts).alias("restarts"), F.sum(reached).alias("total"))


def metric_history_daily(changelog: DataFrame) -> DataFrame:
    """``(topic, key, day, value, updates)`` for every day from a pair's first to the last of all.

    ``value`` is the newest by ``seq`` up to that day, carried over days without
    updates.  Records are folded to one row per pair and day first.
    """
    recs = distinct_records(changelog.where(F.col("topic").isin(list(METRIC_TOPICS))), "topic", "key", "value", "recv_at")
    days = recs.groupBy("topic", "key", utc_day("recv_at").alias("d")).agg(
        F.max(F.struct("seq", "value")).alias("newest"), F.count(F.lit(1)).alias("n"))
    last = days.agg(F.max("d")).scalar()
    by_day = Window.partitionBy("topic", "key").orderBy("d")
    spans = (days.withColumn("newest", F.max("newest").over(by_day))
             .withColumn("until", F.coalesce(F.lead("d").over(by_day) - 1, last)))
    every = spans.select("topic", "key", "d", "newest", "n", F.explode(F.sequence("d", "until")).alias("day"))
    return every.select("topic", "key", F.date_from_unix_date("day").alias("day"), F.col("newest.value").alias("value"),
                        F.when(F.col("day") == F.col("d"), F.col("n")).otherwise(0).alias("updates"))


def profile_history(raw: DataFrame, splits: list[float]) -> DataFrame:
    """A row per state a profile has been in: ``Id, version, first_seq, valid_from, valid_to`` and its fields.

    Records that repeat the state before them start no version.  Maps are equal
    if their entries are, in any order; a missing map differs from an empty one.
    """
    fields = list(profiles.PROFILE_COLUMNS[1:])
    parsed = profiles.parse_profiles(distinct_records(raw, "key", "value", "recv_at"))
    recs = parsed.where((F.col("status") == "ok") & F.col("Id").isNotNull()).select("seq", "recv_at", "Id", *fields)
    same = [F.array_sort(F.map_entries(c)).alias(c) if c in profiles.MAP_FIELDS else F.col(c) for c in fields]
    # Written once: the steps below read the records several times, and parsing is the expensive part.
    checkpoint_dir(raw.sparkSession)
    recs = recs.withColumn("state", F.struct(*same)).checkpoint()
    starts = with_neighbour(recs, splits, "Id", ["state"], "before", step=-1)
    starts = starts.where(F.col("before").isNull() | ~F.col("before.state").eqNullSafe(F.col("state"))).drop("before", "state")
    starts = history.running_count(starts, splits, key="Id", out="version")
    starts = with_neighbour(starts, splits, "Id", ["recv_at"], "after")
    return starts.select("Id", "version", F.col("seq").alias("first_seq"), F.col("recv_at").alias("valid_from"),
                         F.col("after.recv_at").alias("valid_to"), *fields)
