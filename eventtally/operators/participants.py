"""What participants do over time: visits, funnels, balances, reach, and usual amounts.

No window, sort or group ever holds everything of one participant or kind:
orders are worked out per bucket of records, with one row per bucket to carry
values across, and distributions and distinct counts are kept as sketches of
bounded size that merge.
"""

from __future__ import annotations

import datetime as dt
import re
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventtally.functions.amounts import strict_long
from eventtally.operators import history, profiles
from eventtally.operators.journeys import CHAT_ID, utc_day, with_neighbour
from eventtally.operators.records import counted_records, distinct_records, newest_rows

IDLE_MINUTES = 30
FUNNEL = ("Главное меню", "Лавка", "Купить Кружку")
# With this size, 99 of 100 quantiles are within 0.4 % of the rank asked for.
KLL_SIZE = 1000
# 2^14 hashes a sketch: distinct counts are within 1.6 % in 95 of 100 cases.
THETA_LG_SIZE = 14


def usage_sessions(records: DataFrame, splits: list[float], idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """``(sender, started_at, ended_at, commands)``: each sender's visits.

    A record that comes ``idle_minutes`` or more after the sender's last one
    begins a visit.  Only records whose value is a chat id count, each seq once.
    Each record's visit is the number of visits begun until then.
    """
    chat = records.where(F.col("key").isNotNull() & F.col("value").rlike(CHAT_ID))
    placed = history.with_bucket(chat.select("seq", F.col("value").alias("sender"), "recv_at"), splits)
    sent = distinct_records(history.deal(placed, splits, "sender"), "sender", "recv_at", "bucket", dealt_by=("sender", "bucket"))
    sent = with_neighbour(sent, splits, "sender", ["recv_at"], "before", step=-1, dealt=True)
    idle = F.unix_micros("recv_at") - F.unix_micros("before.recv_at")
    sent = sent.withColumn("begins", F.col("before").isNull() | (idle >= idle_minutes * 60_000_000))
    sent = history.running_count(sent, splits, key="sender", out="visit", of="begins", dealt=True)
    return sent.groupBy("sender", "visit").agg(
        F.min_by("recv_at", "seq").alias("started_at"), F.max_by("recv_at", "seq").alias("ended_at"),
        F.count(F.lit(1)).alias("commands")).drop("visit")


def menu_funnel(records: DataFrame, steps: tuple[str, ...] = FUNNEL) -> DataFrame:
    """``(step, command, users)``: how many senders give the first ``step`` commands in order.

    Other commands may lie between.  The earliest way through a step leaves most
    room for the next, so one number per sender and step is enough.
    """
    chat = records.where(F.col("key").isin(list(steps)) & F.col("value").rlike(CHAT_ID)).select("seq", "key", "value")
    reached = chat.where(F.col("key") == steps[0]).groupBy("value").agg(F.min("seq").alias("at1"))
    for i, command in enumerate(steps[1:], 2):
        later = chat.where(F.col("key") == command).select(F.col("value").alias("v"), "seq")
        before = [f"at{j}" for j in range(1, i)]
        reached = (reached.join(later, (F.col("value") == F.col("v")) & (F.col("seq") > F.col(before[-1])), "left")
                   .groupBy("value", *before).agg(F.min("seq").alias(f"at{i}")))
    places = [F.struct(F.lit(i).alias("step"), F.lit(c).alias("command"), F.col(f"n{i}").alias("users")) for i, c in enumerate(steps, 1)]
    return reached.agg(*[F.count(f"at{i}").alias(f"n{i}") for i in range(1, len(steps) + 1)]).select(F.inline(F.array(*places)))


def profile_at_command(commands: DataFrame, raw_profiles: DataFrame) -> DataFrame:
    """``(seq, key, sender, profile_seq, Menu, AmountOfMoney)``: every command with its sender's profile then.

    That is the profile with the largest seq of those that had arrived.  Commands
    and profiles are put in one order of arrival and cut into buckets of time;
    within a bucket the newest profile is carried forward, and one row per sender
    and bucket brings along the newest one of the buckets before.
    """
    at = F.unix_micros("recv_at")
    splits = history.seq_splits(commands.select(at.alias("at")), "at")
    placed = history.with_bucket(commands.select("seq", "key", F.col("value").alias("sender"), at.alias("at")), splits, "at")
    heard = placed.where(F.col("key").isNotNull() & F.col("sender").isNotNull())
    sent = counted_records(history.deal(heard, splits, "sender"), "key", "sender", "at", "bucket",
                           value="sender", dealt_by=("sender", "bucket"))
    loaded = profiles.parse_profiles(distinct_records(raw_profiles, "key", "value", "recv_at"))
    # The time is part of the profile so that both steps below read the same columns: the JSON is parsed for them once.
    known = loaded.where((F.col("status") == "ok") & F.col("Id").isNotNull()).select(
        F.col("ChatId").cast("string").alias("sender"), F.struct("seq", "Menu", "AmountOfMoney", at.alias("at")).alias("profile"))
    known = history.deal(history.with_bucket(known, splits, "profile.at"), splits, "sender")
    newest = known.groupBy("sender", "bucket").agg(F.max("profile").alias("newest"))
    earlier = Window.partitionBy("sender").orderBy("bucket").rangeBetween(Window.unboundedPreceding, -1)
    carried = (placed.select("sender", "bucket").distinct().unionByName(newest, allowMissingColumns=True)
               .withColumn("profile", F.max("newest").over(earlier)).where("newest is null and profile is not null").drop("newest"))
    # What is carried has no time here and comes first; a profile that arrives with a command comes before it.
    events = (sent.unionByName(known.withColumn("at", F.col("profile.at")), allowMissingColumns=True)
              .unionByName(history.deal(carried, splits, "sender"), allowMissingColumns=True))
    so_far = Window.partitionBy("sender", "bucket").orderBy("at", "seq").rowsBetween(Window.unboundedPreceding, 0)
    return events.withColumn("newest", F.max("profile").over(so_far)).where("seq is not null").select(
        "seq", "key", "sender", F.col("newest.seq").alias("profile_seq"), "newest.Menu", "newest.AmountOfMoney")


def amount_percentiles(amounts: DataFrame, size: int = KLL_SIZE) -> DataFrame:
    """``(key, week, count, p50, p99)``: usual and very large amounts per kind and week.

    Weeks begin on Monday, UTC.  Invalid amounts are left out.  Both percentiles
    are amounts that occur, kept as 64-bit integers, and exact for groups of up
    to ``size``; larger ones are off by less than one percent of the rank.
    """
    day = utc_day("recv_at")
    valid = amounts.where("key is not null").select(
        "key", F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7))).alias("week"), strict_long("value").alias("amount"))
    groups = valid.where("amount is not null").groupBy("key", "week").agg(
        F.count(F.lit(1)).alias("count"), F.kll_sketch_agg_bigint("amount", size).alias("sketch"))
    rank = lambda q: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
    return groups.select("key", "week", "count", rank(0.5).alias("p50"), rank(0.99).alias("p99"))


def daily_participants(records: DataFrame) -> DataFrame:
    """``(day, users)``: a sketch of who was active on each UTC day; sketches of days can be merged."""
    chat = records.where(F.col("key").isNotNull() & F.col("value").rlike(CHAT_ID))
    return (chat.groupBy(F.date_from_unix_date(utc_day("recv_at")).alias("day"))
            .agg(F.theta_sketch_agg("value", THETA_LG_SIZE).alias("users")))


def month_pairs(daily: DataFrame) -> list[tuple[dt.date, ...]]:
    """Every two different months with a day in ``daily``, as ``(from_a, to_a, from_b, to_b)``."""
    first = F.trunc("day", "month")
    months = daily.select(first.alias("a"), F.last_day("day").alias("b")).distinct().orderBy("a").collect()
    return [(*a, *b) for a, b in combinations(months, 2)]


def participants_in_ranges(daily: DataFrame, pairs: list[tuple[dt.date, ...]]) -> DataFrame:
    """Distinct participants of two ranges of days each, from daily sketches alone.

    ``pairs`` lists ``(from_a, to_a, from_b, to_b)``, both ends included.  Returned
    are these and ``users_a, users_b, users_either, users_both``.
    """
    asked = daily.sparkSession.createDataFrame(pairs, "from_a date, to_a date, from_b date, to_b date")
    ranges = [F.struct(F.col(f"from_{x}").alias("begin"), F.col(f"to_{x}").alias("end")) for x in "ab"]
    days = asked.select(F.explode(F.array(*ranges)).alias("r")).distinct().select("r", F.explode(F.sequence("r.begin", "r.end")).alias("day"))
    merged = days.join(daily, "day").groupBy("r").agg(F.theta_union_agg("users", THETA_LG_SIZE).alias("users"))
    for x, r in zip("ab", ranges):
        asked = asked.withColumn("r", r).join(merged.withColumnRenamed("users", x), "r", "left").drop("r")
    none = F.lit(0).cast("long")
    either = F.when(F.col("a").isNull(), F.col("b")).when(F.col("b").isNull(), F.col("a")).otherwise(F.theta_union("a", "b", THETA_LG_SIZE))
    found = {"users_a": F.col("a"), "users_b": F.col("b"), "users_either": either, "users_both": F.theta_intersection("a", "b")}
    return asked.select("from_a", "to_a", "from_b", "to_b",
                        *[F.coalesce(F.theta_sketch_estimate(c), none).alias(n) for n, c in found.items()])


def participant_overview(commands: DataFrame, activities: DataFrame, profiles_now: DataFrame) -> DataFrame:
    """One row per chat id found in a log or a current profile, with all that is known about it.

    Returned are ``chat_id, commands, activities, first_at, last_at, Id, Menu,
    AmountOfMoney``.  Log records count if they have a key and a chat id as value.
    Profiles without a ChatId (0) are left out; of several with the same one, the
    newest counts.  ``profiles_now`` has one profile per Id and is read twice.
    """
    def sent(records: DataFrame, is_command: bool) -> DataFrame:
        chat = records.where(F.col("key").isNotNull() & F.col("value").rlike(CHAT_ID))
        return distinct_records(chat, "value", "recv_at").withColumn("is_command", F.lit(is_command))

    logged = sent(commands, True).unionByName(sent(activities, False)).groupBy(F.col("value").alias("chat_id")).agg(
        F.count_if("is_command").alias("commands"), F.count_if(~F.col("is_command")).alias("activities"),
        F.min("recv_at").alias("first_at"), F.max("recv_at").alias("last_at"))
    known = newest_rows(profiles_now.where("ChatId != 0").select("seq", "ChatId", "Id", "Menu", "AmountOfMoney"), ["ChatId"])
    known = known.select(F.col("ChatId").cast("string").alias("chat_id"), "Id", "Menu", "AmountOfMoney")
    return logged.join(known, "chat_id", "full").fillna(0, ["commands", "activities"])


def without_participants(records: DataFrame, chat_ids: list[str]) -> DataFrame:
    """``records`` without those whose key or value names one of ``chat_ids``; all columns stay.

    A text names a chat id if it holds it as a whole number: no digit or ``-``
    right before it and no digit right after it.  So ``u17`` and any JSON text with
    17 in it name 17, but ``-17`` and ``170`` do not.  A null names nobody.
    """
    if wrong := [c for c in chat_ids if not re.fullmatch("-?[0-9]+", c)]:
        raise ValueError(f"not chat ids: {wrong}")
    numbers = lambda text: F.regexp_extract_all(text, F.lit("(?<![0-9-])-?[0-9]+"), F.lit(0))
    named = [F.coalesce(F.exists(numbers(F.col(c)), lambda n: n.isin(chat_ids)), F.lit(False)) for c in ("key", "value")]
    return records.where(~(named[0] | named[1])) if chat_ids else records
