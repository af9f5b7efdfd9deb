"""The metrics application's aggregates: shares, keyed averages, counters.

All three are cumulative per-key aggregates, computed by Spark as partial
aggregates before the shuffle on the key, so a key holding a large part of
the data is folded map-side.  Keys are compared exactly (binary collation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.functions.amounts import exact_sum, strict_long


def key_counts(records: DataFrame, key: str = "key") -> DataFrame:
    """``(key, count)``: records per exact key."""
    return records.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def with_share(counts: DataFrame, count: str = "count", pct: str = "pct") -> DataFrame:
    """Add each row's percentage share of the sum of ``count``.

    The total is a scalar subquery over the counts: Spark computes it once
    (reusing the counts' shuffle) and hands the single value to every task,
    so there is no join, no window over all keys and no single-task step.
    The share divides first and then multiplies by 100, in doubles, without
    rounding.
    """
    total = counts.agg(F.sum(count)).scalar()
    return counts.withColumn(pct, F.col(count).cast("double") / total.cast("double") * F.lit(100.0))


def command_share(records: DataFrame, key: str = "key") -> DataFrame:
    """``(key, count, pct)``: each key's count and share of all records."""
    return with_share(key_counts(records, key)).select(
        F.col(key).alias("key"), "count", "pct")


def command_total(records: DataFrame, key: str = "key") -> DataFrame:
    """``(total, keys)``: records counted and distinct exact keys among them."""
    counts = key_counts(records, key)
    return counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total"),
        F.count(F.lit(1)).alias("keys"))


def parse_amounts(records: DataFrame, value: str = "value") -> DataFrame:
    """Add ``amount`` (the strict 64-bit integer, else null) and ``valid``."""
    amount = strict_long(value)
    return records.withColumn("amount", amount).withColumn("valid", F.col("amount").isNotNull())


def average_of(amounts: DataFrame, key: str = "key", amount: str = "amount") -> DataFrame:
    """``(key, sum, count, mean)`` with an exact integer sum.

    The mean divides the exact sum by the count once, in doubles; Spark's
    ``avg`` would sum doubles and differ for large amounts.  A sum outside the
    64-bit range fails the job instead of wrapping.
    """
    return (amounts.groupBy(key)
            .agg(exact_sum(amount, "amounts").alias("sum"), F.count(amount).alias("count"))
            .withColumn("mean", F.col("sum").cast("double") / F.col("count").cast("double"))
            .select(F.col(key).alias("key"), "sum", "count", "mean"))


def keyed_average(parsed: DataFrame) -> DataFrame:
    """Keyed average of the valid amounts of :func:`parse_amounts` output."""
    return average_of(parsed.where(F.col("valid")))


def keyed_average_strict(records: DataFrame, value: str = "value") -> DataFrame:
    """Keyed average that fails on the first invalid amount it meets.

    The check is a filter on the aggregation's input, which no projection can
    prune away, so every action on this frame (even ``count()``) fails, and a
    writer aborts its job and commits no files, when any amount is invalid.
    """
    parsed = strict_long(value)
    valid_or_fail = F.when(parsed.isNotNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(
            F.lit("invalid amount '"), F.col(value), F.lit("' at seq "), F.col("seq").cast("string"),
        )).cast("boolean"))
    return average_of(records.where(valid_or_fail).withColumn("amount", parsed))


def distinct_users(records: DataFrame, key: str = "key", user: str = "value") -> DataFrame:
    """``(key, users)``: exact number of distinct users per key.

    Spark plans this as an aggregation on ``(key, user)`` first, hashed on
    both columns, so a hot key spreads over many tasks before its final count.
    """
    return records.groupBy(key).agg(F.count_distinct(user).alias("users")).select(
        F.col(key).alias("key"), "users")


def distinct_users_estimate(records: DataFrame, key: str = "key", user: str = "value",
                            lg_config_k: int = 12) -> DataFrame:
    """``(key, users)`` estimated with a mergeable HLL sketch per key.

    With ``lg_config_k=12`` each sketch holds at most 4 KiB; the relative
    standard error is about 1.6 %, so 95 % of estimates fall within about
    3.2 %.  Small sets stay in the sketch's exact list mode, so counts up to a
    hundred or so are exact.  The sketch skips empty strings, so every user
    is prefixed before it is added; the empty user counts like any other.
    """
    tagged = F.concat(F.lit("u:"), F.col(user))
    return records.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_config_k)).alias("users")
    ).select(F.col(key).alias("key"), "users")


def user_activity_counts(records: DataFrame, key: str = "key", user: str = "value") -> DataFrame:
    """``(user, activity, count)``: records per user and activity."""
    return records.groupBy(user, key).agg(F.count(F.lit(1)).alias("count")).select(
        F.col(user).alias("user"), F.col(key).alias("activity"), "count")


def user_shares(records: DataFrame, user: str = "value") -> DataFrame:
    """``(user, count, pct)``: each user's records and share of all records."""
    return with_share(key_counts(records, user)).select(F.col(user).alias("user"), "count", "pct")


def daily_shares(records: DataFrame, key: str = "key", ts: str = "recv_at") -> DataFrame:
    """``(day, key, count, pct)``: each key's share of its UTC day's records.

    Counts are aggregated per ``(day, key)`` partially before the shuffle;
    the day totals are aggregated from those counts (one row per day) and
    joined back on the day, so a busy day or key never gathers raw records
    in one task.
    """
    # Counted from the epoch, so the session's time zone does not matter.
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    per = records.groupBy(day.alias("day"), F.col(key).alias("key")).agg(
        F.count(F.lit(1)).alias("count"))
    totals = per.groupBy("day").agg(F.sum("count").alias("__total"))
    return (per.join(totals, "day")
            .withColumn("pct", F.col("count").cast("double") / F.col("__total").cast("double") * F.lit(100.0))
            .select("day", "key", "count", "pct"))
