"""Data-quality audits of the input topics.

They answer questions the metrics leave open: how many records the jobs skip
for null keys or values, which records are producer retries, and which exact
keys people would read as the same label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.functions.keys import folded_key
from eventtally.operators.records import distinct_records


def null_record_counts(raw: DataFrame, source: str, key: str = "key", value: str = "value") -> DataFrame:
    """``(source, records, null_key, null_value, counted)`` for one topic."""
    flags = raw.select("seq", F.col(key).isNull().alias("kn"), F.col(value).isNull().alias("vn"))
    recs = flags.dropDuplicates(["seq"])
    return recs.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("kn")).alias("null_key"),
        F.count_if(~F.col("kn") & F.col("vn")).alias("null_value"),
        F.count_if(~F.col("kn") & ~F.col("vn")).alias("counted"),
    ).select(F.lit(source).alias("source"), "records", "null_key", "null_value", "counted")


def retry_groups(raw: DataFrame) -> DataFrame:
    """``(key, value, sent_at, records, first_seq, last_seq)`` of retried records.

    A retry group is two or more distinct records with equal, non-null key,
    value and send time.  After deduplication on seq every row is a record,
    so the group's record count is a plain count.
    """
    recs = distinct_records(
        raw.where(F.col("key").isNotNull() & F.col("value").isNotNull() & F.col("sent_at").isNotNull()),
        "key", "value", "sent_at")
    return (recs.groupBy("key", "value", "sent_at")
            .agg(F.count(F.lit(1)).alias("records"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"))
            .where(F.col("records") >= 2))


def key_variants(raw: DataFrame, source: str) -> DataFrame:
    """``(source, folded, variants, records)`` for keys that fold together.

    Records are counted per exact key first; folding (a pandas UDF) then runs
    on the distinct keys only, and the folded groups with two or more exact
    keys are kept.
    """
    recs = distinct_records(raw.where(F.col("key").isNotNull()), "key")
    per_key = recs.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    folded = per_key.withColumn("folded", folded_key(F.col("key")))
    return (folded.groupBy("folded")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("records").alias("records"))
            .where(F.col("variants") >= 2)
            .select(F.lit(source).alias("source"), "folded", "variants", "records"))


def send_delays(raw: DataFrame, source: str, late_after_seconds: int = 60) -> DataFrame:
    """``(source, records, no_send_time, future, late, max_delay_seconds)``.

    Per topic, over distinct records: how many have no send time, a send time
    after the broker's arrival time (clock skew), or one more than
    ``late_after_seconds`` before it, and the largest delay in whole seconds.
    """
    recs = distinct_records(raw, "sent_at", "recv_at")
    delay = F.unix_micros(F.col("recv_at")) - F.unix_micros(F.col("sent_at"))
    return recs.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("sent_at").isNull()).alias("no_send_time"),
        F.count_if(delay < 0).alias("future"),
        F.count_if(delay > late_after_seconds * 1_000_000).alias("late"),
        F.floor(F.max(delay) / 1_000_000).cast("long").alias("max_delay_seconds"),
    ).select(F.lit(source).alias("source"), "records", "no_send_time", "future", "late", "max_delay_seconds")
