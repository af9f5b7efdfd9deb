"""The metrics' history: each aggregate as of every record.

Over a stored table the changelog of a cumulative aggregate is a running
window ordered by ``seq``.  A plain ``Window.partitionBy(key).orderBy(seq)``
puts every record of a key into one task, and a global position
(``row_number()`` with no partition) puts every record into one task.  Both
break when one key holds a third of the data, so the history is computed in
two levels over ``seq`` buckets:

1. ``seq`` is cut into buckets at approximate quantiles, so each bucket holds
   about the same number of records whatever the key distribution;
2. per ``(key, bucket)`` (or per bucket) counts and sums are aggregated, and a
   prefix sum over buckets gives each group's offset - a small table, at most
   one row per bucket per key;
3. each record's value is its group offset plus a running window inside its
   ``(key, bucket)`` or ``bucket``, which holds at most one bucket of rows.

The bucket offsets table has one row per bucket, one for every half a million
records.  The per-key offsets are joined on ``(key, bucket)``, the same columns
the inner window partitions on, so the join's shuffle serves the window too.  Only
where there are more buckets than the session has shuffle partitions are the
records dealt again, into one partition per bucket, so that a task's memory
does not grow with the table.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventtally.functions.amounts import narrow_or_fail, wide

# Default upper size of one seq bucket, in records.
ROWS_PER_BUCKET = 1 << 19


def seq_splits(df: DataFrame, seq: str = "seq", rows_per_bucket: int = ROWS_PER_BUCKET,
               min_buckets: int | None = None) -> list[float]:
    """Bucket boundaries over ``seq`` at approximate quantiles.

    ``df`` only needs a ``seq`` column; passing the raw scan (before
    deduplication) avoids a shuffle, and replayed copies barely move the
    quantiles.  The number of buckets is the larger of ``min_buckets`` (default:
    the session's shuffle partitions, for parallelism) and
    ``rows / rows_per_bucket``; one number per bucket reaches the driver.  The
    quantile sketch's rank error is a quarter of a bucket, so no bucket exceeds
    about 1.5 times its share.  Only a record with more copies than that can fill
    a bucket by itself; the boundary at its ``seq`` then comes more than once.
    """
    if min_buckets is None:
        min_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.count()
    n = min(max(min_buckets, -(-rows // rows_per_bucket)), max(rows, 1))
    if n <= 1:
        return [-math.inf, math.inf]
    quantiles = F.percentile_approx(F.col(seq).cast("double"), [i / n for i in range(1, n)], 4 * n)
    inner = sorted(float(q) for q in df.agg(quantiles).first()[0] or [] if math.isfinite(q))
    return [-math.inf] + inner + [math.inf]


def with_bucket(df: DataFrame, splits: list[float], seq: str = "seq", out: str = "bucket") -> DataFrame:
    """Add the seq bucket index (a JVM-side binary search over ``splits``).

    ``seq`` is compared as a double: the conversion is monotone, so buckets
    stay ordered like ``seq`` even where doubles cannot hold every long.
    """
    edges = sorted(set(splits))
    if len(edges) <= 2:
        return df.withColumn(out, F.lit(0))
    tmp = "__seq_as_double"
    b = Bucketizer(splits=edges, inputCol=tmp, outputCol=out)
    return (b.transform(df.withColumn(tmp, F.col(seq).cast("double")))
            .drop(tmp).withColumn(out, F.col(out).cast("int")))


def spread(df: DataFrame, splits: list[float], *by: str) -> DataFrame:
    """Deal rows by ``by``, which holds the bucket, so that a window's tasks get a few buckets at most.

    The session's shuffle partitions do that as long as there are no more buckets than them.
    """
    buckets = len(splits) - 1
    if buckets <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(buckets, *by)


def deal(df: DataFrame, splits: list[float], key: str) -> DataFrame:
    """``df``, which has its ``bucket``, with all of a key's rows of one bucket in one partition.

    Copies of a record meet there too.  So removing them needs no further shuffle,
    and neither do windows and groups, as long as they go by ``key`` and ``bucket``.
    A record with more copies than a bucket has rows is reduced before the shuffle.
    """
    if len(set(splits)) < len(splits):
        df = df.distinct()
    return spread(df.repartition(key, "bucket"), splits, key, "bucket")


_PRECEDING = Window.unboundedPreceding


def _offsets(groups: DataFrame, part: list[str], cols: list[str]) -> DataFrame:
    """Per group, the sums of ``cols`` over the earlier buckets of its part."""
    w = Window.partitionBy(*part).orderBy("bucket").rowsBetween(_PRECEDING, -1)
    out = groups
    for c in cols:
        out = out.withColumn(f"{c}_before", F.coalesce(F.sum(c).over(w), F.lit(0)))
    return out.drop(*cols)


def _bucket_offsets(groups: DataFrame, count: str = "n") -> DataFrame:
    """``(bucket, b_before)``: records in earlier buckets, from per-group counts."""
    sizes = groups.groupBy("bucket").agg(F.sum(count).alias("__size"))
    w = Window.orderBy("bucket").rowsBetween(_PRECEDING, -1)
    return sizes.select("bucket", F.coalesce(F.sum("__size").over(w), F.lit(0)).cast("long").alias("b_before"))


# Offsets are attached with left joins: every bucket of the records has an
# offset row, so nothing is lost, and unlike an inner join a left join adds no
# inferred null filters to the record side.  The record subtree then stays
# identical in every branch, and Spark reuses its scan and shuffle.


def running_count(records: DataFrame, splits: list[float], key: str = "key", seq: str = "seq",
                  out: str = "running_count", of: str | None = None, dealt: bool = False) -> DataFrame:
    """Add the number of records of the same key with a seq at most this one.

    With ``of``, a column of truth values, only records where it is true count.
    ``dealt`` records come from :func:`deal`; they keep their bucket and place.
    """
    r = records if dealt else with_bucket(records, splits, seq)
    counted = F.lit(1) if of is None else F.when(F.col(of), F.lit(1))
    groups = r.groupBy(key, "bucket").agg(F.count(counted).alias("n"))
    offsets = _offsets(groups, [key], ["n"])
    inner = Window.partitionBy(key, "bucket").orderBy(seq)
    inside = F.row_number().over(inner) if of is None else F.count(counted).over(inner.rowsBetween(_PRECEDING, 0))
    if dealt:  # counted first, while the rows are in order
        return (r.withColumn(out, inside).join(offsets, [key, "bucket"], "left")
                .withColumn(out, F.col("n_before") + F.col(out)).drop("n_before"))
    joined = r.join(offsets, [key, "bucket"], "left")
    return spread(joined, splits, key, "bucket").withColumn(out, F.col("n_before") + inside).drop("bucket", "n_before")


def running_average(amounts: DataFrame, splits: list[float], key: str = "key", seq: str = "seq",
                    amount: str = "amount") -> DataFrame:
    """Add ``running_sum``, ``running_count`` and ``running_mean`` per key."""
    r = with_bucket(amounts, splits, seq)
    groups = r.groupBy(key, "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum(wide(amount)).alias("s"))
    offsets = _offsets(groups, [key], ["n", "s"])
    inner = Window.partitionBy(key, "bucket").orderBy(seq).rowsBetween(_PRECEDING, 0)
    return (spread(r.join(offsets, [key, "bucket"], "left"), splits, key, "bucket")
            .withColumn("running_sum", narrow_or_fail(F.col("s_before") + F.sum(wide(amount)).over(inner), "amounts"))
            .withColumn("running_count", F.col("n_before") + F.count(F.lit(1)).over(inner))
            .withColumn("running_mean",
                        F.col("running_sum").cast("double") / F.col("running_count").cast("double"))
            .drop("bucket", "n_before", "s_before"))


def global_position(records: DataFrame, splits: list[float], seq: str = "seq",
                    out: str = "position") -> DataFrame:
    """Add each record's 1-based position among all records in seq order.

    The offsets have one row per bucket; Spark measures them and picks the join.
    """
    r = with_bucket(records, splits, seq)
    offsets = _bucket_offsets(r.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")))
    inner = Window.partitionBy("bucket").orderBy(seq)
    return (spread(r.join(offsets, "bucket", "left"), splits, "bucket")
            .withColumn(out, F.col("b_before") + F.row_number().over(inner))
            .drop("bucket", "b_before"))


def running_share(records: DataFrame, splits: list[float], key: str = "key",
                  seq: str = "seq") -> DataFrame:
    """``(seq, key, key_count, position, share)`` for every record.

    ``share`` is the key's records so far divided by all records so far,
    times 100: the value the share changelog publishes at that record.  Both
    offset tables come from one aggregate of the records per
    ``(key, bucket)``; the position window (per bucket) runs first, so the
    per-``(key, bucket)`` window needs no second shuffle of the records when
    the key offsets are broadcast.
    """
    r = with_bucket(records.select(seq, key), splits, seq)
    groups = r.groupBy(key, "bucket").agg(F.count(F.lit(1)).alias("n"))
    key_offsets = _offsets(groups, [key], ["n"])
    bucket_offsets = _bucket_offsets(groups)
    by_bucket = Window.partitionBy("bucket").orderBy(seq)
    by_key = Window.partitionBy(key, "bucket").orderBy(seq)
    joined = r.join(bucket_offsets, "bucket", "left").join(key_offsets, [key, "bucket"], "left")
    placed = (spread(joined, splits, "bucket")
              .withColumn("position", F.col("b_before") + F.row_number().over(by_bucket))
              .withColumn("key_count", F.col("n_before") + F.row_number().over(by_key)))
    return placed.select(
        seq, key, "key_count", "position",
        (F.col("key_count").cast("double") / F.col("position").cast("double") * F.lit(100.0)).alias("share"))


def positions_of(records: DataFrame, probes: DataFrame, splits: list[float], seq: str = "seq",
                 out: str = "position") -> DataFrame:
    """For each probe row, the number of records with a seq at most its ``seq``.

    Probe rows are put into the same seq buckets as the records and sorted
    after any record with an equal seq; a running count of records inside
    each bucket plus the bucket's offset gives each probe's position.  Only
    ``seq`` of the records is shuffled, and no window holds more than one
    bucket of rows (probes are at most one per record of the bucket).
    """
    recs = with_bucket(records.select(seq), splits, seq)
    offsets = _bucket_offsets(recs.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")))
    probe_cols = [c for c in probes.columns if c != seq]
    marked = (recs.select(seq, "bucket", F.lit(0).alias("__probe"),
                          *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in probe_cols])
              .unionByName(with_bucket(probes, splits, seq).select(
                  seq, "bucket", F.lit(1).alias("__probe"), *probe_cols)))
    w = Window.partitionBy("bucket").orderBy(seq, "__probe").rowsBetween(_PRECEDING, 0)
    counted = spread(marked, splits, "bucket").withColumn("__before", F.sum(1 - F.col("__probe")).over(w))
    return (counted.where(F.col("__probe") == 1)
            .join(offsets, "bucket", "left")
            .withColumn(out, (F.col("b_before") + F.col("__before")).cast("long"))
            .select(seq, *probe_cols, out))


def share_at_last_record(shares: DataFrame, key: str = "key", seq: str = "seq") -> DataFrame:
    """``(key, share, last_seq)``: the running share at each key's last record."""
    return shares.groupBy(key).agg(
        F.max_by("share", seq).alias("share"), F.max(seq).alias("last_seq")
    ).select(F.col(key).alias("key"), "share", "last_seq")


def share_as_published(records: DataFrame, splits: list[float], key: str = "key",
                       seq: str = "seq") -> DataFrame:
    """``(key, share, last_seq)`` without computing every record's share.

    A key's share at its last record is its total count divided by the
    position of that record; positions come from :func:`positions_of`.
    """
    per_key = records.groupBy(key).agg(F.count(F.lit(1)).alias("__count"), F.max(seq).alias(seq))
    placed = positions_of(records, per_key, splits, seq)
    return placed.select(
        F.col(key).alias("key"),
        (F.col("__count").cast("double") / F.col("position").cast("double") * F.lit(100.0)).alias("share"),
        F.col(seq).alias("last_seq"))
