"""Running histories checked against a brute-force computation.

Small bucket sizes force many seq buckets, and one hot key holds most rows,
so the two-level (offset + in-bucket window) computation is exercised.
"""

import random

from pyspark.sql import functions as F

from eventtally.operators import history
from eventtally.operators.records import counted_records
from tests.records import rows_with_seq


def _data(spark, n=600, seed=3):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(10**15, 10**15 + 10**9), n)  # sparse, unordered seqs
    keys = ["hot"] * 8 + ["a", "b", "Hot", " hot"]
    triples = [(s, rnd.choice(keys), str(rnd.randint(-50, 50))) for s in seqs]
    triples += triples[:40]  # replayed copies
    triples += [(7, None, "1"), (8, "a", None)]
    return rows_with_seq(spark, triples), triples


def _brute(triples):
    recs = {}
    for s, k, v in triples:
        if k is not None and v is not None:
            recs[s] = (k, int(v))
    ordered = sorted(recs.items())
    per_key, sums, out = {}, {}, {}
    for pos, (s, (k, v)) in enumerate(ordered, start=1):
        per_key[k] = per_key.get(k, 0) + 1
        sums[k] = sums.get(k, 0) + v
        out[s] = (k, per_key[k], pos, sums[k])
    return out


def test_bucket_splits_are_balanced(spark):
    df, _ = _data(spark)
    splits = history.seq_splits(df, rows_per_bucket=50, min_buckets=1)
    assert len(splits) > 10
    sizes = [r["n"] for r in history.with_bucket(df, splits).groupBy("bucket").agg(F.count("*").alias("n")).collect()]
    assert max(sizes) <= 2 * 50


def test_running_count_share_and_average_match_brute_force(spark):
    df, triples = _data(spark)
    expected = _brute(triples)
    recs = counted_records(df, "key", "value").withColumn("amount", F.col("value").cast("long"))
    splits = history.seq_splits(recs, rows_per_bucket=37, min_buckets=3)

    counts = {r["seq"]: (r["key"], r["running_count"])
              for r in history.running_count(recs.select("seq", "key"), splits).collect()}
    assert counts == {s: (k, c) for s, (k, c, _, _) in expected.items()}

    shares = {r["seq"]: (r["key"], r["key_count"], r["position"], r["share"])
              for r in history.running_share(recs, splits).collect()}
    assert shares == {s: (k, c, p, c / p * 100) for s, (k, c, p, _) in expected.items()}

    avgs = {r["seq"]: (r["running_sum"], r["running_count"], r["running_mean"])
            for r in history.running_average(recs.select("seq", "key", "amount"), splits).collect()}
    assert avgs == {s: (t, c, t / c) for s, (_, c, _, t) in expected.items()}


def test_tasks_hold_a_few_buckets_in_large_tables(spark):
    """Windows get a partition per bucket where there are more buckets than shuffle partitions."""
    df, _ = _data(spark)
    recs = counted_records(df, "key", "value").withColumn("amount", F.col("value").cast("long"))
    splits = history.seq_splits(recs, rows_per_bucket=10, min_buckets=1)
    assert len(splits) - 1 > 40
    for placed in (history.running_share(recs, splits), history.running_average(recs, splits),
                   history.running_count(recs, splits), history.global_position(recs, splits)):
        parts = placed.groupBy(F.spark_partition_id()).count().collect()
        assert len(parts) > 20
        assert max(r["count"] for r in parts) <= 100


def test_single_bucket_gives_the_same_answer(spark):
    df, triples = _data(spark, n=120, seed=9)
    recs = counted_records(df, "key", "value")
    one = history.running_share(recs, [float("-inf"), float("inf")])
    many = history.running_share(recs, history.seq_splits(recs, rows_per_bucket=5, min_buckets=1))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_share_at_last_record_is_stale(spark):
    df = rows_with_seq(spark, [(1, "a", "x"), (2, "a", "x"), (3, "b", "x")])
    recs = counted_records(df, "key")
    shares = history.running_share(recs, history.seq_splits(recs, min_buckets=2))
    assert [r["share"] for r in shares.orderBy("seq").collect()] == [100.0, 100.0, 33.33333333333333]
    last = {r["key"]: (r["share"], r["last_seq"]) for r in history.share_at_last_record(shares).collect()}
    assert last == {"a": (100.0, 2), "b": (33.33333333333333, 3)}


def test_share_as_published_equals_last_running_share(spark):
    df, _ = _data(spark, n=400, seed=21)
    recs = counted_records(df, "key", "value").select("seq", "key")
    splits = history.seq_splits(recs, rows_per_bucket=23, min_buckets=2)
    via_running = history.share_at_last_record(history.running_share(recs, splits))
    direct = history.share_as_published(recs, splits)
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, via_running.select("key", "share", "last_seq").collect()))


def test_global_position_matches_brute_force(spark):
    df, triples = _data(spark, n=300, seed=13)
    expected = _brute(triples)
    recs = counted_records(df, "key", "value").select("seq", "key")
    splits = history.seq_splits(recs, rows_per_bucket=17, min_buckets=2)
    got = {r["seq"]: r["position"] for r in history.global_position(recs, splits).collect()}
    assert got == {s: p for s, (_, _, p, _) in expected.items()}


def test_very_many_copies_are_dropped_before_the_shuffle(spark):
    records = spark.range(1000).toDF("seq").withColumn("key", F.lit("a"))
    copied = records.unionAll(records.where("seq = 500").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(1000)))).drop("n"))
    for rows, left in ((records.unionAll(records), 2000), (copied, 1000)):
        splits = history.seq_splits(rows, rows_per_bucket=100)
        placed = history.with_bucket(rows, splits)
        assert history.deal(placed, splits, "key").count() == left
        assert placed.agg(F.countDistinct("bucket")).first()[0] == len(set(splits)) - 1
