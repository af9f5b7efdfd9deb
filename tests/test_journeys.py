"""Small hand-computed cases for what happens one after the other."""

import datetime as dt

import pytest

from eventtally.operators import history, journeys
from eventtally.plans import jobs
from eventtally.sources.topics import CHANGELOG_SCHEMA
from tests.helpers import data_dir
from tests.records import BASE, rows_with_seq

SPLITS = [[float("-inf"), float("inf")], [float("-inf"), 2.0, 3.0, 5.0, 8.0, float("inf")]]


@pytest.mark.parametrize("splits", SPLITS)
def test_next_commands(spark, splits):
    recs = rows_with_seq(spark, [(1, "a", "7"), (2, "b", "7"), (2, "b", "7"), (3, "a", "8"), (4, "a", "7"), (5, "b", "7"),
                                 (6, "", "8"), (7, "a", "x7"), (8, "c", "7"), (9, None, "7"), (10, "b", "-9")])
    got = {(r.command, r.next): (r["count"], r.pct) for r in journeys.next_commands(recs, splits).collect()}
    assert got == {("a", "b"): (2, 2 / 3 * 100), ("a", ""): (1, 1 / 3 * 100), ("b", "a"): (1, 50.0), ("b", "c"): (1, 50.0)}


def test_next_commands_with_a_record_that_fills_buckets(spark):
    rows = [(s, "abc"[s % 3] * (s % 2), str(s * s % 5)) for s in range(1, 201)]
    recs, copied = rows_with_seq(spark, rows), rows_with_seq(spark, rows + [rows[99]] * 300)
    splits = history.seq_splits(copied, rows_per_bucket=20)
    assert len(set(splits)) < len(splits)
    want = sorted(map(tuple, journeys.next_commands(recs, SPLITS[0]).collect()))
    assert want and sorted(map(tuple, journeys.next_commands(copied, splits).collect())) == want


def changelog(spark, rows):
    return spark.createDataFrame([(s, t, k, v, BASE + dt.timedelta(days=d)) for s, t, k, v, d in rows], CHANGELOG_SCHEMA)


@pytest.mark.parametrize("splits", SPLITS)
def test_counts_across_restarts(spark, splits):
    values = [3, 5, 2, 2, 4]
    rows = [(i + 1, "counters-output", "k", str(v), 0) for i, v in enumerate(values)] + [(9, "counters-output", "m", "1", 0)]
    got = journeys.counts_across_restarts(changelog(spark, rows[::-1] + rows[:2]), splits).collect()
    assert {r.key: (r.restarts, int(r.total)) for r in got} == {"k": (1, 9), "m": (0, 1)}


def test_days_without_updates_carry_the_value(spark):
    rows = [(5, "average-output", "k", "2.0", 0), (4, "average-output", "k", "late", 2), (6, "average-output", "k", "3.0", 3),
            (7, "average-output", "m", "1.0", 4), (8, "other", "k", "9", 9)]
    got = [(r.key, (r.day - BASE.date()).days, r.value, r.updates) for r in journeys.metric_history_daily(changelog(spark, rows)).collect()]
    assert sorted(got) == [("k", 0, "2.0", 1), ("k", 1, "2.0", 0), ("k", 2, "2.0", 1), ("k", 3, "3.0", 1), ("k", 4, "3.0", 0), ("m", 4, "1.0", 1)]


@pytest.mark.parametrize("splits", SPLITS)
def test_profile_versions(spark, splits):
    a, b = '{"Id":"1","TrialsDict":{"x":1,"y":2}}', '{"Id":"1","TrialsDict":{}}'
    same = '{"Id":"1","trialsDict":{"y":2,"x":1},"other":5}'
    rows = [(1, "k", a), (2, "q", same), (3, "k", b), (4, "k", "{bad"), (5, "k", '{"Id":"1"}'), (6, "k", a), (7, "k", '{"Id":"2"}'), (3, "k", b)]
    got = journeys.profile_history(rows_with_seq(spark, rows), splits).orderBy("Id", "version").collect()
    assert [(r.Id, r.version, r.first_seq, r.TrialsDict) for r in got] == [
        ("1", 1, 1, {"x": 1, "y": 2}), ("1", 2, 3, {}), ("1", 3, 5, None), ("1", 4, 6, {"x": 1, "y": 2}), ("2", 1, 7, None)]
    assert [r.valid_to for r in got[:3]] == [r.valid_from for r in got[1:4]] and got[3].valid_to is got[4].valid_to is None


def test_current_versions_are_the_latest_profiles(spark):
    tables = data_dir("sf0.01")
    current = jobs.profile_history(spark, tables).where("valid_to is null")
    latest = jobs.profile_latest(spark, tables)
    columns = [c for c in latest.columns if c != "seq"]
    norm = lambda df: sorted(repr(sorted(r.asDict().items())) for r in df.select(*columns).collect())
    assert norm(current) == norm(latest)


def test_returning_participants_in_any_time_zone(spark):
    monday = dt.datetime(2026, 9, 7, tzinfo=dt.timezone.utc)
    rows = [("a", "1", monday), ("a", "1", monday + dt.timedelta(days=13)), ("a", "2", monday - dt.timedelta(seconds=1)),
            ("b", "2", monday + dt.timedelta(days=6)), ("b", "x", monday), (None, "3", monday)]
    recs = spark.createDataFrame(rows, "key string, value string, recv_at timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            got = {(str(r.first_week), r.weeks_after): r.users for r in journeys.returning_participants(recs).collect()}
            assert got == {("2026-09-07", 0): 1, ("2026-09-07", 1): 1, ("2026-08-31", 0): 1, ("2026-08-31", 1): 1}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_bucket_boundaries_divide_the_rows(spark):
    splits = history.seq_splits(spark.range(10_000).toDF("seq"), rows_per_bucket=50)
    assert 190 <= len(splits) - 1 <= 200
    sizes = history.with_bucket(spark.range(10_000).toDF("seq"), splits).groupBy("bucket").count().collect()
    assert max(r["count"] for r in sizes) <= 75
