"""Small cases with expected rows worked out by hand."""

import datetime as dt
import os

import pytest

from eventtally.functions.amounts import exact_sum
from eventtally.operators import history, profiles
from eventtally.plans import jobs
from eventtally.sources.topics import CHANGELOG_SCHEMA, PROFILE_SCHEMA, RECORD_SCHEMA
from tests.records import rows_with_seq

NOON = dt.datetime(2026, 9, 1, 12, tzinfo=dt.timezone.utc)


def at(seconds):
    return None if seconds is None else NOON + dt.timedelta(seconds=seconds)


@pytest.fixture
def tables(spark, scratch_dir):
    """A function that writes ``(seq, key, value, sent, received)`` rows as tables of a new folder."""
    def write(**topics):
        for name in ("command_log", "amount_log", "activity_log", "chat_lines"):
            rows = [(s, k, v, at(sent), at(received)) for s, k, v, sent, received in topics.get(name, [])]
            spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{scratch_dir}/{name}.parquet")
        return scratch_dir
    return write


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_retries_are_distinct_records_with_one_payload(spark, tables):
    log = [(1, "a", "7", 0, 1), (1, "a", "7", 0, 1), (2, "a", "7", 0, 2), (3, "a", "7", 5, 6), (4, "b", "7", 0, 7)]
    [group] = jobs.retry_duplicate_audit(spark, tables(command_log=log)).collect()
    assert (group["key"], group["value"], group.records, group.first_seq, group.last_seq) == ("a", "7", 2, 1, 2)


def test_null_records_are_counted_per_topic(spark, tables):
    log = [(1, None, "7", 0, 1), (1, None, "7", 0, 1), (2, "a", None, 0, 2), (3, None, None, 0, 3), (4, "", "", 0, 4)]
    got = {r[0]: tuple(r)[1:] for r in jobs.null_record_audit(spark, tables(command_log=log)).collect()}
    assert set(got) == {"command_log", "amount_log", "activity_log"}
    assert got["command_log"] == (4, 2, 1, 1) and got["amount_log"] == (0, 0, 0, 0)


def test_keys_that_read_alike_are_listed(spark, tables):
    log = [(i, k, "7", 0, 1) for i, k in enumerate(["Tour", " tour", "tour", "tour", "other", "\u0451", "\u0435\u0308"])]
    got = rows(jobs.key_variant_audit(spark, tables(command_log=log)))
    assert got == [("command_log", "tour", 3, 4), ("command_log", "\u0451", 2, 2)]


def test_send_delays(spark, tables):
    log = [(1, "a", "7", None, 0), (2, "a", "7", 10, 0), (3, "a", "7", 0, 60), (4, "a", "7", 0, 61), (4, "a", "7", 0, 61)]
    got = {r.source: tuple(r)[1:] for r in jobs.send_delay_audit(spark, tables(command_log=log)).collect()}
    assert got["command_log"] == (4, 1, 1, 1, 61)
    assert got["chat_lines"] == (0, 0, 0, 0, None)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Lima"])
def test_days_are_utc_days(spark, tables, zone):
    half = 12 * 3600
    log = [(1, "a", "7", 0, half - 1), (2, "b", "7", 0, half - 1), (3, "a", "7", 0, half), (4, "a", "7", 0, -half)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = rows(jobs.command_share_by_day(spark, tables(command_log=log)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    first, second = dt.date(2026, 9, 1), dt.date(2026, 9, 2)
    assert got == [(first, "a", 2, 2 / 3 * 100), (first, "b", 1, 1 / 3 * 100), (second, "a", 1, 100.0)]


def test_event_amounts_are_whole_cents(spark, scratch_dir):
    events = [("buy", 1.005), ("buy", 2.0), ("buy", None), ("buy", float("nan")), ("win", -0.015), (None, 5.0)]
    spark.createDataFrame(events, "event_type string, value double").write.parquet(f"{scratch_dir}/events.parquet")
    got = {r["key"]: (r["sum"], r["count"]) for r in jobs.event_amount_average(spark, scratch_dir).collect()}
    assert got == {"buy": (300, 2), "win": (-2, 1)}  # 1.005 * 100 is just below 100.5 as a double


LOGS = {
    "command_log": [(1, "a", "7", 0, 1), (2, "b", "7", 0, 2), (3, "a", "7", 0, 3), (4, "c", "7", 0, 4), (4, "c", "7", 0, 4)],
    "amount_log": [(1, "p", "4", 0, 1), (2, "p", "x", 0, 2), (3, "p", "5", 0, 3)],
    "activity_log": [(1, "z", "7", 0, 1), (2, "y", "7", 0, 2), (3, "z", "7", 0, 3)],
}


def test_reports(spark, tables):
    folder = tables(**LOGS)
    now = [r.line for r in jobs.events_to_report(spark, folder).orderBy("pos").collect()]
    assert now == ["b 25.0", "c 25.0", "a 50.0", "p 4.5", "y 1", "z 2"]
    # As published, b keeps the share it had at its only record, and a at its last.
    published = [r.line for r in jobs.published_report(spark, folder).orderBy("pos").collect()]
    assert published == ["c 25.0", "b 50.0", "a 66.66666666666666", "p 4.5", "y 1", "z 2"]


def test_changelog_records(spark, tables):
    got = {(r.topic.split("-")[0], r.seq): (r["key"], r.value) for r in jobs.metric_changelog_records(spark, tables(**LOGS)).collect()}
    assert got == {
        ("command", 1): ("a", "100.0"), ("command", 2): ("b", "50.0"), ("command", 3): ("a", "66.66666666666666"),
        ("command", 4): ("c", "25.0"), ("average", 1): ("p", "4.0"), ("average", 3): ("p", "4.5"),
        ("counters", 1): ("z", "1"), ("counters", 2): ("y", "1"), ("counters", 3): ("z", "2")}


def test_compaction_keeps_each_pairs_newest_row(spark, scratch_dir):
    log = [(3, "t", "k", "new", at(3)), (1, "t", "k", "old", at(1)), (3, "t", "k", "new", at(3)), (2, "u", "k", "x", at(2))]
    spark.createDataFrame(log, CHANGELOG_SCHEMA).write.parquet(f"{scratch_dir}/metric_updates.parquet")
    got = {(r.topic, r["key"]): (r.seq, r.value) for r in jobs.changelog_compact(spark, scratch_dir).collect()}
    assert got == {("t", "k"): (3, "new"), ("u", "k"): (2, "x")}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("amounts", [[2**63 - 1, 1, -5], [1, 2**63 - 1, -5], [-5, 1, 2**63 - 1]])
def test_sums_may_leave_the_range_on_the_way(spark, ansi, amounts):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(i, "k", a) for i, a in enumerate(amounts)], "seq long, key string, amount long")
        assert df.groupBy("key").agg(exact_sum("amount", "amounts").alias("s")).first()["s"] == 2**63 - 5
        over = df.where("amount > 0")
        with pytest.raises(Exception, match="64-bit range"):
            over.groupBy("key").agg(exact_sum("amount", "amounts")).collect()
        splits = [float("-inf"), 1.0, float("inf")]
        small = history.running_average(df.where("amount < 100"), splits).orderBy("seq").collect()
        assert small[-1].running_sum == -4
        with pytest.raises(Exception, match="64-bit range"):
            history.running_average(over, splits).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


PROFILES = [('{"Id":"a"}', True), (' {"Id":"a"}\n', True), ('{"Id":"a","x":{"y":[1]}}', True), ('{"Id":"a"}{"Id":"b"}', False),
            ('{"Id":"a"} x}', False), ("{'Id':'a'}", False), ('{"Id":"a"},{"Id":"b"}', False), ('{"Id":"a"', False),
            ('{"Id":"a"}}', False), ('[{"Id":"a"}]', False)]


def test_only_one_json_object_is_a_profile(spark, scratch_dir):
    raw = [(i, "k", text, NOON) for i, (text, _) in enumerate(PROFILES)]
    spark.createDataFrame(raw, PROFILE_SCHEMA).write.parquet(f"{scratch_dir}/profile_records.parquet")
    good = {i for i, (_, ok) in enumerate(PROFILES) if ok}
    assert {r.seq for r in jobs.profile_load(spark, scratch_dir).collect()} == good
    assert {r.seq for r in jobs.profile_quarantine(spark, scratch_dir).collect()} == set(range(len(PROFILES))) - good
    assert profiles.parse_profiles(rows_with_seq(spark, [(1, "k", "{'Id':'a'}")])).first().status == "malformed"


def test_exports_are_replaced_under_dynamic_overwrite(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for n, topics in enumerate([("average-output", "counters-output"), ("counters-output",)]):
            folder = f"{scratch_dir}/{n}"
            spark.createDataFrame([(1, t, "k", "1", NOON) for t in topics], CHANGELOG_SCHEMA).write.parquet(f"{folder}/metric_updates.parquet")
            assert {r.metric for r in jobs.snapshot_export(spark, folder, out_dir=out).collect()} == set(topics)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_amounts_are_parsed_without_a_shuffle(spark, tables):
    plan = jobs.amount_parse(spark, tables(**LOGS))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
