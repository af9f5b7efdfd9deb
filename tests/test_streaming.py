"""Streaming applications: micro-batches, restarts, replays and late rows."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventtally.sinks.writers import compact_changelog, latest_batch, read_changelog, write_changelog_batch
from eventtally.sources.topics import CHANGELOG_SCHEMA, RECORD_SCHEMA, read_topic_stream
from eventtally.plans import jobs, reference_sql
from eventtally.streaming import apps
from tests.helpers import assert_same_rows, data_dir

BASE = dt.datetime(2026, 9, 1)
RECORD_ARROW = pa.schema([("seq", pa.int64()), ("key", pa.string()), ("value", pa.string()),
                          ("sent_at", pa.timestamp("us", tz="UTC")), ("recv_at", pa.timestamp("us", tz="UTC"))])
CHANGELOG_ARROW = pa.schema([("seq", pa.int64()), ("topic", pa.string()), ("key", pa.string()),
                             ("value", pa.string()), ("recv_at", pa.timestamp("us", tz="UTC"))])


def _write_batch(folder, name, rows, changelog=False):
    os.makedirs(folder, exist_ok=True)
    ts = BASE.replace(tzinfo=dt.timezone.utc)
    if changelog:
        cols = list(zip(*[(s, t, k, v, ts) for s, t, k, v in rows]))
        table = pa.table(dict(zip(CHANGELOG_ARROW.names, cols)), schema=CHANGELOG_ARROW)
    else:
        cols = list(zip(*[(s, k, v, ts, ts) for s, k, v in rows]))
        table = pa.table(dict(zip(RECORD_ARROW.names, cols)), schema=RECORD_ARROW)
    pq.write_table(table, os.path.join(folder, name))


def _split_tables(spark, folder):
    """The sample tables as folders of several part files, in a folder with pattern signs in its name."""
    root = os.path.join(folder, "tables [1]{x}")
    for name in ("command_log", "amount_log", "activity_log", "chat_lines", "metric_updates", "profile_records"):
        spark.read.parquet(os.path.join(data_dir("odd"), f"{name}.parquet")).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def _run(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


def test_counts_and_shares_across_a_restart(spark, scratch_dir):
    src, out_c, out_s = (os.path.join(scratch_dir, p) for p in ("in", "counts", "shares"))
    _write_batch(src, "b0.parquet", [(1, "a", "x"), (2, "a", "x"), (3, "b", "x"), (4, None, "x")])

    def stream():
        return read_topic_stream(spark, src, "*.parquet", RECORD_SCHEMA, max_files_per_trigger=1)

    _run(apps.start_activity_counts(stream(), out_c))
    _run(apps.start_command_shares(stream(), out_s))
    assert {r["key"]: r["count"] for r in read_changelog(spark, out_c + "/changelog", ["key"]).collect()} == {"a": 2, "b": 1}
    first = {r["key"]: r["pct"] for r in latest_batch(spark, out_s + "/changelog").collect()}
    assert first == {"a": 66.66666666666666, "b": 33.33333333333333}

    # After a stop: one new record and a replay of seq 2 in a later batch.
    _write_batch(src, "b1.parquet", [(5, "b", "x"), (2, "a", "x")])
    _run(apps.start_activity_counts(stream(), out_c))
    _run(apps.start_command_shares(stream(), out_s))
    log = spark.read.parquet(out_c + "/changelog")
    assert {(r["batch"], r["key"], r["count"]) for r in log.collect()} == {(0, "a", 2), (0, "b", 1), (1, "b", 2)}
    shares = {r["key"]: r["pct"] for r in latest_batch(spark, out_s + "/changelog").collect()}
    assert shares == {"a": 50.0, "b": 50.0}

    # A restart with no new files changes nothing.
    _run(apps.start_activity_counts(stream(), out_c))
    assert spark.read.parquet(out_c + "/changelog").count() == 3

    # Rewriting a batch (a replay after a failure) leaves the changelog as it was.
    batch1 = spark.read.parquet(out_c + "/changelog").where("batch = 1").drop("batch")
    rows = batch1.collect()
    write_changelog_batch(spark.createDataFrame(rows, batch1.schema), out_c + "/changelog", 1)
    assert {(r["batch"], r["key"], r["count"]) for r in spark.read.parquet(out_c + "/changelog").collect()} == \
        {(0, "a", 2), (0, "b", 1), (1, "b", 2)}


def test_keyed_averages_quarantine_without_stopping(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "avg")
    _write_batch(src, "b0.parquet", [(1, "p", "400"), (2, "p", "5.0"), (3, "p", "500")])
    _write_batch(src, "b1.parquet", [(4, "p", "550"), (5, "q", " 1"), (1, "p", "400")])
    _run(apps.start_keyed_averages(read_topic_stream(spark, src, max_files_per_trigger=1), out))
    got = {r["key"]: (r["sum"], r["count"], r["mean"]) for r in read_changelog(spark, out + "/changelog", ["key"]).collect()}
    assert got == {"p": (1450, 3, 483.3333333333333)}
    assert sorted(r["seq"] for r in spark.read.parquet(out + "/quarantine").collect()) == [2, 5]


def test_word_counts_stream(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "words")
    _write_batch(src, "b0.parquet", [(1, None, "The cat"), (2, None, None)])
    _write_batch(src, "b1.parquet", [(3, None, "cat, the HAT."), (1, None, "The cat")])
    _run(apps.start_word_counts(read_topic_stream(spark, src, max_files_per_trigger=1), out))
    got = {r["word"]: r["count"] for r in read_changelog(spark, out + "/changelog", ["word"]).collect()}
    assert got == {"cat": 2, "hat": 1}


def test_snapshot_stream_keeps_largest_seq(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "snap")
    _write_batch(src, "b0.parquet", [(10, "counters-output", "k", "5"), (11, "other", "k", "1")], changelog=True)
    _write_batch(src, "b1.parquet", [(4, "counters-output", "k", "3"), (12, "average-output", "k", "2.5")],
                 changelog=True)
    stream = read_topic_stream(spark, src, "*.parquet", CHANGELOG_SCHEMA, max_files_per_trigger=1)
    _run(apps.start_metrics_snapshot(stream, out))
    got = {(r["topic"], r["key"]): (r["value"], r["seq"]) for r in apps.read_metrics_snapshot(spark, out).collect()}
    assert got == {("counters-output", "k"): ("5", 10), ("average-output", "k"): ("2.5", 12)}


def test_compaction_keeps_the_newest_rows(spark, scratch_dir):
    """Late rows, repeated batches and compaction at any time change nothing."""
    path = os.path.join(scratch_dir, "log")
    batches = [[("a", 5, "new"), ("b", 1, "b1")], [("a", 3, "late"), ("c", 4, None)], [("b", 9, "b9")], [("a", 4, "late")]]

    def land(i):
        write_changelog_batch(spark.createDataFrame(batches[i], "key string, seq long, value string"), path, i)

    def table():
        return {r["key"]: (r["seq"], r["value"]) for r in read_changelog(spark, path, ["key"], "seq").collect()}

    land(0)
    land(1)
    want = {"a": (5, "new"), "b": (1, "b1"), "c": (4, None)}
    assert table() == want
    os.makedirs(path + "_base/_temporary/0")  # what an interrupted compaction leaves
    assert table() == want
    compact_changelog(spark, path, ["key"], "seq")
    compact_changelog(spark, path, ["key"], "seq")
    assert table() == want
    land(1)
    land(2)
    land(3)
    want["b"] = (9, "b9")
    assert table() == want
    compact_changelog(spark, path, ["key"], "seq")
    assert table() == want
    read = {os.path.basename(os.path.dirname(f)) for f in read_changelog(spark, path, ["key"], "seq").inputFiles()}
    assert "upto=3" in read


def test_profiles_are_upserted_and_malformed_ones_kept(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "profiles")
    _write_batch(src, "b0.parquet", [(5, "u1", '{"Id":"1","Menu":"new"}'), (2, "u2", "{bad"), (7, "u3", "null")])
    _write_batch(src, "b1.parquet", [(3, "u1", '{"Id":"1","Menu":"old"}'), (2, "u2", "{bad"), (8, "u2", '{"Id":"2"}')])
    _run(apps.start_profile_upserts(read_topic_stream(spark, src, max_files_per_trigger=1), out))
    assert {(r["Id"], r["seq"], r["Menu"]) for r in apps.read_profiles(spark, out).collect()} == {("1", 5, "new"), ("2", 8, None)}
    assert [tuple(r) for r in apps.read_rejected_profiles(spark, out).collect()] == [(2, "u2", "{bad")]


def test_a_failing_query_stops_its_siblings(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    _write_batch(src, "b0.parquet", [(1, "a", "5")])
    stream = read_topic_stream(spark, src)

    def fail(records, topic, batch_id):
        raise ValueError("unreachable broker")

    with pytest.raises(Exception, match="unreachable broker"):
        apps.run_to_end(lambda: apps.start_metric_changelogs(stream, stream, stream, os.path.join(scratch_dir, "out"), send=fail))
    assert spark.streams.active == []


# --- the streaming applications over the sample tables equal the batch jobs ---

@pytest.mark.parametrize("app,query", [
    (apps.command_share_stream, reference_sql.COMMAND_SHARE_SQL),
    (apps.keyed_average_stream, reference_sql.KEYED_AVERAGE_SQL),
    (apps.activity_counts_stream, reference_sql.ACTIVITY_COUNTS_SQL),
    (apps.word_count_stream, reference_sql.WORD_COUNT_SQL),
    (apps.metrics_snapshot_stream, reference_sql.METRICS_SNAPSHOT_SQL),
    (apps.metric_changelogs_stream, reference_sql.METRIC_CHANGELOGS_STREAM_SQL),
    (apps.live_metrics_report, reference_sql.EVENTS_TO_REPORT_SQL),
])
def test_stream_equals_reference_sql(spark, scratch_dir, app, query):
    """One file in one batch, and part files in several batches."""
    tables = data_dir("odd")
    assert_same_rows(app(spark, tables), tables, query)
    assert_same_rows(app(spark, _split_tables(spark, scratch_dir), max_files_per_trigger=1), tables, query)


@pytest.mark.parametrize("empty", ["command_log", "amount_log", "activity_log"])
def test_an_idle_topic_leaves_the_others(spark, scratch_dir, empty):
    sources = {"command_log": "command-percent-output", "amount_log": "average-output", "activity_log": "counters-output"}
    for name in sources:
        rows = [] if name == empty else [(1, "k", "5"), (2, "k", "7")]
        _write_batch(f"{scratch_dir}/{name}.parquet", "part-0.parquet", rows or [(1, None, None)])
    got = {r["topic"]: (r["key"], r["value"]) for r in apps.metric_changelogs_stream(spark, scratch_dir).collect()}
    want = {"command_log": ("k", "100.0"), "amount_log": ("k", "6.0"), "activity_log": ("k", "2")}
    assert got == {sources[n]: v for n, v in want.items() if n != empty}


def test_applications_send_to_any_destination(spark, scratch_dir):
    """A stand-in for a broker keeps the last value it was sent per topic and key."""
    for name in ("command_log", "amount_log", "activity_log", "chat_lines"):
        _write_batch(f"{scratch_dir}/{name}.parquet", "part-0.parquet", [(1, "k", "5"), (2, "k", "7")])
        _write_batch(f"{scratch_dir}/{name}.parquet", "part-1.parquet", [(3, "m", "5"), (2, "k", "7"), (4, "m", "x")])
    sent = {}

    def send(records, topic, batch_id):
        sent.update({(topic, r["key"]): r["value"] for r in records.collect()})

    got = apps.output_topics_publish(spark, scratch_dir, send, max_files_per_trigger=1)
    assert {(r["topic"], r["key"]): r["value"] for r in got.collect()} == sent == {
        ("command-percent-output", "k"): "50.0", ("command-percent-output", "m"): "50.0",
        ("average-output", "k"): "6.0", ("average-output", "m"): "5.0",
        ("counters-output", "k"): "2", ("counters-output", "m"): "2",
        ("wordcount-output", "5"): "2", ("wordcount-output", "7"): "1", ("wordcount-output", "x"): "1"}


def test_profile_stream_equals_batch_latest(spark):
    tables = data_dir("odd")
    stream = apps.profile_upsert_stream(spark, tables)
    batch = jobs.profile_latest(spark, tables)

    def norm(df):
        return sorted(repr(sorted(r.asDict().items())) for r in df.collect())

    assert norm(stream) == norm(batch.select(*stream.columns))


def test_share_stream_publishing_counts_only(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "shares")
    _write_batch(src, "b0.parquet", [(1, "a", "x"), (2, "a", "x"), (3, "b", "x")])
    _write_batch(src, "b1.parquet", [(5, "b", "x"), (2, "a", "x")])

    def run():
        stream = read_topic_stream(spark, src, "*.parquet", RECORD_SCHEMA, max_files_per_trigger=1)
        _run(apps.start_command_shares(stream, out, publish_mode="counts"))

    run()
    run()
    log = spark.read.parquet(out + "/counts")
    assert {(r["batch"], r["key"], r["count"]) for r in log.collect()} == {(0, "a", 2), (0, "b", 1), (1, "b", 2)}
    got = {r["key"]: (r["count"], r["pct"]) for r in apps.read_command_shares(spark, out, "counts").collect()}
    assert got == {"a": (2, 50.0), "b": (2, 50.0)}
